"""Gateway films equal a dense matrix calculation.  All rentals are made up by the test."""

import datetime as dt
import random
from dataclasses import replace

import numpy as np
import pytest

from affinity.operators.gateways import followed_films, gateway_films
from affinity.schemas import INPUT_SCHEMAS
from tests.conftest import STAMP, rows


def rented(spark, inputs, history):
    """``inputs`` with rentals of (id, day, customer, film), each film having the copy of its own number."""
    rental = [(k, STAMP + dt.timedelta(days=day), film, customer, None, 2, STAMP) for k, day, customer, film in history]
    films = sorted({film for *_, film in history if film is not None and film < 100})
    return replace(
        inputs,
        rental=spark.createDataFrame(rental, INPUT_SCHEMAS["rental"]),
        inventory=spark.createDataFrame([(film, film, 1, STAMP) for film in films], INPUT_SCHEMAS["inventory"]),
    )


def solved(history):
    """Exact scores: rentals in order per customer, then a linear system over all films."""
    seen = sorted({(customer, day, k, film) for k, day, customer, film in history if customer is not None and film is not None and film < 100})
    films = sorted({film for *_, film in seen})
    weight = np.zeros((len(films), len(films)))
    for (one, *_, earlier), (other, *_, later) in zip(seen, seen[1:]):
        if one == other and earlier != later:
            weight[films.index(earlier), films.index(later)] += 1
    total = weight.sum(0)
    share = np.where(total > 0, weight / np.where(total > 0, total, 1), 1 / len(films))
    scores = np.linalg.solve(np.eye(len(films)) - 0.85 * share, np.full(len(films), 0.15 / len(films)))
    return dict(zip(films, scores))


def test_scores_match_the_exact_solution(spark, edge):
    draw = random.Random(4)
    # Customer 1 has most rentals; days tie; some rows repeat, miss a customer or name an unknown copy.
    history = [
        (k, draw.randrange(90), draw.choice([1, 1, 1, 2, 3, 4, None]), draw.choice([*range(1, 14), 13, 13, 500, None])) for k in range(400)
    ]
    history += [(1000, 200, 5, 20), (1001, 200, 5, 21), (1002, 300, 6, 22)]
    found = dict(rows(gateway_films(rented(spark, edge, history + history[:50]))))
    exact = solved(history)
    assert found.keys() == exact.keys()
    assert sum(found.values()) == pytest.approx(1)
    assert all(found[film] == pytest.approx(exact[film], rel=1e-3) for film in exact)


def test_a_chain_without_returns(spark, edge):
    history = [(k, k, 1, k + 1) for k in range(30)]
    found, exact = dict(rows(gateway_films(rented(spark, edge, history)))), solved(history)
    assert all(found[film] == pytest.approx(exact[film], rel=1e-3) for film in exact)
    assert found[1] > found[29] > found[30]


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_steps_do_not_depend_on_the_ranges(spark, edge, buckets):
    made = [(1, k, STAMP + dt.timedelta(days=k * k % 37), k % 5) for k in range(60)]
    rentals = spark.createDataFrame(made, "customer_id bigint, rental_id bigint, rental_date timestamp_ntz, film_id bigint")
    order, steps = [film for _, _, _, film in sorted(made, key=lambda row: (row[2], row[1]))], {}
    for pair in zip(order, order[1:]):
        if pair[0] != pair[1]:
            steps[pair] = steps.get(pair, 0) + 1
    assert {(a, b): n for a, b, n in rows(followed_films(rentals, buckets))} == steps


def test_no_rentals(spark, edge):
    assert gateway_films(replace(edge, rental=edge.rental.limit(0))).count() == 0
