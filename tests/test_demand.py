"""Breaks in demand and orders of discovery against brute force on small made-up histories."""

import datetime as dt
import itertools
import math
import random

import numpy as np
from pyspark.sql.classic.dataframe import DataFrame

from affinity.operators import demand
from affinity.schemas import INPUT_SCHEMAS
from tests.conftest import STAMP, rows

COPIES = {824: ["Classics"], 4020: ["Sports"], 3: ["Action", "Comedy"], 7: ["Sci-Fi"], 4: ["Western"]}


def rented(spark, inputs, rentals):
    """``inputs`` with rentals of (customer, copy, time)."""
    made = [(k, time, copy, customer, None, 2, STAMP) for k, (customer, copy, time) in enumerate(rentals)]
    return inputs.with_rental(spark.createDataFrame(made, INPUT_SCHEMAS["rental"]))


def cost(named, total, periods):
    bits = 0.0
    for low, high in periods:
        y, t = sum(named[low:high]), sum(total[low:high])
        bits += -2 * sum(k * math.log(k / t) for k in (y, t - y) if k) + 4 * math.log(len(total))
    return bits


def test_the_cut_is_the_cheapest_of_all():
    draw = random.Random(1)
    for _ in range(30):
        months = draw.randint(1, 9)
        total = [draw.randint(1, 200) for _ in range(months)]
        named = [draw.randint(0, t) if draw.random() < 0.3 else t // 3 for t in total]
        inner = range(1, months)
        cuts = (c for size in range(months) for c in itertools.combinations(inner, size))
        least = min(cost(named, total, list(zip((0, *c), (*c, months)))) for c in cuts)
        assert math.isclose(cost(named, total, demand.cheapest_cut(np.array(named), np.array(total))), least, abs_tol=1e-6)


def test_planted_break_is_found_and_flat_series_stay_whole(spark, edge):
    month = lambda k: dt.datetime(2023 + k // 12, k % 12 + 1, 5)
    rentals = []
    for k in range(20):
        rentals += [(1, 824, month(k))] * (40 if k < 12 else 10) + [(2, 4020, month(k))] * (10 if k < 12 else 40) + [(3, 7, month(k))] * 50
    rentals += [(98, 7, month(0)), (1, 4, month(3))]
    found = {}
    for name, low, high, count, share in rows(demand.category_demand_breaks(rented(spark, edge, rentals))):
        found.setdefault(name, []).append((low.month + 12 * (low.year - 2023), high.month + 12 * (high.year - 2023), count))
        assert 0 <= share <= 1
    assert found["Classics"] == [(1, 12, 480), (13, 20, 80)] and found["Sports"] == [(1, 12, 120), (13, 20, 320)]
    assert found["Sci-Fi"] == [(1, 20, 1000)] and found["Western"] == [(1, 20, 1)]


def test_sequences_match_brute_force(spark, edge):
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rentals = [(draw.randint(1, 7), draw.choice(list(COPIES)), start + dt.timedelta(hours=draw.randint(0, 30))) for _ in range(45)]
    first = {}
    for customer, copy, time in rentals:
        for name in COPIES[copy]:
            known = first.setdefault(customer, {})
            known[name] = min(time, known.get(name, time))
    names = sorted({name for own in first.values() for name in own})
    expected = []
    for size in range(2, len(names) + 1):
        for order in itertools.permutations(names, size):
            follow = sum(all(a in own and b in own and own[a] < own[b] for a, b in zip(order, order[1:])) for own in first.values())
            if follow * 3 >= len(first):
                expected.append((list(order), follow, follow / len(first)))
    assert expected
    assert rows(demand.category_sequences(rented(spark, edge, rentals * 2), 3)) == sorted(expected)
    assert demand.category_sequences(rented(spark, edge, [])).count() == 0


def test_missing_values_and_repeated_customers_in_sequences(spark, edge):
    day = lambda k: dt.datetime(2024, 1, k)
    rentals = [
        (1, 824, day(1)), (1, 4020, day(2)), (1, 3, day(2)), (2, 824, None), (2, 4020, day(3)), (3, 824, None),
        (None, 824, day(1)), (None, 4020, day(2)), (4, None, day(1)), (99, 824, day(1)), (99, 4020, day(2)),
    ]
    inputs = rented(spark, edge, rentals)
    # Customers count whose only date is missing; names found at one time have no order.
    expected = [(["Classics", name], 1, 1 / 3) for name in ("Action", "Comedy", "Sports")]
    assert rows(demand.category_sequences(inputs, 3)) == expected
    assert rows(demand.category_sequences(inputs, 2)) == []
    # A patron listed twice follows a sequence once for each choice of its rows.
    twice = inputs.with_patron(inputs.patron.unionByName(inputs.patron.where("customer_id = 1")))
    assert rows(demand.category_sequences(twice, 1)) == [(names, 4, 4 / 3) for names, *_ in expected]


def test_customers_are_shuffled_once_however_long_their_sequences(spark, edge, monkeypatch):
    plans, kept = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or kept(df))
    rentals = [(customer, copy, dt.datetime(2024, 1, day)) for customer in (1, 2) for day, copy in enumerate((824, 4020, 7, 4), 1)]
    assert demand.category_sequences(rented(spark, edge, rentals)).count() == 11
    assert "hashpartitioning(customer_id" in plans[0] and len(plans) > 3
    assert not any("hashpartitioning(customer_id" in plan for plan in plans[1:])
