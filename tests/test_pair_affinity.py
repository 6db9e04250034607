"""Label-pair affinity: counts agree with brute force."""

import datetime as dt
import itertools
import random

from affinity.operators import analysis
from affinity.schemas import INPUT_SCHEMAS
from affinity.sources.inputs import Inputs
from tests.conftest import rows

STAMP = dt.datetime(2020, 1, 1)


def many_label_inputs(spark, n_labels=150, n_customers=60, seed=7):
    """One film and one copy per category; customers rent random subsets of the copies.

    Names include case, trailing-space and accent variants and a NULL name;
    customer 999 has no patron row.  All made up for the test.
    """
    rng = random.Random(seed)
    names = [f"label {i:03d}" for i in range(n_labels - 5)] + ["Drama", "drama", "Drama ", "Café", None]
    categories = [(i + 1, name) for i, name in enumerate(names)]
    rentals, held = [], {}
    rental_id = 0
    for customer in list(range(1, n_customers + 1)) + [999]:
        picks = rng.sample(range(1, len(categories) + 1), rng.randint(0, 30))
        for cat in picks:
            for _ in range(rng.randint(1, 3)):
                rental_id += 1
                rentals.append((rental_id, customer, cat))
            if customer != 999 and names[cat - 1] is not None:
                held.setdefault(customer, set()).add(names[cat - 1])
    s = INPUT_SCHEMAS
    inputs = Inputs(
        rental=spark.createDataFrame([(r, STAMP, i, c, STAMP, 1, STAMP) for r, c, i in rentals], s["rental"]),
        patron=spark.createDataFrame(
            [(c, 1, "F", "L", f"c{c}@example.org", 1, dt.date(2019, 1, 1), STAMP) for c in range(1, n_customers + 1)],
            s["patron"],
        ),
        inventory=spark.createDataFrame([(c, c, 1, STAMP) for c, _ in categories], s["inventory"]),
        film=spark.createDataFrame(
            [(c, f"Film {c}", None, 2020, 1, 3, None, None, None, None, None, STAMP) for c, _ in categories], s["film"]
        ),
        film_category=spark.createDataFrame([(c, c, STAMP) for c, _ in categories], s["film_category"]),
        category=spark.createDataFrame([(c, n, STAMP) for c, n in categories], s["category"]),
        rental_appends=spark.createDataFrame([], s["rental_appends"]),
    )
    return inputs, held


def brute_force_pairs(held):
    each = {}
    for labels in held.values():
        for name in labels:
            each[name] = each.get(name, 0) + 1
    both = {}
    for labels in held.values():
        for a, b in itertools.combinations(sorted(labels), 2):
            both[(a, b)] = both.get((a, b), 0) + 1
    return sorted((a, b, n, each[a], each[b]) for (a, b), n in both.items())


def test_pairs_match_brute_force(spark):
    inputs, held = many_label_inputs(spark)
    assert rows(analysis.category_pair_affinity(inputs)) == brute_force_pairs(held)


def test_no_labels_gives_empty_result(spark):
    inputs, _ = many_label_inputs(spark, n_customers=0)
    out = analysis.category_pair_affinity(inputs)
    assert out.collect() == []
    assert out.columns == ["name_a", "name_b", "customers", "customers_a", "customers_b"]
