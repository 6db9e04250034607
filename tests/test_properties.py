"""Property tests: results do not depend on row order or partitioning, and match brute force."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from affinity.operators import changes, preference, reports
from affinity.schemas import INPUT_SCHEMAS
from tests.conftest import CATEGORIES, FILM_CATEGORY, INVENTORY, make_inputs, rows

COPY_IDS = [i for i, _ in INVENTORY] + [999]
CUSTOMER_IDS = [1, 2, 3, 4, 5, 99, None]

rental_rows = st.lists(
    st.tuples(st.sampled_from(CUSTOMER_IDS), st.sampled_from(COPY_IDS)), min_size=0, max_size=40
)


def brute_force_favourites(rentals):
    """Plain-Python labelling and favourite, for comparison."""
    film_of = dict(INVENTORY)
    films = {1, 2, 3, 4, 5, 6, 7}
    names = dict(CATEGORIES)
    customers = {1, 2, 3, 4, 5, 6, 7}
    counts = {}
    for cust, inv in rentals:
        if cust not in customers or inv not in film_of or film_of[inv] not in films:
            continue
        for film, cat in FILM_CATEGORY:
            if film == film_of[inv] and cat in names:
                counts.setdefault(cust, Counter())[names[cat]] += 1
    out = {}
    for cust, c in counts.items():
        named = [(-n, name) for name, n in c.items() if name is not None]
        out[cust] = min(named)[1] if named else None
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rental_rows, st.integers(min_value=1, max_value=7))
def test_favourites_match_brute_force_under_any_partitioning(spark, pairs, parts):
    rentals = [(i + 1, c, inv) for i, (c, inv) in enumerate(pairs)]
    inputs = make_inputs(spark, rentals=rentals)
    shuffled = inputs.with_rental(inputs.rental.repartition(parts))
    assert dict(rows(preference.preferred_category(shuffled))) == brute_force_favourites(pairs)
    report = reports.detailed_report(shuffled)
    assert rows(report) == rows(reports.detailed_report(inputs))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rental_rows, st.lists(st.integers(min_value=1, max_value=4), min_size=0, max_size=40))
def test_batches_then_favourites_equal_one_shot(spark, pairs, batch_of):
    base = [(i + 1, c, inv) for i, (c, inv) in enumerate(pairs[: len(pairs) // 2])]
    later = pairs[len(pairs) // 2:]
    stamp = dt.datetime(2025, 1, 1)
    feed = spark.createDataFrame(
        [((batch_of[i] if i < len(batch_of) else 1), stamp, inv, c, None, 1, stamp) for i, (c, inv) in enumerate(later)],
        INPUT_SCHEMAS["rental_appends"],
    )
    inputs = make_inputs(spark, rentals=base, appends=feed)
    union = inputs.with_rental(inputs.rental.unionByName(changes.appended_as_rentals(feed).drop("batch_id")))
    assert dict(rows(preference.preferred_category(union))) == brute_force_favourites(pairs)
    # Replaying the per-batch changes onto the base favourites ends at the one-shot favourites.
    state = dict(rows(preference.preferred_category(inputs)))
    for batch_id, customer, old, new in rows(changes.favourite_changes_by_batch(inputs)):
        assert state.get(customer) == old
        state[customer] = new
    final = dict(rows(preference.preferred_category(union)))
    assert {k: v for k, v in state.items() if v is not None} == {k: v for k, v in final.items() if v is not None}
