"""The four derived tables on the hand-built store: ties, zeros, unlisted and NULL labels."""

import re

from pyspark.sql import functions as F

from affinity.operators import checks, labelling, preference, reports
from affinity.schemas import DETAILED_REPORT_SCHEMA, LABEL_COLUMNS, LABELLED_RENTALS_SCHEMA, PREFERRED_SCHEMA
from tests.conftest import rows
from tests.test_plans import plan


def test_labelled_rentals_is_a_bag(edge):
    r1 = labelling.customer_rental_categories(edge)
    assert r1.count() == 11
    assert r1.columns == ["customer_id", "first_name", "last_name", "email", "name", "active"]
    assert r1.where("customer_id = 4 and name is null").count() == 2


def test_preferred_category_ties_and_nulls(edge):
    pref = dict(rows(preference.preferred_category(edge)))
    assert pref == {1: "Classics", 2: "Action", 3: "Western", 4: "Sci-Fi", 5: None}


def test_preferred_from_stored_labelled_agrees(edge):
    r1 = labelling.customer_rental_categories(edge)
    assert rows(preference.preferred_from_labelled(r1)) == rows(preference.preferred_category(edge))


def test_detailed_report_values(edge):
    r3 = reports.detailed_report(edge)
    assert r3.schema == DETAILED_REPORT_SCHEMA or [f.name for f in r3.schema] == [f.name for f in DETAILED_REPORT_SCHEMA]
    got = {r.customer_id: r for r in r3.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert (got[1].classics, got[1].sports, got[1].total_rentals, got[1].preferred_film_category) == (1, 1, 2, "Classics")
    assert (got[2].action, got[2].comedy, got[2].total_rentals) == (1, 1, 2)
    assert (got[3].sci_fi, got[3].total_rentals, got[3].preferred_film_category, got[3].status) == (1, 3, "Western", 2)
    assert (got[4].sci_fi, got[4].total_rentals, got[4].preferred_film_category) == (1, 1, "Sci-Fi")
    assert got[5].total_rentals == 0 and got[5].preferred_film_category is None
    for r in got.values():
        assert all(r[c] is not None for c in LABEL_COLUMNS)


def test_detailed_report_paths_agree(edge):
    r1 = labelling.customer_rental_categories(edge)
    stored = reports.detailed_report_from_stored(r1, preference.preferred_from_labelled(r1))
    assert rows(stored) == rows(reports.detailed_report(edge))
    assert [f.dataType.simpleString() for f in stored.schema] == [f.dataType.simpleString() for f in DETAILED_REPORT_SCHEMA]


def test_summary_decodes_status(edge):
    got = dict(rows(reports.summary_report(reports.detailed_report(edge)), "customer_id", "status"))
    assert got == {1: "Active", 2: "Inactive", 3: None, 4: None, 5: "Active"}


def test_checks(edge):
    r3 = reports.detailed_report(edge)
    assert rows(checks.verify_total_rentals(edge.rental, r3)) == [(10, 10)]
    assert rows(checks.verify_total_rentals_strict(edge.rental, r3)) == [(14, 8)]
    v2 = {c: rows(checks.verify_customer_rentals(edge.rental, r3, c)) for c in (1, 2, 3, 4, 5, 6, 99)}
    assert v2[1] == [(1, 2, 1, 2)] and v2[2] == [(2, 1, 2, 2)] and v2[3] == [(3, 3, 3, 3)]
    assert v2[6] == [] and v2[99] == []
    v3 = {r[0]: (r[1], r[2]) for r in rows(checks.verify_category_sums(r3))}
    assert v3 == {1: (2, 2), 2: (2, 2), 3: (1, 3), 4: (1, 1), 5: (0, 0)}


def test_empty_rentals(spark, edge):
    empty = edge.with_rental(edge.rental.limit(0))
    r3 = reports.detailed_report(empty)
    assert r3.count() == 0
    assert rows(checks.verify_total_rentals(empty.rental, r3)) == [(0, 0)]
    assert rows(checks.verify_total_rentals_strict(empty.rental, r3)) == [(0, 0)]


def test_narrowing_overflow_fails(spark):
    import pytest
    from affinity.functions.columns import narrow_to_int

    df = spark.createDataFrame([(3_000_000_000,)], "n bigint")
    with pytest.raises(Exception, match="32 bits"):
        df.select(narrow_to_int(F.col("n"), "n")).collect()
    assert df.select(narrow_to_int(F.col("n") - 2_000_000_000, "n")).first()[0] == 1_000_000_000


def test_stored_report_keeps_missing_values_and_differing_contacts(spark):
    # Made-up customers: the second is stored with two addresses, the third without a favourite.
    stored = spark.createDataFrame([
        (1, "Ada", None, None, "Action", None), (1, "Ada", None, None, "Action", None), (1, "Ada", None, None, None, None),
        (2, "Bo", "Birch", "a@example.org", "Western", 1), (2, "Bo", "Birch", "b@example.org", "Music", 1), (3, "Cy", "Cedar", None, "Music", 0),
    ], LABELLED_RENTALS_SCHEMA)
    preferred = spark.createDataFrame([(1, "Action"), (2, None)], PREFERRED_SCHEMA)
    report = reports.detailed_report_from_stored(stored, preferred)
    wanted = ("customer_id", "email", "status", "action", "music", "total_rentals", "preferred_film_category")
    assert rows(report, *wanted) == [
        (1, None, None, 2, 0, 2, "Action"), (2, "a@example.org", 1, 0, 0, 1, None), (2, "b@example.org", 1, 0, 1, 1, None)
    ]
    assert rows(reports.detailed_report_from_stored(stored.limit(0), preferred)) == []


def test_stored_rentals_are_not_shuffled_by_label(edge):
    labelled = labelling.customer_rental_categories(edge)
    text = plan(reports.detailed_report_from_stored(labelled, preference.preferred_category(edge)), "simple")
    assert "Exchange hashpartitioning(customer_id" in text
    assert not re.search(r"Exchange hashpartitioning\(.*, active#\d+, name#", text)
