"""Builds, refreshes and appends through the versioned store, step by step."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from affinity.plans import append as appends
from affinity.plans import build
from affinity.plans.store import TableStore
from affinity.schemas import DERIVED_TABLES, LABEL_COLUMNS
from tests.conftest import CUSTOMERS, make_inputs, rows, write_inputs

T1 = dt.datetime(2025, 1, 1, 12, 0, 0)


@pytest.fixture()
def store(spark, edge):
    folder = write_inputs(edge, tempfile.mkdtemp(prefix="run-inputs-", dir="/tmp"))
    s = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    build.attach_inputs(s, folder)
    return s


def _customer1(store):
    r3 = {r.customer_id: r for r in store.read("detailed_report").collect()}[1]
    r4 = {r.customer_id: r for r in store.read("summary_report").collect()}.get(1)
    mode = dict(rows(store.read("preferred_category")))[1]
    return (
        store.read("customer_rental_categories").count(),
        mode,
        (r3.classics, r3.sports, r3.total_rentals, r3.preferred_film_category),
        None if r4 is None else (r4.preferred_category, r4.status),
    )


def test_refresh_sequence(spark, store):
    built = build.full_build(store)
    assert built.count() == 5
    assert _customer1(store) == (11, "Classics", (1, 1, 2, "Classics"), None)
    assert store.read("summary_report").count() == 0

    assert build.refresh_reports(store).published
    assert _customer1(store) == (11, "Classics", (1, 1, 2, "Classics"), ("Classics", "Active"))

    appends.append_literal_rental(store, [(4020, 1, 2)], T1)
    assert _customer1(store) == (12, "Sports", (1, 1, 2, "Classics"), ("Classics", "Active"))
    build.refresh_reports(store)
    assert _customer1(store) == (12, "Sports", (1, 2, 3, "Sports"), ("Sports", "Active"))

    appends.append_literal_rental(store, [(824, 1, 2)], T1)
    assert _customer1(store) == (13, "Classics", (1, 2, 3, "Sports"), ("Sports", "Active"))
    build.refresh_reports(store)
    assert _customer1(store) == (13, "Classics", (2, 2, 4, "Classics"), ("Classics", "Active"))

    # Customer 1 becomes inactive: a report refresh does not read the inputs.
    changed = [(c, f, l, e, 0 if c == 1 else a) for c, f, l, e, a in CUSTOMERS]
    build.replace_input(store, "patron", make_inputs(spark, customers=changed).patron)
    build.refresh_reports(store)
    assert _customer1(store) == (13, "Classics", (2, 2, 4, "Classics"), ("Classics", "Active"))

    # An empty append still rebuilds the labelled rentals, which picks the change up.
    appends.refresh_on_append(store, spark.createDataFrame([], store.read("rental_appends").schema))
    build.refresh_reports(store)
    assert _customer1(store) == (13, "Classics", (2, 2, 4, "Classics"), ("Classics", "Inactive"))


def test_full_build_is_rerunnable(store):
    first = rows(build.full_build(store))
    second = rows(build.full_build(store))
    assert first == second
    assert all(store.has(t) for t in DERIVED_TABLES)


def test_literal_rows_share_one_time_and_get_new_ids(spark, store):
    added = appends.append_literal_rental(store, [(4020, 1, 2), (824, 1, 2), (824, 1, 2)], T1).collect()
    assert len(added) == 3
    assert {r.rental_date for r in added} == {T1} == {r.return_date for r in added} == {r.last_update for r in added}
    ids = [r.rental_id for r in added]
    assert len(set(ids)) == 3 and min(ids) > 14


def test_append_rentals_ids_and_rerun(spark, store):
    s = store.read("rental_appends").schema
    batch = spark.createDataFrame(
        [(b, T1, inv, 1, None, 2, T1) for b, inv in [(7, 4020), (7, 4020), (5, 824), (9, 3)]], s
    )
    appends.append_rentals(store, batch, load_id="monday")
    rental = store.read("rental")
    assert rental.count() == 14 + 4
    new = rental.where(F.col("rental_id") > 14).collect()
    assert len(new) == 4 and len({r.rental_id for r in new}) == 4
    # Ids grow with batch order.
    by_batch = spark.read.parquet(store.latest().tables["rental_appended"][-1]).groupBy("batch_id").agg(
        F.min("rental_id").alias("lo"), F.max("rental_id").alias("hi")
    ).orderBy("batch_id").collect()
    assert all(a.hi < b.lo for a, b in zip(by_batch, by_batch[1:]))
    # A rerun of the same load appends nothing twice; a second delivery in another load counts.
    appends.append_rentals(store, batch, load_id="monday")
    assert store.read("rental").count() == 18
    appends.append_rentals(store, batch, load_id="tuesday")
    appends.append_rentals(store, batch)
    assert store.read("rental").count() == 26


def test_summary_follows_the_stored_detailed_report(spark, store):
    build.full_build(store)
    store.commit(replace={"detailed_report": store.read("detailed_report").where("customer_id <> 1")})
    assert build.refresh_summary_on_detail(store).published
    assert [r[0] for r in rows(store.read("summary_report"))] == [r[0] for r in rows(store.read("detailed_report"))]


def test_quarantine_refresh_always_publishes(spark, store):
    # A made-up 51-character email, one over the summary table's limit.
    changed = [(c, f, l, "x" * 39 + "@example.org" if c == 2 else e, a) for c, f, l, e, a in CUSTOMERS]
    build.replace_input(store, "patron", make_inputs(spark, customers=changed).patron)
    build.full_build(store)
    kept = {r[0] for r in rows(build.summary_quarantine_refresh(store))}
    apart = rows(store.read("summary_quarantine"), "customer_id", "column_name", "value_length", "max_length")
    assert apart == [(2, "email", 51, 50)]
    assert kept == {r[0] for r in rows(store.read("detailed_report"))} - {2}
    # Without offenders the quarantine is emptied and the summary is whole.
    build.replace_input(store, "patron", make_inputs(spark).patron)
    build.full_build(store)
    assert build.summary_quarantine_refresh(store).count() == len(kept) + 1
    assert store.read("summary_quarantine").count() == 0


def test_summary_limit_keeps_previous_version(spark, store):
    build.full_build(store)
    assert build.refresh_reports(store).published
    before = rows(store.read("summary_report"))
    # A made-up 51-character email, one over the summary table's limit.
    long_email = "x" * 39 + "@example.org"
    changed = [(c, f, l, long_email if c == 2 else e, a) for c, f, l, e, a in CUSTOMERS]
    build.replace_input(store, "patron", make_inputs(spark, customers=changed).patron)
    appends.refresh_on_append(store, spark.createDataFrame([], store.read("rental_appends").schema))
    outcome = build.refresh_reports(store)
    assert not outcome.published and "email" in outcome.error
    assert outcome.rows.where(F.col("email") == long_email).count() == 1
    assert rows(store.read("summary_report")) == before


def test_count_overflow_fails_without_publishing(spark, store):
    from affinity.operators.reports import _narrow_counts

    build.full_build(store)
    version = store.latest().number
    huge = spark.createDataFrame([(1, 3_000_000_000)], "customer_id bigint, total_rentals bigint")
    with pytest.raises(Exception, match="32 bits"):
        store.commit(replace={"detailed_report": _narrow_counts(huge.select(
            "customer_id", *[F.lit(0).cast("bigint").alias(c) for c in LABEL_COLUMNS], "total_rentals"
        ))})
    assert store.latest().number == version


def test_build_stopped_midway_publishes_nothing_and_rerun_completes(store, monkeypatch):
    build.full_build(store)
    before = store.latest()
    real_write = TableStore.write

    def failing_write(self, table, df):
        if table == "detailed_report":
            raise RuntimeError("stopped")
        return real_write(self, table, df)

    monkeypatch.setattr(TableStore, "write", failing_write)
    with pytest.raises(RuntimeError):
        build.full_build(store)
    # The drop step was published, so readers see no derived tables, never a partial set.
    assert not any(store.has(t) for t in DERIVED_TABLES)
    monkeypatch.setattr(TableStore, "write", real_write)
    assert rows(build.full_build(store)) == rows(store.read("detailed_report", before))
