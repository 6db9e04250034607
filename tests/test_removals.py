"""Withdrawn batches and erased customers leave the store, and nothing else does.  All rentals are made up by the test."""

import tempfile

import pytest
from pyspark.sql import functions as F

from affinity import jobs
from affinity.operators.preference import preferred_category
from affinity.operators.reports import detailed_report
from affinity.plans import append, build, fs
from affinity.plans.append import APPENDED
from affinity.plans.erase import erase_customers
from affinity.plans.maintenance import compact_rental_store
from affinity.plans.store import TableStore
from affinity.plans.withdraw import withdraw_batches
from affinity.schemas import DERIVED_TABLES
from tests.conftest import rows, write_inputs

BATCHES = {1: [(3, 2, 2), (3, 2, 2), (4, 7, 2)], 2: [(7, 2, 2), (824, 1, 2)], 3: [(4, 2, 2), (4, 2, 2), (4, 2, 2)]}


@pytest.fixture()
def store(spark, edge):
    """A store with all tables built, after batch 1, batches 2 and 3 in one load, and batch 3 once more."""
    made = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    build.attach_inputs(made, write_inputs(edge, tempfile.mkdtemp(prefix="run-inputs-", dir="/tmp")))
    build.full_build(made)
    batch = {number: append.literal_rentals(spark, values, batch_id=number) for number, values in BATCHES.items()}
    for number, load in enumerate((batch[1], batch[2].unionByName(batch[3]), batch[3])):
        append.refresh_on_append(made, load, load_id=str(number))
    build.summary_quarantine_refresh(made)
    return made


def check_derived(store):
    """The derived tables equal those built from the store's inputs."""
    inputs = build.inputs_from_store(store)
    assert rows(store.read("preferred_category")) == rows(preferred_category(inputs))
    report = detailed_report(inputs)
    assert rows(store.read("detailed_report"), *report.columns) == rows(report)
    assert rows(store.read("summary_report"), "customer_id") == rows(report, "customer_id")


@pytest.mark.parametrize("merged", [False, True])
def test_exactly_the_named_batches_go(store, merged):
    if merged:
        compact_rental_store(store)
    ids = {row.rental_id for row in store.read(APPENDED).where("batch_id in (1, 3)").collect()}
    before = rows(store.read("rental"))
    assert len(ids) == 9
    reader = store.latest()
    after = withdraw_batches(store, [3, 1, 3, 77])
    assert after.number == reader.number + 1
    assert rows(store.read("rental")) == [row for row in before if row[0] not in ids]
    assert rows(store.read(APPENDED), "batch_id") == [(2,), (2,)]
    assert rows(store.read("rental", reader)) == before
    check_derived(store)

    assert withdraw_batches(store, [1, 3]).number == withdraw_batches(store, []).number == after.number
    again = append.literal_rentals(store.spark, BATCHES[3], batch_id=3)
    append.refresh_on_append(store, again, load_id="again")
    assert rows(store.read(APPENDED), "batch_id") == [(2,), (2,), (3,), (3,), (3,)]
    assert rows(store.read("preferred_category")) == rows(preferred_category(build.inputs_from_store(store)))
    withdraw_batches(store, [3])
    assert rows(store.read("rental")) == [row for row in before if row[0] not in ids]
    check_derived(store)


def test_rows_appended_since_the_last_refresh_go_too(store):
    append.append_rentals(store, append.literal_rentals(store.spark, [(3, 5, 2)], batch_id=9))
    append.append_rentals(store, append.literal_rentals(store.spark, [(3, 6, 2)], batch_id=None))
    withdraw_batches(store, [9])
    check_derived(store)
    assert store.read("rental").where("customer_id = 6 and inventory_id = 3").count() == 1


def test_withdrawal_job_equals_favourites_without_the_last_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    inputs = jobs.load_inputs(spark, folder)
    top = inputs.rental_appends.agg(F.max("batch_id")).first()[0]
    left = inputs.rental_appends.where(F.col("batch_id") < top).withColumn("rental_id", F.lit(0).cast("bigint"))
    rental = inputs.rental.unionByName(left.select(inputs.rental.columns))
    assert rows(jobs.withdraw_rental_batches(spark, folder)) == rows(preferred_category(inputs.with_rental(rental)))


def test_erased_customers_are_in_no_table_and_no_older_version(spark, store):
    before = {name: rows(store.read(name)) for name in [*DERIVED_TABLES, "rental", "summary_quarantine"]}
    names = store.read("rental").columns
    at = names.index("customer_id")
    wanted = spark.createDataFrame([(2,), (2,), (4,), (99,), (12345,), (None,)], "customer_id bigint")
    assert erase_customers(store, wanted) == []

    version = store.latest()
    key = lambda row: tuple((x is None, x) for x in row)
    cleared = [row[:at] + (None if row[at] in (2, 4, 99) else row[at],) + row[at + 1 :] for row in before["rental"]]
    assert rows(store.read("rental")) == sorted(cleared, key=key)
    for name in [*DERIVED_TABLES, "summary_quarantine"]:
        assert rows(store.read(name)) == [row for row in before[name] if row[0] not in (2, 4, 99)]
    for table in version.tables:
        found = store.read(table)
        assert "customer_id" not in found.columns or found.where("customer_id in (2, 4, 99)").isEmpty()
    assert [name for name in fs.list_names(spark, f"{store.root}/versions") if name.endswith(".json")] == [f"{version.number:012d}.json"]

    # Neither a second run nor later refreshes change that, and new rentals add to the tables as before.
    assert erase_customers(store, wanted) == [] and store.latest().number == version.number
    append.refresh_on_append(store, append.literal_rentals(spark, [(3, 2, 2), (3, 5, 2)], batch_id=8))
    assert len(store.latest().tables["customer_rental_categories"]) == 2
    build.summary_quarantine_refresh(store)
    check_derived(store)
    assert store.read("summary_report").where("customer_id in (2, 4)").isEmpty()
    withdraw_batches(store, [8, 1])
    check_derived(store)


def test_an_erasure_that_stopped_midway_is_completed(spark, store, monkeypatch):
    wanted = spark.createDataFrame([(2,)], "customer_id bigint")
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "remove_versions_before", lambda self, number: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erase_customers(store, wanted)
    number = store.latest().number
    # Another store object may not remove what this one wrote, and says what is left.
    left = erase_customers(TableStore(spark, store.root), wanted)
    assert left and all(fs.exists(spark, path) for path in left)
    assert erase_customers(store, wanted) == []
    assert store.latest().number == number and not any(fs.exists(spark, path) for path in left)


def test_erasure_job_clears_inactive_customers(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    inputs = jobs.load_inputs(spark, folder)
    inactive = [row[0] for row in inputs.patron.where("active = 0").select("customer_id").collect()]
    expected = inputs.rental.withColumn("customer_id", F.when(~F.coalesce(F.col("customer_id").isin(inactive), F.lit(False)), F.col("customer_id")))
    found = jobs.erase_customers(spark, folder)
    assert inactive and found.columns == inputs.rental.columns and rows(found) == rows(expected)
