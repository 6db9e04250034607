"""Labelled rentals and favourites kept by their changes equal a build from scratch."""

import tempfile

import pytest
from pyspark.sql import functions as F

from affinity.plans import append, build, labelled
from affinity.plans.maintenance import compact_rental_store
from affinity.plans.store import TableStore
from tests.conftest import CUSTOMERS, make_inputs, rows, write_inputs

TABLES = (labelled.LABELLED, labelled.PREFERRED)


@pytest.fixture()
def store(spark, edge):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    build.attach_inputs(store, write_inputs(edge, tempfile.mkdtemp(prefix="run-inputs-", dir="/tmp")))
    build.full_build(store)
    return store


def load(store, *rentals):
    """Append made-up rentals of (copy, customer)."""
    return append.refresh_on_append(store, append.literal_rentals(store.spark, [(copy, customer, 2) for copy, customer in rentals]))


def built_anew(store):
    """Both tables of another store over the same inputs."""
    other = TableStore(store.spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    version = store.latest()
    other.commit(replace={name: version.tables[name] for name in (*labelled.DIMENSIONS, "rental")})
    build.full_build(other)
    return [rows(other.read(name)) for name in TABLES]


def test_a_batch_writes_only_its_own_rows_and_customers(store):
    before = store.latest()
    version = load(store, (4020, 1), (4020, 1), (3, 2), (999, 5), (824, 98))
    assert version.tables[labelled.LABELLED][:-1] == before.tables[labelled.LABELLED]
    added = [store.read_path(version.tables[name][-1]) for name in TABLES]
    # The copy 3 has two categories; unknown copies and customers are not labelled.
    assert added[0].count() == 4
    assert rows(added[1], "customer_id") == [(1,), (2,)]
    assert [rows(store.read(name)) for name in TABLES] == built_anew(store)


def test_many_batches_are_merged_and_stay_right(store, monkeypatch):
    monkeypatch.setattr(labelled, "MOST_PIECES", 3)
    for copy, customer in [(824, 1), (7, 3), (7, 3), (4020, 1), (4020, 2)]:
        version = load(store, (copy, customer))
        assert len(version.tables[labelled.PREFERRED]) <= 3 and len(version.tables[labelled.LABEL_COUNTS]) <= 3
    assert [rows(store.read(name)) for name in TABLES] == built_anew(store)


def test_a_changed_customer_leaves_one_report_row(spark, store):
    changed = [(c, f, l, "new@example.org" if c == 1 else e, a) for c, f, l, e, a in CUSTOMERS]
    build.replace_input(store, "patron", make_inputs(spark, customers=changed).patron)
    version = load(store, (824, 1))
    assert len(version.tables[labelled.LABELLED]) == 1
    assert [rows(store.read(name)) for name in TABLES] == built_anew(store)
    build.refresh_reports(store)
    assert rows(store.read("detailed_report").where("customer_id = 1"), "email") == [("new@example.org",)]


def test_rentals_appended_without_a_refresh_are_labelled_with_the_next(spark, store):
    append.append_rentals(store, append.literal_rentals(spark, [(824, 1, 2)]))
    version = load(store, (4020, 2))
    assert len(version.tables[labelled.LABELLED]) == 2
    assert [rows(store.read(name)) for name in TABLES] == built_anew(store)


def test_merging_pieces_needs_no_rebuild(store):
    load(store, (824, 1))
    merged = compact_rental_store(store)
    version = load(store, (824, 2))
    assert version.tables[labelled.LABELLED][:-1] == merged.tables[labelled.LABELLED]
    assert [rows(store.read(name)) for name in TABLES] == built_anew(store)


def test_a_rewritten_input_folder_is_noticed(spark, store):
    folder = store.latest().tables["category"][0]
    renamed = spark.read.parquet(folder).withColumn("name", F.concat("name", F.lit("!"))).checkpoint()
    renamed.write.mode("overwrite").parquet(folder)
    load(store)
    assert all(name is None or name.endswith("!") for (name,) in rows(store.read(labelled.LABELLED), "name"))
