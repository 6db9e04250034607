"""Merging the rental table's pieces changes no row and disturbs no reader."""

import tempfile

import pytest
from pyspark.sql import functions as F

from affinity import jobs
from affinity.plans import append, fs
from affinity.plans.build import attach_inputs
from affinity.plans.maintenance import compact_rental_store
from affinity.plans.store import TableStore
from tests.conftest import RENTALS, make_inputs, rows, write_inputs


@pytest.fixture()
def grown(spark, edge):
    """A store after three loads of made-up rentals, one of them repeated within its load."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    attach_inputs(store, write_inputs(edge, tempfile.mkdtemp(prefix="run-inputs-", dir="/tmp")))
    for number in range(3):
        batch = append.literal_rentals(spark, [(824, 1, 2), (824, 1, 2), (3, number, 2)], batch_id=number)
        append.append_rentals(store, batch, load_id=str(number))
    return store


def test_merge_keeps_rows_readers_and_loads(spark, grown):
    reader, newest, before = grown.read("rental"), grown.latest(), rows(grown.read("rental"))
    merged = compact_rental_store(grown)
    assert len(newest.tables["rental"]) == 4 and len(merged.tables["rental"]) == 1
    assert rows(grown.read("rental")) == rows(reader) == before
    names = fs.list_names(spark, f"{grown.root}/versions")
    assert sorted(int(name[:-5]) for name in names if name.endswith(".json")) == [newest.number, merged.number]
    again = append.literal_rentals(spark, [(3, 2, 2)], batch_id=2)
    assert append.append_rentals(grown, again, load_id="2").number == merged.number

    # A second run has nothing to merge; the version before the merge goes, the input files stay.
    assert compact_rental_store(grown).number == merged.number
    assert rows(grown.read("rental")) == before
    assert not any(fs.exists(spark, path) for path in newest.tables["rental"][1:])
    assert fs.exists(spark, newest.tables["rental"][0])


def test_stop_before_publishing_leaves_the_newest_version(spark, grown, monkeypatch):
    newest, before = grown.latest().number, rows(grown.read("rental"))
    monkeypatch.setattr(TableStore, "publish", lambda self, version: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        compact_rental_store(grown)
    assert grown.latest().number == newest and rows(grown.read("rental")) == before


def test_only_versions_of_this_store_object_go(grown, spark):
    other = TableStore(spark, grown.root)
    names = set(fs.list_names(spark, f"{grown.root}/versions"))
    compact_rental_store(other)
    assert names <= set(fs.list_names(spark, f"{grown.root}/versions"))


def test_job_returns_history_and_feed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    inputs = jobs.load_inputs(spark, folder)
    found = jobs.compact_rental_store(spark, folder)
    assert found.columns == inputs.rental.columns
    top = inputs.rental.agg({"rental_id": "max"}).first()[0]
    old, new = found.where(found.rental_id <= top), found.where(found.rental_id > top)
    assert rows(old) == rows(inputs.rental)
    shared = [name for name in found.columns if name != "rental_id"]
    assert rows(new.select(shared)) == rows(inputs.rental_appends.select(shared))
    assert new.select("rental_id").distinct().count() == new.count()


def test_job_keeps_rows_without_a_batch(spark):
    feed = append.literal_rentals(spark, [(824, 1, 2), (3, 2, 2)], batch_id=7)
    feed = feed.unionByName(feed.withColumn("batch_id", F.lit(None).cast("bigint")))
    folder = write_inputs(make_inputs(spark, appends=feed), tempfile.mkdtemp(prefix="run-inputs-", dir="/tmp"))
    assert jobs.compact_rental_store(spark, folder).count() == len(RENTALS) + 4
