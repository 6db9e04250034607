"""Append rental insert batches and refresh the tables that follow them.

New rows get fresh rental ids without a global single-task ``row_number``:
the batch rows are range-sorted by ``batch_id`` (and all other columns, so
only fully identical rows tie), and each row takes
``max_rental_id + 1 + monotonically_increasing_id()``.  After the sort, ids
grow with ``batch_id`` across partitions and within each partition, they are
unique, and all are larger than every earlier id.  The largest id is kept in
the store's manifest, so no job rescans the rental table to find it.

A feed may deliver a batch again, and every delivery counts.  A job that is
run again after a stop passes the same ``load_id``: the id is published in the
same version as its rows, and a load whose id is known adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.plans.labelled import refresh_labelled
from affinity.plans.store import TableStore, Version
from affinity.schemas import APPEND_COLUMNS, INPUT_SCHEMAS, RENTAL_COLUMNS

APPENDED = "rental_appended"
APPENDED_SCHEMA = T.StructType(INPUT_SCHEMAS["rental"].fields + [T.StructField("batch_id", T.LongType())])


def assign_rental_ids(appends: DataFrame, max_before: int) -> DataFrame:
    """Give each appended row a new rental id above ``max_before``; keep ``batch_id``."""
    ordered = appends.select(*APPEND_COLUMNS).orderBy(*APPEND_COLUMNS)
    with_ids = ordered.withColumn(
        "rental_id", F.lit(max_before + 1).cast("bigint") + F.monotonically_increasing_id()
    )
    return with_ids.select(*RENTAL_COLUMNS, "batch_id")


def is_loaded(version: Version, load_id: str | None) -> bool:
    """Whether ``version`` already has the rows of this load."""
    return load_id is not None and load_id in version.meta.get("loads", [])


def _load_meta(version: Version, top: int, load_id: str | None, meta: dict | None) -> dict:
    loads = version.meta.get("loads", [])
    return {"max_rental_id": top, "loads": loads if load_id is None else [*loads, load_id], **(meta or {})}


def largest_rental_id(store: TableStore, version: Version) -> int:
    """The largest rental id so far: kept in the manifest once known, else one scan of the id column."""
    if "max_rental_id" in version.meta:
        return int(version.meta["max_rental_id"])
    top = store.read("rental", version).agg(F.max("rental_id")).first()[0]
    return int(top) if top is not None else 0


def write_appended(store: TableStore, appends: DataFrame, version: Version) -> tuple[str, int]:
    """Write appended rows with new ids to a data folder (unpublished); return it and the new largest id."""
    max_before = largest_rental_id(store, version)
    path = store.write(APPENDED, assign_rental_ids(appends, max_before))
    top = store.spark.read.schema(APPENDED_SCHEMA).parquet(path).agg(F.max("rental_id")).first()[0]
    return path, max(max_before, int(top) if top is not None else max_before)


def append_rentals(store: TableStore, appends: DataFrame, meta: dict | None = None, load_id: str | None = None) -> Version:
    """Append every row of ``appends`` and publish; a repeated ``load_id`` changes nothing."""
    version = store.latest()
    if is_loaded(version, load_id):
        return version
    path, top = write_appended(store, appends, version)
    return store.commit(append={"rental": path, APPENDED: path}, meta=_load_meta(version, top, load_id, meta))


def refresh_on_append(store: TableStore, appends: DataFrame, meta: dict | None = None, load_id: str | None = None) -> Version:
    """Append the batches and bring the labelled rentals and the favourites up to date with all current inputs.

    Only the new rentals are labelled, unless another input has changed (see
    ``plans.labelled``).  The detailed and summary reports are not touched; they
    stay stale until the next report refresh.  An empty batch picks changed inputs
    up too.  A repeated ``load_id`` changes nothing.
    """
    version = store.latest()
    if is_loaded(version, load_id):
        return version
    path, top = write_appended(store, appends, version)
    changes = refresh_labelled(store, version, path)
    changes["append"] = changes.get("append", {}) | {"rental": path, APPENDED: path}
    changes["meta"] |= _load_meta(version, top, load_id, meta)
    return store.commit(**changes)


def literal_rentals(
    spark, values: list[tuple[int, int, int]], insert_time: dt.datetime | None = None, batch_id: int = -1
) -> DataFrame:
    """Insert-batch rows from literal ``(inventory_id, customer_id, staff_id)`` values.

    All three timestamps are the one insert time, captured once per call
    when not given.
    """
    stamp = insert_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(batch_id, stamp, inv, cust, stamp, staff, stamp) for inv, cust, staff in values]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["rental_appends"])


def append_literal_rental(
    store: TableStore, values: list[tuple[int, int, int]], insert_time: dt.datetime | None = None
) -> DataFrame:
    """Append literal rentals as one insert batch, refresh as for any batch, return the appended rows."""
    version = store.latest()
    batch_id = int(version.meta.get("literal_batches", 0)) + 1
    batch = literal_rentals(store.spark, values, insert_time, batch_id=-batch_id)
    new_version = refresh_on_append(store, batch, meta={"literal_batches": batch_id})
    appended = new_version.tables[APPENDED][-1]
    return store.spark.read.schema(INPUT_SCHEMAS["rental"]).parquet(appended)
