"""Running aggregates over the feed with Structured Streaming state.

Exact totals grow by what a micro-batch adds: the store keeps which customers each
label has had, and publishes the new ones together with the new totals.  Sketches live in
the stream's checkpoint, one per label.  Either way totals survive stops and restarts,
and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.labelling import copy_labels
from affinity.plans.labelled import MOST_PIECES
from affinity.plans.store import TableStore
from affinity.sources.inputs import Inputs
from affinity.streaming.feed import read_feed, run_to_end

#: Customers per label and micro-batch; ``is_new`` marks the first time a customer rents in a label.
SEEN = "category_customers_seen"
SEEN_COLUMNS = "name string, customer_id bigint, n bigint, is_new boolean"
TOTALS_COLUMNS = "name string, rentals bigint, customers bigint"


def _labelled_feed(inputs: Inputs, feed_rows: DataFrame) -> DataFrame:
    """Feed rows joined to their copy's labels (a stream-static join)."""
    return feed_rows.select("customer_id", "inventory_id").join(copy_labels(inputs), "inventory_id")


def _publish_snapshot(store: TableStore, table: str, stream: str):
    def handle(batch: DataFrame, epoch: int) -> None:
        version = store.latest()
        streams = dict(version.meta.get("streams", {}))
        if int(streams.get(stream, -1)) >= epoch:
            return
        streams[stream] = epoch
        store.commit(replace={table: batch}, meta={"streams": streams})

    return handle


def stream_category_totals(store: TableStore, inputs: Inputs, feed: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rentals and distinct customers per exact label over the feed."""
    stream = "category_totals"

    def handle(batch: DataFrame, epoch: int) -> None:
        version = store.latest()
        streams = dict(version.meta.get("streams", {}))
        if int(streams.get(stream, -1)) >= epoch:
            return
        seen = _read_or_empty(store, SEEN, SEEN_COLUMNS).where("is_new")
        pairs = batch.groupBy("name", "customer_id").agg(F.count(F.lit(1)).alias("n"))
        known = seen.select(F.col("name").alias("_name"), F.col("customer_id").alias("_customer"), F.lit(True).alias("_known"))
        same = F.col("name").eqNullSafe(F.col("_name")) & F.col("customer_id").eqNullSafe(F.col("_customer"))
        path = store.write(SEEN, pairs.join(known, same, "left").select("name", "customer_id", "n", F.col("_known").isNull().alias("is_new")))
        added = store.read_path(path).groupBy("name").agg(
            F.sum("n").alias("rentals"), F.count(F.when(F.col("is_new"), F.col("customer_id"))).alias("customers")
        )
        before = _read_or_empty(store, "stream_category_totals", TOTALS_COLUMNS)
        totals = before.unionByName(added).groupBy("name").agg(F.sum("rentals").alias("rentals"), F.sum("customers").alias("customers"))
        pieces = {"append": {SEEN: path}, "replace": {"stream_category_totals": totals}}
        if len(version.tables.get(SEEN, [])) >= MOST_PIECES:
            pieces = {"replace": {"stream_category_totals": totals, SEEN: seen.unionByName(store.read_path(path).where("is_new"))}}
        store.commit(**pieces, meta={"streams": streams | {stream: epoch}})

    rows = _labelled_feed(inputs, read_feed(store.spark, feed, max_files_per_trigger))
    run_to_end(rows.writeStream.foreachBatch(handle), checkpoint)
    return _read_or_empty(store, "stream_category_totals", TOTALS_COLUMNS)


def approx_category_customers_stream(
    store: TableStore, inputs: Inputs, feed: str, checkpoint: str, rsd: float = 0.01, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Approximate distinct customers per exact label over the feed (HyperLogLog++ state per label)."""
    rows = _labelled_feed(inputs, read_feed(store.spark, feed, max_files_per_trigger))
    sketches = rows.groupBy("name").agg(F.approx_count_distinct("customer_id", rsd).alias("customers_approx"))
    run_to_end(
        sketches.writeStream.outputMode("complete").foreachBatch(
            _publish_snapshot(store, "approx_category_customers", "approx_category_customers")
        ),
        checkpoint,
    )
    return _read_or_empty(store, "approx_category_customers", "name string, customers_approx bigint")


def stream_dedupe(spark, feed: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct feed rows (equal in all seven columns) written once to a Parquet file sink.

    Deduplication state keeps every distinct row seen, so repeated
    deliveries are dropped whatever their arrival order; the file sink's
    commit log makes the output exactly-once across restarts.
    """
    rows = read_feed(spark, feed, max_files_per_trigger).dropDuplicates()
    run_to_end(rows.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.schema(rows.schema).parquet(output)


def _read_or_empty(store: TableStore, table: str, schema: str) -> DataFrame:
    if store.has(table):
        return store.read(table)
    return store.spark.createDataFrame([], schema)
