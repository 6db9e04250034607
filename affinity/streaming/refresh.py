"""Keep the derived tables current while insert batches stream in.

Each micro-batch is handled by ``foreachBatch``: its rows are appended to
the rental table with fresh ids, the requested derived tables are brought up
to date with all current inputs, and everything is published as one store version
that also records the micro-batch id.  ``foreachBatch`` is at-least-once;
a micro-batch replayed after a restart finds its id already published and
is skipped, so no batch is appended twice, while a batch that the feed
itself delivers twice is appended twice.  Stream progress lives in the
checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.changes import batch_label_counts, favourite_changes_per_batch
from affinity.operators.preference import label_counts
from affinity.operators.reports import detailed_report_from_stored, summary_report
from affinity.plans.append import APPENDED, write_appended
from affinity.plans.build import inputs_from_store, write_kept_summary
from affinity.plans.export import export_alerts
from affinity.plans.labelled import LABELLED, PREFERRED, refresh_labelled
from affinity.plans.store import TableStore, Version
from affinity.schemas import FAVOURITE_ALERT_SCHEMA, SUMMARY_REPORT_SCHEMA
from affinity.streaming.feed import read_feed, run_to_end


ALERTS = "favourite_alerts"
COUNTS_BEFORE = "label_counts_before_feed"
BATCH_COUNTS = "label_counts_of_feed"


def last_epoch(version: Version, stream: str) -> int:
    return int(version.meta.get("streams", {}).get(stream, -1))


def _stream_meta(version: Version, stream: str, epoch: int, **extra) -> dict:
    streams = dict(version.meta.get("streams", {}))
    streams[stream] = epoch
    return {"streams": streams, **extra}


def refresh_batch(store: TableStore, batch: DataFrame, epoch: int, stream: str, reports: bool) -> None:
    """Append one micro-batch and bring the derived tables up to date; skip if already published."""
    version = store.latest()
    if last_epoch(version, stream) >= epoch:
        return
    path, top = write_appended(store, batch, version)
    changes = refresh_labelled(store, version, path)
    changes["append"] = changes.get("append", {}) | {"rental": path, APPENDED: path}
    changes["meta"] |= _stream_meta(version, stream, epoch, max_rental_id=top)
    if reports:
        current = store.staged(version, **changes)
        detailed = detailed_report_from_stored(*(store.read(name, current) for name in (LABELLED, PREFERRED)))
        written = {"detailed_report": store.write("detailed_report", detailed)}
        written |= write_kept_summary(store, summary_report(store.read_path(written["detailed_report"])))
        changes["replace"] |= written
        changes["schemas"] = {"summary_report": SUMMARY_REPORT_SCHEMA}
    store.commit(**changes)


def stream_rental_refresh(
    store: TableStore,
    feed: str,
    checkpoint: str,
    reports: bool = False,
    max_files_per_trigger: int | None = None,
    stream: str = "rental_refresh",
    on_batch: Callable[[int], None] | None = None,
    processing_time: str | None = None,
):
    """Consume the feed; after each micro-batch bring the labelled rentals and favourites up to date (and rebuild the reports).

    Runs to the end of the available feed, or keeps running when
    ``processing_time`` is given (the started query is returned).
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        refresh_batch(store, batch, epoch, stream, reports)
        if on_batch is not None:
            on_batch(epoch)

    return run_to_end(
        read_feed(store.spark, feed, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint, processing_time
    )


def change_feed_batch(
    store: TableStore, batch: DataFrame, epoch: int, stream: str, export_root: str | None = None
) -> None:
    """Alerts for the insert batches of one micro-batch, then append them; skip if already published.

    Counts per customer and label are stored once for the rentals before the
    feed, and per batch for the feed itself, so no micro-batch reads old rentals
    again.  A batch may come late or be delivered again: from the earliest batch
    of the micro-batch on, the alerts of the customers it reaches are replaced.
    So the alerts do not depend on how the feed is cut into micro-batches.  The
    feed is taken to be the store's only source of new rentals meanwhile.

    With ``export_root`` new, changed and withdrawn alerts are also written there
    as delimited text with a completion marker, before the store version that
    records the micro-batch is published.
    """
    version = store.latest()
    if last_epoch(version, stream) >= epoch:
        return
    inputs = inputs_from_store(store, version)
    path, top = write_appended(store, batch, version)
    replace, append = {}, {"rental": path, APPENDED: path}
    if store.has(COUNTS_BEFORE, version):
        before = store.read(COUNTS_BEFORE, version)
    else:
        replace[COUNTS_BEFORE] = store.write(COUNTS_BEFORE, label_counts(inputs))
        before = store.read_path(replace[COUNTS_BEFORE])
    append[BATCH_COUNTS] = store.write(BATCH_COUNTS, batch_label_counts(inputs, store.read_path(path)))
    added = counts = store.read_path(append[BATCH_COUNTS])
    if store.has(BATCH_COUNTS, version):
        counts = store.read(BATCH_COUNTS, version).unionByName(added)
    first, last = added.agg(F.min("batch_id"), F.max("batch_id")).first()
    customers = added.select("customer_id").distinct()
    of_reached = lambda table: table.join(customers, "customer_id", "left_semi")
    earlier = of_reached(counts.where(F.col("batch_id") < F.lit(first))).select("customer_id", "name", "rentals")
    so_far = of_reached(before).select("customer_id", "name", "rentals").unionByName(earlier)
    so_far = so_far.groupBy("customer_id", "name").agg(F.sum("rentals").alias("rentals"))
    alerts_path = store.write(
        ALERTS, favourite_changes_per_batch(so_far, of_reached(counts.where(F.col("batch_id") >= F.lit(first))))
    )
    alerts = store.read_path(alerts_path)
    exported = alerts.withColumn("withdrawn", F.lit(False))
    newest = version.meta.get("newest_batch")
    if first is not None and newest is not None and first <= newest:
        known = store.read(ALERTS, version)
        replaced = F.col("batch_id") >= first
        kept = known.where(~replaced).unionByName(known.where(replaced).join(customers, "customer_id", "left_anti"))
        former = of_reached(known.where(replaced))
        gone = former.join(alerts, ["batch_id", "customer_id"], "left_anti").withColumn("withdrawn", F.lit(True))
        exported = alerts.exceptAll(known).withColumn("withdrawn", F.lit(False)).unionByName(gone)
        replace[ALERTS] = store.write(ALERTS, kept.select(*alerts.columns).unionByName(alerts))
    else:
        append[ALERTS] = alerts_path
    if export_root is not None:
        export_alerts(exported, export_root, epoch)
    newest = max((batch_id for batch_id in (newest, last) if batch_id is not None), default=None)
    store.commit(
        append=append,
        replace=replace,
        schemas={ALERTS: store.schema_of(alerts_path), BATCH_COUNTS: store.schema_of(append[BATCH_COUNTS])},
        meta=_stream_meta(version, stream, epoch, max_rental_id=top, newest_batch=newest),
    )


def stream_favourite_change_feed(
    store: TableStore,
    feed: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    stream: str = "favourite_alerts",
    on_batch: Callable[[int], None] | None = None,
    export_root: str | None = None,
) -> DataFrame:
    """Consume the feed, writing an alert per (batch, customer) whose favourite changes; return all alerts.

    With ``export_root`` each micro-batch's alerts are also handed off as
    delimited text for the mailing system (see ``plans.export``).
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        change_feed_batch(store, batch, epoch, stream, export_root)
        if on_batch is not None:
            on_batch(epoch)

    run_to_end(read_feed(store.spark, feed, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint)
    version = store.latest()
    if not store.has("favourite_alerts", version):
        return store.spark.createDataFrame([], FAVOURITE_ALERT_SCHEMA)
    return store.read("favourite_alerts", version)


