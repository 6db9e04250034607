"""Streaming jobs: results equal the batch computation, also after a stop and restart."""

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from affinity.operators import changes, preference, reports
from affinity.plans import build, export
from affinity.plans.store import TableStore
from affinity.schemas import FAVOURITE_ALERT_SCHEMA, INPUT_SCHEMAS
from affinity.streaming import refresh, totals
from tests.conftest import make_inputs, rows, write_inputs

T0 = dt.datetime(2025, 1, 1)

# Made-up insert batches: (batch_id, customer_id, inventory_id); batch 3 is delivered twice.
FEED = [
    (1, 1, 4020), (1, 2, 3),
    (2, 1, 4020), (2, 5, 824),
    (3, 3, 824), (3, 3, 824), (3, 99, 7),
    (3, 3, 824), (3, 3, 824), (3, 99, 7),
    (4, 7, 3), (4, 7, 4020), (4, 1, 999),
]


def feed_rows(spark, batches=None):
    chosen = [r for r in FEED if batches is None or r[0] in batches]
    return spark.createDataFrame(
        [(b, T0 + dt.timedelta(hours=b), inv, cust, None, 1, T0 + dt.timedelta(hours=b)) for b, cust, inv in chosen],
        INPUT_SCHEMAS["rental_appends"],
    )


def write_feed(spark, folder):
    """One file per insert batch, written in batch order."""
    for b in sorted({r[0] for r in FEED}):
        feed_rows(spark, {b}).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


@pytest.fixture(scope="module")
def setting(spark):
    inputs = make_inputs(spark, appends=feed_rows(spark))
    folder = write_inputs(inputs, tempfile.mkdtemp(prefix="run-inputs-", dir="/tmp"))
    feed = write_feed(spark, tempfile.mkdtemp(prefix="run-feed-", dir="/tmp") + "/feed")
    return inputs, folder, feed


def new_store(spark, folder):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    build.attach_inputs(store, folder)
    build.full_build(store)
    return store


def union_inputs(inputs):
    extra = changes.appended_as_rentals(inputs.rental_appends).drop("batch_id")
    return inputs.with_rental(inputs.rental.unionByName(extra))


class Stop(Exception):
    pass


def test_stream_refresh_survives_restarts(spark, setting):
    inputs, folder, feed = setting
    store = new_store(spark, folder)
    checkpoint = tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp")

    def stop_after_first(epoch):
        raise Stop()

    with pytest.raises(Exception):
        refresh.stream_rental_refresh(store, feed, checkpoint, max_files_per_trigger=1, on_batch=stop_after_first)
    # The first micro-batch was published, then the job died before committing its progress:
    # the restart replays it, finds it published, and goes on.
    refresh.stream_rental_refresh(store, feed, checkpoint, max_files_per_trigger=1)
    expected = rows(preference.preferred_category(union_inputs(inputs)))
    assert rows(store.read("preferred_category")) == expected
    assert store.read("rental").count() == inputs.rental.count() + len(FEED)


def test_stream_full_report_refresh(spark, setting):
    inputs, folder, feed = setting
    store = new_store(spark, folder)
    refresh.stream_rental_refresh(store, feed, tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"), reports=True, max_files_per_trigger=2)
    assert rows(store.read("detailed_report")) == rows(reports.detailed_report(union_inputs(inputs)))
    assert rows(store.read("summary_report")) == rows(reports.summary_report(reports.detailed_report(union_inputs(inputs))))


def brute_force_changes(spark, inputs):
    """Favourite before and after each batch, recomputed from scratch per batch."""
    out = []
    ids = sorted({r[0] for r in FEED})
    for b in ids:
        before = inputs.rental.unionByName(changes.appended_as_rentals(feed_rows(spark, set(i for i in ids if i < b))).drop("batch_id"))
        after = before.unionByName(changes.appended_as_rentals(feed_rows(spark, {b})).drop("batch_id"))
        fb = dict(rows(preference.preferred_category(inputs.with_rental(before))))
        fa = dict(rows(preference.preferred_category(inputs.with_rental(after))))
        for c in fa:
            if fb.get(c) != fa[c]:
                out.append((b, c, fb.get(c), fa[c]))
    return sorted(out, key=lambda t: (t[0], t[1]))


def test_favourite_changes_per_batch_matches_brute_force(spark, setting):
    inputs, _, _ = setting
    got = rows(changes.favourite_changes_by_batch(inputs))
    assert got == brute_force_changes(spark, inputs)
    assert got  # the feed does move some favourites


def test_change_feed_stream_restart(spark, setting):
    inputs, folder, feed = setting
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    build.attach_inputs(store, folder)
    checkpoint = tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp")
    seen = []

    def stop_on_third(epoch):
        seen.append(epoch)
        if len(seen) == 3:
            raise Stop()

    with pytest.raises(Exception):
        refresh.stream_favourite_change_feed(store, feed, checkpoint, max_files_per_trigger=1, on_batch=stop_on_third)
    alerts = refresh.stream_favourite_change_feed(store, feed, checkpoint, max_files_per_trigger=1)
    assert rows(alerts) == brute_force_changes(spark, inputs)


def test_alert_export_stream_restart(spark, setting):
    inputs, folder, feed = setting
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    build.attach_inputs(store, folder)
    checkpoint = tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp")
    exports = tempfile.mkdtemp(prefix="run-exports-", dir="/tmp") + "/alerts"
    seen = []

    def stop_on_second(epoch):
        seen.append(epoch)
        if len(seen) == 2:
            raise Stop()

    with pytest.raises(Exception):
        refresh.stream_favourite_change_feed(
            store, feed, checkpoint, max_files_per_trigger=1, on_batch=stop_on_second, export_root=exports
        )
    alerts = refresh.stream_favourite_change_feed(store, feed, checkpoint, max_files_per_trigger=1, export_root=exports)
    exported = export.read_alert_exports(spark, exports)
    assert rows(exported) == rows(alerts) == brute_force_changes(spark, inputs)
    # One complete export per micro-batch (one feed file each), the replayed one included once.
    assert len(export.completed_alert_exports(spark, exports)) == len({r[0] for r in FEED})


def test_replayed_alert_export_is_read_once(spark):
    root = tempfile.mkdtemp(prefix="run-exports-", dir="/tmp") + "/alerts"
    # Made-up alerts, including a NULL old favourite and an empty-string name.
    alerts = spark.createDataFrame(
        [(1, 10, None, "Drama"), (1, 11, "", " Comedy "), (2, 10, "Drama", "Action")], FAVOURITE_ALERT_SCHEMA
    )
    marked = alerts.withColumn("withdrawn", F.lit(False))
    first = export.export_alerts(marked, root, 0)
    replay = export.export_alerts(marked, root, 0)
    assert first != replay
    export.export_alerts(marked.where("batch_id = 2"), root, 1)
    assert export.completed_alert_exports(spark, root) == [first, f"{root}/alerts-000000001-attempt-001"]
    got = rows(export.read_alert_exports(spark, root))
    assert got == rows(alerts)
    export.export_alerts(marked.where("customer_id = 11").withColumn("withdrawn", F.lit(True)), root, 2)
    assert rows(export.read_alert_exports(spark, root)) == rows(alerts.where("customer_id <> 11"))
    assert rows(export.read_alert_exports(spark, root + "-none")) == []


def test_category_totals_and_dedupe_streams(spark, setting, monkeypatch):
    inputs, _, feed = setting
    monkeypatch.setattr(totals, "MOST_PIECES", 2)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    got = totals.stream_category_totals(store, inputs, feed, tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"), max_files_per_trigger=1)
    from affinity.operators.labelling import copy_labels

    joined = inputs.rental_appends.join(copy_labels(inputs), "inventory_id")
    want = joined.groupBy("name").agg(F.count(F.lit(1)).alias("rentals"), F.countDistinct("customer_id").alias("customers"))
    assert rows(got) == rows(want)

    root = tempfile.mkdtemp(prefix="run-dedupe-", dir="/tmp")
    deduped = totals.stream_dedupe(spark, feed, root + "/rows", root + "/ckpt", max_files_per_trigger=1)
    assert rows(deduped) == rows(inputs.rental_appends.distinct())

    approx = totals.approx_category_customers_stream(store, inputs, feed, tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"))
    exact = dict(rows(want, "name", "customers"))
    for name, estimate in rows(approx):
        assert abs(estimate - exact[name]) <= max(1, 0.1 * exact[name])


def test_alerts_do_not_depend_on_how_the_feed_is_cut(spark, setting):
    inputs, folder, _ = setting
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    build.attach_inputs(store, folder)
    stamped = lambda part: spark.createDataFrame(
        [(b, T0, inv, cust, None, 1, T0) for b, cust, inv in part], INPUT_SCHEMAS["rental_appends"]
    )
    exports = tempfile.mkdtemp(prefix="run-exports-", dir="/tmp") + "/alerts"
    # Batch 3 comes in two deliveries, with batch 4 before the second, and batch 1 comes last.
    for epoch, part in enumerate([FEED[2:7], FEED[10:], [], FEED[7:10], FEED[:2]]):
        refresh.change_feed_batch(store, stamped(part), epoch, "alerts", exports)
    assert rows(store.read("favourite_alerts")) == brute_force_changes(spark, inputs)
    assert rows(export.read_alert_exports(spark, exports)) == brute_force_changes(spark, inputs)
