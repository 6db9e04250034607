"""Input schema checks, quarantines, the export round trip and audit laws."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from affinity.operators import audits, labelling
from affinity.plans import build, export, quality
from affinity.plans.store import TableStore
from affinity.schemas import INPUT_SCHEMAS, SUMMARY_REPORT_SCHEMA
from affinity.sources.inputs import SchemaMismatch, conform
from tests.conftest import STAMP, make_inputs, rows, write_inputs


def test_missing_or_mistyped_column_names_the_table(spark):
    patron = make_inputs(spark).patron
    with pytest.raises(SchemaMismatch, match="patron: missing column email"):
        conform(patron.drop("email"), "patron")
    with pytest.raises(SchemaMismatch, match="patron: column active is string"):
        conform(patron.withColumn("active", F.col("active").cast("string")), "patron")
    widened = conform(patron.withColumn("store_id", F.col("store_id").cast("short")).withColumn("extra", F.lit(1)), "patron")
    assert widened.schema == INPUT_SCHEMAS["patron"]


def test_clean_history_quarantines_and_counts(spark):
    # Made-up rentals: a repeated row, a NULL customer and an unknown copy.
    rentals = [(1, 1, 4020), (1, 1, 4020), (2, None, 824), (3, 2, 12345), (4, 99, 3)]
    inputs = make_inputs(spark, rentals=rentals)
    folder = write_inputs(inputs, tempfile.mkdtemp(prefix="run-inputs-", dir="/tmp"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    build.attach_inputs(store, folder)
    good, bad = quality.write_clean_rental_history(store)
    assert rows(good, "rental_id") == [(1,)]
    assert rows(bad, "rental_id", "reason") == [(2, "customer"), (3, "copy"), (4, "customer")]


def test_clean_history_fails_on_two_rows_for_one_id(spark):
    inputs = make_inputs(spark, rentals=[(1, 1, 4020), (1, 2, 824)])
    with pytest.raises(Exception, match="two different rows"):
        audits.classify_rental_history(inputs).collect()


def test_feed_quarantine_reasons(spark):
    s = INPUT_SCHEMAS["rental_appends"]
    feed = spark.createDataFrame([(1, STAMP, inv, cust, None, 1, STAMP) for cust, inv in
                                  [(1, 4020), (999, 4020), (1, 31337), (999, 31337)]], s)
    got = rows(audits.feed_quarantine(make_inputs(spark, appends=feed)), "customer_id", "inventory_id", "reason")
    assert got == [(1, 31337, "copy"), (999, 4020, "customer"), (999, 31337, "both")]


def test_export_round_trip_keeps_values(spark):
    # Made-up contact rows with awkward values: padding, accents, quotes, commas, newlines, NULL and empty.
    rows_in = [
        (1, "  Zoë ", "O'Brien, Jr.", " MiXed@Example.ORG ", "Sci-Fi", "Active"),
        (2, None, "", 'say "hi"', None, None),
        (3, "line\nbreak", "Ł", "x@example.org", "Documentário", "Inactive"),
    ]
    df = spark.createDataFrame(rows_in, SUMMARY_REPORT_SCHEMA)
    target = tempfile.mkdtemp(prefix="run-export-", dir="/tmp") + "/export"
    export.export_summary(df, target)
    back = export.read_export(spark, target)
    assert back.schema == SUMMARY_REPORT_SCHEMA
    assert rows(back) == rows(df)


def test_incomplete_export_is_not_read(spark):
    target = tempfile.mkdtemp(prefix="run-export-", dir="/tmp") + "/partial"
    spark.createDataFrame([(1, "a", "b", "c", "d", "e")], SUMMARY_REPORT_SCHEMA).write.csv(target)
    with pytest.raises(FileNotFoundError):
        export.read_export(spark, target)


def test_join_losses_and_labelled_rows_cover_every_rental(spark, edge):
    lost = audits.rental_join_losses(edge)
    labelled_ids = labelling.customer_rental_categories(edge, extra=("rental_id",)).select("rental_id").distinct()
    assert lost.count() + labelled_ids.count() == edge.rental.count()
    assert dict(rows(lost)) == {11: "bridge", 12: "film", 13: "copy", 14: "customer"}


def test_late_rows_are_found(spark):
    s = INPUT_SCHEMAS["rental_appends"]
    insert = dt.datetime(2025, 3, 5)
    feed = spark.createDataFrame([
        (1, insert, 4020, 1, None, 1, insert),
        (1, insert - dt.timedelta(days=40), 4020, 1, None, 1, insert),
        (1, insert - dt.timedelta(hours=2), 824, 1, None, 1, insert),
    ], s)
    got = audits.late_appended_rentals(feed).collect()
    assert len(got) == 1 and got[0].closed_month and round(got[0].delay_days) == 40
