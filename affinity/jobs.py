"""Runnable jobs: each takes a Spark session and the folder of input tables.

Read-only jobs return a lazy DataFrame.  Jobs that write open a new
:class:`~affinity.plans.store.TableStore` under the cluster's shared folder
(``spark.checkpoint.dir``), do their writes there, and return what they
read back from the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import (
    analysis,
    audits,
    changes,
    checks,
    demand,
    duplicates,
    engagement,
    gateways,
    labelling,
    preference,
    reach,
    reports,
    stock,
)
from affinity.plans import append as append_plans
from affinity.plans import build, erase, export, maintenance, quality, withdraw
from affinity.plans import reach as reach_plans
from affinity.plans.store import TableStore
from affinity.session import new_work_dir
from affinity.sources.inputs import input_row_counts, load_inputs, table_path
from affinity.streaming import refresh as stream_refresh
from affinity.streaming import totals as stream_totals


def _inputs(spark: SparkSession, folder: str):
    return load_inputs(spark, folder)


def open_store(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    """A new store under the shared folder with the inputs of ``folder`` attached."""
    store = TableStore(spark, new_work_dir(spark, purpose))
    build.attach_inputs(store, folder)
    return store


def feed_of(folder: str) -> str:
    """The insert-batch feed of an input folder as a pattern the file stream source can watch.

    The one-character class matches only the feed table itself, while making
    the path a pattern, so the source watches the folder holding it.
    """
    path = table_path(folder, "rental_appends")
    return path[:-1] + "[" + path[-1] + "]"


# -- the four derived tables ---------------------------------------------------------------


def customer_rental_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled rentals (replacing any earlier version) and return them as stored."""
    store = open_store(spark, folder, "labelled")
    return store.read(
        "customer_rental_categories",
        store.commit(replace={"customer_rental_categories": labelling.customer_rental_categories(build.inputs_from_store(store))}),
    )


def preferred_category(spark: SparkSession, folder: str) -> DataFrame:
    """Write the favourites and return them as stored."""
    store = open_store(spark, folder, "preferred")
    return store.read(
        "preferred_category",
        store.commit(replace={"preferred_category": preference.preferred_category(build.inputs_from_store(store))}),
    )


def detailed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the detailed report with 32-bit counts (failing on overflow) and return it as stored."""
    store = open_store(spark, folder, "detailed")
    return store.read(
        "detailed_report",
        store.commit(replace={"detailed_report": reports.detailed_report(build.inputs_from_store(store))}),
    )


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows; the stored copy is written only when every value fits its declared limit."""
    store = open_store(spark, folder, "summary")
    detailed = store.write("detailed_report", reports.detailed_report(build.inputs_from_store(store)))
    rows = reports.summary_report(store.read_path(detailed))
    try:
        path = build.write_summary(store, rows)
    except build.SummaryLimitExceeded:
        return rows
    return store.read("summary_report", store.commit(replace={"summary_report": path}))


def rental_inventory_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return labelling.rental_inventory_lookup(_inputs(spark, folder))


def full_build(spark: SparkSession, folder: str) -> DataFrame:
    return build.full_build(open_store(spark, folder, "build"))


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    store = open_store(spark, folder, "refresh")
    build.full_build(store)
    return build.refresh_reports(store).rows


def refresh_summary_on_detail(spark: SparkSession, folder: str) -> DataFrame:
    store = open_store(spark, folder, "summary-on-detail")
    build.full_build(store)
    return build.refresh_summary_on_detail(store).rows


def summary_quarantine_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mailing list, without the customers whose values are too long for it."""
    store = open_store(spark, folder, "quarantine-refresh")
    build.full_build(store)
    return build.summary_quarantine_refresh(store)


# -- checks ---------------------------------------------------------------------------------


def verify_total_rentals(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    return checks.verify_total_rentals(inputs.rental, reports.detailed_report(inputs))


def verify_total_rentals_strict(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    return checks.verify_total_rentals_strict(inputs.rental, reports.detailed_report(inputs))


def verify_customer_rentals(spark: SparkSession, folder: str, customer_id: int = 1) -> DataFrame:
    inputs = _inputs(spark, folder)
    return checks.verify_customer_rentals(inputs.rental, reports.detailed_report(inputs), customer_id)


def verify_category_sums(spark: SparkSession, folder: str) -> DataFrame:
    return checks.verify_category_sums(reports.detailed_report(_inputs(spark, folder)))


# -- appends and refreshes ------------------------------------------------------------------


def append_rentals(spark: SparkSession, folder: str) -> DataFrame:
    store = open_store(spark, folder, "append")
    append_plans.append_rentals(store, store.read("rental_appends"))
    return store.read("rental")


def compact_rental_store(spark: SparkSession, folder: str, loads: int = 4) -> DataFrame:
    """Append the feed in several loads, by ranges of batch ids, then merge the pieces they leave in the rental table."""
    store = open_store(spark, folder, "compact")
    feed = store.read("rental_appends")
    first, last = feed.agg(F.min("batch_id"), F.max("batch_id")).first()
    load = F.coalesce(F.floor((F.col("batch_id") - F.lit(first)) * loads / F.lit((last or 0) - (first or 0) + 1)), F.lit(0))
    for number in range(loads):
        append_plans.append_rentals(store, feed.where(load == number), load_id=f"feed-{number}")
    return store.read("rental", maintenance.compact_rental_store(store))


def withdraw_rental_batches(spark: SparkSession, folder: str, batch_ids: list[int] | None = None) -> DataFrame:
    """Favourites after the feed was appended and some of its batches (default: the latest) were taken out again."""
    store = open_store(spark, folder, "withdraw")
    append_plans.append_rentals(store, store.read("rental_appends"))
    build.full_build(store)
    build.summary_quarantine_refresh(store)
    if batch_ids is None:
        latest = store.read(append_plans.APPENDED).agg(F.max("batch_id")).first()[0]
        batch_ids = [] if latest is None else [latest]
    return store.read("preferred_category", withdraw.withdraw_batches(store, batch_ids))


def erase_customers(spark: SparkSession, folder: str, customer_ids: list[int] | None = None) -> DataFrame:
    """The rental table after customers (default: all inactive ones) were removed from a store with all its tables built."""
    store = open_store(spark, folder, "erase")
    build.full_build(store)
    build.summary_quarantine_refresh(store)
    if customer_ids is None:
        customers = store.read("patron").where("active = 0")
    else:
        customers = spark.createDataFrame([(k,) for k in customer_ids], "customer_id bigint")
    erase.erase_customers(store, customers)
    return store.read("rental")


def refresh_on_append(spark: SparkSession, folder: str) -> DataFrame:
    store = open_store(spark, folder, "refresh-on-append")
    build.full_build(store)
    append_plans.refresh_on_append(store, store.read("rental_appends"))
    return store.read("preferred_category")


def refresh_categories_on_append(spark: SparkSession, folder: str) -> DataFrame:
    store = open_store(spark, folder, "categories-on-append")
    append_plans.refresh_on_append(store, store.read("rental_appends"))
    return store.read("customer_rental_categories")


def incremental_preferred_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Favourites after the feed arrived in two loads, each of which recomputed those of its customers alone."""
    store = open_store(spark, folder, "incremental")
    build.full_build(store)
    feed = store.read("rental_appends")
    late = F.coalesce(F.col("rental_date") < F.col("last_update"), F.lit(False))
    for number, part in enumerate((feed.where(~late), feed.where(late))):
        append_plans.refresh_on_append(store, part, load_id=f"feed-{number}")
    return store.read("preferred_category")


def append_literal_rental(
    spark: SparkSession, folder: str, values: list[tuple[int, int, int]] | None = None, insert_time: dt.datetime | None = None
) -> DataFrame:
    store = open_store(spark, folder, "literal")
    if values is None:
        copy = store.read("inventory").agg(F.min("inventory_id")).first()[0]
        values = [(int(copy), 1, 2)]
    return append_plans.append_literal_rental(store, values, insert_time)


def export_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    store = open_store(spark, folder, "export")
    detailed = store.write("detailed_report", reports.detailed_report(build.inputs_from_store(store)))
    rows = reports.summary_report(store.read_path(detailed))
    target = f"{store.root}/exports/summary-{store.latest().number:06d}"
    export.export_summary(rows, target)
    return export.read_export(spark, target)


def report_snapshot_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build, append the feed, refresh: one row per published version and derived table, with its rows."""
    store = open_store(spark, folder, "snapshots")
    build.full_build(store)
    append_plans.refresh_on_append(store, store.read("rental_appends"))
    build.summary_quarantine_refresh(store)
    return snapshot_listing(store)


def snapshot_listing(store: TableStore) -> DataFrame:
    """Row counts of every derived table in every published version (one Spark job per table folder)."""
    from affinity.plans import fs
    from affinity.plans.store import Version
    from affinity.schemas import DERIVED_TABLES

    spark = store.spark
    parts = []
    seen: dict[str, DataFrame] = {}
    for name in sorted(fs.list_names(spark, f"{store.root}/versions")):
        if not name.endswith(".json") or name.startswith("_"):
            continue
        version = Version.from_json(fs.read_text(spark, f"{store.root}/versions/{name}"))
        for table in DERIVED_TABLES:
            if table not in version.tables:
                continue
            key = "|".join(version.tables[table])
            if key not in seen:
                seen[key] = store.read(table, version).agg(F.count(F.lit(1)).alias("row_count"))
            parts.append(seen[key].select(
                F.lit(version.number).cast("bigint").alias("version"), F.lit(table).alias("table_name"), "row_count"
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- quality --------------------------------------------------------------------------------


def load_inputs_job(spark: SparkSession, folder: str) -> DataFrame:
    return input_row_counts(_inputs(spark, folder))


def clean_rental_history(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = quality.write_clean_rental_history(open_store(spark, folder, "clean-history"))
    return good


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quality.write_feed_quarantine(open_store(spark, folder, "feed-quarantine"))


def validate_summary_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Offending summary values, written as a quarantine table apart from the summary."""
    store = open_store(spark, folder, "summary-limits")
    rows = reports.summary_report(reports.detailed_report(build.inputs_from_store(store)))
    return store.read("summary_quarantine", store.commit(replace={"summary_quarantine": analysis.validate_summary_limits(rows)}))


def narrow_count_overflow(spark: SparkSession, folder: str) -> DataFrame:
    store = open_store(spark, folder, "narrow")
    report = store.read(
        "detailed_report",
        store.commit(replace={"detailed_report": reports.detailed_report(build.inputs_from_store(store))}),
    )
    return report.select("customer_id", "total_rentals")


# -- streams --------------------------------------------------------------------------------


def _stream_store(spark: SparkSession, folder: str, purpose: str, built: bool) -> TableStore:
    store = open_store(spark, folder, purpose)
    if built:
        build.full_build(store)
    return store


def stream_rental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = _stream_store(spark, folder, "stream-refresh", built=True)
    stream_refresh.stream_rental_refresh(store, feed_of(folder), f"{store.root}/checkpoints/refresh")
    return store.read("preferred_category")


def stream_full_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = _stream_store(spark, folder, "stream-reports", built=True)
    stream_refresh.stream_rental_refresh(store, feed_of(folder), f"{store.root}/checkpoints/reports", reports=True, stream="report_refresh")
    return store.read("detailed_report")


def stream_favourite_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    store = _stream_store(spark, folder, "stream-alerts", built=False)
    return stream_refresh.stream_favourite_change_feed(store, feed_of(folder), f"{store.root}/checkpoints/alerts")


def favourite_change_alert_export(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed, hand each micro-batch's favourite changes off as delimited text, and read every export back."""
    store = _stream_store(spark, folder, "stream-alert-export", built=False)
    exports = f"{store.root}/exports/alerts"
    stream_refresh.stream_favourite_change_feed(
        store, feed_of(folder), f"{store.root}/checkpoints/alerts", export_root=exports
    )
    return export.read_alert_exports(spark, exports)


def stream_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, "stream-totals"))
    return stream_totals.stream_category_totals(store, _inputs(spark, folder), feed_of(folder), f"{store.root}/checkpoints/totals")


def approx_category_rentals_per_batch_stream(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, "stream-approx"))
    return stream_totals.approx_category_customers_stream(store, _inputs(spark, folder), feed_of(folder), f"{store.root}/checkpoints/approx")


def stream_dedupe_replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream-dedupe")
    return stream_totals.stream_dedupe(spark, feed_of(folder), f"{root}/rows", f"{root}/checkpoint")


# -- read-only analyses ---------------------------------------------------------------------


def customer_category_counts(spark, folder):
    return preference.label_counts(_inputs(spark, folder))


def customer_category_matrix(spark, folder):
    return analysis.customer_category_matrix(_inputs(spark, folder))


def category_rental_totals(spark, folder):
    return analysis.category_rental_totals(_inputs(spark, folder))


def favourite_category_distribution(spark, folder):
    return analysis.favourite_category_distribution(analysis.summary_from_inputs(_inputs(spark, folder)))


def tied_favourites(spark, folder):
    return analysis.tied_favourites(_inputs(spark, folder))


def top3_categories_per_customer(spark, folder):
    return analysis.top3_categories_per_customer(_inputs(spark, folder))


def win_back_list(spark, folder):
    return analysis.win_back_list(analysis.summary_from_inputs(_inputs(spark, folder)))


def new_release_mailing(spark, folder, release_year: int | None = None):
    inputs = _inputs(spark, folder)
    return analysis.new_release_mailing(inputs, analysis.summary_from_inputs(inputs), release_year)


def favourite_by_store(spark, folder):
    return analysis.favourite_by_store(_inputs(spark, folder))


def favourite_by_signup_cohort(spark, folder):
    return analysis.favourite_by_signup_cohort(_inputs(spark, folder))


def customer_category_diversity(spark, folder):
    return analysis.customer_category_diversity(_inputs(spark, folder))


def rental_join_losses(spark, folder):
    return audits.rental_join_losses(_inputs(spark, folder))


def duplicate_rental_rows(spark, folder):
    return audits.duplicate_rental_rows(_inputs(spark, folder).rental)


def orphan_references(spark, folder):
    return audits.orphan_references(_inputs(spark, folder))


def uncategorised_films(spark, folder):
    return audits.uncategorised_films(_inputs(spark, folder))


def customers_without_report(spark, folder):
    return audits.customers_without_report(_inputs(spark, folder))


def unlisted_favourites(spark, folder):
    return analysis.unlisted_favourites(_inputs(spark, folder))


def shared_email_patrons(spark, folder):
    return analysis.shared_email_patrons(_inputs(spark, folder).patron)


def category_label_variants(spark, folder):
    return analysis.category_label_variants(_inputs(spark, folder))


def unknown_status_customers(spark, folder):
    return analysis.unknown_status_customers(reports.detailed_report(_inputs(spark, folder)))


def copies_in_category(spark, folder, name: str = "Sports"):
    return analysis.copies_in_category(_inputs(spark, folder), name)


def late_appended_rentals(spark, folder):
    return audits.late_appended_rentals(_inputs(spark, folder).rental_appends)


def preferred_category_as_of(spark, folder, cutoff: dt.datetime = dt.datetime(2024, 1, 1)):
    return analysis.preferred_category_as_of(_inputs(spark, folder), cutoff)


def favourite_changes_after_append(spark, folder):
    return changes.favourite_changes_after_append(_inputs(spark, folder))


def favourite_changes_per_batch(spark, folder):
    return changes.favourite_changes_by_batch(_inputs(spark, folder))


def stale_report_diff(spark, folder):
    return changes.stale_report_diff(_inputs(spark, folder))


def monthly_category_rentals(spark, folder):
    return analysis.monthly_category_rentals(_inputs(spark, folder))


def film_popularity_by_category(spark, folder):
    return analysis.film_popularity_by_category(_inputs(spark, folder))


def rentals_per_customer_histogram(spark, folder):
    return analysis.rentals_per_customer_histogram(reports.detailed_report(_inputs(spark, folder)))


def approx_customers_per_category(spark, folder):
    return analysis.approx_customers_per_category(_inputs(spark, folder))


def approx_total_rentals_quantiles(spark, folder):
    return analysis.approx_total_rentals_quantiles(reports.detailed_report(_inputs(spark, folder)))


def sampled_detailed_report(spark, folder, fraction: float = 0.01, seed: int | None = None):
    return analysis.sampled_detailed_report(_inputs(spark, folder), fraction, seed)


def house_account_share(spark, folder):
    return analysis.house_account_share(reports.detailed_report(_inputs(spark, folder)))


def category_pair_affinity(spark, folder):
    return analysis.category_pair_affinity(_inputs(spark, folder))


def preferred_category_normalised(spark, folder):
    return analysis.preferred_category_normalised(_inputs(spark, folder))


def yearly_favourite_snapshots(spark, folder):
    return analysis.yearly_favourite_snapshots(_inputs(spark, folder))


def approx_film_heavy_hitters(spark, folder):
    return analysis.approx_film_heavy_hitters(_inputs(spark, folder))


def detailed_report_deduplicated(spark, folder):
    return analysis.detailed_report_deduplicated(_inputs(spark, folder))


def customer_return_cohorts(spark, folder):
    return engagement.customer_return_cohorts(_inputs(spark, folder))


def unseen_favourite_films(spark, folder, k: int = 5):
    return engagement.unseen_favourite_films(_inputs(spark, folder), k)


# -- models ---------------------------------------------------------------------------------


def lapsing_customers(spark, folder):
    return engagement.lapsing_customers(_inputs(spark, folder))


def gateway_films(spark, folder):
    return gateways.gateway_films(_inputs(spark, folder))


def stock_out_periods(spark, folder):
    return stock.stock_out_periods(_inputs(spark, folder))


def return_time_curves(spark, folder):
    return stock.return_time_curves(_inputs(spark, folder))


def duplicate_patron_clusters(spark, folder):
    return duplicates.duplicate_patron_clusters(_inputs(spark, folder).patron)


def category_demand_breaks(spark, folder):
    return demand.category_demand_breaks(_inputs(spark, folder))


def category_sequences(spark, folder):
    return demand.category_sequences(_inputs(spark, folder))


def monthly_reach_sketches(spark, folder):
    """Customers reached per year and category, from summaries stored per month."""
    store = open_store(spark, folder, "reach")
    return reach.yearly_reach(store.read(reach_plans.MONTHLY_REACH, reach_plans.update_monthly_reach(store)))


def customer_taste_segments(spark, folder, k: int = 6):
    from affinity.operators import models

    return models.customer_taste_segments(_inputs(spark, folder), k)


def churn_propensity(spark, folder):
    from affinity.operators import models

    return models.churn_propensity(_inputs(spark, folder))


def next_category_recommendation(spark, folder):
    from affinity.operators import models

    return models.next_category_recommendation(_inputs(spark, folder))
