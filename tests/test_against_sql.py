"""Every query with a SQL statement of its result, compared with DuckDB on real table folders.

Runs on the smallest scale folder and on the odd copy of the tables (NULLs,
repeated rows and repeated keys), when present.
"""

import math
import os

import duckdb
import pytest

from affinity import jobs
from affinity.operators import analysis, audits, changes, checks, engagement, labelling, preference, reports, stock
from affinity.sources import inputs

CASES = {
    "customer_rental_categories": (jobs.customer_rental_categories, labelling.CUSTOMER_RENTAL_CATEGORIES_SQL),
    "rental_inventory_lookup": (jobs.rental_inventory_lookup, labelling.RENTAL_INVENTORY_LOOKUP_SQL),
    "preferred_category": (jobs.preferred_category, preference.PREFERRED_CATEGORY_SQL),
    "customer_category_counts": (jobs.customer_category_counts, preference.CUSTOMER_CATEGORY_COUNTS_SQL),
    "detailed_report": (jobs.detailed_report, reports.DETAILED_REPORT_SQL),
    "full_build": (jobs.full_build, reports.DETAILED_REPORT_SQL),
    "summary_report": (jobs.summary_report, reports.SUMMARY_REPORT_SQL),
    "refresh_reports": (jobs.refresh_reports, reports.SUMMARY_REPORT_SQL),
    "export_summary_report": (jobs.export_summary_report, reports.SUMMARY_REPORT_SQL),
    "detailed_report_deduplicated": (jobs.detailed_report_deduplicated, reports.DETAILED_REPORT_DEDUPLICATED_SQL),
    "stream_full_report_refresh": (jobs.stream_full_report_refresh, reports.DETAILED_REPORT_WITH_APPENDS_SQL),
    "verify_total_rentals_strict": (jobs.verify_total_rentals_strict, checks.VERIFY_TOTAL_RENTALS_STRICT_SQL),
    "verify_category_sums": (jobs.verify_category_sums, checks.VERIFY_CATEGORY_SUMS_SQL),
    "load_inputs": (jobs.load_inputs_job, inputs.INPUT_ROW_COUNTS_SQL),
    "customer_category_matrix": (jobs.customer_category_matrix, analysis.CUSTOMER_CATEGORY_MATRIX_SQL),
    "category_rental_totals": (jobs.category_rental_totals, analysis.CATEGORY_RENTAL_TOTALS_SQL),
    "favourite_category_distribution": (jobs.favourite_category_distribution, analysis.FAVOURITE_CATEGORY_DISTRIBUTION_SQL),
    "tied_favourites": (jobs.tied_favourites, analysis.TIED_FAVOURITES_SQL),
    "top3_categories_per_customer": (jobs.top3_categories_per_customer, analysis.TOP3_CATEGORIES_PER_CUSTOMER_SQL),
    "win_back_list": (jobs.win_back_list, analysis.WIN_BACK_LIST_SQL),
    "new_release_mailing": (jobs.new_release_mailing, analysis.NEW_RELEASE_MAILING_SQL),
    "favourite_by_store": (jobs.favourite_by_store, analysis.FAVOURITE_BY_STORE_SQL),
    "favourite_by_signup_cohort": (jobs.favourite_by_signup_cohort, analysis.FAVOURITE_BY_SIGNUP_COHORT_SQL),
    "customer_category_diversity": (jobs.customer_category_diversity, analysis.CUSTOMER_CATEGORY_DIVERSITY_SQL),
    "validate_summary_limits": (jobs.validate_summary_limits, analysis.VALIDATE_SUMMARY_LIMITS_SQL),
    "unlisted_favourites": (jobs.unlisted_favourites, analysis.UNLISTED_FAVOURITES_SQL),
    "unknown_status_customers": (jobs.unknown_status_customers, analysis.UNKNOWN_STATUS_CUSTOMERS_SQL),
    "shared_email_patrons": (jobs.shared_email_patrons, analysis.SHARED_EMAIL_PATRONS_SQL),
    "category_label_variants": (jobs.category_label_variants, analysis.CATEGORY_LABEL_VARIANTS_SQL),
    "preferred_category_normalised": (jobs.preferred_category_normalised, analysis.PREFERRED_CATEGORY_NORMALISED_SQL),
    "copies_in_category": (jobs.copies_in_category, analysis.COPIES_IN_CATEGORY_SQL),
    "preferred_category_as_of": (jobs.preferred_category_as_of, analysis.PREFERRED_CATEGORY_AS_OF_SQL),
    "monthly_category_rentals": (jobs.monthly_category_rentals, analysis.MONTHLY_CATEGORY_RENTALS_SQL),
    "film_popularity_by_category": (jobs.film_popularity_by_category, analysis.FILM_POPULARITY_BY_CATEGORY_SQL),
    "rentals_per_customer_histogram": (jobs.rentals_per_customer_histogram, analysis.RENTALS_PER_CUSTOMER_HISTOGRAM_SQL),
    "house_account_share": (jobs.house_account_share, analysis.HOUSE_ACCOUNT_SHARE_SQL),
    "category_pair_affinity": (jobs.category_pair_affinity, analysis.CATEGORY_PAIR_AFFINITY_SQL),
    "yearly_favourite_snapshots": (jobs.yearly_favourite_snapshots, analysis.YEARLY_FAVOURITE_SNAPSHOTS_SQL),
    "customer_return_cohorts": (jobs.customer_return_cohorts, engagement.CUSTOMER_RETURN_COHORTS_SQL),
    "unseen_favourite_films": (jobs.unseen_favourite_films, engagement.UNSEEN_FAVOURITE_FILMS_SQL),
    "lapsing_customers": (jobs.lapsing_customers, engagement.LAPSING_CUSTOMERS_SQL),
    "stock_out_periods": (jobs.stock_out_periods, stock.STOCK_OUT_PERIODS_SQL),
    "return_time_curves": (jobs.return_time_curves, stock.RETURN_TIME_CURVES_SQL),
    "rental_join_losses": (jobs.rental_join_losses, audits.RENTAL_JOIN_LOSSES_SQL),
    "duplicate_rental_rows": (jobs.duplicate_rental_rows, audits.DUPLICATE_RENTAL_ROWS_SQL),
    "orphan_references": (jobs.orphan_references, audits.ORPHAN_REFERENCES_SQL),
    "uncategorised_films": (jobs.uncategorised_films, audits.UNCATEGORISED_FILMS_SQL),
    "customers_without_report": (jobs.customers_without_report, audits.CUSTOMERS_WITHOUT_REPORT_SQL),
    "feed_quarantine": (jobs.feed_quarantine, audits.FEED_QUARANTINE_SQL),
    "clean_rental_history": (jobs.clean_rental_history, audits.CLEAN_RENTAL_HISTORY_SQL),
    "favourite_changes_after_append": (jobs.favourite_changes_after_append, changes.FAVOURITE_CHANGES_AFTER_APPEND_SQL),
    "favourite_changes_per_batch": (jobs.favourite_changes_per_batch, changes.FAVOURITE_CHANGES_PER_BATCH_SQL),
    "stream_favourite_change_feed": (jobs.stream_favourite_change_feed, changes.FAVOURITE_CHANGES_PER_BATCH_SQL),
    "favourite_change_alert_export": (jobs.favourite_change_alert_export, changes.FAVOURITE_CHANGES_PER_BATCH_SQL),
    "stale_report_diff": (jobs.stale_report_diff, changes.STALE_REPORT_DIFF_SQL),
    "refresh_on_append": (jobs.refresh_on_append, changes.PREFERRED_WITH_APPENDS_SQL),
    "stream_rental_refresh": (jobs.stream_rental_refresh, changes.PREFERRED_WITH_APPENDS_SQL),
    "incremental_preferred_refresh": (jobs.incremental_preferred_refresh, changes.PREFERRED_WITH_APPENDS_SQL),
    "refresh_categories_on_append": (jobs.refresh_categories_on_append, changes.LABELLED_WITH_APPENDS_SQL),
    "stream_category_totals": (jobs.stream_category_totals, changes.STREAM_CATEGORY_TOTALS_SQL),
    "stream_dedupe_replayed_batches": (jobs.stream_dedupe_replayed_batches, changes.STREAM_DEDUPE_SQL),
}


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.001")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=_folders(), ids=os.path.basename)
def db(request):
    folder = request.param
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{folder}/{f}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, db, name):
    folder, con = db
    job, sql = CASES[name]
    df = job(spark, folder)
    cur = con.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    assert _sorted(df.collect()) == _sorted(cur.fetchall())


def test_lookup_is_sorted_by_name(spark, db):
    folder, _ = db
    names = [r.name for r in jobs.rental_inventory_lookup(spark, folder).select("name").collect()]
    present = [n for n in names if n is not None]
    assert present == sorted(present)
    assert all(n is None for n in names[len(present):])
