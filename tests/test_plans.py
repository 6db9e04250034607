"""Physical plans: pruned scans, pushed filters, no cartesian products, no Python on the hot path."""

import contextlib
import io
import os

import pytest

from affinity import jobs
from affinity.operators import preference, reports
from affinity.sources.inputs import load_inputs


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_detailed_report_reads_two_rental_columns_and_stays_in_the_jvm(spark, folder):
    text = plan(reports.detailed_report(load_inputs(spark, folder)))
    assert "ReadSchema: struct<inventory_id:bigint,customer_id:bigint>" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_cutoff_reaches_the_parquet_scan(spark, folder):
    text = plan(jobs.preferred_category_as_of(spark, folder))
    assert "LessThan(rental_date" in text


READ_ONLY = [
    "customer_category_counts", "customer_category_matrix", "category_rental_totals", "tied_favourites",
    "top3_categories_per_customer", "favourite_by_store", "customer_category_diversity", "rental_join_losses",
    "duplicate_rental_rows", "orphan_references", "uncategorised_films", "customers_without_report",
    "unlisted_favourites", "shared_email_patrons", "category_label_variants", "copies_in_category",
    "monthly_category_rentals", "film_popularity_by_category", "category_pair_affinity",
    "yearly_favourite_snapshots", "approx_film_heavy_hitters", "favourite_changes_per_batch",
    "stale_report_diff", "house_account_share", "new_release_mailing", "verify_total_rentals",
    "verify_total_rentals_strict", "detailed_report_deduplicated",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_product(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_duplicate_audit_shuffles_rentals_once(spark, folder):
    text = plan(jobs.duplicate_rental_rows(spark, folder), mode="simple")
    assert text.count("Exchange hashpartitioning") == 1


def test_favourites_use_one_row_per_customer_and_label(spark, folder):
    text = plan(preference.preferred_category(load_inputs(spark, folder)))
    assert "partial_count" in text


@pytest.mark.parametrize("name", ["category_demand_breaks", "film_popularity_by_category", "return_time_curves"])
def test_totals_over_all_customers_hold_no_row_per_customer(spark, folder, name, monkeypatch):
    frame, plans = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: plans.append(plan(df)) or checkpoint(df, *args))
    plans.append(plan(getattr(jobs, name)(spark, folder)))
    keys = [line for text in plans for line in text.splitlines() if line.startswith("Keys [")]
    assert any("name#" in line for line in keys)
    assert not any("customer_id#" in line for line in keys)
