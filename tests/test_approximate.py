"""Sketches, samples and the version listing, checked against exact results on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from affinity import jobs
from affinity.operators import reports
from affinity.operators.analysis import QUANTILE_PROBABILITIES
from affinity.schemas import DERIVED_TABLES


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module")
def report(con):
    cur = con.execute(reports.DETAILED_REPORT_SQL)
    cols = [d[0] for d in cur.description]
    return {r[cols.index("customer_id")]: dict(zip(cols, r)) for r in cur.fetchall()}


def test_distinct_customer_estimates_within_ten_percent(spark, folder, con):
    exact = dict(con.execute(
        "with " + _labelled_cte() + " select name, count(distinct customer_id) from labelled group by name"
    ).fetchall())
    got = {r["name"]: r["customers_approx"] for r in jobs.approx_customers_per_category(spark, folder).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.1 * n


def test_quantile_values_lie_within_one_percent_in_rank(spark, folder, report):
    population = sorted(r["total_rentals"] for r in report.values())
    n = len(population)
    got = {r["p"]: r["value"] for r in jobs.approx_total_rentals_quantiles(spark, folder).collect()}
    assert sorted(got) == sorted(QUANTILE_PROBABILITIES)
    for p, value in got.items():
        first = population.index(value)
        last = n - 1 - population[::-1].index(value)
        target = p * n
        assert first - 0.01 * n - 1 <= target <= last + 0.01 * n + 1


@pytest.mark.parametrize("fraction", [0.01, 0.3])
def test_sample_rows_are_report_rows_and_count_is_plausible(spark, folder, report, fraction):
    out = jobs.sampled_detailed_report(spark, folder, fraction=fraction, seed=11).collect()
    ids = [r["customer_id"] for r in out]
    assert len(ids) == len(set(ids))
    for r in out:
        full = report[r["customer_id"]]
        assert (r["total_rentals"], r["preferred_film_category"]) == (full["total_rentals"], full["preferred_film_category"])
    n = len(report)
    assert abs(len(out) - fraction * n) <= 4 * math.sqrt(n * fraction * (1 - fraction))


def test_heavy_hitters_meet_the_support_bounds(spark, folder, con):
    counts = dict(con.execute(
        "select i.film_id, count(*) from rental r join inventory i on r.inventory_id = i.inventory_id group by 1"
    ).fetchall())
    total = sum(counts.values())
    got = {r["film_id"]: r["rentals_approx"] for r in jobs.approx_film_heavy_hitters(spark, folder).collect()}
    for film, f in counts.items():
        if f >= 0.002 * total:
            assert film in got
        if f < 0.001 * total:
            assert film not in got
    for film, estimate in got.items():
        assert abs(estimate - counts[film]) <= 0.001 * total


def test_snapshot_listing_counts_every_published_table(spark, folder, con):
    out = jobs.report_snapshot_versions(spark, folder).collect()
    versions = sorted({r["version"] for r in out})
    # The build, the append and the report refresh each publish a version.
    assert len(versions) == 3
    listed = {v: {r["table_name"]: r["row_count"] for r in out if r["version"] == v} for v in versions}
    assert all(set(tables) == set(DERIVED_TABLES) for tables in listed.values())
    count = "select count(*) from labelled"
    assert listed[versions[0]]["customer_rental_categories"] == con.execute("with " + _labelled_cte() + count).fetchone()[0]
    assert listed[versions[1]]["customer_rental_categories"] == con.execute(
        "with " + _labelled_cte(appended=True) + count
    ).fetchone()[0]
    customers = con.execute("with " + _labelled_cte() + " select count(distinct customer_id) from labelled").fetchone()[0]
    assert listed[versions[0]]["preferred_category"] == customers
    assert listed[versions[0]]["summary_report"] == 0
    refreshed = listed[versions[2]]
    assert refreshed["detailed_report"] == refreshed["preferred_category"] >= refreshed["summary_report"] > 0


def _labelled_cte(appended=False):
    from affinity.operators.labelling import LABELLED_RENTALS_CTE

    if not appended:
        return LABELLED_RENTALS_CTE
    return LABELLED_RENTALS_CTE.replace(
        "from rental r",
        "from (select rental_id, rental_date, inventory_id, customer_id from rental union all "
        "select 0, rental_date, inventory_id, customer_id from rental_appends) r",
    )
