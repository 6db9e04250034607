"""Reconciliation of the detailed report with the rental table.

The checks show numbers side by side and give no verdict.  Each aggregates
the rentals per customer first and meets the report at customer grain, so
the large rental table is never joined row by row with the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.columns import sum_columns
from affinity.schemas import LABEL_COLUMNS


def verify_total_rentals(rental: DataFrame, report: DataFrame) -> DataFrame:
    """Rentals paired with their customer's report row: non-NULL rental ids beside non-NULL totals.

    One row even on empty input.  Both columns count pairs, so they agree
    whenever no value is NULL.
    """
    per_customer = rental.groupBy("customer_id").agg(
        F.count("rental_id").alias("ids"), F.count(F.lit(1)).alias("rows")
    )
    paired = per_customer.join(report.select("customer_id", "total_rentals"), "customer_id")
    return paired.agg(
        F.coalesce(F.sum("ids"), F.lit(0)).cast("bigint").alias("actual_total_rentals"),
        F.coalesce(
            F.sum(F.when(F.col("total_rentals").isNotNull(), F.col("rows")).otherwise(0)), F.lit(0)
        ).cast("bigint").alias("d_report_total_rentals"),
    )


def verify_total_rentals_strict(rental: DataFrame, report: DataFrame) -> DataFrame:
    """All rental rows beside the sum of reported totals; they differ when rentals drop out or count twice."""
    source = rental.select(F.lit(1).alias("rental_row"), F.lit(None).cast("bigint").alias("total"))
    reported = report.select(F.lit(None).cast("int").alias("rental_row"), F.col("total_rentals").cast("bigint").alias("total"))
    both = source.unionByName(reported)
    return both.agg(
        F.count("rental_row").alias("actual_total_rentals"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("report_total_rentals"),
    )


def verify_customer_rentals(rental: DataFrame, report: DataFrame, customer_id: int = 1) -> DataFrame:
    """One customer's rental rows beside the report's total; empty when either side lacks the customer."""
    actual = (
        rental.where(F.col("customer_id") == customer_id)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("actual_total_rentals"))
    )
    reported = report.where(F.col("customer_id") == customer_id).select(
        F.col("customer_id").alias("report_cid"), F.col("total_rentals").alias("report_total_rentals")
    )
    return actual.join(reported, actual.customer_id == reported.report_cid).select(
        F.col("customer_id").alias("db_cid"),
        "actual_total_rentals",
        "report_cid",
        "report_total_rentals",
    )


def verify_category_sums(report: DataFrame) -> DataFrame:
    """Per report row: the sum of the sixteen label counts beside ``total_rentals``."""
    return report.select(
        "customer_id",
        sum_columns([F.col(c) for c in LABEL_COLUMNS]).cast("int").alias("total_rentals_check"),
        "total_rentals",
    )


def _report_cte() -> str:
    from affinity.operators.reports import DETAILED_REPORT_SQL

    return "with report as (" + DETAILED_REPORT_SQL + ")\n"


# SQL stating the checks that compare sums.
VERIFY_TOTAL_RENTALS_STRICT_SQL = _report_cte() + """select (select count(*) from rental) as actual_total_rentals,
       cast(coalesce((select sum(total_rentals) from report), 0) as bigint) as report_total_rentals"""

VERIFY_CATEGORY_SUMS_SQL = _report_cte() + "select customer_id, cast(" + " + ".join(
    f'coalesce("{c}", 0)' for c in LABEL_COLUMNS
) + " as integer) as total_rentals_check, total_rentals from report"
