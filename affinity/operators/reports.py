"""The four derived report tables.

* ``customer_rental_categories`` — the labelled rentals (see :mod:`affinity.operators.labelling`).
* ``preferred_category`` — each customer's favourite (see :mod:`affinity.operators.preference`).
* ``detailed_report`` — per customer: contact details, raw status code, one
  count per report label (0 when none), the total of non-NULL labels (labels
  outside the sixteen included) and the favourite.  Counts are computed as
  64-bit and narrowed to 32 bits; a count that does not fit fails the job.
* ``summary_report`` — the mailing list: contact details, favourite and a
  readable status label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.columns import decode_status, narrow_to_int
from affinity.operators.labelling import CONTACT_COLUMNS
from affinity.operators.preference import favourite_expr, label_counts
from affinity.schemas import DETAILED_REPORT_SCHEMA, LABEL_COLUMNS, REPORT_LABELS
from affinity.sources.inputs import Inputs

COUNT_COLUMNS = LABEL_COLUMNS + ["total_rentals"]
DETAILED_COLUMNS = [f.name for f in DETAILED_REPORT_SCHEMA.fields]


def _narrow_counts(df: DataFrame) -> DataFrame:
    return df.withColumns({c: narrow_to_int(F.col(c), c) for c in COUNT_COLUMNS})


def category_columns_from_counts(counts: DataFrame, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Wide per-customer counts from the long count table, 64-bit, plus the favourite.

    Columns ``keys``, the sixteen label columns, ``total_rentals`` and
    ``preferred_film_category``.
    """
    name = F.col("name")
    aggs = [
        F.sum(F.when(name == label, F.col("rentals")).otherwise(F.lit(0))).alias(column)
        for label, column in REPORT_LABELS
    ]
    aggs.append(F.sum(F.when(name.isNotNull(), F.col("rentals")).otherwise(F.lit(0))).alias("total_rentals"))
    aggs.append(favourite_expr().alias("preferred_film_category"))
    return counts.groupBy(*keys).agg(*aggs)


def detailed_report_from_counts(counts: DataFrame, patron: DataFrame) -> DataFrame:
    """Detailed report from a long count table and the customer dimension."""
    wide = category_columns_from_counts(counts)
    contacts = patron.select("customer_id", "first_name", "last_name", "email", F.col("active").alias("status"))
    return _narrow_counts(wide.join(contacts, "customer_id")).select(*DETAILED_COLUMNS)


def detailed_report(inputs: Inputs) -> DataFrame:
    """Detailed report straight from the inputs (aggregate first, then attach contacts)."""
    return detailed_report_from_counts(label_counts(inputs), inputs.patron)


def detailed_report_from_stored(labelled: DataFrame, preferred: DataFrame) -> DataFrame:
    """Detailed report from stored labelled rentals and stored favourites.

    Counts each exact label per customer and attaches the stored ``mode`` as
    the favourite; customers missing from either stored table are left out.
    A customer's rows are counted into all columns at once, so one row per customer is shuffled.
    """
    name = F.col("name")
    aggs = [F.count_if(name == label).alias(column) for label, column in REPORT_LABELS]
    grouped = labelled.groupBy(*CONTACT_COLUMNS).agg(*aggs, F.count(name).alias("total_rentals"))
    fav = preferred.select("customer_id", F.col("mode").alias("preferred_film_category"))
    joined = grouped.join(fav, "customer_id").withColumnRenamed("active", "status")
    return _narrow_counts(joined).select(*DETAILED_COLUMNS)


def summary_report(detailed: DataFrame) -> DataFrame:
    """Mailing list from the detailed report: one row per report row, status decoded."""
    return detailed.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        F.col("preferred_film_category").alias("preferred_category"),
        decode_status(F.col("status")).alias("status"),
    )


def _detailed_sql(labelled_cte: str) -> str:
    from affinity.operators.preference import FAVOURITE_CTES

    counts = ",\n".join(
        f"    cast(count(*) filter (where l.name = '{label}') as integer) as \"{col}\"" for label, col in REPORT_LABELS
    )
    return (
        "with " + labelled_cte + "," + FAVOURITE_CTES + """,
detail as (
  select l.customer_id, l.first_name, l.last_name, l.email, l.active as status,
""" + counts + """,
    cast(count(l.name) as integer) as total_rentals
  from labelled l group by l.customer_id, l.first_name, l.last_name, l.email, l.active)
select d.*, f.mode as preferred_film_category from detail d join favourite f using (customer_id)
"""
    )


def _labelled():
    from affinity.operators.labelling import LABELLED_RENTALS_CTE

    return LABELLED_RENTALS_CTE


# SQL stating the detailed and summary reports over the input tables.
DETAILED_REPORT_SQL = _detailed_sql(_labelled())

SUMMARY_REPORT_SQL = (
    "with report as (" + DETAILED_REPORT_SQL + """)
select customer_id, first_name, last_name, email, preferred_film_category as preferred_category,
       case when status = 1 then 'Active' when status = 0 then 'Inactive' end as status
from report"""
)

# The detailed report with repeated rental rows taken once.
DETAILED_REPORT_DEDUPLICATED_SQL = _detailed_sql(
    _labelled().replace("from rental r", "from (select distinct * from rental) r")
)

# The detailed report over the rentals plus every appended row.
DETAILED_REPORT_WITH_APPENDS_SQL = _detailed_sql(
    _labelled().replace(
        "from rental r",
        "from (select rental_id, rental_date, inventory_id, customer_id from rental union all "
        "select null, rental_date, inventory_id, customer_id from rental_appends) r",
    )
)
