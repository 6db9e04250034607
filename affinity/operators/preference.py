"""Per-customer category counts and favourite categories.

Everything is derived from the long count table ``(customer_id, name,
rentals)``, which has at most one row per customer and label, far fewer rows
than the rentals.  It is produced with a partial (map-side) aggregation, so
a house account holding a third of all rentals costs one partial row per map
task, never one hot task.

The favourite is the most frequent non-NULL name, ties broken by the smallest
name in binary (code point) order.  It is computed as the minimum of the
struct ``(-rentals, name)``: Spark orders structs field by field and strings
by their UTF-8 bytes, which is code point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.operators.labelling import keep_known_customers, labelled_facts
from affinity.sources.inputs import Inputs


def label_counts(inputs: Inputs, keys: Sequence[str] = ()) -> DataFrame:
    """Labelled rentals per customer and exact category name (NULL name is its own group).

    Columns ``customer_id, *keys, name, rentals``; ``keys`` are extra rental columns
    to group by (for example a month).
    """
    facts = labelled_facts(inputs, tuple(keys))
    counts = facts.groupBy("customer_id", *keys, "name").agg(F.count(F.lit(1)).alias("rentals"))
    return keep_known_customers(counts, inputs)


def favourite_struct(name: str = "name", count: str = "rentals") -> Column:
    """Aggregate: ``struct(neg, label)`` of the favourite, ``neg`` being minus its count.

    The most frequent non-NULL ``name`` weighted by ``count``, ties to the
    smallest name; NULL when no row has a non-NULL name and a positive count.
    """
    ranked = F.when(
        F.col(name).isNotNull() & (F.col(count) > 0),
        F.struct((-F.col(count)).alias("neg"), F.col(name).alias("label")),
    )
    return F.min(ranked)


def favourite_expr(name: str = "name", count: str = "rentals") -> Column:
    """Aggregate: most frequent non-NULL ``name`` weighted by ``count``; ties to the smallest name."""
    return favourite_struct(name, count).getField("label")


def favourites(counts: DataFrame, keys: Sequence[str] = ("customer_id",), out: str = "mode") -> DataFrame:
    """One row per ``keys`` group of a count table, with its favourite name as ``out``."""
    return counts.groupBy(*keys).agg(favourite_expr().alias(out))


def preferred_category(inputs: Inputs) -> DataFrame:
    """Each customer's most rented category (column ``mode``), one row per labelled customer."""
    return favourites(label_counts(inputs))


def preferred_from_labelled(labelled: DataFrame) -> DataFrame:
    """Favourite per customer from stored labelled rentals (``customer_rental_categories``)."""
    return favourites(labelled.groupBy("customer_id", "name").agg(F.count(F.lit(1)).alias("rentals")))


def ranked_labels(counts: DataFrame, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Non-NULL names ranked per group by count descending, then name ascending (``rank`` from 1)."""
    from pyspark.sql import Window

    order = Window.partitionBy(*keys).orderBy(F.col("rentals").desc(), F.col("name").asc())
    return counts.where(F.col("name").isNotNull()).withColumn("rank", F.row_number().over(order))


# SQL stating per-customer label counts and favourites over the labelled rentals.
FAVOURITE_CTES = """
counts as (select customer_id, name, count(*) as rentals from labelled group by customer_id, name),
ranked as (
  select customer_id, name, rentals,
         row_number() over (partition by customer_id order by rentals desc, name) as rk
  from counts where name is not null),
favourite as (
  select k.customer_id, r.name as mode
  from (select distinct customer_id from labelled) k
  left join ranked r on r.customer_id = k.customer_id and r.rk = 1)
"""


def _preferred_sql() -> str:
    from affinity.operators.labelling import LABELLED_RENTALS_CTE

    return "with " + LABELLED_RENTALS_CTE + "," + FAVOURITE_CTES + "select customer_id, mode from favourite"


PREFERRED_CATEGORY_SQL = _preferred_sql()

CUSTOMER_CATEGORY_COUNTS_SQL = PREFERRED_CATEGORY_SQL.replace(
    "select customer_id, mode from favourite", "select customer_id, name, rentals from counts"
)
