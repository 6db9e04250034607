"""Data-quality audits of the rental store: lost, repeated and orphaned rows.

Each audit attaches existence flags from the dimensions at the grain of the
referenced key (one row per customer, copy or film), so the fact table is
joined at most once per key and never multiplied.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.labelling import copy_labels
from affinity.sources.inputs import Inputs

RENTAL_COLUMNS_ALL = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"]


def _flag(df: DataFrame, key: str, flag: str) -> DataFrame:
    """``key``, which is unique in ``df``, with a flag; without a grouping, adaptive execution can split skewed joins."""
    return df.select(key).withColumn(flag, F.lit(True))


def film_label_status(inputs: Inputs) -> DataFrame:
    """Per film id that has bridge rows: whether any of them points at an existing category."""
    bridge = inputs.film_category.select("film_id", "category_id")
    known = _flag(inputs.category, "category_id", "_cat")
    return bridge.join(known, "category_id", "left").groupBy("film_id").agg(
        F.lit(True).alias("has_bridge"), F.coalesce(F.max("_cat"), F.lit(False)).alias("has_category")
    )


def copy_status(inputs: Inputs) -> DataFrame:
    """Per copy: whether its film exists, has bridge rows, and reaches an existing category."""
    films = _flag(inputs.film, "film_id", "film_ok")
    return (
        inputs.inventory.select("inventory_id", "film_id")
        .join(films, "film_id", "left")
        .join(film_label_status(inputs), "film_id", "left")
        .select(
            "inventory_id",
            F.coalesce("film_ok", F.lit(False)).alias("film_ok"),
            F.coalesce("has_bridge", F.lit(False)).alias("has_bridge"),
            F.coalesce("has_category", F.lit(False)).alias("has_category"),
        )
    )


def rental_join_losses(inputs: Inputs) -> DataFrame:
    """Rental rows that yield no labelled row, with the first join step that loses each."""
    customers = _flag(inputs.patron, "customer_id", "customer_ok")
    flagged = (
        inputs.rental.select("rental_id", "customer_id", "inventory_id")
        .join(customers, "customer_id", "left")
        .join(copy_status(inputs).withColumn("copy_ok", F.lit(True)), "inventory_id", "left")
    )
    reason = (
        F.when(F.col("customer_ok").isNull(), "customer")
        .when(F.col("copy_ok").isNull(), "copy")
        .when(~F.col("film_ok"), "film")
        .when(~F.col("has_bridge"), "bridge")
        .when(~F.col("has_category"), "category")
    )
    return flagged.select("rental_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_rental_rows(rental: DataFrame) -> DataFrame:
    """Rental ids on two or more rows, with the row count and whether all those rows are equal.

    One shuffle: rows are hash-partitioned by ``rental_id`` once, and both the
    per-row and the per-id aggregation run on that partitioning.
    """
    keyed = rental.where(F.col("rental_id").isNotNull()).repartition("rental_id")
    per_row = keyed.groupBy(*RENTAL_COLUMNS_ALL).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("rental_id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_id.where(F.col("copies") >= 2).select(
        "rental_id", "copies", (F.col("variants") == 1).alias("identical")
    )


# Referencing column -> referenced column, as (table, column, table, column).
REFERENCES = [
    ("rental", "customer_id", "patron", "customer_id"),
    ("rental_appends", "customer_id", "patron", "customer_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental_appends", "inventory_id", "inventory", "inventory_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
]


def _tagged_ids(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``(reference, _id)`` rows: each row of ``df`` once per (reference, column) pair."""
    cells = F.array(*[F.struct(F.lit(ref).alias("reference"), F.col(c).cast("bigint").alias("_id")) for ref, c in columns])
    return df.select(F.inline(cells))


def orphan_references(inputs: Inputs) -> DataFrame:
    """Per referencing column: rows pointing at no existing row, NULL rows and distinct absent ids.

    Each table is read once, however many references it holds or receives:
    referencing columns are unpivoted into ``(reference, id)`` rows and
    counted per id (map-side partial aggregation, so a hot id costs one row
    per task), then anti-joined with the referenced ids tagged the same way.
    """
    tables = inputs.tables()
    present = [r for r in REFERENCES if r[0] in tables]
    sources, targets = {}, {}
    for src, col, tgt, tcol in present:
        ref = f"{src}.{col}"
        sources.setdefault(src, []).append((ref, col))
        targets.setdefault((tgt, tcol), []).append((ref, tcol))
    per_id = functools.reduce(
        DataFrame.unionByName, [_tagged_ids(tables[src], cols) for src, cols in sources.items()]
    ).groupBy("reference", "_id").agg(F.count(F.lit(1)).alias("n"))
    known = functools.reduce(
        DataFrame.unionByName, [_tagged_ids(tables[tgt], cols) for (tgt, _), cols in targets.items()]
    )
    # A NULL id matches nothing, so NULL rows pass the anti-join too and are told apart by the id.
    unmatched = per_id.join(known, ["reference", "_id"], "left_anti")
    counts = unmatched.groupBy("reference").agg(
        F.sum(F.when(F.col("_id").isNotNull(), F.col("n"))).alias("orphan_rows"),
        F.count("_id").alias("orphan_ids"),
        F.sum(F.when(F.col("_id").isNull(), F.col("n"))).alias("null_rows"),
    )
    names = inputs.rental.sparkSession.createDataFrame([(f"{r[0]}.{r[1]}",) for r in present], "reference string")
    return names.join(counts, "reference", "left").select(
        "reference",
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.col("orphan_ids"), F.lit(0)).cast("bigint").alias("orphan_ids"),
    )


def uncategorised_films(inputs: Inputs) -> DataFrame:
    """Films with no bridge row to an existing category, and how often their copies were rented."""
    labelled = film_label_status(inputs).where(F.col("has_category")).select("film_id")
    films = inputs.film.select("film_id").join(labelled, "film_id", "left_anti")
    per_copy = inputs.rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = per_copy.join(inputs.inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id").agg(
        F.sum("n").alias("rentals")
    )
    return films.join(per_film, "film_id", "left").select(
        "film_id", F.coalesce(F.col("rentals"), F.lit(0)).cast("bigint").alias("rentals")
    )


def customers_without_report(inputs: Inputs) -> DataFrame:
    """Patrons with no labelled rental, with why and how many rental rows they have.

    The rentals are counted per customer and copy before they meet the labelled
    copies, so a customer with very many rentals costs one row for each copy.
    """
    copies = copy_labels(inputs).select("inventory_id").distinct().withColumn("_labelled", F.lit(1))
    per_copy = inputs.rental.groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_customer = per_copy.join(copies, "inventory_id", "left").groupBy("customer_id").agg(
        F.sum("n").alias("n"), F.max("_labelled").alias("labelled")
    )
    joined = inputs.patron.select("customer_id").join(per_customer, "customer_id", "left").where(
        F.col("labelled").isNull()
    )
    rentals = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        F.when(rentals == 0, "no rentals").otherwise("unlabelled rentals").alias("reason"),
        rentals.alias("rentals"),
    )


def classify_feed(appends: DataFrame, inputs: Inputs) -> DataFrame:
    """Feed rows with ``reason`` 'customer', 'copy' or 'both' when their ids are unknown, else NULL."""
    customers = _flag(inputs.patron, "customer_id", "_c")
    copies = _flag(inputs.inventory, "inventory_id", "_i")
    flagged = appends.join(customers, "customer_id", "left").join(copies, "inventory_id", "left")
    reason = (
        F.when(F.col("_c").isNull() & F.col("_i").isNull(), "both")
        .when(F.col("_c").isNull(), "customer")
        .when(F.col("_i").isNull(), "copy")
    )
    return flagged.withColumn("reason", reason).select(*appends.columns, "reason")


def feed_quarantine(inputs: Inputs) -> DataFrame:
    """Appended rows that refer to unknown customers or copies, with the reason."""
    return classify_feed(inputs.rental_appends, inputs).where(F.col("reason").isNotNull())


def classify_rental_history(inputs: Inputs) -> DataFrame:
    """Distinct rental rows with ``reason`` ('customer', 'copy', or NULL when good).

    Fails the job when one ``rental_id`` carries two different rows.
    """
    from pyspark.sql import Window

    distinct = inputs.rental.repartition("rental_id").dropDuplicates()
    per_id = F.count(F.lit(1)).over(Window.partitionBy("rental_id"))
    guarded = distinct.withColumn(
        "rental_id",
        F.when(per_id > 1, F.raise_error(F.concat(
            F.lit("rental_id carries two different rows: "), F.col("rental_id").cast("string")
        ))).otherwise(F.col("rental_id")).cast("bigint"),
    )
    customers = _flag(inputs.patron, "customer_id", "_c")
    copies = _flag(inputs.inventory, "inventory_id", "_i")
    flagged = guarded.join(customers, "customer_id", "left").join(copies, "inventory_id", "left")
    reason = F.when(F.col("_c").isNull(), "customer").when(F.col("_i").isNull(), "copy")
    return flagged.withColumn("reason", reason).select(*RENTAL_COLUMNS_ALL, "reason")


def late_appended_rentals(appends: DataFrame, min_delay: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Appended rows whose rental date lies at least ``min_delay`` before their insert time.

    ``delay_days`` is the gap in days; ``closed_month`` is true when the
    rental falls in a calendar month that had already ended at insert time,
    so a finished monthly report would change if late data were let in.
    """
    delay = (F.unix_micros(F.col("last_update").cast("timestamp")) - F.unix_micros(F.col("rental_date").cast("timestamp"))) / 86_400_000_000
    late = appends.where(F.col("rental_date") <= F.col("last_update") - F.lit(min_delay))
    return late.select(
        "batch_id",
        "customer_id",
        "inventory_id",
        "rental_date",
        F.col("last_update").alias("inserted_at"),
        delay.cast("double").alias("delay_days"),
        (F.trunc(F.col("rental_date").cast("date"), "month") < F.trunc(F.col("last_update").cast("date"), "month")).alias("closed_month"),
    )


# SQL (DuckDB dialect) stating what the audits above return.
_COPY_STATUS_SQL = """
film_status as (
  select fc.film_id, bool_or(c.category_id is not null) as has_category
  from film_category fc left join category c on fc.category_id = c.category_id group by fc.film_id),
copy_status as (
  select i.inventory_id, f.film_id is not null as film_ok, s.film_id is not null as has_bridge,
         coalesce(s.has_category, false) as has_category
  from inventory i left join film f on f.film_id = i.film_id left join film_status s on s.film_id = i.film_id)
"""

RENTAL_JOIN_LOSSES_SQL = "with " + _COPY_STATUS_SQL + """select r.rental_id,
  case when p.customer_id is null then 'customer' when cs.inventory_id is null then 'copy'
       when not cs.film_ok then 'film' when not cs.has_bridge then 'bridge' when not cs.has_category then 'category' end as reason
from rental r left join patron p on p.customer_id = r.customer_id left join copy_status cs on cs.inventory_id = r.inventory_id
where p.customer_id is null or cs.inventory_id is null or not cs.film_ok or not cs.has_bridge or not cs.has_category"""

DUPLICATE_RENTAL_ROWS_SQL = """select rental_id, count(*) as copies,
  count(distinct (rental_date, inventory_id, customer_id, return_date, staff_id, last_update)) = 1 as identical
from rental where rental_id is not null group by rental_id having count(*) >= 2"""


def _orphan_sql(source: str, column: str, target: str, target_column: str) -> str:
    return f"""select '{source}.{column}' as reference,
  count(*) filter (where s.{column} is not null and t.{target_column} is null) as orphan_rows,
  count(*) filter (where s.{column} is null) as null_rows,
  count(distinct s.{column}) filter (where s.{column} is not null and t.{target_column} is null) as orphan_ids
from {source} s left join (select distinct {target_column} from {target}) t on s.{column} = t.{target_column}"""


ORPHAN_REFERENCES_SQL = "\nunion all\n".join([
    _orphan_sql("rental", "customer_id", "patron", "customer_id"),
    _orphan_sql("rental_appends", "customer_id", "patron", "customer_id"),
    _orphan_sql("rental", "inventory_id", "inventory", "inventory_id"),
    _orphan_sql("rental_appends", "inventory_id", "inventory", "inventory_id"),
    _orphan_sql("inventory", "film_id", "film", "film_id"),
    _orphan_sql("film_category", "film_id", "film", "film_id"),
    _orphan_sql("film_category", "category_id", "category", "category_id"),
])

UNCATEGORISED_FILMS_SQL = """select f.film_id, (select count(*) from rental r join inventory i on r.inventory_id = i.inventory_id
  where i.film_id = f.film_id) as rentals
from film f where not exists (
  select 1 from film_category fc join category c on fc.category_id = c.category_id where fc.film_id = f.film_id)"""


def _labelled_cte() -> str:
    from affinity.operators.labelling import LABELLED_RENTALS_CTE

    return LABELLED_RENTALS_CTE


CUSTOMERS_WITHOUT_REPORT_SQL = "with " + _labelled_cte() + """select p.customer_id,
  case when count(r.customer_id) = 0 then 'no rentals' else 'unlabelled rentals' end as reason, count(r.customer_id) as rentals
from patron p left join rental r on r.customer_id = p.customer_id
where p.customer_id not in (select customer_id from labelled) group by p.customer_id"""

FEED_QUARANTINE_SQL = """select a.*, case when p.customer_id is null and i.inventory_id is null then 'both'
  when p.customer_id is null then 'customer' else 'copy' end as reason
from rental_appends a left join patron p on p.customer_id = a.customer_id left join inventory i on i.inventory_id = a.inventory_id
where p.customer_id is null or i.inventory_id is null"""

CLEAN_RENTAL_HISTORY_SQL = """select d.* from (select distinct * from rental) d
where d.customer_id in (select customer_id from patron) and d.inventory_id in (select inventory_id from inventory)"""
