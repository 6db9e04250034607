"""How favourites and totals move when rental batches are added.

All comparisons work on long count tables ``(customer_id, name, rentals)``:
the counts of the existing rentals plus the counts contributed by appended
rows.  Only customers that an appended row reaches can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.preference import favourite_expr, favourites, label_counts
from affinity.operators.running import running_sum
from affinity.sources.inputs import Inputs


def appended_as_rentals(appends: DataFrame) -> DataFrame:
    """Feed rows shaped like rentals (no id yet), keeping ``batch_id``."""
    return appends.select(
        F.lit(None).cast("bigint").alias("rental_id"),
        "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update", "batch_id",
    )


def _sum_counts(*counts: DataFrame) -> DataFrame:
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union.groupBy("customer_id", "name").agg(F.sum("rentals").alias("rentals"))


def favourite_changes_after_append(inputs: Inputs) -> DataFrame:
    """Customers whose favourite differs before and after every appended row is added."""
    before_counts = label_counts(inputs)
    delta = label_counts(inputs.with_rental(appended_as_rentals(inputs.rental_appends)))
    after_counts = _sum_counts(before_counts, delta)
    before = favourites(before_counts, out="before_favourite").withColumn("_seen", F.lit(True))
    after = favourites(after_counts, out="after_favourite")
    joined = after.join(before, "customer_id", "left")
    return joined.where(
        ~F.col("before_favourite").eqNullSafe(F.col("after_favourite")) | F.col("_seen").isNull()
    ).where(~(F.col("_seen").isNull() & F.col("after_favourite").isNull())).select(
        "customer_id", "before_favourite", "after_favourite", F.col("_seen").isNull().alias("is_new")
    )


def stale_report_diff(inputs: Inputs) -> DataFrame:
    """Customers whose stored report (rentals only) differs from a fresh one (rentals plus appends)."""
    stored_counts = label_counts(inputs)
    delta = label_counts(inputs.with_rental(appended_as_rentals(inputs.rental_appends)))
    fresh_counts = _sum_counts(stored_counts, delta)

    def summarise(counts: DataFrame, prefix: str) -> DataFrame:
        return counts.groupBy("customer_id").agg(
            F.sum(F.when(F.col("name").isNotNull(), F.col("rentals")).otherwise(0)).cast("int").alias(f"{prefix}_total"),
            favourite_expr().alias(f"{prefix}_favourite"),
        )

    joined = summarise(stored_counts, "stored").join(summarise(fresh_counts, "fresh"), "customer_id", "full")
    differs = ~F.col("stored_total").eqNullSafe(F.col("fresh_total")) | ~F.col("stored_favourite").eqNullSafe(
        F.col("fresh_favourite")
    )
    return joined.where(differs).select("customer_id", "stored_total", "fresh_total", "stored_favourite", "fresh_favourite")


def favourite_changes_per_batch(base_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Per (batch, customer): the favourite before and after the batch, where they differ.

    ``base_counts`` are counts before the first batch, ``batch_counts`` the
    counts ``(customer_id, batch_id, name, rentals)`` each batch adds.  For
    every customer a batch reaches, the running count of each of the
    customer's labels up to that batch is a running sum per (customer,
    label) over batch order, split into batch ranges so that a customer in
    most batches is not sorted in one task; the grid has one row per
    reached batch and label of the customer, so no group is collected whole.
    """
    points = batch_counts.select("customer_id", "batch_id").distinct()
    labels = base_counts.select("customer_id", "name").unionByName(batch_counts.select("customer_id", "name")).distinct()
    grid = points.join(labels, "customer_id")
    deltas = batch_counts.groupBy("customer_id", "batch_id", "name").agg(F.sum("rentals").alias("delta"))
    base = base_counts.select("customer_id", "name", F.col("rentals").alias("base"))
    cells = (
        grid.join(deltas, ["customer_id", "batch_id", "name"], "left")
        .join(base, ["customer_id", "name"], "left")
        .fillna(0, ["delta", "base"])
    )
    batches = batch_counts.select("batch_id").distinct()
    cells = running_sum(cells, ["customer_id", "name"], "batch_id", "delta", "_added", positions=batches)
    cells = cells.withColumn("after", F.col("base") + F.col("_added")).withColumn("before", F.col("after") - F.col("delta"))
    per_point = cells.groupBy("batch_id", "customer_id").agg(
        favourite_expr(count="before").alias("old_favourite"),
        favourite_expr(count="after").alias("new_favourite"),
    )
    return per_point.where(~F.col("old_favourite").eqNullSafe(F.col("new_favourite"))).select(
        "batch_id", "customer_id", "old_favourite", "new_favourite"
    )


def batch_label_counts(inputs: Inputs, appends: DataFrame) -> DataFrame:
    """Counts ``(customer_id, batch_id, name, rentals)`` of labelled appended rows."""
    return label_counts(inputs.with_rental(appended_as_rentals(appends)), keys=("batch_id",))


def favourite_changes_by_batch(inputs: Inputs) -> DataFrame:
    """Favourite changes for each feed batch applied in ``batch_id`` order on top of the rentals."""
    return favourite_changes_per_batch(label_counts(inputs), batch_label_counts(inputs, inputs.rental_appends))


# SQL (DuckDB dialect) stating what the change analyses return.
def _labelled(source: str) -> str:
    from affinity.operators.labelling import LABELLED_RENTALS_CTE

    return LABELLED_RENTALS_CTE.replace("from rental r", f"from {source} r").replace("labelled as", "{name} as")


_ALL_ROWS = (
    "(select rental_id, rental_date, inventory_id, customer_id, null::bigint as batch_id from rental union all "
    "select null, rental_date, inventory_id, customer_id, batch_id from rental_appends)"
)


def _fav(counts: str, name: str) -> str:
    return f"""{name} as (select customer_id, name as fav from (
  select customer_id, name, row_number() over (partition by customer_id order by n desc, name) as rk
  from {counts} where name is not null) where rk = 1)"""


FAVOURITE_CHANGES_AFTER_APPEND_SQL = (
    "with " + _labelled("rental").format(name="before_rows") + ", " + _labelled(_ALL_ROWS).format(name="after_rows") + """,
before_counts as (select customer_id, name, count(*) as n from before_rows group by 1, 2),
after_counts as (select customer_id, name, count(*) as n from after_rows group by 1, 2),
""" + _fav("before_counts", "bf") + ",\n" + _fav("after_counts", "af") + """
select a.customer_id, b.fav as before_favourite, a2.fav as after_favourite, a.customer_id not in (select customer_id from before_counts) as is_new
from (select distinct customer_id from after_counts) a
left join bf b on b.customer_id = a.customer_id left join af a2 on a2.customer_id = a.customer_id
where (b.fav is distinct from a2.fav)"""
)

STALE_REPORT_DIFF_SQL = (
    "with " + _labelled("rental").format(name="before_rows") + ", " + _labelled(_ALL_ROWS).format(name="after_rows") + """,
before_counts as (select customer_id, name, count(*) as n from before_rows group by 1, 2),
after_counts as (select customer_id, name, count(*) as n from after_rows group by 1, 2),
""" + _fav("before_counts", "bf") + ",\n" + _fav("after_counts", "af") + """,
st as (select customer_id, cast(count(name) as integer) as total from before_rows group by 1),
fr as (select customer_id, cast(count(name) as integer) as total from after_rows group by 1)
select coalesce(s.customer_id, f.customer_id) as customer_id, s.total as stored_total, f.total as fresh_total,
  b.fav as stored_favourite, a.fav as fresh_favourite
from st s full join fr f on s.customer_id = f.customer_id
left join bf b on b.customer_id = coalesce(s.customer_id, f.customer_id)
left join af a on a.customer_id = coalesce(s.customer_id, f.customer_id)
where s.total is distinct from f.total or b.fav is distinct from a.fav"""
)

# Brute force: for each batch and customer it reaches, count every labelled
# row up to and including that batch (rentals count before all batches).
FAVOURITE_CHANGES_PER_BATCH_SQL = (
    "with " + _labelled(_ALL_ROWS.replace("null::bigint as batch_id", "null::bigint as batch_id"))
    .replace("p.create_date,", "p.create_date, r.batch_id,").format(name="rows_all") + """,
points as (select distinct batch_id, customer_id from rows_all where batch_id is not null),
before_c as (select p.batch_id, p.customer_id, x.name, count(*) as n from points p join rows_all x
  on x.customer_id = p.customer_id and (x.batch_id is null or x.batch_id < p.batch_id) group by 1, 2, 3),
after_c as (select p.batch_id, p.customer_id, x.name, count(*) as n from points p join rows_all x
  on x.customer_id = p.customer_id and (x.batch_id is null or x.batch_id <= p.batch_id) group by 1, 2, 3),
bf as (select batch_id, customer_id, name as fav from (select *, row_number() over
  (partition by batch_id, customer_id order by n desc, name) as rk from before_c where name is not null) where rk = 1),
af as (select batch_id, customer_id, name as fav from (select *, row_number() over
  (partition by batch_id, customer_id order by n desc, name) as rk from after_c where name is not null) where rk = 1)
select p.batch_id, p.customer_id, b.fav as old_favourite, a.fav as new_favourite
from points p left join bf b on b.batch_id = p.batch_id and b.customer_id = p.customer_id
left join af a on a.batch_id = p.batch_id and a.customer_id = p.customer_id
where b.fav is distinct from a.fav"""
)

PREFERRED_WITH_APPENDS_SQL = (
    "with " + _labelled(_ALL_ROWS).format(name="labelled") + """,
counts as (select customer_id, name, count(*) as n from labelled group by 1, 2),
""" + _fav("counts", "f") + """
select k.customer_id, f.fav as mode from (select distinct customer_id from labelled) k left join f using (customer_id)"""
)

LABELLED_WITH_APPENDS_SQL = (
    "with " + _labelled(_ALL_ROWS).format(name="labelled")
    + "select customer_id, first_name, last_name, email, name, active from labelled"
)

# Feed rows joined to their copy's labels: running totals per exact label.
STREAM_CATEGORY_TOTALS_SQL = """select c.name, count(*) as rentals, count(distinct a.customer_id) as customers
from rental_appends a join inventory i on a.inventory_id = i.inventory_id join film f on f.film_id = i.film_id
join film_category fc on fc.film_id = f.film_id join category c on c.category_id = fc.category_id group by c.name"""

STREAM_DEDUPE_SQL = "select distinct * from rental_appends"
