"""Whether customers keep returning, and films to bring them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.labelling import LABELLED_RENTALS_CTE, keep_known_customers, labelled_facts
from affinity.operators.preference import FAVOURITE_CTES, favourites, label_counts
from affinity.sources.inputs import Inputs


def customer_return_cohorts(inputs: Inputs) -> DataFrame:
    """Per month of first rental and number of months since: the cohort's size and how many of it rented then.

    Rentals shrink to one row per customer and month before anything else, so
    repeated rows and heavy customers cost nothing further on.
    """
    month = F.trunc(F.col("rental_date").cast("date"), "month").alias("month")
    active = keep_known_customers(inputs.rental.select("customer_id", month).distinct(), inputs)
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("returning_customers"))
    )
    # Everyone in a cohort rented in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("returning_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_customers"), "returning_customers")


def unseen_favourite_films(inputs: Inputs, k: int = 5) -> DataFrame:
    """For each customer, the ``k`` most rented films of their favourite category that they have never rented.

    A customer who has rented ``n`` films finds ``k`` others among the first
    ``n + k`` of the category.  Only those are looked up, so the rows grow with
    the rentals and not with customers times films.
    """
    facts = labelled_facts(inputs).where(F.col("film_id").isNotNull())
    per_film = keep_known_customers(
        facts.groupBy("customer_id", "name", "film_id").agg(F.count(F.lit(1)).alias("rentals")), inputs
    )
    preferred = favourites(
        per_film.groupBy("customer_id", "name").agg(F.sum("rentals").alias("rentals")), out="preferred_category"
    ).where(F.col("preferred_category").isNotNull())
    popular = per_film.where(F.col("name").isNotNull()).groupBy("name", "film_id").agg(F.sum("rentals").alias("rentals"))
    by_rentals = Window.partitionBy("name").orderBy(F.col("rentals").desc(), "film_id")
    places = popular.select(F.col("name").alias("preferred_category"), "film_id", F.row_number().over(by_rentals).alias("place"))

    copies = inputs.inventory.where(F.col("film_id").isNotNull()).select("inventory_id", "film_id")
    seen = inputs.rental.select("customer_id", "inventory_id").join(copies, "inventory_id").select("customer_id", "film_id").distinct()
    n_seen = seen.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("n_seen"))
    wanted = preferred.join(n_seen, "customer_id").select(
        "customer_id", "preferred_category", F.explode(F.sequence(F.lit(1), F.col("n_seen") + k)).alias("place")
    )
    unseen = wanted.join(places, ["preferred_category", "place"]).join(seen, ["customer_id", "film_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    best = unseen.withColumn("rank", rank).where(F.col("rank") <= k)
    titles = inputs.film.select("film_id", "title")
    return best.join(titles, "film_id").select("customer_id", "rank", "film_id", "title", "preferred_category")


def lapsing_customers(inputs: Inputs, factor: float = 3.0) -> DataFrame:
    """Customers silent for more than ``factor`` times their usual gap between visits, with their favourite category.

    A visit is a day with a rental.  ``usual_gap_days`` is the median gap, so a single
    long pause does not hide that someone stays away.  Customers with one visit have none.
    """
    day = F.col("rental_date").cast("date").alias("visit")
    today = inputs.rental.agg(F.max(F.col("rental_date").cast("date"))).scalar()
    visits = keep_known_customers(inputs.rental.select("customer_id", day).where("customer_id is not null").distinct(), inputs)
    before = F.lag("visit").over(Window.partitionBy("customer_id").orderBy("visit"))
    gaps = visits.withColumn("gap", F.datediff("visit", before))
    habits = gaps.groupBy("customer_id").agg(F.max("visit").alias("last_visit"), F.median("gap").cast("double").alias("usual_gap_days"))
    silent = habits.withColumn("silent_days", F.datediff(today, F.col("last_visit")))
    lapsing = silent.where(F.col("silent_days") > factor * F.col("usual_gap_days"))
    preferred = favourites(label_counts(inputs), out="preferred_category")
    return lapsing.join(preferred, "customer_id", "left")


CUSTOMER_RETURN_COHORTS_SQL = """with active as (
  select distinct r.customer_id, cast(date_trunc('month', r.rental_date) as date) as month
  from rental r join patron p on r.customer_id = p.customer_id),
cohorts as (select customer_id, min(month) as cohort_month from active group by customer_id),
sizes as (select cohort_month, count(*) as cohort_customers from cohorts group by cohort_month)
select cohort_month, cast(datediff('month', cohort_month, month) as integer) as months_since,
  any_value(cohort_customers) as cohort_customers, count(*) as returning_customers
from active join cohorts using (customer_id) join sizes using (cohort_month)
group by cohort_month, months_since"""

UNSEEN_FAVOURITE_FILMS_SQL = "with " + LABELLED_RENTALS_CTE + "," + FAVOURITE_CTES + """, popular as (
  select name, film_id, count(*) as rentals from labelled where name is not null group by name, film_id),
rented as (select distinct r.customer_id, i.film_id from rental r join inventory i on r.inventory_id = i.inventory_id),
unseen as (
  select f.customer_id, p.film_id, f.mode as preferred_category,
    row_number() over (partition by f.customer_id order by p.rentals desc, p.film_id) as place
  from favourite f join popular p on p.name = f.mode
  anti join rented s on s.customer_id = f.customer_id and s.film_id = p.film_id)
select u.customer_id, cast(u.place as integer) as rank, u.film_id, m.title, u.preferred_category
from unseen u join film m on m.film_id = u.film_id where u.place <= 5"""


LAPSING_CUSTOMERS_SQL = "with " + LABELLED_RENTALS_CTE + "," + FAVOURITE_CTES + """, visits as (
  select distinct r.customer_id, cast(r.rental_date as date) as visit from rental r join patron p using (customer_id)),
gaps as (select *, visit - lag(visit) over (partition by customer_id order by visit) as gap from visits),
habits as (select customer_id, max(visit) as last_visit, cast(median(gap) as double) as usual_gap_days from gaps group by customer_id),
silent as (
  select *, cast((select max(cast(rental_date as date)) from rental) - last_visit as integer) as silent_days from habits)
select s.customer_id, s.last_visit, s.usual_gap_days, s.silent_days, f.mode as preferred_category
from silent s left join favourite f using (customer_id) where s.silent_days > 3 * s.usual_gap_days"""
