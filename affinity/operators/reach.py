"""How many different customers categories reach, from small stored summaries.

A summary is a theta sketch of the customers who rented in one month under one name.
Sketches merge without loss, and merging one with itself changes nothing, so any set of
months and names is answered from the summaries alone, and new rentals only add theirs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.labelling import keep_known_customers, labelled_facts
from affinity.sources.inputs import Inputs

#: A sketch keeps up to 2 ** 14 customers: exact below, within 1.6% in 19 of 20 cases above.
SKETCH_BITS = 14


def monthly_summaries(inputs: Inputs) -> DataFrame:
    """``(month, name, customers)``: one sketch per calendar month and category name with labelled rentals."""
    month = F.trunc(F.col("rental_date").cast("date"), "month").alias("month")
    facts = labelled_facts(inputs, ("rental_date",)).where(F.col("name").isNotNull())
    renting = keep_known_customers(facts.select("customer_id", month, "name").distinct(), inputs)
    return renting.groupBy("month", "name").agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def customers_reached(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, customers_approx)`` over all ``summaries`` with the same ``keys``."""
    merged = F.theta_union_agg("customers", SKETCH_BITS)
    return summaries.groupBy(*keys).agg(F.theta_sketch_estimate(merged).cast("bigint").alias("customers_approx"))


def yearly_reach(summaries: DataFrame) -> DataFrame:
    """Customers reached per calendar year and name, and per year under any name (``name`` NULL)."""
    yearly = summaries.withColumn("year", F.year("month"))
    total = customers_reached(yearly, ["year"]).withColumn("name", F.lit(None).cast("string"))
    return customers_reached(yearly, ["year", "name"]).unionByName(total)


# The exact numbers that the summaries estimate.
YEARLY_REACH_SQL = """select year(r.rental_date) as year, c.name, count(distinct r.customer_id) as customers
from rental r join patron p using (customer_id) join inventory i using (inventory_id) join film f on f.film_id = i.film_id
join film_category b on b.film_id = f.film_id join category c using (category_id)
where c.name is not null group by grouping sets ((1, 2), (1))"""
