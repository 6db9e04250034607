"""Films that lead customers on to further films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.running import range_bounds
from affinity.sources.inputs import Inputs

#: Share of a film's score that comes from the films it led to; the rest is equal for all.
DAMPING = 0.85
#: Scores are final once no film's score moves by more than this share of it.
TOLERANCE = 1e-5


def followed_films(rentals: DataFrame, buckets: int = 64) -> DataFrame:
    """``(earlier, later, times)``: how often a customer's next rental after one film was another film.

    ``rentals`` has ``customer_id, rental_id, rental_date, film_id``.  Each customer's history is
    cut into ranges of days, so a house account's rentals are ordered by many tasks; the
    last film of a range and the first of the customer's next one make up the missing steps.
    """
    day = F.unix_date(F.col("rental_date").cast("date"))
    span = F.lit(0)
    for cut in range_bounds(rentals.select(day.alias("day")), "day", buckets):
        span = span + F.when(day > cut, 1).otherwise(0)
    placed = rentals.withColumn("span", span)
    within = Window.partitionBy("customer_id", "span").orderBy("rental_date", "rental_id")
    inside = placed.select(F.lag("film_id").over(within).alias("earlier"), F.col("film_id").alias("later"))
    at = F.struct("rental_date", "rental_id")
    ends = placed.groupBy("customer_id", "span").agg(F.min_by("film_id", at).alias("later"), F.max_by("film_id", at).alias("last"))
    before = F.lag("last").over(Window.partitionBy("customer_id").orderBy("span"))
    steps = inside.unionByName(ends.select(before.alias("earlier"), "later"))
    return steps.where("earlier <> later").groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("times"))


def gateway_films(inputs: Inputs) -> DataFrame:
    """``(film_id, score)`` of every rented film: the more it leads to films that lead on themselves, the higher.

    Each film hands its score to the films rented right before it, in proportion to how
    often they were (PageRank on the reversed order of rentals).  Films rented only first
    hand theirs to all.  Scores add up to 1.  Every round is checkpointed, so a lost
    executor costs one round.  Without rentals the result is empty.
    """
    copies = inputs.inventory.select("inventory_id", "film_id").where("film_id is not null")
    rows = inputs.rental.where("customer_id is not null").select("rental_id", "rental_date", "customer_id", "inventory_id").distinct()
    rentals = rows.join(copies, "inventory_id").checkpoint()
    steps = followed_films(rentals).checkpoint()
    given = steps.groupBy("later").agg(F.sum("times").alias("all_times"))
    links = steps.join(given, "later").select("later", "earlier", (F.col("times") / F.col("all_times")).alias("part")).checkpoint()

    films = rentals.select("film_id").distinct()
    count = films.count()
    leads = given.select(F.col("later").alias("film_id"), F.lit(True).alias("hands_on"))
    scores = films.join(leads, "film_id", "left").select(
        "film_id", F.coalesce("hands_on", F.lit(False)).alias("hands_on"), F.lit(1 / max(count, 1)).alias("score"), F.lit(1.0).alias("moved")
    ).checkpoint()
    while True:
        spare, moved = scores.agg(F.sum(F.when(~F.col("hands_on"), F.col("score"))), F.max("moved")).first()
        if moved is None or moved <= TOLERANCE:
            return scores.select("film_id", "score")
        received = (
            links.join(scores, links["later"] == scores["film_id"])
            .groupBy(F.col("earlier").alias("film_id"))
            .agg(F.sum(F.col("part") * F.col("score")).alias("received"))
        )
        score = (1 - DAMPING) / count + DAMPING * (F.coalesce("received", F.lit(0.0)) + (spare or 0.0) / count)
        scores = (
            scores.join(received, "film_id", "left")
            .select("film_id", "hands_on", score.alias("score"), F.abs(score / F.col("score") - 1).alias("moved"))
            .checkpoint()
        )
