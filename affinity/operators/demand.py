"""How demand for categories changes: lasting breaks, and the order in which customers discover them."""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.labelling import keep_known_customers, known_facts, labelled_facts
from affinity.sources.inputs import Inputs

#: Sequences are sent to every task only up to this number.
MOST_BROADCAST = 100_000


def cheapest_cut(named: np.ndarray, total: np.ndarray) -> list[tuple[int, int]]:
    """First and end month of the periods that describe a category's share of all rentals best.

    A period costs -2 times the log-likelihood of its rentals under one share, plus 4 times
    the logarithm of the number of months, so a new level must tell more than chance does.
    Optimal partitioning: the best cut up to each month extends the best cut up to an earlier one.
    """
    months = len(total)
    sums = [np.concatenate([[0.0], np.cumsum(values, dtype=float)]) for values in (named, total)]
    best, cut = np.zeros(months + 1), np.zeros(months + 1, int)
    part = lambda count, of: count * np.log(np.where(count > 0, count / of, 1.0))
    for end in range(1, months + 1):
        under, of = (values[end] - values[:end] for values in sums)
        costs = best[:end] - 2 * (part(under, of) + part(of - under, of)) + 4 * np.log(months)
        cut[end] = costs.argmin()
        best[end] = costs[cut[end]]
    periods, end = [], months
    while end:
        periods.append((int(cut[end]), end))
        end = int(cut[end])
    return periods[::-1]


def category_demand_breaks(inputs: Inputs) -> DataFrame:
    """``(name, from_month, to_month, rentals, share)``: periods in which a category kept its share of all rentals.

    Rentals are counted per month first; a task then cuts one category's months, of which
    there are few however many rentals there are.
    """
    dated = inputs.rental.withColumn("month", F.trunc(F.col("rental_date").cast("date"), "month"))
    facts = known_facts(inputs.with_rental(dated), ("month",)).where(F.col("name").isNotNull())
    counts = facts.groupBy("name", "month").agg(F.count(F.lit(1)).alias("rentals")).checkpoint()
    total = counts.groupBy("month").agg(F.sum("rentals").alias("total"))
    months = total.agg(F.array_sort(F.collect_list(F.struct("month", "total")))).scalar()

    monthly = counts.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("month", "rentals"))).alias("own")).select(
        "name", F.explode(months).alias("of"), "own"
    ).select("name", "of.*", F.coalesce(F.col("own")[F.col("of.month")], F.lit(0)).alias("rentals"))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        named, of = rows["rentals"].to_numpy(), rows["total"].to_numpy()
        made = [
            (rows["name"][0], rows["month"][low], rows["month"][high - 1], int(named[low:high].sum()), named[low:high].sum() / of[low:high].sum())
            for low, high in cheapest_cut(named, of)
        ]
        return pd.DataFrame(made, columns=["name", "from_month", "to_month", "rentals", "share"])

    return monthly.groupBy("name").applyInPandas(periods, "name string, from_month date, to_month date, rentals bigint, share double")


def category_sequences(inputs: Inputs, one_in: int = 20) -> DataFrame:
    """``(names, customers, share)``: orders of discovery that at least one in ``one_in`` customers follow.

    A customer discovers a category with the first rental under it.  Sequences grow by one
    category at a time, and only those that enough customers follow grow on, since no
    longer one can have more.  A follower is held with the discoveries that come after the
    sequence, of which there are at most as many as categories.  So a customer's discoveries
    are brought together once, and only counts of sequences are shuffled after that.
    """
    facts = labelled_facts(inputs, ("rental_date",)).where(F.col("name").isNotNull())
    first = facts.groupBy("customer_id", "name").agg(F.min("rental_date").alias("found"))
    dated = F.when(F.col("found").isNotNull(), F.struct("found", "name"))
    discoveries = keep_known_customers(first, inputs).groupBy("customer_id").agg(F.array_sort(F.collect_list(dated)).alias("later"))
    customers = discoveries.select("later").checkpoint()
    everyone = customers.count()

    # Followers name their sequence by its number; all start with the empty one.
    sequences = customers.sparkSession.range(1).select(F.col("id").alias("sequence"), F.array().cast("array<string>").alias("names"))
    followers = customers.select(F.lit(0).cast("bigint").alias("sequence"), F.lit(None).cast("timestamp_ntz").alias("found"), "later")
    levels = []
    for size in count(1):
        each = followers.select("*", F.posexplode("later").alias("at", "next")).where("found is null or next.found > found")
        grown = each.select("sequence", "next.name", "next.found", F.expr("slice(later, at + 2, size(later))").alias("later"))
        counts = grown.groupBy("sequence", "name").agg(F.count(F.lit(1)).alias("customers"))
        often = counts.where(F.col("customers") * one_in >= (everyone if size > 1 else 0)).join(sequences, "sequence")
        often = often.select("*", F.monotonically_increasing_id().alias("longer"), F.array_append("names", F.col("name")).alias("grown")).checkpoint()
        levels.append(often.select(F.col("grown").alias("names"), "customers"))
        number = often.count()
        if not number:
            break
        sequences = often.select(F.col("longer").alias("sequence"), F.col("grown").alias("names"))
        kept = often.select("sequence", "name", "longer")
        longer = grown.join(F.broadcast(kept) if number <= MOST_BROADCAST else kept, ["sequence", "name"])
        followers = longer.select(F.col("longer").alias("sequence"), "found", "later")
    found = reduce(DataFrame.unionByName, levels[1:] or levels)
    return found.withColumn("share", F.col("customers") / F.lit(float(max(1, everyone))))
