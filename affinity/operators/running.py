"""Running sums that stay balanced when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(position)`` sorts each key's rows in one
task, which breaks when one key (a house account) holds a third of all rows.
:func:`running_sum` splits the position axis into up to ``buckets`` global
ranges, taken from approximate quantiles of the positions: it sums within
each (key, range) sub-window, adds the totals of all earlier ranges of the
same key (a window over at most ``buckets`` rows per key), and so never
sorts more than one range of one key in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, position: str, buckets: int) -> list:
    """Up to ``buckets - 1`` increasing cut points of ``position`` (approximate quantiles)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    found = df.agg(F.percentile_approx(position, probs, 10000)).first()[0]
    return sorted({cut for cut in found or [] if cut is not None})


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    out: str,
    buckets: int = 64,
    positions: DataFrame | None = None,
) -> DataFrame:
    """``df`` with ``out`` = sum of ``value`` over rows of the same ``keys`` at or before ``position``.

    ``position`` must be unique within each key group.  ``positions``, when
    given, is a smaller table of the distinct positions to take the range
    cut points from.
    """
    cuts = range_bounds(positions if positions is not None else df, position, buckets)
    bucket = F.lit(0)
    for cut in cuts:
        bucket = bucket + F.when(F.col(position) > F.lit(cut), 1).otherwise(0)
    ranged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_within", F.sum(value).over(inner))
    totals = ranged.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    return ranged.join(offsets, [*keys, "_bucket"]).withColumn(out, F.col("_offset") + F.col("_within")).drop(
        "_bucket", "_within", "_offset"
    )
