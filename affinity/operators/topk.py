"""Top-k rows per group without putting a large group into one task.

A plain window partitioned by the group key sorts each whole group in one
task, which breaks when one group (a popular category, say) holds a large
share of the rows.  :func:`top_k_per_group` first ranks inside
``(group, salt)`` sub-groups, keeps the best ``k`` of each, and only then
ranks the survivors per group, so the final window sees at most
``k * salt_buckets`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_of: Column | None = None,
    salt_buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (a total order), with ``rank_col`` as int."""
    if salt_of is not None:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salt_buckets)))
        first = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
