"""Column expressions used across the reports.

Everything here is a built-in Spark expression and stays inside whole-stage
code generation, except :func:`fold_label_udf`, which needs Unicode
decomposition and is only ever applied to the small category dimension.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.schemas import INT32_MAX, INT32_MIN


def decode_status(code: Column) -> Column:
    """Readable status: 1 is 'Active', 0 is 'Inactive', any other code (or NULL) is NULL."""
    return F.when(code == 1, F.lit("Active")).when(code == 0, F.lit("Inactive"))


def narrow_to_int(value: Column, name: str) -> Column:
    """Cast a 64-bit count to 32 bits, failing the job instead of wrapping when it does not fit.

    The guard does not depend on the session's ANSI setting.
    """
    return F.when(
        value.isNull() | value.between(INT32_MIN, INT32_MAX), value.cast("int")
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"count {name} does not fit in 32 bits: "), value.cast("string")))
    ).cast("int")


def sum_columns(columns: list[Column]) -> Column:
    """Row-wise sum of ``columns``; NULL counts as 0."""
    return reduce(add, [F.coalesce(c, F.lit(0)) for c in columns])


def guard_lengths(limits: dict[str, int], table: str) -> list[Column]:
    """Projections that fail the job when a string exceeds its declared length.

    Length counts Unicode code points; NULL never exceeds.  Values are never
    truncated: either every value fits, or the write that uses these columns
    fails as a whole.
    """
    out = []
    for column, limit in limits.items():
        col = F.col(column)
        out.append(
            F.when(F.length(col) > limit, F.raise_error(F.lit(
                f"value too long for {table}.{column} (limit {limit} characters)"
            ))).otherwise(col).alias(column)
        )
    return out


def normalise_email(email: Column) -> Column:
    """Email with surrounding Unicode white space removed, lower-cased."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def fold_text(text: str | None) -> str | None:
    """Trim white space, lower-case and drop accents (canonical decomposition, marks removed)."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.strip().lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold_label_udf(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text`."""
    return names.map(fold_text, na_action="ignore")


def fold_label(name: Column) -> Column:
    """Folded form of a category label; apply only to the category dimension."""
    return fold_label_udf(name)
