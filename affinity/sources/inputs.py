"""Read the six input tables and the insert feed with their declared schemas.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  The
reader checks the file schema against the declared one before any job runs:
a missing column, or a column whose stored type cannot be widened to the
declared type, raises :class:`SchemaMismatch` naming the table.  Extra
columns are ignored and never read, so the scan's ``ReadSchema`` holds only
the declared columns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.schemas import INPUT_SCHEMAS, INPUT_TABLES


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with an unreadable type."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """True when values of ``stored`` can be read as ``declared`` without loss."""
    if stored == declared:
        return True
    s, d = type(stored), type(declared)
    if s in _INTEGRAL_WIDTH and d in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[s] <= _INTEGRAL_WIDTH[d]
    if s in _INTEGRAL_WIDTH and d is T.DecimalType:
        return declared.precision - declared.scale >= 20
    if s is T.DecimalType and d is T.DecimalType:
        return (
            stored.scale <= declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    if s is T.FloatType and d is T.DoubleType:
        return True
    if s is T.VarcharType or s is T.CharType:
        return d is T.StringType
    if s is T.ArrayType and d is T.ArrayType:
        return _readable_as(stored.elementType, declared.elementType)
    return False


def table_path(folder: str, table: str) -> str:
    """Location of ``table`` inside an input folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table``, widening types; fail on a mismatch."""
    declared = schema or INPUT_SCHEMAS[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"table {table}: missing column {field.name}")
        if not _readable_as(stored[field.name], field.dataType):
            raise SchemaMismatch(
                f"table {table}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        col = F.col(field.name)
        if stored[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


# Files whose stored schema was already checked in this process, keyed by
# (path, modification time, length), with whether it equals the declared one.
_CHECKED: dict[tuple, bool] = {}


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one input table from ``path`` with its declared schema.

    The stored schema is checked once per file version; later reads pass the
    declared schema to the reader, which skips schema inference.
    """
    from affinity.plans.fs import fingerprint

    key = fingerprint(spark, path)
    exact = _CHECKED.get(key) if key is not None else None
    if exact is None:
        stored = spark.read.parquet(path)
        conform(stored, table)
        declared = INPUT_SCHEMAS[table]
        types = {f.name: f.dataType for f in stored.schema.fields}
        exact = all(types[f.name] == f.dataType for f in declared.fields)
        if key is not None:
            _CHECKED[key] = exact
    if exact:
        return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)
    return conform(spark.read.parquet(path), table)


@dataclass(frozen=True)
class Inputs:
    """The input tables of the preference reports, as DataFrames with declared schemas."""

    rental: DataFrame
    patron: DataFrame
    inventory: DataFrame
    film: DataFrame
    film_category: DataFrame
    category: DataFrame
    rental_appends: DataFrame | None = None

    def with_rental(self, rental: DataFrame) -> "Inputs":
        return replace(self, rental=rental)

    def with_patron(self, patron: DataFrame) -> "Inputs":
        return replace(self, patron=patron)

    def tables(self) -> dict[str, DataFrame]:
        out = {name: getattr(self, name) for name in INPUT_TABLES}
        return {k: v for k, v in out.items() if v is not None}


def load_inputs(spark: SparkSession, folder: str, with_appends: bool = True) -> Inputs:
    """Read every input table of ``folder`` with its declared schema."""
    frames = {
        name: read_input(spark, table_path(folder, name), name)
        for name in INPUT_TABLES
        if with_appends or name != "rental_appends"
    }
    return Inputs(**frames)


def input_row_counts(inputs: Inputs) -> DataFrame:
    """One row per input table: ``table_name`` and ``row_count`` (all rows, repeats included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in inputs.tables().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# SQL (DuckDB dialect) stating the row counts of the input tables.
INPUT_ROW_COUNTS_SQL = "\nunion all\n".join(
    f"select '{name}' as table_name, count(*) as row_count from {name}" for name in INPUT_TABLES
)
