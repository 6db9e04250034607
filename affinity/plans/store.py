"""A versioned store for the input and derived tables.

Spark's Parquet tables cannot replace a table that is being read, and a
failed overwrite leaves nothing behind.  The store therefore never
overwrites: every write goes to a fresh data folder, and a *version* — a
small JSON manifest naming the folder of every table — is published
atomically once all of its tables are written.  Readers always use the
newest published version, so they never see a half-written table or a mix
of old and new tables, and a job that fails before publishing leaves the
previous version in force.

Layout under the store root::

    data/<table>/<uuid>/        Parquet written by one Spark job
    versions/<n>.json           manifest of version n (published last)

A table may consist of several data folders (the rental table grows by one
folder per appended batch group), read together in one scan.  Of a table with a
key, later folders hold changed rows: readers get the newest row of each key.  The manifest
also records the largest rental id, and per stream the last processed
micro-batch, so replays are recognised.

One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.plans import fs

VERSION_DIGITS = 12


@dataclass
class Version:
    """Contents of one published manifest."""

    number: int
    tables: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    meta: dict = field(default_factory=dict)
    keys: dict[str, str] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(
            {"number": self.number, "tables": self.tables, "schemas": self.schemas, "meta": self.meta, "keys": self.keys},
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> "Version":
        raw = json.loads(text)
        return Version(raw["number"], raw["tables"], raw.get("schemas", {}), raw.get("meta", {}), raw.get("keys", {}))


class TableStore:
    """Versioned tables under one root folder (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}  # of the data folders this object wrote
        self._published: set[int] = set()

    # -- versions -----------------------------------------------------------------
    def _version_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:0{VERSION_DIGITS}d}.json"

    def latest(self) -> Version:
        """The newest published version (an empty version 0 when nothing is published)."""
        numbers = [
            int(name[:-5])
            for name in fs.list_names(self.spark, f"{self.root}/versions")
            if name.endswith(".json") and not name.startswith("_")
        ]
        if not numbers:
            return Version(0)
        return Version.from_json(fs.read_text(self.spark, self._version_path(max(numbers))))

    def publish(self, version: Version) -> Version:
        """Publish ``version`` as the next version number."""
        current = self.latest()
        version.number = current.number + 1
        fs.write_text(self.spark, self._version_path(version.number), version.to_json())
        self._published.add(version.number)
        return version

    def remove_versions_before(self, number: int) -> None:
        """Remove older versions and the data that no other version uses, as far as this object wrote them.

        Manifests go first: a stop midway leaves unused folders at worst.
        """
        old, used = set(), set()
        for name in fs.list_names(self.spark, f"{self.root}/versions"):
            if name.endswith(".json") and not name.startswith("_"):
                version = Version.from_json(fs.read_text(self.spark, f"{self.root}/versions/{name}"))
                paths = {path for table in version.tables.values() for path in table}
                if version.number < number and version.number in self._published:
                    old |= paths
                    fs.remove(self.spark, self._version_path(version.number))
                    self._published.remove(version.number)
                else:
                    used |= paths
        for path in (old - used) & set(self._schemas):
            fs.remove(self.spark, path)
            del self._schemas[path]

    def remove_unused(self) -> list[str]:
        """Remove data that no version uses, as far as this object wrote it; return the folders of others that the newest does not use."""
        versions = [name for name in fs.list_names(self.spark, f"{self.root}/versions") if name.endswith(".json") and not name.startswith("_")]
        used = set()
        for name in versions:
            version = Version.from_json(fs.read_text(self.spark, f"{self.root}/versions/{name}"))
            used |= {path for table in version.tables.values() for path in table}
        for path in set(self._schemas) - used:
            fs.remove(self.spark, path)
            del self._schemas[path]
        newest = [path for table in self.latest().tables.values() for path in table]
        data = f"{self.root}/data"
        folders = [f"{data}/{table}/{name}" for table in fs.list_names(self.spark, data) for name in fs.list_names(self.spark, f"{data}/{table}")]
        return sorted(folder for folder in folders if not any(f"{path}/".startswith(f"{folder}/") for path in newest))

    # -- data ---------------------------------------------------------------------
    def write(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to a fresh data folder of ``table`` and return its path (not yet published)."""
        path = f"{self.root}/data/{table}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        self._schemas[path] = df.schema
        return path

    def read_path(self, path: str) -> DataFrame:
        """Read a data folder this store wrote, with the schema it was written with."""
        schema = self._schemas.get(path)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def schema_of(self, path: str) -> T.StructType:
        return self._schemas.get(path) or self.spark.read.parquet(path).schema

    def has(self, table: str, version: Version | None = None) -> bool:
        return table in (version or self.latest()).tables

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        """Read ``table`` as of ``version`` (default: the newest)."""
        version = version or self.latest()
        if table not in version.tables:
            raise KeyError(f"table {table} is not in version {version.number} of {self.root}")
        paths = version.tables[table]
        schema = T.StructType.fromJson(json.loads(version.schemas[table])) if table in version.schemas else None
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if table not in version.keys or len(paths) == 1:
            return reader.parquet(*paths)
        rows = reduce(DataFrame.unionByName, (reader.parquet(path).withColumn("_piece", F.lit(k)) for k, path in enumerate(paths)))
        row = F.struct(*(name for name in rows.columns if name != "_piece"))
        return rows.groupBy(version.keys[table]).agg(F.max_by(row, "_piece").alias("_row")).select("_row.*")

    def commit(self, **changes) -> Version:
        """Publish the newest version with ``changes`` (see :meth:`staged`) as a new one.

        Nothing is visible until the manifest is published, which happens only
        after every write succeeded.
        """
        return self.publish(self.staged(self.latest(), **changes))

    def staged(
        self,
        base: Version,
        replace: dict[str, DataFrame | str | list[str]] | None = None,
        append: dict[str, str] | None = None,
        update: dict[str, tuple[str, str]] | None = None,
        drop: list[str] | tuple[str, ...] = (),
        meta: dict | None = None,
        schemas: dict[str, T.StructType] | None = None,
    ) -> Version:
        """``base`` with changes, readable like any version but not published.

        ``replace`` maps a table to a DataFrame (written now) or to an already
        written path; ``append`` adds already written folders to a table;
        ``update`` maps a table to its key column and a written folder of changed
        rows; ``drop`` removes tables.
        """
        tables = {k: list(v) for k, v in base.tables.items()}
        table_schemas, keys = dict(base.schemas), dict(base.keys)
        for name in drop:
            tables.pop(name, None)
            table_schemas.pop(name, None)
        for name, value in (replace or {}).items():
            if isinstance(value, DataFrame):
                table_schemas[name] = value.schema.json()
                value = self.write(name, value)
            elif isinstance(value, str) and value in self._schemas and name not in (schemas or {}):
                table_schemas[name] = self._schemas[value].json()
            tables[name] = list(value) if isinstance(value, list) else [value]
        for name, path in (append or {}).items():
            tables.setdefault(name, []).append(path)
        for name, (key, path) in (update or {}).items():
            tables[name].append(path)
            keys[name] = key
        for name, schema in (schemas or {}).items():
            table_schemas[name] = schema.json()
        new_meta = dict(base.meta)
        new_meta.update(meta or {})
        return Version(0, tables, table_schemas, new_meta, keys)
