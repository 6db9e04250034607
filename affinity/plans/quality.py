"""Write validated rentals and quarantined rows as separate tables.

Each job classifies rows once and writes them in a single Spark job
partitioned by outcome, so the accepted rows and the quarantined rows come
from the same computation and are published together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.operators.audits import classify_feed, classify_rental_history
from affinity.plans import fs
from affinity.plans.build import inputs_from_store
from affinity.plans.store import TableStore

_OUTCOME = "outcome"


def _write_split(store: TableStore, table: str, classified: DataFrame) -> dict[str, list[str]]:
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    path = f"{store.root}/data/{table}/{uuid.uuid4().hex}"
    classified.withColumn(_OUTCOME, outcome).write.partitionBy(_OUTCOME).parquet(path)
    parts = {}
    for value in ("accepted", "quarantined"):
        part = f"{path}/{_OUTCOME}={value}"
        parts[value] = [part] if fs.exists(store.spark, part) else []
    return parts


def write_clean_rental_history(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Publish ``rental_clean`` (distinct good rows) and ``rental_quarantine`` (bad rows with a reason)."""
    inputs = inputs_from_store(store)
    classified = classify_rental_history(inputs)
    parts = _write_split(store, "rental_history", classified)
    good_schema = T.StructType([f for f in classified.schema.fields if f.name != "reason"])
    bad_schema = classified.schema
    version = store.commit(
        replace={"rental_clean": parts["accepted"], "rental_quarantine": parts["quarantined"]},
        schemas={"rental_clean": good_schema, "rental_quarantine": bad_schema},
    )
    return store.read("rental_clean", version), store.read("rental_quarantine", version)


def write_feed_quarantine(store: TableStore) -> DataFrame:
    """Publish ``rental_appends_accepted`` and ``rental_appends_quarantine``; return the quarantined rows."""
    inputs = inputs_from_store(store)
    classified = classify_feed(inputs.rental_appends, inputs)
    parts = _write_split(store, "rental_appends_checked", classified)
    accepted_schema = T.StructType([f for f in classified.schema.fields if f.name != "reason"])
    version = store.commit(
        replace={"rental_appends_accepted": parts["accepted"], "rental_appends_quarantine": parts["quarantined"]},
        schemas={"rental_appends_accepted": accepted_schema, "rental_appends_quarantine": classified.schema},
    )
    return store.read("rental_appends_quarantine", version)
