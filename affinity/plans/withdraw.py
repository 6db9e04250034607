"""Take wrongly delivered insert batches out of a store again."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import functions as F

from affinity.operators.reports import detailed_report_from_stored, summary_report
from affinity.plans.append import APPENDED, APPENDED_SCHEMA
from affinity.plans.build import write_kept_summary
from affinity.plans.labelled import LABELLED, PREFERRED, refresh_labelled
from affinity.plans.store import TableStore, Version
from affinity.schemas import INPUT_SCHEMAS, SUMMARY_REPORT_SCHEMA


def _folder(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _without_batches(store: TableStore, version: Version, batch_ids: Collection[int]) -> dict[str, list[str]]:
    """Folders of the rental table and of the appended rows once the batches are out; empty if none is there.

    Only folders that hold rows of these batches are rewritten.  Where the rental table's
    pieces were merged since, its merged rows go by their rental ids.
    """
    pieces = version.tables.get(APPENDED, [])
    if not pieces or not batch_ids:
        return {}
    named = F.coalesce(F.col("batch_id").isin(*batch_ids), F.lit(False))
    read = lambda schema, paths: store.spark.read.schema(schema).parquet(*paths)
    holder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    holders = {row[0] for row in read(APPENDED_SCHEMA, pieces).where(named).select(holder).distinct().collect()}
    touched = [path for path in pieces if _folder(path) in holders]
    if not touched:
        return {}
    kept = store.write(APPENDED, read(APPENDED_SCHEMA, touched).where(~named))
    appended = [path for path in pieces if path not in touched] + [kept]

    rentals = version.tables["rental"]
    if set(touched) <= set(rentals):
        return {APPENDED: appended, "rental": [path for path in rentals if path not in touched] + [kept]}
    rewritten = [path for path in rentals if path in touched or path not in pieces]
    gone = read(APPENDED_SCHEMA, touched).where(named).select("rental_id")
    rest = store.write("rental", read(INPUT_SCHEMAS["rental"], rewritten).join(gone, "rental_id", "left_anti"))
    return {APPENDED: appended, "rental": [rest, *(path for path in rentals if path not in rewritten)]}


def withdraw_batches(store: TableStore, batch_ids: Collection[int]) -> Version:
    """Remove every row of these insert batches and bring all four derived tables to the state without them.

    All deliveries of a batch go; every other rental keeps its id.  Rentals and tables are
    published together, so no reader sees old ones beside new ones.  Batches that were
    never loaded change nothing.  A withdrawn batch may be appended again, under a
    load id of its own: the id of its first load stays known.
    """
    version = store.latest()
    remaining = _without_batches(store, version, batch_ids)
    if not remaining:
        return version
    version = store.staged(version, replace=remaining)
    version = store.staged(version, **refresh_labelled(store, version))
    detailed = store.write("detailed_report", detailed_report_from_stored(store.read(LABELLED, version), store.read(PREFERRED, version)))
    reports = {"detailed_report": detailed, **write_kept_summary(store, summary_report(store.read_path(detailed)))}
    return store.publish(store.staged(version, replace=reports, schemas={"summary_report": SUMMARY_REPORT_SCHEMA}))
