"""Build and refresh the four derived tables through a :class:`TableStore`.

* :func:`attach_inputs` records the input tables' locations in the store.
* :func:`full_build` drops the derived tables, then writes the labelled
  rentals and favourites from the inputs, creates the summary table empty,
  and writes the detailed report from the two *stored* tables.
* :func:`refresh_reports` rebuilds the detailed report from the stored
  labelled rentals and favourites only (input changes since then do not
  show) and then the summary report from it.
* :func:`refresh_summary_on_detail` rebuilds the summary from the stored detailed report.

The detailed and summary reports of one refresh are published together: if
the summary write is rejected (a value over its declared string limit) or a
count overflows, neither table is replaced and the previous version stays.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.functions.columns import guard_lengths
from affinity.operators.reports import detailed_report_from_stored, summary_report
from affinity.plans.store import TableStore, Version
from affinity.schemas import (
    DERIVED_TABLES,
    INPUT_SCHEMAS,
    INPUT_TABLES,
    SUMMARY_LIMITS,
    SUMMARY_REPORT_SCHEMA,
)
from affinity.sources.inputs import Inputs, read_input, table_path

LIMIT_MARKER = "value too long for summary_report"


class SummaryLimitExceeded(RuntimeError):
    """A summary value is longer than its declared limit; the write was rejected."""


@dataclass
class WriteOutcome:
    """Rows a refresh produced, and whether they were published."""

    rows: DataFrame
    published: bool
    error: str | None = None


def attach_inputs(store: TableStore, folder: str, tables: list[str] | None = None) -> Version:
    """Record the input tables of ``folder`` in the store, after checking their schemas."""
    replace: dict[str, str] = {}
    schemas: dict[str, T.StructType] = {}
    for name in tables or INPUT_TABLES:
        path = table_path(folder, name)
        read_input(store.spark, path, name)
        replace[name] = path
        schemas[name] = INPUT_SCHEMAS[name]
    return store.commit(replace=replace, schemas=schemas)


def replace_input(store: TableStore, table: str, df: DataFrame) -> Version:
    """Publish a new version of an input table (for example a changed customer dimension)."""
    return store.commit(replace={table: df.select(*[f.name for f in INPUT_SCHEMAS[table].fields])})


def inputs_from_store(store: TableStore, version: Version | None = None) -> Inputs:
    """The input tables as of ``version`` (default: the newest)."""
    version = version or store.latest()
    frames = {name: store.read(name, version) for name in INPUT_TABLES if name != "rental_appends" and store.has(name, version)}
    if store.has("rental_appends", version):
        frames["rental_appends"] = store.read("rental_appends", version)
    return Inputs(**frames)


def _guarded_summary(summary: DataFrame) -> DataFrame:
    checks = dict(zip(SUMMARY_LIMITS, guard_lengths(SUMMARY_LIMITS, "summary_report")))
    return summary.select(*[checks.get(name, F.col(name)) for name in summary.columns])


def _is_limit_error(exc: Exception) -> bool:
    return LIMIT_MARKER in str(exc)


def write_summary(store: TableStore, summary: DataFrame) -> str:
    """Write summary rows under the declared string limits; raise :class:`SummaryLimitExceeded` if one is broken.

    A first pass looks for an offending value (a cheap scan at customer
    grain), so a rejected write never launches tasks that fail and get
    retried; the guard inside the write remains as a backstop.
    """
    from affinity.operators.analysis import validate_summary_limits

    offending = validate_summary_limits(summary).first()
    if offending is not None:
        raise SummaryLimitExceeded(
            f"value too long for summary_report.{offending.column_name} "
            f"(customer {offending.customer_id}: {offending.value_length} > {offending.max_length} characters)"
        )
    try:
        return store.write("summary_report", _guarded_summary(summary))
    except PySparkException as exc:
        if _is_limit_error(exc):
            raise SummaryLimitExceeded(str(exc).splitlines()[0]) from None
        raise


def create_empty_summary(store: TableStore) -> str:
    """An empty summary table with its declared columns."""
    empty = store.spark.createDataFrame([], SUMMARY_REPORT_SCHEMA)
    return store.write("summary_report", empty)


def full_build(store: TableStore) -> DataFrame:
    """Drop the derived tables, rebuild all four, and return the detailed report as read back."""
    from affinity.plans.labelled import refresh_labelled

    changes = refresh_labelled(store, store.commit(drop=DERIVED_TABLES))
    built = changes["replace"]
    detailed = detailed_report_from_stored(
        store.read_path(built["customer_rental_categories"]), store.read_path(built["preferred_category"])
    )
    built |= {"summary_report": create_empty_summary(store), "detailed_report": store.write("detailed_report", detailed)}
    version = store.commit(**changes, schemas={"summary_report": SUMMARY_REPORT_SCHEMA})
    return store.read("detailed_report", version)


def refresh_reports(store: TableStore) -> WriteOutcome:
    """Rebuild the detailed report from the stored tables, then the summary from it.

    Returns the new summary rows.  When the summary write is rejected, neither
    report is replaced and the outcome says why; the rows are returned either way.
    """
    version = store.latest()
    detailed = detailed_report_from_stored(
        store.read("customer_rental_categories", version), store.read("preferred_category", version)
    )
    detailed_path = store.write("detailed_report", detailed)
    return _publish_summary(store, detailed_path, replace_detailed=True)


def refresh_summary_on_detail(store: TableStore) -> WriteOutcome:
    """Rebuild the whole summary from the stored detailed report."""
    version = store.latest()
    return _publish_summary(store, version.tables["detailed_report"][0], replace_detailed=False)


def write_kept_summary(store: TableStore, summary: DataFrame) -> dict[str, str]:
    """Write the summary without customers that break its limits, and those customers' offending values apart.

    Returns the written folders of ``summary_report`` and ``summary_quarantine``, to be published together.
    """
    from affinity.operators.analysis import validate_summary_limits

    quarantine = store.write("summary_quarantine", validate_summary_limits(summary))
    offending = store.read_path(quarantine).select("customer_id").distinct()
    kept = summary.join(offending, "customer_id", "left_anti")
    return {"summary_report": store.write("summary_report", _guarded_summary(kept)), "summary_quarantine": quarantine}


def summary_quarantine_refresh(store: TableStore) -> DataFrame:
    """Rebuild both reports from the stored tables and always publish them; return the stored summary.

    Customers whose values are too long for the summary are left out of it and
    listed in ``summary_quarantine``, which is replaced at each refresh.
    """
    version = store.latest()
    detailed = detailed_report_from_stored(
        store.read("customer_rental_categories", version), store.read("preferred_category", version)
    )
    detailed_path = store.write("detailed_report", detailed)
    written = write_kept_summary(store, summary_report(store.read_path(detailed_path)))
    version = store.commit(
        replace={"detailed_report": detailed_path, **written}, schemas={"summary_report": SUMMARY_REPORT_SCHEMA}
    )
    return store.read("summary_report", version)


def _publish_summary(store: TableStore, detailed_path: str, replace_detailed: bool) -> WriteOutcome:
    spark = store.spark
    rows = summary_report(store.read_path(detailed_path))
    try:
        summary_path = write_summary(store, rows)
    except SummaryLimitExceeded as exc:
        return WriteOutcome(rows, False, str(exc))
    replace = {"summary_report": summary_path}
    schemas = {"summary_report": SUMMARY_REPORT_SCHEMA}
    if replace_detailed:
        replace["detailed_report"] = detailed_path
        schemas["detailed_report"] = store.schema_of(detailed_path)
    version = store.commit(replace=replace, schemas=schemas)
    return WriteOutcome(store.read("summary_report", version), True)


def stored_schema(store: TableStore, table: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(store.latest().schemas[table]))
