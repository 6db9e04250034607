"""Hand the summary report and favourite alerts to the mailing system as delimited text files.

Each export goes to a new folder.  Spark writes the part files and its own
commit marker; the export then adds ``_EXPORT_COMPLETE`` naming the row
count, so a consumer that waits for that file never reads a partial export.
Values are written unchanged: surrounding spaces are kept, non-ASCII text is
UTF-8, and NULL is an empty field (an empty string is written as ``""``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from affinity.plans import fs
from affinity.schemas import EXPORTED_ALERT_SCHEMA, SUMMARY_REPORT_SCHEMA

COMPLETE_MARKER = "_EXPORT_COMPLETE"
# Marker the reader substitutes for a quoted empty field, so an empty string
# stays apart from NULL (an unquoted empty field).
_EMPTY_MARK = "\u0000empty\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quoteAll": "false",
    "escape": '"',
}


def export_rows(rows: DataFrame, folder: str, schema: StructType = SUMMARY_REPORT_SCHEMA) -> str:
    """Write the ``schema`` columns of ``rows`` to ``folder`` (which must not exist) and mark it complete."""
    rows.select(*[f.name for f in schema.fields]).write.options(**_CSV_OPTIONS).mode("errorifexists").csv(folder)
    spark = rows.sparkSession
    count = _reader(spark, schema).csv(folder).count()
    fs.write_text(spark, f"{folder}/{COMPLETE_MARKER}", f"rows={count}\n")
    return folder


def read_rows(spark: SparkSession, folder: str, schema: StructType = SUMMARY_REPORT_SCHEMA) -> DataFrame:
    """Read a completed export back with the types of ``schema``."""
    return read_folders(spark, [folder], schema)


def read_folders(spark: SparkSession, folders: list[str], schema: StructType, source: str | None = None) -> DataFrame:
    """Read several completed exports of one schema as one DataFrame (one scan over all their files).

    ``source`` names a column to add that holds the name of each row's folder.
    """
    for folder in folders:
        if not fs.exists(spark, f"{folder}/{COMPLETE_MARKER}"):
            raise FileNotFoundError(f"export {folder} is not complete")
    named = [F.element_at(F.split("_metadata.file_path", "/"), -2).alias(source)] if source else []
    if not folders:
        return spark.createDataFrame([], schema).select("*", *(F.lit("").alias(source) for _ in named))
    raw = _reader(spark, schema).csv(folders)
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in schema.fields
    ], *named)


def export_summary(summary: DataFrame, folder: str) -> str:
    """Write ``summary`` to ``folder`` (which must not exist) and mark it complete."""
    return export_rows(summary, folder, SUMMARY_REPORT_SCHEMA)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed summary export back with the summary report's types."""
    return read_rows(spark, folder, SUMMARY_REPORT_SCHEMA)


# Folder names of alert exports: one per micro-batch attempt.
_ALERT_FOLDER = "alerts-{epoch:09d}-attempt-{attempt:03d}"


def export_alerts(alerts: DataFrame, root: str, epoch: int) -> str:
    """Export one micro-batch's alerts under ``root`` in a folder no earlier attempt used.

    A micro-batch replayed after a failure writes a new attempt folder
    rather than replacing an earlier one; readers take the first complete
    attempt of each micro-batch (all attempts hold the same rows).
    """
    spark = alerts.sparkSession
    prefix = f"alerts-{epoch:09d}-attempt-"
    used = [n for n in fs.list_names(spark, root) if n.startswith(prefix)]
    attempt = 1 + max((int(n[len(prefix):]) for n in used), default=0)
    return export_rows(alerts, f"{root}/{_ALERT_FOLDER.format(epoch=epoch, attempt=attempt)}", EXPORTED_ALERT_SCHEMA)


def completed_alert_exports(spark: SparkSession, root: str) -> list[str]:
    """The first complete attempt folder of every exported micro-batch, in micro-batch order."""
    first: dict[str, str] = {}
    for name in sorted(fs.list_names(spark, root)):
        if name.startswith("alerts-") and fs.exists(spark, f"{root}/{name}/{COMPLETE_MARKER}"):
            first.setdefault(name.split("-attempt-")[0], f"{root}/{name}")
    return [first[k] for k in sorted(first)]


def read_alert_exports(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that hold after all complete exports under ``root``, one attempt per micro-batch.

    A later micro-batch may change or withdraw the alert of a batch and customer.
    """
    rows = read_folders(spark, completed_alert_exports(spark, root), EXPORTED_ALERT_SCHEMA, source="folder")
    alert = F.struct(*(field.name for field in EXPORTED_ALERT_SCHEMA))
    newest = rows.groupBy("batch_id", "customer_id").agg(F.max_by(alert, "folder").alias("alert")).select("alert.*")
    return newest.where("not withdrawn").drop("withdrawn")


def _reader(spark: SparkSession, schema: StructType = SUMMARY_REPORT_SCHEMA):
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .schema(schema)
    )
