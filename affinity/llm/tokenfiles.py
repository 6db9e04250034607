"""Token files: Parquet with one list of ids per document, in ascending doc_id order.

Ids are dictionary-encoded where a row group repeats them and delta-encoded
otherwise.  Row groups and pages are kept small and carry an index of their
smallest and largest doc_id, so a reader of a few documents, or of the lengths
alone, fetches only those pages.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from affinity.llm.bpe import codec
from affinity.llm.texts import documents_of, read_table
from affinity.session import new_work_dir

END_OF_DOCUMENT = 0
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}
_TOKENS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])


def write_token_files(docs: DataFrame, definition: str, path: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode every row of ``docs`` and write the ids, with ``end`` after each document, under ``path``.

    Files hold ascending, non-overlapping ranges of doc_id; null ids come first.
    Texts are ordered before they are encoded, since they are encoded once then.
    A null or empty text has the end id alone.  No documents give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        closing = np.array([end], "<u4").tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids = [own.encode(text.decode()) + closing for _, text in documents_of([part])]
                bounds = np.cumsum([0, *(len(x) // 4 for x in ids)])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.record_batch([part.column(0), pa.array(np.diff(bounds)), lists], schema=_TOKENS)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = ordered.mapInArrow(encoded, "doc_id bigint, n_tokens bigint, ids array<int>")
    tokens.write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids)``, of the documents from ``first`` to ``last`` if given.

    Select only the columns needed: lengths are read without touching the ids.
    """
    tokens = spark.read.schema("doc_id bigint, n_tokens bigint, ids array<int>").parquet(path)
    if first is not None:
        tokens = tokens.where(F.col("doc_id") >= first)
    return tokens if last is None else tokens.where(F.col("doc_id") <= last)


def document_starts(spark: SparkSession, path: str, *more: Column | str) -> DataFrame:
    """``(doc_id, start)`` and the columns ``more``; ``start`` is the number of ids in all documents before.

    Without ``more`` only lengths are read.  Running sums stay within one file, in
    the order of its rows; the totals of the files before it, one row for each
    file, are added after.
    """
    tokens = read_token_files(spark, path).withColumns({"file": F.col("_metadata.file_path"), "row": F.col("_metadata.row_index")})
    files = tokens.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    before = Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    listed = tokens.select("doc_id", "file", "row", F.col("n_tokens").alias("length"), *more)
    summed = listed.withColumn("inside", F.coalesce(F.sum("length").over(within), F.lit(0))).join(offsets, "file")
    start = (F.col("offset") + F.col("inside")).alias("start")
    return summed.select("doc_id", start, *listed.columns[4:])


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each document's ids as little-endian 32-bit integers."""
    bounds, values = ids.offsets.to_numpy().tolist(), ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to token files, then list position, length and checksum as read back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_work_dir(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), definition, path)
    return document_starts(spark, path, "n_tokens", ids_crc32("ids").alias("ids_crc32"))
