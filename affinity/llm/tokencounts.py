"""Token counts from flat token files: ids one after another, without an index.

Only the end id tells where a document ends.  Files are cut into byte ranges that
are searched for it in parallel.  A document that lies across several ranges is
joined by running totals over the ranges of its file.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.llm.bpe import codec
from affinity.llm.texts import batches_of, documents_of, read_table, written
from affinity.session import new_work_dir

END_TOKEN = "<|endoftext|>"
RANGE_BYTES = 8 << 20
MOST_TASKS = 10_000

_PLACES = pa.schema([("file", pa.string()), ("place", pa.int64()), ("doc_id", pa.int64())])
_RANGES = pa.schema([("file", pa.string()), ("first", pa.int64())])
_SCANNED = pa.schema([("file", pa.string()), ("first", pa.int64()), ("counts", pa.list_(pa.int32())), ("closed", pa.int64())])


def id_layout(definition: str) -> tuple[int, str]:
    """The end id of a tokenizer definition, which no text is encoded to, and the smallest type that holds every id."""
    tokenizer = json.loads(definition)
    end = next(token["id"] for token in tokenizer["added_tokens"] if token["content"] == END_TOKEN)
    return end, "<u2" if max(end, *tokenizer["model"]["vocab"].values()) < 1 << 16 else "<u4"


def write_flat_files(docs: DataFrame, definition: str, path: str) -> DataFrame:
    """Encode every row of ``docs`` into flat files under ``path``; returns ``(file, place, doc_id)``.

    Each task writes one file, with the end id after each document.  ``place``
    numbers a file's documents from 0.  Files of tasks that were repeated are not
    in the result.  Executors reach ``path`` through Arrow's file systems.
    """
    end, kind = id_layout(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, name = codec(shared.value), f"{uuid.uuid4().hex}.ids"
        closing = np.array([end], "<u4").tobytes()
        store, folder = FileSystem.from_uri(path)
        store.create_dir(folder)

        def places():
            with store.open_output_stream(f"{folder}/{name}", buffer_size=1 << 20) as file:
                for place, (doc_id, text) in enumerate(documents_of(batches)):
                    file.write(np.frombuffer(own.encode(text.decode()) + closing, "<u4").astype(kind).tobytes())
                    yield name, place, doc_id

        return batches_of(places(), _PLACES)

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encoded, "file string, place bigint, doc_id bigint")
    return written(rows, "token-places")


def count_tokens(files: DataFrame, path: str, end: int, kind: str) -> DataFrame:
    """``(file, place, n_tokens)`` of each document in the flat ``files(file)`` under ``path``, end ids not counted.

    Raises if a file doesn't close with the end id, since its last document is cut off then.
    """
    width = np.dtype(kind).itemsize
    step = max(1, RANGE_BYTES // width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(path)
        names = (name for batch in batches for name in batch.column(0).to_pylist())
        sized = ((name, store.get_file_info(f"{folder}/{name}").size) for name in names)
        return batches_of(((name, first) for name, size in sized for first in range(0, -(-size // width), step)), _RANGES)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(path)

        def ranges():
            for batch in batches:
                for name, first in zip(*(column.to_pylist() for column in batch.columns)):
                    with store.open_input_file(f"{folder}/{name}") as file:
                        file.seek(first * width)
                        ids = np.frombuffer(file.read(step * width), kind)
                        last = file.tell() == file.size()
                    ends = np.flatnonzero(ids == end)
                    if last and ids[-1] != end:
                        raise ValueError(f"{name} doesn't close with the end id {end}")
                    yield name, first, np.diff(ends, prepend=-1) - 1, first + int(ends[-1]) + 1 if len(ends) else None

        return batches_of(ranges(), _SCANNED, 1)

    ranges = written(files.mapInArrow(cut, "file string, first bigint"), "token-ranges")
    dealt = ranges.repartition(min(MOST_TASKS, max(1, ranges.count())))
    found = dealt.mapInArrow(scanned, "file string, first bigint, counts array<int>, closed bigint")
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    joined = found.select(
        "file",
        "counts",
        F.coalesce(F.sum(F.size("counts")).over(before), zero).alias("places"),
        (F.col("first") - F.coalesce(F.max("closed").over(before), zero)).alias("carried"),
    )
    listed = joined.select("file", "places", "carried", F.posexplode("counts").alias("at", "count"))
    carried = F.when(F.col("at") == 0, F.col("carried")).otherwise(zero)
    return listed.select("file", (F.col("places") + F.col("at")).alias("place"), (F.col("count") + carried).alias("n_tokens"))


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens)`` of every document, counted in flat token files written from the texts."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_work_dir(spark, "flat-tokens")
    return counted_documents(read_table(spark, folder, "documents"), definition, path)


def counted_documents(docs: DataFrame, definition: str, path: str) -> DataFrame:
    """``(doc_id, n_tokens)`` of every row of ``docs``, whose flat files are written under ``path``.  A null or empty text has none."""
    places = write_flat_files(docs, definition, path)
    counts = count_tokens(places.select("file").distinct(), path, *id_layout(definition))
    # The counts are exploded from few rows, so their measured size says nothing: they must not be broadcast.
    return places.join(counts.hint("merge"), ["file", "place"], "left").select("doc_id", "n_tokens")
