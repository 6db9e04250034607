"""Removal of long passages that an earlier document already has.

A difference cover is a small set of remainders modulo a period in which every
difference occurs.  Two equal passages, wherever they start, then have a position
in common where both stand on the cover.  So only windows at cover positions are
hashed and compared across documents (about one in five); any match of
:data:`WINDOW_WORDS` words holds such a shared anchor.  Documents with shared
anchors extend them to the full windows around, and only those are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from affinity.llm.texts import WordHashes, batches_of, documents_of, read_table, window_hashes, word_runs

WINDOW_WORDS = 50
# Every difference modulo 31 occurs between two of these remainders.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
CHUNK_WORDS = 1_000_000

_ON_COVER = np.isin(np.arange(PERIOD), COVER)
_TEXTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])
_KEYS = pa.schema([("hash", pa.int64()), ("doc_id", pa.int64()), ("salt", pa.int64())])
_KEYS_SQL = "hash bigint, doc_id bigint, salt bigint"


def _anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the cover and the hashes of the windows there; none in texts shorter than a full window."""
    if len(hashes) < WINDOW_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    windows = window_hashes(hashes, ANCHOR_WORDS)
    at = np.flatnonzero(np.resize(_ON_COVER, len(windows)))
    return at, windows[at]


def _near_anchors(hashes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Starts of the full windows that hold a shared anchor."""
    at, anchors = _anchors(hashes)
    at = at[np.isin(anchors, shared)]
    count = len(hashes) - WINDOW_WORDS + 1
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, np.clip(at - (WINDOW_WORDS - ANCHOR_WORDS), 0, count), 1)
    np.add.at(steps, np.clip(at + 1, 0, count), -1)
    return np.flatnonzero(np.cumsum(steps[:-1]))


def _keyed(documents: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """``(hash, doc_id, salt)`` rows, gathered over about a million words.

    If documents gathered together share a hash, only the one with the smallest
    id goes on to be compared with the rest of the corpus (salt 0).  The others
    already know that an earlier document has it; their rows, and a second one
    for the first document, carry a salt of their own and spread over all
    partitions.  So a passage in a third of the corpus makes no hot key.
    """
    held: list[tuple[int, np.ndarray]] = []
    size = 0
    for doc_id, hashes in documents:
        held.append((doc_id, np.unique(hashes)))
        size += len(hashes)
        if size >= CHUNK_WORDS:
            yield from _told_apart(held)
            held, size = [], 0
    yield from _told_apart(held)


def _told_apart(held: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    if not held:
        return
    hashes = np.concatenate([part for _, part in held])
    ids = np.repeat(np.array([doc_id for doc_id, _ in held], np.int64), [len(part) for _, part in held])
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    opens = np.ones(len(hashes), bool)
    opens[1:] = hashes[1:] != hashes[:-1]
    again = ids != ids[np.maximum.accumulate(np.where(opens, np.arange(len(ids)), 0))]
    followed = np.zeros(len(hashes), bool)
    followed[:-1] = again[1:] & ~again[:-1]
    salts = np.where(again, np.abs(ids) + 1, 0)
    for chosen, salt in ((slice(None), salts), (followed, np.full(int(followed.sum()), -1))):
        columns = [hashes[chosen].view(np.int64), ids[chosen], salt]
        for start in range(0, len(columns[0]), 50_000):
            yield pa.record_batch([pa.array(column[start : start + 50_000]) for column in columns], schema=_KEYS)


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """``(doc_id, hashes)``: the anchors of a document that another document has too."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        return _keyed((doc_id, _anchors(known.of_text(text))[1]) for doc_id, text in documents_of(batches))

    alike = Window.partitionBy("hash", "salt").orderBy("doc_id")
    met = F.lag("doc_id").over(alike).isNotNull() | F.lead("doc_id").over(alike).isNotNull()
    shared = docs.mapInArrow(rows, _KEYS_SQL).withColumn("met", met).where("met or salt <> 0")
    return shared.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def _earlier_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, hashes)``: the full windows of a document that one with a smaller id has too."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()

        def windows():
            for doc_id, text, shared in _with_hashes(batches):
                hashes = known.of_text(text)
                yield doc_id, window_hashes(hashes, WINDOW_WORDS)[_near_anchors(hashes, shared)]

        return _keyed(windows())

    near = docs.join(_shared_anchors(docs), "doc_id").select("doc_id", "text", "hashes").mapInArrow(rows, _KEYS_SQL)
    alike = Window.partitionBy("hash", "salt").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    first = near.withColumn("first", F.first("doc_id").over(alike))
    return first.where("first < doc_id or salt > 0").groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def _with_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    for batch in batches:
        for (doc_id, text), hashes in zip(documents_of([batch]), batch.column(2), strict=True):
            listed = hashes.values.to_numpy().view(np.uint64) if hashes.is_valid else np.empty(0, np.uint64)
            yield doc_id, text, listed


def covered_words(hashes: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """For each word, whether it lies in a full window with one of the ``repeated`` hashes."""
    steps = np.zeros(len(hashes) + 1, np.int64)
    if len(repeated):
        at = np.flatnonzero(np.isin(window_hashes(hashes, WINDOW_WORDS), repeated))
        steps[at] += 1
        steps[at + WINDOW_WORDS] -= 1
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` of every row; ``kept`` joins the words left by one space, as bytes.

    A word goes if it lies in a window of :data:`WINDOW_WORDS` words that also
    starts in a document with a smaller doc_id, judged on the texts as they came.
    Null texts have no words.  Rows without a doc_id keep all
    words and remove none elsewhere; rows that share a doc_id count as one document.
    """
    # Leaves a bigint column as it is, so both joins by doc_id share one shuffle of the texts; a cast would rename it.
    texts = docs.to(_TEXTS)
    numbered = texts.where("doc_id is not null")
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()

        def left():
            for doc_id, text, repeated in _with_hashes(batches):
                gone = covered_words(known.of_text(text), repeated) if len(repeated) else None
                words = [word for run in word_runs(text) for word in run]
                kept = words if gone is None else [word for word, out in zip(words, gone.tolist()) if not out]
                yield doc_id, len(words), len(words) - len(kept), b" ".join(kept)

        return batches_of(left(), schema, 200)

    marked = numbered.join(_earlier_windows(numbered), "doc_id", "left").select("doc_id", "text", "hashes")
    others = texts.where("doc_id is null").withColumn("hashes", F.lit(None).cast("array<bigint>"))
    return marked.unionByName(others).mapInArrow(rows, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many go as repeats of earlier documents, and a digest of the rest."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
