"""Words, rolling window hashes and scratch tables shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  On UTF-8 bytes that is what ``bytes.split()``
yields, and ``bytes.lower()`` folds A-Z only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from affinity.session import new_work_dir

BLOCK_BYTES = 1 << 20
REMEMBERED_WORDS = 300_000

_SPACE = re.compile(rb"[ \t-\r]")
_FACTOR = 0xD6E8FEB86659FD93
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps do not recompute it."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_runs(text: bytes, overlap: int = 0) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte at a time.

    Each run starts with the last ``overlap`` words of the one before, so every
    window of ``overlap + 1`` words lies whole in exactly one run.
    """
    at, carried = 0, []
    while at < len(text):
        end = at + BLOCK_BYTES
        cut = _SPACE.search(text, end) if end < len(text) else None
        end = cut.start() if cut else len(text)
        words = carried + text[at:end].split()
        yield words
        carried = words[-overlap:] if overlap else []
        at = end


class WordHashes(dict):
    """64-bit hashes of words; remembers the ones met so far, up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of_text(self, text: bytes) -> np.ndarray:
        runs = [np.fromiter(map(self.__getitem__, words), np.uint64, len(words)) for words in word_runs(text)]
        return np.concatenate(runs) if runs else np.empty(0, np.uint64)


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` consecutive values, in order.

    A polynomial rolling hash modulo 2**64: prefix sums give every window in a
    constant number of vector operations, whatever its length.
    """
    if len(values) < length:
        return np.empty(0, np.uint64)
    powers, inverses = _powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, dtype=np.uint64, out=sums[1:])
    hashes = (sums[length:] - sums[:-length]) * inverses[: len(values) - length + 1]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_FACTOR)


_known_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    global _known_powers
    if len(_known_powers[0]) < count:
        size = 1 << (count - 1).bit_length()
        made = []
        for factor in (_FACTOR, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _known_powers = (made[0], made[1])
    return _known_powers[0][:count], _known_powers[1][:count]


def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
    """(id, UTF-8 text) of each row of two-column batches; a null text counts as empty."""
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for doc_id, text in zip(batch.column(0).to_pylist(), texts, strict=True):
            yield doc_id, text.as_py() or b""


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(values), field.type) for values, field in zip(zip(*rows), schema)], schema=schema)
