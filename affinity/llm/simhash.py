"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most d bits are both within half of d of
some fingerprint between them.  So each distinct fingerprint is sent to every
value in the ball of half that radius around it, and only fingerprints that
meet at a value are compared.  A value can be met by no more fingerprints than
its ball holds (65 for d = 2), whatever the data, and copies were merged before,
so no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.llm.components import components
from affinity.llm.texts import batches_of, documents_of, read_table, word_runs, written

BITS = 64
SEED = 42
_FINGERPRINTS = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a lower-cased UTF-8 text: bit i is 1 if it is set in over half the shingle hashes.

    A text with fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    ones, total, words = np.zeros(BITS, np.int64), 0, []
    for words in word_runs(text, shingle_words - 1):
        joined = b" ".join(words)
        ends = list(accumulate(map(len, words), lambda end, size: end + size + 1)) if words else []
        starts = [0, *(end + 1 for end in ends)]
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :])]
        ones += _bit_counts(np.array(hashes, np.uint64))
        total += len(hashes)
    if not total and words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int.from_bytes(bits.tobytes(), "little")


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set.  Groups of 255 are summed in single bytes first."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, "<u8")
    padded[: len(hashes)] = hashes
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the 64 bits are held in a signed bigint."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = lambda value: value - (1 << BITS) if value >> (BITS - 1) else value
        made = ((doc_id, signed(fingerprint(text.lower(), shingle_words))) for doc_id, text in documents_of(batches))
        return batches_of(made, _FINGERPRINTS, 10_000)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, "doc_id bigint, fingerprint bigint")


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints reachable by steps of at most ``max_bits`` bits.

    Everything that meets at a value is linked to one member near it, which
    connects the same fingerprints as all their pairs would.  With an odd
    ``max_bits`` one side goes a bit further than the other; a link needs a
    member of the nearer kind, and that member is taken as the centre.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = [sum(1 << bit for bit in bits) for size in range(far + 1) for bits in combinations(range(BITS), size)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    balls = distinct.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("mask")).select(
        "fingerprint",
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"),
        (F.bit_count("mask") > near).alias("further"),
    )
    met = Window.partitionBy("value").orderBy("further", "fingerprint").rowsBetween(Window.unboundedPreceding, 0)
    centred = balls.select(F.col("fingerprint").alias("a"), F.first("fingerprint").over(met).alias("b"))
    return centred.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``max_bits`` bits.  Null and empty texts have fingerprint
    zero and link like any other.  Rows without a doc_id take part, but never
    name a component that has other members.  Repeated rows stay repeated.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(close_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, columns unchanged.

    A doc_id that occurs on several rows is kept once.  Rows without a doc_id
    cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
