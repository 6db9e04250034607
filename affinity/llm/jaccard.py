"""Documents that share most of their word shingles, found exactly.

Two sets of shingles with a Jaccard similarity of 0.8 or more differ in few members
for their size.  Hashes of shingles are cut into more equal segments than that number,
so some segments must agree whole, and a document is looked up by those.

* Sizes fall into bands by powers of two.  Each band has its own number of segments, half
  as many again as the largest difference between partners.  A set also takes part in
  the band below if a partner can lie there.
* Since more segments must agree than one, the dearest may be left out: those that many
  documents of a sample have, then those with the fewest shingles.  Both documents of a
  pair judge a segment alike, so the cheapest one that agrees is kept by both.
* Sets so small that they can differ in one member only are looked up whole and with each
  member left out.

Documents that meet are compared in full.  First each is compared with one that all of
its segment's documents are compared with; most links fall inside the groups found so.
Then only pairs of different groups are left, and a parity sketch, which never
overstates a difference, rules out nearly all that aren't similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.llm.components import components
from affinity.llm.texts import WordHashes, documents_of, read_table, window_hashes, written

SHINGLE_WORDS = 5
PERCENT = 80
SAMPLE_DOCUMENTS = 20_000
MOST_FREQUENT = 200_000
SKETCH_BITS = 2048

_MIXED = np.uint64(0x9E3779B97F4A7C15)
_NONE = (np.empty(0, np.uint64), np.empty(0, np.int64))


def shingle_set(text: bytes, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a lower-cased text; fewer words count as one shingle."""
    words = known.of_text(text)
    return np.unique(window_hashes(words, max(1, min(SHINGLE_WORDS, len(words)))))


def most_different(one: int, other: int) -> int:
    """In how many members sets of these sizes can differ at most and still be similar."""
    return (one + other) * (100 - PERCENT) // (100 + PERCENT)


def _mixed(sums: np.ndarray, band: int, segments: np.ndarray | int) -> np.ndarray:
    salted = (sums + np.uint64(band << 40) + np.asarray(segments, np.uint64)) * _MIXED
    return (salted ^ (salted >> np.uint64(29))) * _MIXED


def _segments(members: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Signature and size of each of a band's segments."""
    largest = (2 << band) - 1
    count = 3 * (most_different(largest, largest * 100 // PERCENT) + 1) // 2
    bounds = np.array([(k << 64) // count for k in range(1, count)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(members, bounds), [len(members)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(members, dtype=np.uint64)])
    return _mixed(sums[cuts[1:]] - sums[cuts[:-1]], band, np.arange(count)), np.diff(cuts)


def _bands(size: int) -> Iterator[tuple[int, int]]:
    """The bands in which a set of this size can have partners, with the largest difference to one there."""
    own = max(1, size).bit_length() - 1
    if different := most_different(size, size * 100 // PERCENT):
        yield own, different
    below = (1 << own) - 1
    if below * 100 >= size * PERCENT and (different := most_different(size, below)):
        yield own - 1, different


def signatures(members: np.ndarray, frequent: tuple[np.ndarray, np.ndarray] = _NONE, every: bool = False) -> np.ndarray:
    """What a set is looked up by.

    ``frequent`` has sorted signatures and how often a sample has them.  With ``every``,
    no segment is left out.
    """
    found = []
    for band, different in _bands(len(members)):
        largest = (2 << band) - 1
        if most_different(largest, largest * 100 // PERCENT) == 1:
            total = members.sum(dtype=np.uint64)
            found.append(_mixed(np.append(total - members, total), band, 0))
            continue
        values, sizes = _segments(members, band)
        if not every:
            often = np.zeros(len(values), np.int64)
            if len(frequent[0]):
                at = np.searchsorted(frequent[0], values).clip(max=len(frequent[0]) - 1)
                often = np.where(frequent[0][at] == values, frequent[1][at], 0)
            values = values[np.lexsort((values, -sizes, often))[: different + 1]]
        found.append(values)
    return np.concatenate(found) if found else _NONE[0]


def _sketch(members: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of members has hash i: two sketches differ in no more bits than the sets in members."""
    odd = np.bincount((members % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Signatures that several documents of a sample of about :data:`SAMPLE_DOCUMENTS` have.

    They decide only which segments are looked up, never which documents are similar.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))).select("text").distinct()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            texts = ((text.as_py() or b"").lower() for text in batch.column(0).cast(pa.binary()))
            found = [signatures(shingle_set(text, known), every=True) for text in texts]
            yield pa.record_batch([pa.array(np.concatenate([_NONE[0], *found]).view(np.int64))], ["value"])

    counts = drawn.mapInArrow(rows, "value bigint").groupBy("value").count().where("count > 2")
    held = counts.orderBy(F.desc("count"), "value").limit(MOST_FREQUENT).toPandas().sort_values("value")
    values = held["value"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], held["count"].to_numpy(np.int64)[order]


_MARKED = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("size", pa.int64()), ("node", pa.int64()), ("signatures", pa.list_(pa.int64()))])
_SKETCH = [f"sketch{k}" for k in range(SKETCH_BITS // 64)]


def _marked(docs: DataFrame) -> DataFrame:
    """``(doc_id, row, size, node, signatures)`` of every row; ``node`` identifies its set and is null for an empty one.

    Of equal sets in a task, only one carries the signatures.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(docs))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, met = WordHashes(), set()
        for batch in batches:
            made = []
            for (doc_id, text), row in zip(documents_of([batch]), batch.column(2).to_pylist(), strict=True):
                members = shingle_set(text.lower(), known)
                if not len(members):
                    made.append((doc_id, row, 0, None, None))
                    continue
                node = int(np.uint64(xxhash.xxh64_intdigest(members.tobytes())).view(np.int64))
                made.append((doc_id, row, len(members), node, None if node in met else signatures(members, shared.value).view(np.int64)))
                met.add(node)
            if len(met) > 1_000_000:
                met.clear()
            yield pa.record_batch([pa.array(list(column), field.type) for column, field in zip(zip(*made), _MARKED)], schema=_MARKED)

    return docs.mapInArrow(rows, "doc_id bigint, row bigint, size bigint, node bigint, signatures array<bigint>")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(node, size, members, sketch0, ...)`` of the sets at ``wanted(row)``."""
    schema = pa.schema([("node", pa.int64()), ("size", pa.int64()), ("members", pa.list_(pa.int64())), *((name, pa.int64()) for name in _SKETCH)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for _, text in documents_of(batches):
            members = shingle_set(text.lower(), known)
            node = np.uint64(xxhash.xxh64_intdigest(members.tobytes())).view(np.int64)
            row = [[node], [len(members)], [members.view(np.int64)], *([part] for part in _sketch(members))]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(row, schema)], schema=schema)

    kinds = ", ".join(["node bigint, size bigint, members array<bigint>", *(f"{name} bigint" for name in _SKETCH)])
    found = docs.join(wanted, "row", "left_semi").select("doc_id", "text").mapInArrow(rows, kinds)
    return written(found, "shingle-sets")


def _may_be_similar(one: str, other: str) -> Column:
    """Whether sizes and sketches allow two sets to be similar."""
    a, b = (lambda name, side=side: F.col(f"{side}.{name}") for side in (one, other))
    bits = reduce(add, (F.bit_count(a(name).bitwiseXOR(b(name))) for name in _SKETCH))
    sizes = (a("size") * 100 >= b("size") * PERCENT) & (b("size") * 100 >= a("size") * PERCENT)
    return sizes & (bits * (100 + PERCENT) <= (a("size") + b("size")) * (100 - PERCENT))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs(a, b)`` of nodes whose sets are similar."""
    shared = F.size(F.array_intersect("one.members", "other.members"))
    whole = F.col("one.size") + F.col("other.size") - shared
    joined = pairs.join(sets.alias("one"), F.col("a") == F.col("one.node")).join(sets.alias("other"), F.col("b") == F.col("other.node"))
    return joined.where(shared * 100 >= whole * PERCENT).select("a", "b")


def _links(marked: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of similar sets that connect all sets connected by similar pairs."""
    everyone = Window.partitionBy("signature")
    met = marked.select("node", F.explode("signatures").alias("signature")).withColumns(
        {"least": F.min("node").over(everyone), "most": F.max("node").over(everyone)}
    )
    met = written(met.where("least < most").select("signature", "node", "least").distinct(), "shared-segments")
    rows = marked.join(met.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("row").alias("row"))
    sets = _sets(docs, rows.select("row")).dropDuplicates(["node"])
    sketches = written(sets.drop("members"), "sketches")

    pairs = met.where("node > least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    near = pairs.join(sketches.alias("one"), F.col("a") == F.col("one.node")).join(sketches.alias("other"), F.col("b") == F.col("other.node"))
    first = written(_similar(near.where(_may_be_similar("one", "other")).select("a", "b"), sets), "first-links")

    groups = components(first)
    placed = met.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.withColumns({"low": F.min("root").over(everyone), "high": F.max("root").over(everyone)})
    apart = written(apart.where("low < high and node > least").select("signature", "node", "root").join(sketches, "node"), "apart")
    one, other = apart.alias("one"), apart.alias("other")
    differ = (F.col("one.signature") == F.col("other.signature")) & (F.col("one.node") < F.col("other.node")) & (F.col("one.root") != F.col("other.root"))
    left = one.join(other, differ & _may_be_similar("one", "other")).select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
    return first.unionByName(_similar(left.distinct(), sets))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links between documents
    whose shingle sets have a Jaccard similarity of :data:`PERCENT` hundredths or more.
    Texts without words, null ones included, are linked with nothing and name themselves.
    Rows without a doc_id take part, but never name a component that has other members.
    Repeated rows stay repeated.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    marked = written(_marked(docs), "shingle-signatures")
    roots = components(_links(marked.where("node is not null"), docs))
    firsts = marked.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    rooted = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("node", "component_id")
    found = marked.join(groups, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and group of similar documents of every document."""
    return similar_groups(read_table(spark, folder, "documents"))
