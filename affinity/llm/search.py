"""Ranked search for words, exact over all documents.

The index holds documents in shards.  Inside a shard they are ordered by length, and
documents whose lengths lead to the same normaliser form a stratum; a word's entries
are ordered by stratum and by how often the document has the word.  Within a stratum
an entry's weight depends on that number alone, so it is computed once for each.

A search knows for every stratum the highest score that a document in it could have.
It visits strata from the highest bound down and stops where the bound falls below the
last of the best documents found so far.  Each task searches its own shards; only their
best documents are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.texts import WordHashes, documents_of, read_table, word_runs, written
from affinity.operators.topk import top_k_per_group

BEST = 50
SHARD_ENTRIES = 2_000_000
SHARD_DOCUMENTS = 20_000
#: Characters of queries searched for at a time.
BLOCK_CHARACTERS = 1_000_000

_FOLDED = bytes(
    code + 32 if 65 <= code <= 90 else code if code >= 128 or chr(code).isalnum() else 32 for code in range(256)
)
_SHARD = pa.schema([(name, pa.binary()) for name in ("ids", "lengths", "words", "sizes", "places", "times")])
_SHARD_KINDS = ", ".join(f"{field.name} binary" for field in _SHARD)


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    found: Counter = Counter()
    for words in word_runs(text.translate(_FOLDED)):
        found.update(words)
    return found


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 3)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs(doc_id, text)``, one row for each shard.

    Documents without terms (null and empty texts too) are left out, since no query
    finds them.  Rows with repeated ids are documents of their own.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        held: list[tuple[int | None, int, np.ndarray, np.ndarray]] = []
        entries = 0
        for doc_id, text in documents_of(batches):
            if counts := term_counts(text):
                words = np.fromiter(map(known.__getitem__, counts), np.uint64, len(counts))
                held.append((doc_id, counts.total(), words, np.fromiter(counts.values(), np.uint32, len(counts))))
                entries += len(counts)
            if entries >= SHARD_ENTRIES or len(held) >= SHARD_DOCUMENTS:
                yield _shard(held)
                held, entries = [], 0
        if held:
            yield _shard(held)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(shards, _SHARD_KINDS)


def _shard(held: list[tuple[int | None, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Entries by word, then stratum (documents are numbered by length), then occurrences."""
    held = sorted(held, key=lambda doc: (doc[1], doc[0] is None, doc[0] or 0))
    ids = np.array([[doc_id or 0, doc_id is None] for doc_id, *_ in held], "<i8")
    lengths = np.array([length for _, length, _, _ in held], "<i8")
    words = np.concatenate([words for *_, words, _ in held])
    times = np.concatenate([times for *_, times in held])
    places = np.repeat(np.arange(len(held), dtype=np.uint32), [len(words) for *_, words, _ in held])
    order = np.lexsort((places, times, lengths[places], words))
    distinct, sizes = np.unique(words, return_counts=True)
    columns = (ids, lengths, distinct.astype("<u8"), sizes.astype("<u4"), places[order].astype("<u4"), times[order].astype("<u4"))
    return pa.record_batch([pa.array([_pack(column)], pa.binary()) for column in columns], schema=_SHARD)


def _held_by(index: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """In how many documents each of the ``wanted`` words occurs."""
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for words, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                words, sizes = _unpack(words, "<u8"), _unpack(sizes, "<u4")
                at = np.searchsorted(words, shared.value).clip(max=len(words) - 1)
                total += np.where(words[at] == shared.value, sizes[at], 0)
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["word", "docs"])

    sums = index.select("words", "sizes").mapInArrow(counted, "word bigint, docs bigint").groupBy("word").agg(F.sum("docs").alias("docs"))
    return {int(wanted[row.word]): row.docs for row in sums.collect()}


class _Queries:
    """A block of queries: their words' weights, and the best documents found so far for each."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, queries: list[np.ndarray], best: int):
        self.words, self.weights, self.queries, self.best = words, weights, queries, best
        self.found: list[list[tuple[int, bool, int]]] = [[] for _ in queries]

    def search(self, shard: dict[str, bytes], documents: int, terms: int) -> None:
        ids = _unpack(shard["ids"], "<i8").reshape(-1, 2)
        normaliser = 50 + 50 * _unpack(shard["lengths"], "<i8") * documents // terms
        strata, first = np.unique(normaliser, return_index=True)
        stratum, sizes = np.searchsorted(strata, normaliser), np.diff(np.append(first, len(ids)))
        words, ends = _unpack(shard["words"], "<u8"), np.cumsum(_unpack(shard["sizes"], "<u4"), dtype=np.int64)
        places, times = _unpack(shard["places"], "<u4"), _unpack(shard["times"], "<u4").astype(np.int64)
        entries: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        highest = np.zeros((len(self.words), len(strata)))
        at = np.searchsorted(words, self.words).clip(max=len(words) - 1)
        for k in np.flatnonzero((words[at] == self.words) & (self.weights > 0)).tolist():
            own = slice(ends[at[k] - 1] if at[k] else 0, ends[at[k]])
            docs, often = places[own], times[own]
            inside = stratum[docs]
            runs = np.flatnonzero(np.append(True, (np.diff(often) != 0) | (np.diff(inside) != 0)))
            impacts = self.weights[k] * (1_000_000_000 * often[runs] // (1000 * often[runs] + 20 * strata[inside[runs]]))
            np.maximum.at(highest[k], inside[runs], impacts)
            entries[k] = docs, np.repeat(impacts, np.diff(np.append(runs, len(docs)))).astype(float)
        for query, wanted in enumerate(self.queries):
            held = [k for k in wanted.tolist() if k in entries]
            if held:
                self._visit(query, [entries[k] for k in held], highest[held].sum(0), stratum, sizes, ids)

    def _visit(self, query: int, entries: list, bounds: np.ndarray, stratum: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Score the strata of a shard in waves, from the highest bound down, while they may hold one of the best."""
        docs, impacts = np.concatenate([docs for docs, _ in entries]), np.concatenate([impacts for _, impacts in entries])
        order = np.argsort(-bounds, kind="stable")
        reached, at, wave = np.cumsum(sizes[order]), 0, 4 * self.best
        while at < len(order):
            found = self.found[query]
            least = -found[-1][0] if len(found) == self.best else 1
            end = max(at + 1, int(np.searchsorted(reached, wave)))
            visited = order[at:end][bounds[order[at:end]] >= least]
            if not len(visited):
                return
            chosen = np.zeros(len(sizes), bool)
            chosen[visited] = True
            own = chosen[stratum[docs]]
            # Sums stay far below 2**53, so doubles hold them exactly.
            scores = np.bincount(docs[own], impacts[own], len(ids)).astype(np.int64)
            good = np.flatnonzero(scores >= least)
            if len(good) > self.best:
                good = good[scores[good] >= np.partition(scores[good], -self.best)[-self.best]]
            made = [(-int(scores[doc]), bool(ids[doc, 1]), int(ids[doc, 0])) for doc in good]
            self.found[query] = sorted(found + made)[: self.best]
            at, wave = end, 4 * max(wave, int(reached[end - 1]))


def search(index: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each of ``queries(item_id, text)``: ``(item_id, text, rank, doc_id, score)``.

    Repeated rows of ``queries`` count once, and null texts find nothing.  Of equal
    scores the smaller doc_id comes first, and null ids come last.  Queries are sent
    to the executors in blocks of about :data:`BLOCK_CHARACTERS` characters; every block
    reads the index again.
    """
    lengths = index.select("lengths").mapInArrow(_length_sums, "documents bigint, terms bigint")
    documents, terms = (int(value or 0) for value in lengths.agg(F.sum("documents"), F.sum("terms")).first())
    found = index.sparkSession.createDataFrame([], "item_id bigint, text string, doc_id bigint, score bigint")
    for block in _blocks(queries) if documents else ():
        found = found.unionByName(_searched(index, block, documents, terms, best))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked = top_k_per_group(found, ["item_id", "text"], order, best, F.col("doc_id"))
    return ranked.select("item_id", "text", "rank", "doc_id", "score")


def _length_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = [_unpack(packed, "<i8") for packed in batch.column(0).to_pylist()]
        yield pa.record_batch([pa.array([len(part) for part in lengths]), pa.array([int(part.sum()) for part in lengths])], ["documents", "terms"])


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for row in queries.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        if block and size + len(row.text) > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    if block:
        yield block


def _searched(index: DataFrame, block: list[tuple[int | None, str]], documents: int, terms: int, best: int) -> DataFrame:
    known = WordHashes()
    asked = [np.array([known[word] for word in term_counts(text.encode())], np.uint64) for _, text in block]
    words = np.unique(np.concatenate(asked))
    held_by = _held_by(index, words)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by.get(int(word), 0) + 1))) for word in words], np.int64)
    shared = index.sparkSession.sparkContext.broadcast((words, weights, [np.searchsorted(words, own) for own in asked], block))
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_words, own_weights, queries, items = shared.value
        state = _Queries(own_words, own_weights, queries, best)
        for batch in batches:
            for shard in batch.to_pylist():
                state.search(shard, documents, terms)
        for item, found in zip(items, state.found):
            if found:
                made = [(*item, None if missing else doc_id, -score) for score, missing, doc_id in found]
                yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*made), schema)], schema=schema)

    return index.mapInArrow(rows, "item_id bigint, text string, doc_id bigint, score bigint")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    index = written(build_index(read_table(spark, folder, "documents")), "search-index")
    return search(index, read_table(spark, folder, "benchmark")).select("item_id", "rank", "doc_id", "score")
