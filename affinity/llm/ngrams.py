"""Probability of documents under a bigram model smoothed by deleted interpolation.

A word's probability mixes three estimates: how often it follows the word before
it, how often it occurs, and a uniform share for words never seen.  How much each
counts depends on how often the word before was seen, and is learned by
expectation-maximisation on counts from which each token has been left out.

Documents are packed into chunks of some megabytes.  Each chunk asks for the
corpus counts of its distinct words and pairs: the sorted keys go to the task
that owns their range, and the totals come back in the same order.  So frequent
words cost one entry for each chunk, and no count table is held in one place.

A chunk's keys are cut into no more than :data:`FAN` ranges.  Where there are more
chunks than that, each range first adds up groups of them, and the sums are asked for
in turn, cut into finer ranges.  So the number of blocks grows in proportion to the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.texts import WordHashes, documents_of, read_table, written

CHUNK_BYTES = 12 << 20
#: Ranges that a block of keys is cut into at most, and chunks whose keys are added up together.
FAN = 256
#: Steps for each doubling of a probability in the held-out statistics.
FINENESS = 4
ROUNDS = 50

_END = b""  # stands for the end of a document and, as context, for its start
_PAIRED = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


_CHUNK = "ids array<bigint>, held_out array<boolean>, sizes array<bigint>, texts binary"
_CHUNK_ARROW = pa.schema(
    [("ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("texts", pa.binary())]
)


def _chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held_out, texts, size = [], [], [], 0

        def full():
            columns = [[ids], [held_out], [[len(text) for text in texts]], [zstandard.compress(b"".join(texts), 3)]]
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _CHUNK_ARROW)], schema=_CHUNK_ARROW)

        for batch in batches:
            for (doc_id, text), held in zip(documents_of([batch]), batch.column(2).to_pylist(), strict=True):
                ids.append(doc_id)
                held_out.append(held)
                texts.append(text.lower())
                size += len(text)
                if size >= chunk_bytes:
                    yield full()
                    ids, held_out, texts, size = [], [], [], 0
        if ids:
            yield full()

    return docs.select("doc_id", "text", "held_out").mapInArrow(rows, _CHUNK).withColumn("chunk", F.monotonically_increasing_id())


class _Tokens:
    """The tokens of a chunk and its distinct keys: words have even keys, pairs of words odd ones."""

    def __init__(self, sizes: list[int], texts: bytes, known: WordHashes):
        raw, at, parts = zstandard.decompress(texts), 0, []
        end = np.array([known[_END]], np.uint64)
        for size in sizes:
            parts += [known.of_text(raw[at : at + size]), end]
            at += size
        self.lengths = np.array([len(part) + 1 for part in parts[::2]])
        words = np.concatenate(parts)
        before = np.concatenate([end, words[:-1]])
        pairs = (before ^ (before >> np.uint64(29))) * _PAIRED + words
        pairs ^= pairs >> np.uint64(32)
        one = np.uint64(1)
        self.keys, self.place = np.unique(np.concatenate([words & ~one, pairs * _PAIRED | one]), return_inverse=True)


_ASKED = pa.schema([("range", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_ASKED_KINDS = "range bigint, chunk bigint, keys binary, counts binary"


def _cut(keys: np.ndarray, counts: np.ndarray, chunk: int, outer: int, depth: int, parts: int, fan: int) -> pa.Table:
    """Rows ``(range, chunk, keys, counts)`` of sorted keys, cut into ``parts`` ranges.

    All keys lie in ``outer``, one of ``fan ** depth`` equal ranges.
    """
    low, width = (outer << 64) // fan**depth, (1 << 64) // fan**depth
    bounds = np.array([low + width * k // parts for k in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    made = [
        (outer * fan + k * fan // parts, chunk, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(counts[a:b].astype("<i8")))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
        if b > a
    ]
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*made), _ASKED)], schema=_ASKED)


def _requests(chunks: DataFrame, parts: int, fan: int) -> DataFrame:
    """``(range, chunk, keys, counts)``: a chunk's sorted keys in one range of keys, with their training counts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for row in batch.to_pylist():
                tokens = _Tokens(row["sizes"], row["texts"], known)
                trained = np.tile(np.repeat(~np.array(row["held_out"], bool), tokens.lengths), 2)
                counts = np.bincount(tokens.place[trained], minlength=len(tokens.keys))
                yield from _cut(tokens.keys, counts, row["chunk"], 0, 0, parts, fan).to_batches()

    return chunks.select("chunk", "sizes", "texts", "held_out").mapInArrow(rows, _ASKED_KINDS)


def _added_up(asked: pa.Table) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of the blocks of one range, their distinct keys, each key's place among these, and the sums."""
    keys = [np.cumsum(_unpack(packed, "<u8"), dtype=np.uint64) for packed in asked["keys"].to_pylist()]
    counts = np.concatenate([_unpack(packed, "<i8") for packed in asked["counts"].to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return [len(part) for part in keys], distinct, place, np.bincount(place, counts, len(distinct)).astype("<i8")


_TOTALS = pa.schema([("chunk", pa.int64()), ("range", pa.int64()), ("totals", pa.binary()), ("tokens", pa.int64()), ("words", pa.int64())])
_TOTALS_KINDS = "chunk bigint, range bigint, totals binary, tokens bigint, words bigint"


def _answers(asked: pa.Table, lengths: list[int], totals: np.ndarray, tokens: int = 0, words: int = 0) -> pa.Table:
    """``totals`` dealt to the blocks of one range; the first row also has its training tokens and distinct words."""
    parts, rest = np.split(totals, np.cumsum(lengths)[:-1]), [0] * (len(lengths) - 1)
    columns = [asked["chunk"], asked["range"], pa.array(map(_pack, parts), pa.binary()), pa.array([tokens, *rest]), pa.array([words, *rest])]
    return pa.table(columns, schema=_TOTALS)


def _totals(asked: pa.Table) -> pa.Table:
    """Corpus counts for every block of one range, in the block's order."""
    lengths, distinct, place, sums = _added_up(asked)
    words = sums[(distinct & np.uint64(1)) == 0]
    return _answers(asked, lengths, sums[place], int(words.sum()), int((words > 0).sum()))


def _corpus_counts(asked: DataFrame, chunks: int, fan: int, depth: int = 1) -> DataFrame:
    """Corpus counts for the blocks of so many chunks, as ``(chunk, range, totals, tokens, words)``."""
    if chunks <= fan:
        return written(asked.groupBy("range").applyInArrow(_totals, _TOTALS_KINDS), "totals")
    groups = -(-chunks // fan)
    parts = min(fan, groups)
    joint = F.pmod(F.xxhash64("chunk"), F.lit(groups)).alias("joint")

    def merged(key: tuple, rows: pa.Table) -> pa.Table:
        _, distinct, _, sums = _added_up(rows)
        return _cut(distinct, sums, key[1].as_py(), key[0].as_py(), depth, parts, fan)

    def shared_out(rows: pa.Table, totals: pa.Table) -> pa.Table:
        lengths, _, place, _ = _added_up(rows)
        totals = totals.sort_by("range")
        sums = np.concatenate([_unpack(packed, "<i8") for packed in totals["totals"].to_pylist()])
        return _answers(rows, lengths, sums[place], *(sum(totals[name].to_pylist()) for name in ("tokens", "words")))

    sums = written(asked.groupBy("range", joint).applyInArrow(merged, _ASKED_KINDS), "joint-counts")
    above = _corpus_counts(sums, groups, fan, depth + 1).groupBy(F.expr(f"range div {fan}").alias("range"), F.col("chunk").alias("joint"))
    return written(asked.groupBy("range", joint).cogroup(above).applyInArrow(shared_out, _TOTALS_KINDS), "totals")


_COUNTED = pa.schema([*(_CHUNK_ARROW.field(name) for name in ("ids", "held_out")), *((name, pa.binary()) for name in ("lengths", "word", "pair"))])


def _counted(chunk: pa.Table, totals: pa.Table) -> pa.Table:
    """A chunk's documents with the corpus counts of each token and of the pair it ends."""
    row = chunk.to_pylist()[0]
    tokens = _Tokens(row["sizes"], row["texts"], WordHashes())
    sums = np.concatenate([_unpack(packed, "<i8") for packed in totals.sort_by("range")["totals"].to_pylist()])
    word, pair = np.split(sums[tokens.place], 2)
    columns = [[row["ids"]], [row["held_out"]], [_pack(tokens.lengths)], [_pack(word)], [_pack(pair)]]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _COUNTED)], schema=_COUNTED)


def _contexts(lengths: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Count of the word before each token; a document's first has that of the end token."""
    return np.concatenate([word[lengths[0] - 1 : lengths[0]], word[:-1]])


def _band(contexts: np.ndarray) -> np.ndarray:
    """Contexts seen 0, 1, 2-3, 4-7, ... times share their weights."""
    return np.frexp(np.maximum(contexts, 0).astype(float))[1].astype(np.int64)


def _left_out(counted: DataFrame, total: int) -> DataFrame:
    """``(band, pair, word, n)``: how often training tokens have which estimates once they are left out themselves.

    Estimates are rounded to :data:`FINENESS` steps for each doubling, and -1
    stands for zero, so the table's size is bounded whatever the corpus.
    """
    schema = pa.schema([(name, pa.int64()) for name in ("band", "pair", "word", "n")])

    def steps(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        share = np.maximum(part - 1, 0) / np.maximum(whole - 1, 1)
        return np.where(share > 0, np.rint(-FINENESS * np.log2(np.maximum(share, 1e-30))), -1).astype(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, word, pair = (_unpack(row[name], "<i8") for name in ("lengths", "word", "pair"))
                trained = np.repeat(~np.array(row["held_out"], bool), lengths)
                contexts = _contexts(lengths, word)
                columns = [_band(contexts - 1), steps(pair, contexts), steps(word, np.array(total))]
                code = (columns[0][trained] << 40) + (columns[1][trained] + 1 << 20) + columns[2][trained] + 1
                code, n = np.unique(code, return_counts=True)
                made = [code >> 40, (code >> 20 & 0xFFFFF) - 1, (code & 0xFFFFF) - 1, n]
                yield pa.record_batch([pa.array(c.astype(np.int64)) for c in made], schema=schema)

    found = counted.select("held_out", "lengths", "word", "pair").mapInArrow(rows, "band bigint, pair bigint, word bigint, n bigint")
    return found.groupBy("band", "pair", "word").agg(F.sum("n").alias("n"))


def learn_weights(statistics: np.ndarray, distinct: int) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each band of contexts, by expectation-maximisation.

    ``statistics`` has rows (band, pair step, word step, n).
    """
    weights = np.tile([0.0, 0.9, 0.1], (66, 1))
    for band in np.unique(statistics[:, 0]):
        rows = statistics[statistics[:, 0] == band]
        share = lambda steps: np.where(steps < 0, 0.0, 2.0 ** (-steps / FINENESS))
        estimates = np.stack([share(rows[:, 1]), share(rows[:, 2]), np.full(len(rows), 1 / (distinct + 1))], axis=1)
        mix = np.full(3, 1 / 3)
        for _ in range(ROUNDS):
            parts = estimates * mix
            mix = (parts / parts.sum(1, keepdims=True) * rows[:, 3:]).sum(0) / rows[:, 3].sum()
        weights[band] = np.maximum(mix, 1e-6) / np.maximum(mix, 1e-6).sum()
    return weights


def _scores(counted: DataFrame, weights: np.ndarray, total: int, distinct: int) -> DataFrame:
    names = ("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score")
    kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
    schema = pa.schema(list(zip(names, kinds)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, word, pair = (_unpack(row[name], "<i8") for name in ("lengths", "word", "pair"))
                contexts = _contexts(lengths, word)
                mix = weights[_band(contexts)]
                chance = mix[:, 0] * pair / np.maximum(contexts, 1) + mix[:, 1] * word / max(total, 1) + mix[:, 2] / (distinct + 1)
                base = (word + 0.5) / (total + 0.5 * (distinct + 1))
                starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
                sums = [np.add.reduceat(values, starts) for values in ((word > 0).astype(np.int64), np.log10(base), np.log10(chance))]
                columns = [row["ids"], row["held_out"], lengths, *sums]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return counted.mapInArrow(rows, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")


def score_documents(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, fan: int = FAN) -> DataFrame:
    """Log10 probability of every text of ``docs(doc_id, text, held_out)`` under a model of those not held out.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``.  ``base_score`` is that of single words with half a count added to
    each.  Null and empty texts consist of the end token.  Rows with null or
    repeated ids are scored like any other.
    """
    chunks = written(_chunks(docs.withColumn("doc_id", F.col("doc_id").cast("bigint")), chunk_bytes), "chunks")
    number = max(1, chunks.count())
    asked = _requests(chunks, min(fan, number), fan)
    answers = _corpus_counts(written(asked, "asked-counts") if number > fan else asked, number, fan)
    total, distinct = (int(value or 0) for value in answers.agg(F.sum("tokens"), F.sum("words")).first())
    counted = chunks.groupBy("chunk").cogroup(answers.select("chunk", "range", "totals").groupBy("chunk")).applyInArrow(
        _counted, "ids array<bigint>, held_out array<boolean>, lengths binary, word binary, pair binary"
    )
    counted = written(counted, "counted")
    statistics = np.array(_left_out(counted, total).collect(), np.int64).reshape(-1, 4)
    scored = _scores(counted, learn_weights(statistics, distinct), total, distinct)
    return scored.withColumn("train_tokens", F.lit(total).cast("bigint"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of four fifths of them; the rest are held out."""
    documents = read_table(spark, folder, "documents")
    fifth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    return score_documents(documents.select("doc_id", "text", (fifth == 1).alias("held_out"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
