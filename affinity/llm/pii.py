"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what is well formed.  A character tagger trained on spans of the
corpus finds what the patterns miss, such as mistyped card numbers.  It reads
overlapping windows; each character takes its tag from the window in which it
stands furthest from the edges, and the tags of a whole text are then joined to
spans.  Spans of the patterns always stay; the tagger only adds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.tagger import WINDOW, Tagger, characters
from affinity.llm.texts import batches_of, documents_of, read_table

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 1500
TRAINING_CHARACTERS = 20_000
STRIDE = WINDOW // 2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TELLING = re.compile("[0-9@]")

Span = tuple[int, int, int]  # start, number of the kind, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks at each @ once, so long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", max(free, at + 1))


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str, checksums: bool = True) -> list[Span]:
    """Well-formed personal data by start, then kind.  Without ``checksums`` card numbers need only look like one."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _digits(m[0]) if m.end() - m.start() >= 14 else ""
            if 14 <= len(digits) <= 19 and (not checksums or passes_luhn(digits)):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an @; every kind of span has one."""
    last = max(0, len(text) - WINDOW)
    starts: dict[int, None] = {}
    for m in _TELLING.finditer(text):
        first = max(0, m.start() - WINDOW + STRIDE) // STRIDE * STRIDE
        starts.update(dict.fromkeys(min(start, last) for start in range(first, m.start() + 1, STRIDE)))
    return list(starts)


def _cut(text: str, starts: list[int]) -> np.ndarray:
    coded = characters(text)
    coded = np.pad(coded, (0, max(0, WINDOW - len(coded))))
    return coded[np.array(starts)[:, None] + np.arange(WINDOW)]


def train_tagger(texts: list[str]) -> Tagger:
    """Learn from spans labelled in ``texts`` by shape: a checksum is not to be seen character by character."""
    windows, tags = [np.zeros((1, WINDOW), np.int32)], [np.zeros((1, WINDOW), np.int8)]
    for text in texts:
        if starts := _windows(text):
            labels = np.zeros(max(len(text), WINDOW), np.int8)
            for start, kind, end in pattern_spans(text, checksums=False):
                labels[start:end] = kind + 1
            windows.append(_cut(text, starts))
            tags.append(labels[np.array(starts)[:, None] + np.arange(WINDOW)])
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(np.concatenate(windows), np.concatenate(tags).astype(np.int64))
    return tagger


def _plausible(text: str, kind: int) -> bool:
    digits = len(_DIGIT.findall(text))
    return (0 < text.find("@") < len(text) - 1, text.count(".") == 3 and digits >= 4, 13 <= digits <= 19, 7 <= digits <= 15)[kind]


def _tagged_spans(text: str, starts: list[int], tags: np.ndarray) -> list[Span]:
    """Join the tags of a text's windows, each character's from the window where it is most central."""
    found: list[Span] = []
    order = sorted(range(len(starts)), key=starts.__getitem__)
    begun, kind, at = 0, 0, 0
    for k, row in enumerate(order):
        start = starts[row]
        joined = k and starts[order[k - 1]] + WINDOW > start
        follows = k + 1 < len(order) and starts[order[k + 1]] < start + WINDOW
        low = (starts[order[k - 1]] + WINDOW + start) // 2 if joined else start
        high = (start + WINDOW + starts[order[k + 1]]) // 2 if follows else min(len(text), start + WINDOW)
        if not joined and kind:
            found.append((begun, kind - 1, at))
            kind = 0
        own = tags[row, low - start : high - start]
        changes = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist()] if len(own) else []
        for change in changes:
            if own[change] != kind:
                if kind:
                    found.append((begun, kind - 1, low + change))
                begun, kind = low + change, int(own[change])
        at = high
    return [*found, (begun, kind - 1, at)] if kind else found


def added_spans(text: str, base: list[Span], starts: list[int], tags: np.ndarray) -> list[Span]:
    """Spans of the tagger that touch none of ``base`` and hold what their kind needs."""
    covered = np.zeros(len(text) + 1, bool)
    for start, _, end in base:
        covered[start:end] = True
    added = []
    for start, kind, end in _tagged_spans(text, starts, tags):
        inner = text[start:end]
        start, end = start + len(inner) - len(inner.lstrip()), end - len(inner) + len(inner.rstrip())
        if not covered[start:end].any() and _plausible(text[start:end], kind):
            added.append((start, kind, end))
    return added


def _sample(docs: DataFrame) -> list[str]:
    """Up to :data:`TRAINING_DOCUMENTS` texts, drawn by hash; the executors send the driver few more than that in all."""
    telling = docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAINING_CHARACTERS))
    share = min(1.0, 1.2 * TRAINING_DOCUMENTS / max(1, telling.count()))
    numbered = telling.select("text", F.xxhash64("doc_id", "text").alias("order"))
    drawn = numbered.where(F.pmod("order", F.lit(1 << 40)) < int(share * (1 << 40)))
    return [row.text for row in drawn.orderBy("order", "text").limit(TRAINING_DOCUMENTS).collect()]


def _written_out(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with ``<KIND>`` in place of each span; overlapping spans are replaced together."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _marked(batches: Iterator[pa.RecordBatch], tagger: Tagger) -> Iterator[tuple[int | None, str, list[Span], list[Span]]]:
    """(doc_id, text, pattern spans, all spans) of each row, in order; windows of several texts are decoded together."""
    held, waiting = [], 0

    def settled():
        windows = [_cut(text, starts) for _, text, _, starts in held if starts]
        tags = tagger.decode(np.concatenate(windows)) if windows else None
        at = 0
        for doc_id, text, base, starts in held:
            own = tags[at : at + len(starts)] if starts else None
            at += len(starts)
            yield doc_id, text, base, sorted(base + added_spans(text, base, starts, own)) if starts else base

    for doc_id, raw in documents_of(batches):
        text = raw.decode()
        starts = _windows(text)
        if len(starts) > 2000:
            yield from settled()
            held, waiting = [], 0
            parts = [tagger.decode(_cut(text, starts[k : k + 2000])) for k in range(0, len(starts), 2000)]
            base = pattern_spans(text)
            yield doc_id, text, base, sorted(base + added_spans(text, base, starts, np.concatenate(parts)))
            continue
        held.append((doc_id, text, pattern_spans(text), starts))
        waiting += len(starts)
        if waiting >= 500 or len(held) >= 500:
            yield from settled()
            held, waiting = [], 0
    yield from settled()


def personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base, spans)`` of every row.

    ``base`` lists the pattern spans as ``kind:start:end`` in code points, end
    exclusive, by start and then kind; ``spans`` lists the tagger's too.  The
    counts are of ``base``.  A null or empty text has none.   Without a tagger, one is trained on
    up to :data:`TRAINING_DOCUMENTS` documents that hold a digit or an @ and have
    at most :data:`TRAINING_CHARACTERS` characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(_sample(docs)))
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS), ("base", pa.string()), ("spans", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed():
            for doc_id, _, base, spans in _marked(batches, shared.value):
                counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
                yield doc_id, *counts, _written_out(base), _written_out(spans)

        return batches_of(listed(), schema)

    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, f"doc_id bigint, {counts}, base string, spans string")


def redact(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``n_chars``, if there, counted anew.

    Null texts stay null; other columns are unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(_sample(docs)))

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        numbered = pa.record_batch([pa.array(np.arange(len(texts))), texts], ["doc_id", "text"])
        made = [redacted(text, spans) for _, text, _, spans in _marked(iter([numbered]), shared.value)]
        return pa.array(made, pa.string())

    out = docs.withColumn("text", F.when(F.col("text").isNotNull(), replaced("text")))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = personal_data(read_table(spark, folder, "documents"))
    return found.withColumn("base_sha256", F.sha2("base", 256)).drop("base")
