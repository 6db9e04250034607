"""Documents that contain benchmark questions, re-parameterised ones included.

Words become templates: numbers, units and names turn into typed placeholders.
A question whose numbers or names were changed keeps its template, so windows of
template words are joined by hash.  Where windows match, the placeholders' values
are checked: for most of them, one value of the question must stand for one value of
the document, unless plain words alone cover most of the question.  Chance matches of
templates fail that check or cover too little.

A question counts if the matching stretches together cover enough of it, also when
new values of another length shift them, or if a long stretch is copied verbatim.  Words
are also looked up as they are, without case, since a copy in lower case has no names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.llm.texts import WordHashes, batches_of, documents_of, read_table, window_hashes, written

WINDOW_WORDS = 8
LEAST_COVERED = 0.5
VERBATIM_WORDS = 13
PLAIN_COVERED = 0.75
#: An item is found by no fewer words that stand for themselves.
LEAST_PLAIN = 8
LEAST_LINE = 4
REMEMBERED_TEMPLATES = 300_000
REMEMBERED_ITEMS = 10_000
ITEMS_AT_ONCE = 1000
MARK_BITS = 22

UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons s sec min h hr second seconds minute minutes hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros percent".split()
)
_NUMBER = re.compile(r"[+-]?[$€£]?[0-9][0-9.,:/]*%?")
_EDGES = " .,;:!?\"'()[]{}«»„“”‘’"


# What a word can be, in the low bits of its hash.
_IS_NUMBER, _IS_UNIT, _IS_NAME, _ENDS_SENTENCE = (np.uint64(1 << bit) for bit in range(4))
_KINDS = np.uint64(15)


class _Words(WordHashes):
    """Hashes of words without case and punctuation, with what the word can be in the low four bits."""

    def __missing__(self, word: bytes) -> int:
        if word.isalpha() and word.islower():
            bare, kinds = word, 2 * (word.decode() in UNITS)
        else:
            text = word.decode(errors="replace")
            shown = text.strip(_EDGES)
            kinds = 1 * bool(_NUMBER.fullmatch(shown)) + 2 * (shown.lower() in UNITS)
            kinds += 4 * (shown[:1].isupper() and shown[1:].islower()) + 8 * text.rstrip("\"')»”’").endswith((".", "!", "?", ":"))
            bare = shown.lower().encode()
        if len(self) >= REMEMBERED_TEMPLATES:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(bare) & ~15 | kinds
        return value


def templates(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Template and placeholder value of each word; the value is 0 for words that stand for themselves.

    A unit is one only after a number.  A name is a capitalised word that does
    not open a sentence, where any word has a capital.
    """
    is_a = lambda kind: (words & kind) != 0
    after = lambda flags, first: np.concatenate([[first], flags[:-1]])
    if not len(words):
        return words, words
    number = is_a(_IS_NUMBER)
    unit = is_a(_IS_UNIT) & after(number, False)
    name = is_a(_IS_NAME) & ~after(is_a(_ENDS_SENTENCE), True)
    slot = np.select([number, unit, name], [1, 2, 3], 0).astype(np.uint64)
    plain = words & ~_KINDS
    return np.where(slot > 0, slot, plain), np.where(slot > 0, plain | np.uint64(1), np.uint64(0))


@dataclass
class _Tokens:
    """Template words; ``bounds`` has the first word of each, and the number of words at the end."""

    hashes: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def _single(words: np.ndarray) -> _Tokens:
    return _Tokens(*templates(words), np.arange(len(words) + 1))


def _merged(tokens: _Tokens) -> _Tokens:
    """Neighbouring number words as one placeholder, and neighbouring name words: a new value may have more words."""
    hashes = tokens.hashes
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & ((hashes[1:] == 1) | (hashes[1:] == 3))
    if not again.any():
        return tokens
    first = np.flatnonzero(~again)
    values = np.add.reduceat(tokens.values, first)
    return _Tokens(hashes[first], np.where(hashes[first] <= 3, values | np.uint64(1), np.uint64(0)), np.append(first, len(hashes)))


def _views(words: np.ndarray) -> tuple[_Tokens, _Tokens, _Tokens]:
    """A text's words as templates, as templates with merged placeholders, and as they are but for their case.

    Even then numbers do not count as words that stand for themselves: lists of them are alike by chance.
    """
    single, plain = _single(words), words & ~_KINDS
    values = np.where((words & _IS_NUMBER) != 0, plain | np.uint64(1), np.uint64(0))
    return single, _merged(single), _Tokens(plain, values, np.arange(len(words) + 1))


def _telling(item: tuple[_Tokens, _Tokens, _Tokens]) -> bool:
    """Whether an item has enough plain words to be found inside a text."""
    return int((item[2].values == 0).sum()) >= LEAST_PLAIN


def _whole(words: np.ndarray) -> int:
    """Hash of a whole line or text; those too short to be told as a line only match whole texts."""
    value = int(window_hashes(words & ~_KINDS, len(words))[0])
    return value if len(words) >= LEAST_LINE else value ^ 1


def _lines(text: bytes, known: _Words) -> Iterator[tuple[int, int, int]]:
    """Hash, first word and words of each line with enough words, and of the text if it has fewer."""
    at = 0
    for line in text.split(b"\n"):
        words = known.of_text(line)
        if len(words) >= LEAST_LINE:
            yield _whole(words), at, len(words)
        at += len(words)
    if 0 < at < LEAST_LINE:
        yield _whole(known.of_text(text)), 0, at


def _windows(views: tuple[_Tokens, _Tokens, _Tokens]) -> list[np.ndarray]:
    return [window_hashes(view.hashes, WINDOW_WORDS) for view in views]


class Finder:
    """Finds given items in a text; remembers the items met so far, up to a fixed number."""

    def __init__(self):
        self._words = _Words()
        self._items: dict[str, tuple] = {}

    def _item(self, text: str) -> tuple[np.ndarray, tuple[_Tokens, _Tokens, _Tokens], list[np.ndarray]]:
        if text not in self._items:
            if len(self._items) >= REMEMBERED_ITEMS:
                self._items.clear()
            words = self._words.of_text(text.encode())
            self._items[text] = words, (views := _views(words)), _windows(views)
        return self._items[text]

    def found_in(self, text: bytes, items: list[tuple[int | None, str]]) -> Iterator[tuple[int | None, int, int, float]]:
        """``(item_id, first word, words covered, share of the item covered)`` for each of ``items`` in a text."""
        views = _views(self._words.of_text(text))
        windows, lines = _windows(views), None
        for item_id, item in items:
            words, own, wanted = self._item(item)
            best = None
            if not len(words):
                continue
            if not _telling(own):
                lines = list(_lines(text, self._words)) if lines is None else lines
                best = next(((at, size) for value, at, size in lines if value == _whole(words)), None)
            else:
                for mine, theirs, inside, known in zip(own, views, wanted, windows):
                    for hit in _hits(mine, theirs, _starts(inside, known)):
                        best = max(best or hit, hit, key=lambda found: found[1])
            if best:
                yield item_id, *best, best[1] / len(words)


def _starts(item: np.ndarray, text: np.ndarray) -> list[int]:
    """Where an item would begin in a text, by the windows they share; before the text if below 0."""
    shared = np.flatnonzero(np.isin(text, item))
    return sorted({at - inside for at in shared.tolist() for inside in np.flatnonzero(item == text[at]).tolist()})


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and end position of each run of true flags."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)


def _hits(item: _Tokens, text: _Tokens, starts: list[int]) -> Iterator[tuple[int, int]]:
    """First word and covered words of each place where a text holds enough of an item."""
    total, pieces = int(item.bounds[-1]), []
    sizes = np.diff(item.bounds)
    for start in starts:
        a, b = max(0, -start), min(len(item.hashes), len(text.hashes) - start)
        mine, theirs = slice(a, b), slice(start + a, start + b)
        same = item.hashes[mine] == text.hashes[theirs]
        covered = int(sizes[mine][same].sum())
        copied = _runs(same & (item.values[mine] == text.values[theirs]))
        verbatim = int((item.bounds[a + copied[:, 1]] - item.bounds[a + copied[:, 0]]).max(initial=0))
        plain = int(sizes[mine][same & (item.values[mine] == 0)].sum())
        if plain < LEAST_PLAIN:
            continue
        long = [(a + low, a + high) for low, high in _runs(same).tolist() if high - low >= min(WINDOW_WORDS, len(item.hashes))]
        stretches = [(start + low, low, high) for low, high in long]
        enough = covered / total >= LEAST_COVERED and (plain / total >= PLAIN_COVERED or _agree(*_slots(item, text, stretches)))
        if enough or verbatim >= VERBATIM_WORDS:
            yield int(text.bounds[start + a]), covered
        pieces += stretches
    if len(starts) > 1 and (chain := _chained(item, sorted(pieces))):
        covered = sum(int(item.bounds[high] - item.bounds[low]) for _, low, high in chain)
        plain = sum(int(sizes[low:high][item.values[low:high] == 0].sum()) for _, low, high in chain)
        if plain >= LEAST_PLAIN and covered / total >= LEAST_COVERED and (plain / total >= PLAIN_COVERED or _agree(*_slots(item, text, chain))):
            yield int(text.bounds[chain[0][0]]), covered


def _slots(item: _Tokens, text: _Tokens, pieces: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words of matching pieces, with the item's and the text's values."""
    inside = np.concatenate([np.empty(0, int), *(np.arange(low, high) for _, low, high in pieces)])
    places = np.concatenate([np.empty(0, int), *(np.arange(at, at + high - low) for at, low, high in pieces)])
    return item.hashes[inside], item.values[inside], text.values[places]


def _chained(item: _Tokens, pieces: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The pieces ``(place in the text, first and end place in the item)`` that cover most of an item in order.

    Pieces follow one another in text and item, at most an item's length apart.
    Where two overlap, the later one is shortened.
    """
    size = len(item.hashes)
    words, until = np.zeros(size + 1, np.int64), np.full(size + 1, -1)
    links: list[tuple | None] = [None] * (size + 1)
    most, last = 0, None
    for at, low, high in pieces:
        shift = at - low
        begin = np.maximum(np.maximum(np.arange(high), low), until[:high] - shift)
        near = (until[:high] >= 0) & (begin < high) & (begin + shift - until[:high] <= size)
        joined = np.where(near, words[:high] + item.bounds[high] - item.bounds[begin.clip(max=high)], 0)
        before, covered, link = int(joined.argmax()), int(item.bounds[high] - item.bounds[low]), (None, (at, low, high))
        if joined[before] > covered:
            first = int(begin[before])
            covered, link = int(joined[before]), (links[before], (first + shift, first, high))
        if covered >= words[high] or at - until[high] > size:
            words[high], until[high], links[high] = covered, high + shift, link
        if covered > most:
            most, last = covered, link
    chain = []
    while last:
        last, piece = last
        chain.append(piece)
    return chain[::-1]


def _agree(hashes: np.ndarray, mine: np.ndarray, theirs: np.ndarray) -> bool:
    """Whether at least half of the names and numbers keep to one value of the document for each of the question."""
    slots = (hashes == 1) | (hashes == 3)
    pairs = Counter(zip(mine[slots].tolist(), theirs[slots].tolist()))
    kept, left, right = 0, set(), set()
    for (a, b), times in pairs.most_common():
        if a not in left and b not in right:
            kept += times
            left.add(a)
            right.add(b)
    return 2 * kept >= pairs.total()


_ITEM_WINDOWS = pa.schema([("item_id", pa.int64()), ("item", pa.string()), ("short", pa.bool_()), ("window", pa.int64())])


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _Words()

    def rows():
        for item_id, text in documents_of(batches):
            words = known.of_text(text)
            if len(words):
                telling = _telling(views := _views(words))
                windows = np.unique(np.concatenate(_windows(views))) if telling else np.array([_whole(words)], np.uint64)
                for window in windows.view(np.int64).tolist():
                    yield item_id, text.decode(), not telling, window

    return batches_of(rows(), _ITEM_WINDOWS)


def _document_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``(row, window)`` of the documents' windows that the items may have.

    The items' windows are told by a table of 2 ** :data:`MARK_BITS` bits; a window whose bit
    is set may still be none of theirs.
    """
    bit = F.expr(f"shiftrightunsigned(window, {64 - MARK_BITS})")
    marked, short = (windows.where(side).select(bit.alias("bit")).distinct().toPandas()["bit"] for side in ("not short", "short"))
    shared = docs.sparkSession.sparkContext.broadcast([column.to_numpy(np.int64) for column in (marked, short)])
    schema = pa.schema([("row", pa.int64()), ("window", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, marks = _Words(), [np.zeros(1 << MARK_BITS, bool), np.zeros(1 << MARK_BITS, bool)]
        for table, bits in zip(marks, shared.value):
            table[bits] = True
        some_short, shift = bool(len(shared.value[1])), np.uint64(64 - MARK_BITS)
        for batch in batches:
            found, sizes = [], []
            for _, text in documents_of([batch]):
                windows = np.concatenate(_windows(_views(known.of_text(text))))
                windows = windows[marks[0][windows >> shift]]
                if some_short:
                    lines = np.array([value for value, _, _ in _lines(text, known)], np.uint64)
                    windows = np.concatenate([windows, lines[marks[1][lines >> shift]]])
                found.append(np.unique(windows))
                sizes.append(len(found[-1]))
            if any(sizes):
                columns = [np.repeat(batch.column(0).to_numpy(), sizes), np.concatenate(found).view(np.int64)]
                yield pa.record_batch([pa.array(column) for column in columns], schema=schema)

    return docs.select("row", "text").mapInArrow(rows, "row bigint, window bigint")


_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("words", pa.int64()), ("share", pa.float64())]
)


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`_FOUND` from ``(doc_id, text, items)``."""
    finder = Finder()

    def rows():
        for batch in batches:
            for (doc_id, text), items in zip(documents_of([batch]), batch.column(2), strict=True):
                held = [(item["item_id"], item["item"]) for item in items.as_py()]
                for hit in finder.found_in(text, held):
                    yield doc_id, *hit

    return batches_of(rows(), _FOUND)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, words, share)`` for each question found in a document.

    Windows of both tables are joined by hash, and the pairs of document and item that
    meet are checked word by word.  Items with fewer than :data:`LEAST_PLAIN` plain words
    are found only as a whole line, and those of fewer than :data:`LEAST_LINE` words only
    as a whole document: inside a text they would tell nothing.  Null texts and items
    without words match nothing.  Each repeated row of ``docs`` gives rows of its own,
    repeated rows of ``benchmark`` count once.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("doc_id", "text").alias("row"))
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    windows = written(items.mapInArrow(_item_windows, "item_id bigint, item string, short boolean, window bigint"), "item-windows")
    met = written(_document_windows(texts, windows).join(windows, "window").select("row", "item_id", "item").distinct(), "met-items")
    # A text that holds a great part of the benchmark is checked in several parts.
    part = F.pmod(F.xxhash64("item"), F.ceil(F.count("*").over(Window.partitionBy("row")) / ITEMS_AT_ONCE))
    lists = met.withColumn("part", part).groupBy("row", "part").agg(F.collect_list(F.struct("item_id", "item")).alias("items"))
    pairs = texts.join(lists, "row").select("doc_id", "text", "items")
    return pairs.mapInArrow(_checked, "doc_id bigint, item_id bigint, first_word bigint, words bigint, share double")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark question, columns unchanged; rows without a doc_id stay."""
    leaked = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark question found in a document."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
