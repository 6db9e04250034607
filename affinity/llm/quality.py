"""Rules that reject poor documents, tried in the order that rejects most for least work.

Everything is built-in Spark SQL.  A rule's condition is an expression over the
text column; the rules stand in one CASE, so a document pays only for the rules
up to the first one that rejects it.  Their order comes from a sample: each rule
is run alone over it, and rules are sorted by rejected documents per second.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.texts import read_table, written

SYMBOLS = "[#*$%&|<>]"
SAMPLE_DOCUMENTS = 2000


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, "[ \t-\r]+"), lambda word: word != "")


def word_count(text: Column, words: Column) -> Column:
    return F.size(words).cast("bigint")


def word_characters(text: Column, words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("bigint")


def symbol_count(text: Column, words: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint")


def exclamation_count(text: Column, words: Column) -> Column:
    return F.regexp_count(text, F.lit("!")).cast("bigint")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))


def line_count(text: Column, words: Column) -> Column:
    """Lines with a word."""
    return F.size(_lines(text)).cast("bigint")


def repeated_line_count(text: Column, words: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return _let(_lines(text), lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("bigint")


def repeated_word_count(text: Column, words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the text.

    Each window becomes one long: its hash above, its position in the low bits,
    as many as the text needs.  Sorting brings equal windows together in
    n log n steps, and neighbours with equal hashes are confirmed on the words.
    """
    zero = F.lit(0).cast("bigint")
    size = F.size(words).cast("bigint")
    low_bits = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(size))) - F.lit(1).cast("bigint")

    def packed(mask: Column) -> Column:
        window = lambda at: F.xxhash64(*(F.get(words, (at + i).cast("int")) for i in range(3)))
        return F.transform(F.sequence(zero, size - 3), lambda at: window(at).bitwiseOR(mask) - mask + at)

    def covered(ordered: Column, mask: Column) -> Column:
        three = lambda value: F.slice(words, (value.bitwiseAND(mask) + 1).cast("int"), F.lit(3))
        same = lambda one, other: (one.bitwiseOR(mask) == other.bitwiseOR(mask)) & (three(one) == three(other))
        repeated = F.filter(
            ordered, lambda value, k: same(value, F.get(ordered, k - 1)) | same(value, F.get(ordered, k + 1))
        )
        starts = F.sort_array(F.transform(repeated, lambda value: value.bitwiseAND(mask)))
        first = F.struct(zero.alias("words"), F.lit(-3).cast("bigint").alias("last"))
        step = lambda state, at: F.struct(
            (state["words"] + F.least(F.lit(3).cast("bigint"), at - state["last"])).alias("words"), at.alias("last")
        )
        return F.aggregate(starts, first, step, lambda state: state["words"])

    counted = _let(low_bits, lambda mask: _let(F.sort_array(packed(mask)), lambda ordered: covered(ordered, mask)))
    return F.when(size > 3, counted).otherwise(zero)


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects`` of its measures is true.

    ``measures`` names entries of :data:`MEASURES`; ``rejects`` gets their columns in that order.
    """

    name: str
    measures: tuple[str, ...]
    rejects: object

    def condition(self, column) -> Column:
        return F.coalesce(self.rejects(*(column(name) for name in self.measures)), F.lit(False))


MEASURES = {
    "n_words": word_count,
    "word_chars": word_characters,
    "n_symbols": symbol_count,
    "n_exclamations": exclamation_count,
    "n_lines": line_count,
    "n_dup_lines": repeated_line_count,
    "n_repeat_words": repeated_word_count,
}

BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 50),
    Rule("repeats_itself", ("n_repeat_words", "n_words"), lambda repeated, words: 100 * repeated > 50 * words),
)
MORE_RULES = (
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words),
    Rule("exclamations", ("n_exclamations", "n_words"), lambda marks, words: 10 * marks > words),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), lambda repeated, lines: (repeated > 20) & (2 * repeated > lines)),
    Rule("run_together", ("word_chars", "n_words"), lambda characters, words: characters > 20 * words),
)


REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measure(name: str, text: Column, words: Column) -> Column:
    return MEASURES[name](text, words)


def ordered_by_yield(docs: DataFrame, rules: tuple[Rule, ...], sample_documents: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """``rules``, those that reject most sampled documents per second of work first.

    The sample is drawn from the whole table and holds about ``sample_documents``
    rows.  It decides only the order: every rule still judges every document
    that no earlier rule rejected.
    """
    total = docs.count()
    if not total:
        return list(rules)
    text = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    drawn = written(text.sample(min(1.0, sample_documents / total), seed=1), "rule-sample")
    sample = drawn.withColumn("words", split_words(F.col("text")))
    column = lambda name: _measure(name, F.col("text"), F.col("words"))

    def measured(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    measured(F.col("text") == "")
    idle = measured(F.col("text") == "")[0]
    gain = {}
    for rule in rules:
        seconds, rejected = measured(rule.condition(column))
        gain[rule.name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_rejection(rules: list[Rule], column) -> Column:
    """Name of the first rule that rejects the document, null if none does; later rules are not evaluated."""
    chain = F
    for rule in rules:
        chain = chain.when(rule.condition(column), F.lit(rule.name))
    return chain.otherwise(F.lit(None).cast("string"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The documents that no rule rejects, columns unchanged.  A null text counts as empty."""
    order = ordered_by_yield(docs, rules)
    text = F.coalesce(docs["text"], F.lit(""))
    column = lambda words: lambda name: _measure(name, text, words)
    return docs.where(_let(split_words(text), lambda words: first_rejection(order, column(words))).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, rejected_by)`` of every row.

    ``base_failed`` tells whether a base rule rejects the document.  The measures
    returned are computed for all documents, so rules that need no others come first;
    the rest of the cascade measures only what it reaches.  ``rejected_by`` names the
    first rule, in the order in which they are declared, that rejects the document.
    A null text counts as empty, and repeated rows are judged one by one.
    """
    rules = BASE_RULES + MORE_RULES
    order = sorted(ordered_by_yield(docs, rules), key=lambda rule: not set(rule.measures) <= set(REPORTED))
    text = F.coalesce(docs["text"], F.lit(""))

    def judged(words: Column) -> Column:
        def verdict(known: Column) -> Column:
            column = lambda name: known[name] if name in REPORTED else _measure(name, text, words)
            failed = BASE_RULES[0].condition(column) | BASE_RULES[1].condition(column)
            reason = F.when(first_rejection(order, column).isNotNull(), first_rejection(rules, column))
            return F.struct(*(known[name].alias(name) for name in REPORTED), failed.alias("base_failed"), reason.alias("rejected_by"))

        return _let(F.struct(*(_measure(name, text, words).alias(name) for name in REPORTED)), verdict)

    told = docs.select("doc_id", _let(split_words(text), judged).alias("told")).select("doc_id", "told.*")
    return told.select("doc_id", *REPORTED, "base_failed", F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read_table(spark, folder, "documents"))
