"""Quality measures against plain Python, and the cascade's independence of its order."""

import itertools
import re

from affinity.llm import quality
from tests.llm.samples import ODD_TEXTS, WORD, by_id, odd_documents, prose


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w in windows if windows.count(w) > 1} if len(windows) < 2000 else _often(windows)
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def _often(windows):
    seen, again = set(), set()
    for window in windows:
        (again if window in seen else seen).add(window)
    return again


def test_measures_match_plain_python(spark):
    got = by_id(quality.quality_report(odd_documents(spark)))
    for doc_id, text in ODD_TEXTS:
        row, want = got[doc_id], plain_measures(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, doc_id
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def test_cascade_keeps_clean_prose_and_its_columns(spark):
    good = [(100 + k, prose(200, 100 + k)) for k in range(20)]
    docs = odd_documents(spark, [*good, (1, None), (2, "too short"), (None, prose(200, 9)), (3, "!! ?? " * 100)])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    judged = {r.doc_id for r in quality.quality_report(docs).where("kept").collect()}
    assert {r.doc_id for r in kept.collect()} == judged >= {None}
    assert not judged & {1, 2, 3}


def test_repeated_lines_count_by_their_share(spark):
    varied = [prose(12, 1000 + k) for k in range(300)]
    long = "\n".join(line for k, part in enumerate(varied) for line in ([part, "Notes"] if k % 10 == 0 else [part]))
    mostly = "\n".join([*varied[:20], *varied[20:23] * 9])
    docs = odd_documents(spark, [(1, long), (2, mostly)])
    got = by_id(quality.quality_report(docs))
    assert got[1].n_dup_lines == 29 and got[1].kept
    assert got[2].n_dup_lines == 24 and not got[2].kept
    assert [row.doc_id for row in quality.keep_good(docs).collect()] == [1]


def test_order_does_not_change_who_is_rejected(spark, monkeypatch):
    docs = odd_documents(spark)
    results = set()
    for order in itertools.permutations(quality.BASE_RULES + quality.MORE_RULES[:1]):
        monkeypatch.setattr(quality, "ordered_by_yield", lambda docs, rules: list(order))
        results.add(frozenset(row.doc_id for row in quality.keep_good(docs).collect()))
    assert len(results) == 1


def test_report_can_be_filtered(spark):
    report = quality.quality_report(odd_documents(spark))
    assert report.where("base_failed").count() + report.where("not base_failed").count() == len(ODD_TEXTS)


def test_no_documents(spark):
    assert quality.quality_report(odd_documents(spark, [])).count() == 0
    assert quality.keep_good(odd_documents(spark, [])).count() == 0
