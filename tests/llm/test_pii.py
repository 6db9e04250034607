"""Personal data patterns against plain regular expressions, and what the tagger learns.  All addresses and numbers are made up."""

import re

import numpy as np
import pytest

from affinity.llm import pii
from affinity.llm.tagger import Tagger
from tests.llm.samples import ODD_TEXTS, by_id, odd_documents, prose

PRIVATE = [
    (101, "Write to a.b+c@mail.example.org. or @x.y or a@b or call +49 (170) 1234567 today."),
    (102, "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; ip 10.0.0.255 not 10.0.0.256 nor 1.2.3"),
    (103, "1.2.3.4.5.6.7.8 and 5500-0000-0000-0004 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6"),
    (104, "é" * 70 + " x@y.example.com" + "@z.example.com +4.9.1.2.3.4.5.6.7.8"),
    (105, ("id 12 " + prose(8, 7) + " joe@example.com ") * 200),
    (106, "a@b.c-d@e.f a..b@-.-- 000.000.000.0001"),
]


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        total = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@pytest.fixture(scope="module")
def tagger():
    return pii.train_tagger([text for _, text in PRIVATE] + [f"mail {w}@{w}.example.org now, ip 10.1.2.{k}" for k, w in enumerate(prose(60, 8).replace(",", "").replace(".", "").split())])


def test_patterns_match_plain_expressions():
    draw = np.random.default_rng(5)
    for _, text in PRIVATE + ODD_TEXTS[:11]:
        assert pii.pattern_spans(text or "") == plain_spans(text or ""), text
    for _ in range(3000):
        text = "".join(draw.choice(list("ab01259..@@+-- ()é\n%"), 40))
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_base_spans_stay_and_texts_are_whole(spark, tagger):
    texts = PRIVATE + ODD_TEXTS
    got = by_id(pii.personal_data(odd_documents(spark, texts), tagger))
    for doc_id, text in texts:
        base = [f"{pii.KINDS[kind]}:{start}:{end}" for start, kind, end in plain_spans(text or "")]
        row = got[doc_id]
        assert row.base == ",".join(base)
        assert set(base) <= set(row.spans.split(",")) | {""}
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(b.startswith(kind) for b in base) for kind in pii.KINDS]


def test_redaction_replaces_every_base_span(spark, tagger):
    docs = odd_documents(spark, PRIVATE + ODD_TEXTS)
    left = pii.redact(docs, tagger)
    assert left.columns == docs.columns
    got = by_id(left)
    assert "joe@example.com" not in got[105].text and got[105].text.count("<EMAIL>") >= 200
    assert got[5].text is None and got[12].text == dict(ODD_TEXTS)[12]
    assert got[105].n_chars == len(got[105].text)


def test_long_texts_keep_their_place_among_short_ones(spark, tagger):
    long = ("id 12 " + prose(8, 7) + " joe@example.com ") * 1200
    assert len(pii._windows(long)) > 2000
    texts = [(1, "first a@example.com"), (2, "second"), (3, long), (4, None), (5, "third b@example.com"), (6, long), (7, "fourth")]
    got = by_id(pii.redact(odd_documents(spark, texts).coalesce(1), tagger))
    assert [got[k].text for k in (1, 2, 4, 5, 7)] == ["first <EMAIL>", "second", None, "third <EMAIL>", "fourth"]
    assert got[3].text == got[6].text and got[3].text.count("<EMAIL>") >= 1200


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    tagger = Tagger(3)
    tagger.weights = {name: value.astype(np.float64) for name, value in tagger.weights.items()}
    windows, tags = draw.integers(1, 128, (3, 7)), draw.integers(0, 3, (3, 7))
    _, slopes = tagger.gradients(windows, tags)
    for name in ("moves", "out", "f_back", "b_in", "f_bias"):
        value, at = tagger.weights[name], tuple(draw.integers(0, size) for size in tagger.weights[name].shape)
        sides = []
        for step in (1e-3, -1e-3):
            value[at] += step
            sides.append(tagger.gradients(windows, tags)[0])
            value[at] -= step
        assert np.isclose((sides[0] - sides[1]) / 2e-3, slopes[name][at], atol=2e-3), name


def test_tagger_learns_on_held_out_texts():
    draw = np.random.default_rng(2)
    words = prose(400, 11).replace(",", "").replace(".", "").split()
    made = lambda: " ".join([*draw.choice(words, 6), f"{draw.choice(words)}@{draw.choice(words)}.com", *draw.choice(words, 4), f"{draw.integers(255)}.{draw.integers(255)}.1.{draw.integers(255)}", "in", str(draw.integers(2000))])
    tagger = pii.train_tagger([made() for _ in range(400)])
    hits = total = 0
    for _ in range(50):
        text = made()
        starts = pii._windows(text)
        tagged = pii._tagged_spans(text, starts, tagger.decode(pii._cut(text, starts)))
        want = pii.pattern_spans(text)
        hits, total = hits + len(set(want) & set(tagged)), total + len(want)
    assert hits >= 0.8 * total


def test_no_documents(spark):
    assert pii.personal_data(odd_documents(spark, [])).count() == 0
    assert pii.redact(odd_documents(spark, [])).count() == 0
