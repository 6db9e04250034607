"""Language model scores against plain counts, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from affinity.llm import ngrams
from tests.llm.samples import ODD_TEXTS, WORD, by_id, odd_documents, prose


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(lowered), None]


def test_base_scores_match_plain_counts(spark):
    docs = odd_documents(spark).withColumn("held_out", F.col("doc_id") % 3 == 0)
    got = by_id(ngrams.score_documents(docs))
    counts = Counter(t for doc_id, text in ODD_TEXTS if doc_id % 3 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for doc_id, text in ODD_TEXTS:
        own, row = tokens(text), got[doc_id]
        score = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert row.held_out == (doc_id % 3 == 0)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(row.base_score, score, rel_tol=1e-9)
        assert row.score < 0


def plain_scores(docs, held_out):
    """Deleted interpolation with plain counts and unrounded estimates."""
    training = [[None, *tokens(text)] for doc_id, text in docs if not held_out(doc_id)]
    words, pairs = Counter(t for own in training for t in own[1:]), Counter(p for own in training for p in zip(own, own[1:]))
    total, uniform = sum(words.values()), 1 / (len(words) + 1)
    estimates = {}
    for (before, word), times in pairs.items():
        context = words[before]
        left_out = [(times - 1) / max(context - 1, 1), (words[word] - 1) / (total - 1), uniform]
        estimates.setdefault((context - 1).bit_length(), []).append((times, left_out))
    weights = {}
    for band, rows in estimates.items():
        times, shares = np.array([n for n, _ in rows]), np.array([row for _, row in rows])
        mix = np.full(3, 1 / 3)
        for _ in range(50):
            parts = shares * mix
            mix = (parts / parts.sum(1, keepdims=True) * times[:, None]).sum(0) / times.sum()
        weights[band] = mix
    scores = {}
    for doc_id, text in docs:
        own, scores[doc_id] = [None, *tokens(text)], 0.0
        for before, word in zip(own, own[1:]):
            mix = weights.get(words[before].bit_length(), [0, 0.9, 0.1])
            shares = pairs[before, word] / max(words[before], 1), words[word] / total, uniform
            scores[doc_id] += math.log10(sum(m * share for m, share in zip(mix, shares)))
    return scores


def test_scores_match_plain_interpolation_whatever_the_chunks(spark):
    docs = [(k, prose(30 + k * 13 % 200, k % 25)) for k in range(120)] + [(500, None), (501, "Never-seen words only")]
    expected = plain_scores(docs, lambda doc_id: doc_id % 5 == 0)
    table = odd_documents(spark, docs).withColumn("held_out", F.col("doc_id") % 5 == 0)
    one, many = by_id(ngrams.score_documents(table)), by_id(ngrams.score_documents(table.repartition(2), 2000, 4))
    for doc_id, score in expected.items():
        assert math.isclose(one[doc_id].score, score, rel_tol=0.02)
        assert math.isclose(one[doc_id].score, many[doc_id].score, rel_tol=1e-9)
        assert one[doc_id].train_tokens == many[doc_id].train_tokens
        assert math.isclose(one[doc_id].base_score, many[doc_id].base_score, rel_tol=1e-9)


def test_context_helps_on_held_out_texts(spark):
    phrases = [prose(12, k) for k in range(20)]
    draw = np.random.default_rng(1)
    texts = [(k, " ".join(phrases[p] for p in draw.integers(0, 20, 10))) for k in range(200)]
    docs = odd_documents(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 0)
    sums = ngrams.score_documents(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.5 * sums[1]


def test_weights_follow_the_better_estimate():
    # Pairs tell the next word well in band 4 and nothing in band 1.
    statistics = np.array([[4, 1, 40, 1000], [1, -1, 20, 1000]])
    weights = ngrams.learn_weights(statistics, 10_000)
    assert weights[4].argmax() == 0 and weights[1].argmax() != 0
    assert np.allclose(weights.sum(1), 1)


def test_all_held_out_and_no_documents(spark):
    docs = odd_documents(spark, [(1, "a b"), (None, None), (1, "a b")])
    rows = ngrams.score_documents(docs.withColumn("held_out", F.lit(True))).collect()
    assert [row.train_tokens for row in rows] == [0, 0, 0] and all(math.isfinite(row.score) for row in rows)
    assert ngrams.score_documents(odd_documents(spark, []).withColumn("held_out", F.lit(True))).count() == 0
