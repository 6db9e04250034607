"""Groups of similar documents against a comparison of all pairs."""

import random

import numpy as np
import pytest

from affinity.llm import jaccard
from tests.llm.samples import ODD_TEXTS, WORD, by_id, odd_documents, prose


def plain_set(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def plain_groups(docs):
    """Size and smallest reachable id of each document."""
    sets = {doc_id: plain_set(text) for doc_id, text in docs}
    root = {doc_id: doc_id for doc_id in sets}

    def find(doc_id):
        while root[doc_id] != doc_id:
            doc_id = root[doc_id]
        return doc_id

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc_id: (len(sets[doc_id]), find(doc_id)) for doc_id in sets}


def edited(text, changes, draw):
    words = text.split(" ")
    for _ in range(changes):
        at = draw.randrange(len(words))
        words[at : at + draw.choice([0, 1, 1])] = [f"new{draw.randrange(10**6)}"] * draw.choice([0, 1, 1])
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    draw, docs = random.Random(8), list(ODD_TEXTS)
    common = prose(60, 99)
    for family, size in enumerate([6, 8, 9, 12, 15, 20, 40, 70, 130, 300, 700]):
        text = prose(size, 500 + family)
        for k in range(25):
            copy = edited(text, draw.randint(0, max(1, size // 30)), draw)
            docs.append((1000 * (family + 1) + k, copy + (" " + common if k % 5 == 0 else "")))
    docs += [(20_000 + k, common + " " + prose(30, 2000 + k)) for k in range(60)]
    got = {i: (row.n_shingles, row.component_id) for i, row in by_id(jaccard.similar_groups(odd_documents(spark, docs).repartition(3))).items()}
    assert got == plain_groups(docs)


@pytest.mark.parametrize("seed", range(3))
def test_similar_sets_always_share_a_signature(seed):
    draw = np.random.default_rng(seed)
    for size in [*range(3, 40), 63, 64, 127, 128, 300, 1000]:
        for _ in range(30):
            one = np.unique(draw.integers(0, 2**64, size, np.uint64))
            lost = int(draw.integers(0, 1 + size // 5))
            more = int(draw.integers(0, 1 + size // 4))
            other = np.unique(np.concatenate([draw.permutation(one)[lost:], draw.integers(0, 2**64, more, np.uint64)]))
            shared = len(np.intersect1d(one, other))
            if 100 * shared >= 80 * (len(one) + len(other) - shared) and len(one) != shared:
                often = np.sort(jaccard.signatures(one, every=True))[::3]
                frequent = often, np.arange(len(often)) % 5
                assert np.intersect1d(jaccard.signatures(one, frequent), jaccard.signatures(other, frequent)).size


def test_rows_without_ids_and_repeated_rows(spark):
    text = prose(60, 5)
    docs = [(4, text), (4, text), (None, text), (None, None), (9, text + " more"), (9, None), (None, prose(60, 6))]
    got = sorted((tuple(row) for row in jaccard.similar_groups(odd_documents(spark, docs)).collect()), key=str)
    assert got == sorted([(4, 56, 4), (4, 56, 4), (None, 56, 4), (None, 0, None), (9, 57, 4), (9, 0, 9), (None, 56, None)], key=str)


def test_no_documents(spark):
    assert jaccard.similar_groups(odd_documents(spark, [])).count() == 0
