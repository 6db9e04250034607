"""Removal of repeated passages against a dictionary of all windows."""

import hashlib

from affinity.llm import substrings
from tests.llm.samples import ODD_TEXTS, PASSAGE, WORD, by_id, odd_documents, prose


def plain_removal(texts, length=50):
    words = {doc_id: WORD.findall(text or "") for doc_id, text in texts}
    first = {}
    for doc_id in sorted(words):
        for at in range(len(words[doc_id]) - length + 1):
            first.setdefault(tuple(words[doc_id][at : at + length]), doc_id)
    kept = {}
    for doc_id, own in words.items():
        gone = set()
        for at in range(len(own) - length + 1):
            if first[tuple(own[at : at + length])] < doc_id:
                gone.update(range(at, at + length))
        kept[doc_id] = [word for k, word in enumerate(own) if k not in gone]
    return words, kept


def check(spark, texts):
    got = by_id(substrings.remove_repeats(odd_documents(spark, texts)))
    words, kept = plain_removal(texts)
    for doc_id, _ in texts:
        row = got[doc_id]
        assert (row.n_words, row.n_removed) == (len(words[doc_id]), len(words[doc_id]) - len(kept[doc_id])), doc_id
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(" ".join(kept[doc_id]).encode()).digest()


def test_odd_documents(spark):
    check(spark, ODD_TEXTS)


def test_passages_at_every_offset_and_at_the_shortest_length(spark):
    words = PASSAGE.split()
    texts = [(k, f"{prose(k % 37, 50 + k)} {' '.join(words[k % 15 : k % 15 + 48 + k % 5])} {prose(k % 11, 90 + k)}") for k in range(80)]
    check(spark, texts)


def test_rows_without_an_id_keep_their_words(spark):
    left = substrings.remove_repeats(odd_documents(spark, [(None, PASSAGE), (None, PASSAGE), (1, PASSAGE)]))
    assert [row.n_removed for row in left.collect()] == [0, 0, 0]
    assert substrings.remove_repeats(odd_documents(spark, [])).count() == 0
