"""Ranked search against a plain reading of the scoring rule over all documents."""

import math
import re
from collections import Counter

from affinity.llm import search
from tests.llm.samples import ODD_TEXTS, PASSAGE, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in word) for word in TERM.findall(text or "")]


def plain_search(docs, queries, best):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, held) for doc_id, held in counts if held]
    number, total = len(counts), sum(held.total() for _, held in counts)
    held_by = Counter(word for _, held in counts for word in held)
    found = []
    for item_id, text in queries:
        scored = []
        for doc_id, held in counts:
            m = 50 + 50 * held.total() * number // total
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * held_by[word] + 1))) * (10**9 * held[word] // (1000 * held[word] + 20 * m))
                for word in set(terms(text))
                if held[word]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


QUERIES = [(1, PASSAGE), (2, "One, two; one-three"), (3, ""), (4, None), (5, "nothing likethis"), (6, "Ünïcode 日本語 a b c"), (7, prose(30, 77))]


def found_by(spark, docs, best, partitions):
    queries = spark.createDataFrame([*QUERIES, QUERIES[0]], "item_id bigint, text string")
    index = search.build_index(odd_documents(spark, docs).repartition(partitions))
    return sorted(tuple(row) for row in search.search(index, queries, best).drop("text").collect())


def test_search_matches_scoring_every_document(spark):
    docs = [*ODD_TEXTS, (None, PASSAGE), (1, PASSAGE + " " + prose(90, 2))]
    docs += [(1000 + k, prose(5 + k * 7 % 300, k) + " " * (k % 2) + "one " * (k % 5)) for k in range(400)]
    assert found_by(spark, docs, 50, 3) == plain_search(docs, QUERIES, 50)


def test_strata_below_the_best_are_passed_over_without_loss(spark):
    docs = [(k, ("rare " * (k % 3) if k % 10 == 0 else "") + "one " * (k % 7) + prose(k % 200, k % 40)) for k in range(1500)]
    assert found_by(spark, docs, 3, 1) == plain_search(docs, QUERIES, 3)


def test_no_documents_and_no_queries(spark):
    assert found_by(spark, [], 50, 1) == []
    index = search.build_index(odd_documents(spark))
    assert search.search(index, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
