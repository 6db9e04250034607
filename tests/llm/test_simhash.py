"""SimHash groups against all pairs of fingerprints."""

import random

import xxhash

from affinity.llm import simhash
from tests.llm.samples import ODD_TEXTS, WORD, by_id, odd_documents


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def linked(prints, bits):
    """Smallest id reachable for each id, by all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_groups_match_all_pairs(spark):
    got = by_id(simhash.near_duplicate_groups(odd_documents(spark)))
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in ODD_TEXTS}
    assert {i: row.fingerprint % 2**64 for i, row in got.items()} == prints
    assert {i: row.component_id for i, row in got.items()} == linked(prints, 2)


def test_close_fingerprints_connect_what_all_pairs_connect(spark):
    draw = random.Random(3)
    for bits in (1, 2, 3):
        values = {draw.getrandbits(64) for _ in range(5)}
        for value in list(values):
            for _ in range(8):
                for _ in range(draw.randint(1, 3)):
                    value ^= 1 << draw.randrange(64)
                values.add(value)
        signed = {v - 2**64 if v >> 63 else v: v for v in values}
        distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
        edges = [(signed[r.a], signed[r.b]) for r in simhash.close_fingerprints(distinct, bits).collect()]
        assert all((a ^ b).bit_count() <= bits for a, b in edges)
        root = {v: v for v in values}
        for _ in values:
            for a, b in edges:
                root[a] = root[b] = min(root[a], root[b])
        assert root == linked({v: v for v in values}, bits)


def test_keeps_the_first_of_each_group_with_its_columns(spark):
    docs = odd_documents(spark, [*ODD_TEXTS, (8, "one"), (None, "one"), (None, None)])
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in ODD_TEXTS}
    firsts = set(linked(prints, 2).values())
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*firsts, None, None], key=str)


def test_no_documents(spark):
    assert simhash.near_duplicate_groups(odd_documents(spark, [])).count() == 0
    assert simhash.keep_one_of_each_group(odd_documents(spark, [])).count() == 0
