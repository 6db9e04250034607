"""Dataset proofs against a plain reading of the tree's rules."""

import hashlib
import random
import zlib

import pytest

from affinity.llm import manifest


def plain_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return plain_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_paths(leaves):
    """Root, and for each leaf the siblings from its level upwards as (digest, stands left)."""
    paths, places, row = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(row) > 1:
        for path, at in zip(paths, places):
            if at ^ 1 < len(row):
                path.append((row[at ^ 1], at & 1 == 1))
            else:
                path.append(None)
        places = [at // 2 for at in places]
        row = [plain_hash(*row[at : at + 2]) for at in range(0, len(row), 2)]
    return row[0] if row else None, paths


def plain_proofs(docs):
    trees = {}
    for row in docs:
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    found, roots = {}, []
    for name in names:
        rows = sorted(trees[name], key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row)))
        subroot, paths = plain_paths([plain_leaf(row) for row in rows])
        roots.append(subroot)
        found[name] = [(row, subroot, path) for row, path in zip(rows, paths)]
    root, above = plain_paths(roots)
    out = []
    for name, upper in zip(names, above):
        for row, subroot, path in found[name]:
            steps = path + upper
            changed = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                changed = (*row[:3], row[3] + 1, row[4])
            folded = plain_leaf(changed)
            for step in steps:
                folded = plain_hash(folded) if step is None else plain_hash(*((step[0], folded) if step[1] else (folded, step[0])))
            proof = plain_hash(*(step[0] for step in steps if step))
            out.append((row[0], plain_leaf(row), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 7, 11])
def test_every_node_has_its_own_address_and_lower_halves_lie_together(levels):
    address = manifest.van_emde_boas(levels)
    assert sorted(address) == list(range((1 << levels) - 1))
    if levels > 1:
        top = levels // 2
        assert set(address[: (1 << top) - 1]) == set(range((1 << top) - 1))


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_proofs_match_plain_trees(spark, tmp_path, levels):
    draw = random.Random(4)
    docs = [(k, draw.choice("ab"), draw.choice(["en", "en", "en", "de", "ü", None]), draw.choice([k, None]), f"täxt {k}") for k in range(90)]
    docs += [docs[0], docs[0], (None, None, None, None, None), (7000, "x", "", 0, ""), (-5, "x", "only", 3, "z" * 100_000)]
    table = spark.createDataFrame(docs, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.dataset_proofs(spark, str(tmp_path), levels).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )
    assert sorted(map(tuple, got.collect()), key=str) == plain_proofs(docs)


def test_no_documents(spark):
    leaves = spark.createDataFrame([], "tree string, digest string, name string")
    assert manifest.proofs(leaves, ["name"]).count() == 0
