"""A manifest of hash trees that proves each document's part in a dataset.

Every document is a leaf, every language a tree, and the trees' roots are the
leaves of one more tree.  Trees are cut into aligned subtrees of
:data:`LEVELS` levels, each built by one task; the roots of these subtrees are the
leaves of the next round, so a tree of any size takes a few rounds and no task holds
more than one subtree.

A subtree's digests are stored in van Emde Boas order: the upper half of its levels
comes first, then each tree that hangs below, all laid out by the same rule.  So the
nodes on a way from leaf to root lie close together whatever the size of a read.
"""

from __future__ import annotations

from binascii import hexlify, unhexlify
from collections.abc import Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.llm.texts import read_table, written

LEVELS = 10
_HEX = "S64"
_ROW_BITS = 33  # monotonically_increasing_id() has a row's place in its partition in the low bits


@lru_cache
def van_emde_boas(levels: int) -> np.ndarray:
    """Address of each node of a full binary tree, by depth and then from left to right."""
    if levels == 1:
        return np.zeros(1, np.int64)
    top, bottom = levels // 2, levels - levels // 2
    lower, below = van_emde_boas(bottom), np.arange(1 << top)[:, None]
    parts = [van_emde_boas(top)]
    for depth in range(bottom):
        inner = lower[(1 << depth) - 1 : (2 << depth) - 1]
        parts.append(((1 << top) - 1 + below * ((1 << bottom) - 1) + inner).ravel())
    return np.concatenate(parts)


def _level(levels: int, depth: int) -> np.ndarray:
    return van_emde_boas(levels)[(1 << depth) - 1 : (2 << depth) - 1]


def _height(leaves: int, levels: int) -> int:
    """Levels above the leaves of one subtree of a tree with so many leaves."""
    return min(levels, (leaves - 1).bit_length())


def subtree(leaves: list[str], height: int) -> np.ndarray:
    """Digests of a subtree in van Emde Boas order.  A node without a neighbour is hashed alone."""
    nodes = np.full((2 << height) - 1, b"0" * 64, _HEX)
    row = [leaf.encode() for leaf in leaves]
    for depth in range(height, -1, -1):
        nodes[_level(height + 1, depth)[: len(row)]] = row
        row = [sha256(b"".join(row[at : at + 2])).hexdigest().encode() for at in range(0, len(row), 2)]
    return nodes


def siblings(nodes: np.ndarray, height: int, leaves: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every leaf and level upwards: the neighbour's digest, whether it is there, whether it stands left."""
    found = np.empty((leaves, height), _HEX)
    there, left = np.empty((leaves, height), bool), np.empty((leaves, height), bool)
    at, size = np.arange(leaves), leaves
    for up in range(height):
        other = at ^ 1
        there[:, up], left[:, up] = other < size, other < at
        found[:, up] = nodes[_level(height + 1, height - up)[other]]
        at, size = at >> 1, (size + 1) >> 1
    return found, there, left


_BLOCK = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("count", pa.int64()), ("nodes", pa.binary()), ("digest", pa.string())])


def _built(leaves: pa.Table, levels: int) -> pa.Table:
    """One subtree from its rows ``(tree, position, count, digest)``."""
    leaves = leaves.sort_by("position")
    tree, position, count = (leaves[name][0].as_py() for name in ("tree", "position", "count"))
    nodes = subtree(leaves["digest"].to_pylist(), _height(count, levels))
    row = [[tree], [position >> levels], [count], [unhexlify(nodes.tobytes())], [nodes[0].decode()]]
    return pa.table([pa.array(c, f.type) for c, f in zip(row, _BLOCK)], schema=_BLOCK)


def _rounds(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Subtrees over ``leaves(tree, position, count, digest)``, then those over their roots, up to the trees' roots."""
    rounds = []
    kinds = "tree string, block bigint, count bigint, nodes binary, digest string"
    while leaves is not None:
        grouped = leaves.groupBy("tree", F.shiftright("position", levels).alias("at"))
        blocks = written(grouped.applyInArrow(lambda rows: _built(rows, levels), kinds), "subtrees")
        rounds.append(blocks)
        open_trees = blocks.where(F.col("count") > 1 << levels)
        above = F.shiftright(F.col("count") + ((1 << levels) - 1), levels)
        leaves = None if open_trees.isEmpty() else open_trees.select("tree", F.col("block").alias("position"), above.alias("count"), "digest")
    return rounds


def _roots(rounds: list[DataFrame], levels: int) -> DataFrame:
    """``(tree, subroot)``."""
    closed = [blocks.where(F.col("count") <= 1 << levels).select("tree", F.col("digest").alias("subroot")) for blocks in rounds]
    found = closed[0]
    for more in closed[1:]:
        found = found.unionByName(more)
    return found


_PATH = pa.list_(pa.struct([("left", pa.bool_()), ("digest", pa.string())]))


def _located(leaves: pa.Table, block: pa.Table, levels: int) -> pa.Table:
    """``leaves`` of one subtree with their path up to the dataset's root: the subtree's part, then what lies above it."""
    leaves = leaves.sort_by("position")
    nodes = np.frombuffer(hexlify(block["nodes"][0].as_py()), _HEX)
    height = _height(block["count"][0].as_py(), levels)
    inner, there, left = siblings(nodes, height, len(leaves))
    above = block["above"][0].as_py() or []
    spread = lambda own, values, kind: np.hstack([own, np.tile(np.array(values, kind).reshape(1, -1), (len(leaves), 1))]).ravel()
    missing = ~spread(there, [step["digest"] is not None for step in above], bool)
    digests = pa.array(spread(inner, [step["digest"] or "" for step in above], _HEX), pa.binary(), mask=missing).cast(pa.string())
    lefts = pa.array(spread(left, [bool(step["left"]) for step in above], bool), mask=missing)
    steps = pa.StructArray.from_arrays([lefts, digests], ["left", "digest"])
    width = height + len(above)
    path = pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1) * width, pa.int32()), steps).cast(_PATH)
    same = lambda name: pa.array([block[name][0].as_py()] * len(leaves), pa.string())
    return leaves.append_column("path", path).append_column("subroot", same("subroot")).append_column("root", same("root"))


def _with_paths(leaves: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """``leaves`` with the columns path, subroot and root, taken from ``blocks`` with what lies above them."""
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in leaves.schema)
    kinds = f"{fields}, path array<struct<left:boolean,digest:string>>, subroot string, root string"
    own = leaves.groupBy("tree", F.shiftright("position", levels).alias("at"))
    return own.cogroup(blocks.groupBy("tree", F.col("block").alias("at"))).applyInArrow(lambda rows, block: _located(rows, block, levels), kinds)


def _descended(leaves: DataFrame, rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Paths of ``leaves``, from the last round down.  ``tops`` has ``(tree, top, subroot, root)``: what lies above each tree."""
    known = None
    for blocks in reversed(rounds):
        whole = blocks.where(F.col("count") <= 1 << levels).join(tops, "tree").withColumnRenamed("top", "above")
        if known is not None:
            part = blocks.where(F.col("count") > 1 << levels)
            places = part.select("tree", F.col("block").alias("position"))
            paths = written(_with_paths(places, known, levels), "paths").withColumnsRenamed({"position": "block", "path": "above"})
            whole = whole.unionByName(part.join(paths, ["tree", "block"]))
        known = whole
    return _with_paths(leaves, known, levels)


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``position``, their place in their tree by ``order``, and ``count``, the tree's leaves.

    Rows are dealt to tasks by range, so a tree of any size is numbered by many tasks.
    """
    told = leaves.withColumn("row", F.monotonically_increasing_id())
    dealt = told.repartitionByRange("tree", *order, "row").sortWithinPartitions("tree", *order, "row")
    placed = written(dealt.withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    task = F.shiftright("row", _ROW_BITS).alias("task")
    parts = placed.groupBy("tree", task).agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "tree", "task", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("count")
    )
    numbered = placed.withColumn("task", F.shiftright("row", _ROW_BITS)).join(starts, ["tree", "task"])
    return numbered.withColumn("position", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def digest(*values: Column) -> Column:
    """SHA-256 of values: ``-`` for a null one, else its number of UTF-8 bytes, a colon and the value."""
    told = (F.coalesce(F.concat(F.octet_length(value.cast("string")), F.lit(":"), value.cast("string")), F.lit("-")) for value in values)
    return F.sha2(F.concat(*told), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests along its path lead to."""
    step = lambda below, at: F.when(at["left"], F.concat(at["digest"], below)).otherwise(F.concat(below, F.coalesce(at["digest"], F.lit(""))))
    return F.aggregate(path, leaf, lambda below, at: F.sha2(step(below, at), 256))


def proofs(leaves: DataFrame, order: Sequence[str], levels: int = LEVELS) -> DataFrame:
    """``leaves`` with the columns ``path``, ``subroot`` and ``root``.

    ``leaves`` has the columns ``tree`` (a string or null), ``digest`` and those of
    ``order``, which sort a tree's leaves; equal rows may stand in any order.  Trees
    are ordered by name, null first.  ``path`` lists the digests that :func:`folded`
    needs to reach ``root``, with null where a node has no neighbour.
    An empty table gives an empty result.
    """
    # A mark before each name keeps a null tree apart from one named "".
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    numbered = written(_numbered(named, order), "leaves")
    rounds = _rounds(numbered.select("tree", "position", "count", "digest"), levels)
    roots = _roots(rounds, levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest"))
    names = written(_numbered(roots, ["name"]), "tree-roots")
    upper = _rounds(names.select("tree", "position", "count", "digest"), levels)
    nothing = F.lit(None).cast("array<struct<left:boolean,digest:string>>").alias("top")
    summit = _roots(upper, levels).select("tree", nothing, "subroot", F.col("subroot").alias("root"))
    above = _descended(names, upper, summit, levels)
    tops = written(above.select(F.col("name").alias("tree"), F.col("path").alias("top"), F.col("digest").alias("subroot"), "root"), "tree-paths")
    found = _descended(numbered, rounds, tops, levels)
    return found.withColumn("tree", F.expr("nullif(tree, '')")).withColumn("tree", F.expr("substring(tree, 2)")).drop("position", "count")


def dataset_proofs(spark: SparkSession, folder: str, levels: int = LEVELS) -> DataFrame:
    """Proof that each document belongs to the dataset, and a trial that a changed one does not.

    The trial adds 1 to ``n_chars`` of every seventh document or so, chosen by a
    checksum of its id, and folds the changed leaf along the stored path.  A null
    ``n_chars`` stays null, so that document still verifies.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    changed = {"n_chars": F.col("n_chars") + 1}
    tried = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = read_table(spark, folder, "documents").select(
        "doc_id",
        F.col("lang").alias("tree"),
        digest(*map(F.col, fields)).alias("digest"),
        F.when(tried, digest(*(changed.get(name, F.col(name)) for name in fields))).alias("changed"),
    )
    found = proofs(written(leaves, "document-digests"), ["doc_id", "digest"], levels).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.array_join("path.digest", ""), 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
