"""A manifest of digests by which any document can be proved unchanged.

Documents are the leaves of a Merkle tree per language, in order of their ids,
and the trees' roots are the leaves of one more. Trees are stored in blocks of
aligned subtrees, whose roots are the leaves of the next tier of blocks, so that
Spark builds a tree of any size from rows of bounded size. Within a block, nodes
lie in van Emde Boas order: the upper half of the levels first, then each subtree
below it, both halves laid out in the same way. A node's place follows from its
depth and number alone.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from crmlake.llm.state import saved

FANOUT = 8
#: Levels of nodes in a block, its leaves among them.
LEVELS = 4
BLOCK = FANOUT ** (LEVELS - 1)
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _nodes(levels: int) -> int:
    return (FANOUT**levels - 1) // (FANOUT - 1)


def place(depth: int, number: np.ndarray, levels: int) -> np.ndarray:
    """Where the given nodes of one depth lie in a block with so many levels."""
    if levels == 1:
        return np.zeros_like(number)
    upper = levels // 2
    if depth < upper:
        return place(depth, number, upper)
    below = FANOUT ** (depth - upper)
    return _nodes(upper) + number // below * _nodes(levels - upper) + place(depth - upper, number % below, levels - upper)


def levels_of(size: int) -> int:
    """Levels of the blocks at the bottom of a tree with so many leaves: all, unless one block holds it."""
    levels = 1
    while levels < LEVELS and FANOUT ** (levels - 1) < size:
        levels += 1
    return levels


def build(leaves: list[bytes], levels: int) -> bytes:
    """A block's nodes, 32 bytes each, with the root first; places without a node are zero."""
    nodes = np.zeros((_nodes(levels), 32), np.uint8)
    for depth in reversed(range(levels)):
        joined = b"".join(leaves)
        nodes[place(depth, np.arange(len(leaves)), levels)] = np.frombuffer(joined, np.uint8).reshape(-1, 32)
        text = joined.hex().encode()
        leaves = [sha256(text[i : i + 64 * FANOUT]).digest() for i in range(0, len(text), 64 * FANOUT)]
    return nodes.tobytes()


def paths(nodes: bytes, count: int, above: bytes) -> list[bytes]:
    """For each of a block's leaves, the siblings on its way to the root of all.

    Every level is two bytes, the node's slot and its number of siblings, and then
    these. ``above`` is the way from the block's own root.
    """
    data = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    levels = next(n for n in range(1, LEVELS + 1) if _nodes(n) == len(data))
    found = [above]
    for depth in range(1, levels):
        size = -(-count // FANOUT ** (levels - 1 - depth))
        row = data[place(depth, np.arange(size), levels)].tobytes()
        below = []
        for i in range(size):
            first, last = i // FANOUT * FANOUT, min(i // FANOUT * FANOUT + FANOUT, size)
            below.append(bytes([i - first, last - first - 1]) + row[32 * first : 32 * i] + row[32 * (i + 1) : 32 * last] + found[i // FANOUT])
        found = below
    return found


def follow(leaf: bytes, path: bytes) -> tuple[bytes, bytes]:
    """The root that a leaf and its siblings lead to, and a digest of the siblings."""
    siblings, at = [], 0
    while at < len(path):
        slot, end = path[at], at + 2 + 32 * path[at + 1]
        others = path[at + 2 : end].hex()
        siblings.append(others)
        leaf = sha256(f"{others[: 64 * slot]}{leaf.hex()}{others[64 * slot :]}".encode()).digest()
        at = end
    return leaf, sha256("".join(siblings).encode()).digest()


def leaf(*values: Column) -> Column:
    """The digest of a row's values, each with its length, so that no two rows read the same."""
    texts = (v.cast("string") for v in values)
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves (``tree``, ``id``, ``node``) with their ``position`` in the tree and its ``size``, in order of id, then digest."""
    order = ["tree", "id", "node"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(rows.select(*order, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return rows.join(parts, ["tree", "part"]).select(*order, (F.col("row") + F.col("shift")).alias("position"), "size")


@F.pandas_udf(BinaryType())
def _built(leaves: pd.Series, sizes: pd.Series) -> pd.Series:
    return pd.Series([build(list(own), levels_of(size)) for own, size in zip(leaves, sizes)], dtype=object)


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The tiers of blocks of all trees, from the leaves (``tree``, ``id``, ``node``) up.

    A block has its ``number`` in the tier, the ``size`` of the tier, its ``nodes``,
    and the ``ids`` of its leaves. The last tier of a tree is one block.
    """
    rows, tiers = _numbered(leaves), []
    while True:
        own = F.array_sort(F.collect_list(F.struct("position", "node", "id")))
        blocks = rows.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("number")).agg(own.alias("own"))
        tiers.append(saved(blocks.select("tree", "size", "number", _built("own.node", "size").alias("nodes"), F.col("own.id").alias("ids"))))
        more = tiers[-1].where(F.col("size") > BLOCK)
        if more.isEmpty():
            return tiers
        rows = more.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("number").alias("position"), F.col("number").alias("id"), F.substring("nodes", 1, 32).alias("node"))


def roots(tiers: list[DataFrame]) -> DataFrame:
    """Every ``tree`` with its root as ``node``."""
    tops = [t.where(F.col("size") <= BLOCK).select("tree", F.substring("nodes", 1, 32).alias("node")) for t in tiers]
    return reduce(DataFrame.unionByName, tops)


@F.pandas_udf(ArrayType(BinaryType()))
def _paths(nodes: pd.Series, counts: pd.Series, above: pd.Series) -> pd.Series:
    return pd.Series([paths(*row) for row in zip(nodes, counts, above)], dtype=object)


def _each_path(blocks: DataFrame, name: str) -> DataFrame:
    """The way ``above`` each leaf of the blocks, whose id is called ``name``."""
    rows = blocks.select("tree", "ids", _paths("nodes", F.size("ids"), "above").alias("paths"))
    return rows.select("tree", F.explode(F.arrays_zip("ids", "paths")).alias("leaf")).select("tree", F.col("leaf.ids").alias(name), F.col("leaf.paths").alias("above"))


def ways(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the lowest tier with the way ``above`` each, given the way above every tree."""
    higher = None
    for tier in reversed(tiers):
        blocks = tier.where(F.col("size") <= BLOCK).join(above, "tree")
        if higher is not None:
            inner = tier.where(F.col("size") > BLOCK).join(_each_path(higher, "number"), ["tree", "number"])
            blocks = blocks.unionByName(inner.select(blocks.columns))
        higher = blocks
    return higher


@F.pandas_udf(ArrayType(StructType([StructField(name, BinaryType()) for name in ("leaf", "folded", "proof")])))
def _checked(nodes: pd.Series, received: pd.Series, above: pd.Series) -> pd.Series:
    result = []
    for data, digests, way in zip(nodes, received, above):
        levels = next(n for n in range(1, LEVELS + 1) if 32 * _nodes(n) == len(data))
        own = place(levels - 1, np.arange(len(digests)), levels).tolist()
        rows = []
        for at, digest, path in zip(own, digests, paths(data, len(digests), way)):
            folded, proof = follow(digest or b"", path)
            rows.append({"leaf": data[32 * at : 32 * at + 32], "folded": folded if digest else None, "proof": proof})
        result.append(rows)
    return pd.Series(result, dtype=object)


def verify(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Check a received copy of documents against the manifest of the original ones.

    Per original document: its ``leaf``, its language's ``subroot``, the ``root`` of
    all, ``proof_sha256`` over the siblings on the way there, the ``folded_root``
    that the received document and these siblings lead to, and whether it is
    ``verified``, that is, equals the root. A document that wasn't received, or has
    no id, folds to null. Null ids come first, and a null language is a tree of its
    own. Rows that repeat an id are leaves side by side, each checked against the
    received row with the smallest digest. No documents give no rows. Columns that
    the manifest doesn't cover don't count.
    """
    digest = leaf(*(F.col(c) for c in FIELDS))
    copies = received.groupBy("doc_id").agg(F.min(digest).alias("received"))
    # A sign before each name keeps null apart from the empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select("doc_id", tree.alias("tree"), digest.alias("node")).join(copies, "doc_id", "left")
    tiers = grow(saved(leaves.select("tree", F.struct("doc_id", "received").alias("id"), "node")))
    subroots = saved(roots(tiers))
    top = grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node"))
    root = roots(top).select("tree", F.col("node").alias("root"))
    over = _each_path(ways(top, root.select("tree", F.lit(b"").alias("above"))), "language").join(root, "tree")
    over = saved(over.select(F.col("language").alias("tree"), "above", "root").join(subroots.withColumnRenamed("node", "subroot"), "tree"))
    blocks = ways(tiers, over.select("tree", "above")).select("tree", "ids", _checked("nodes", "ids.received", "above").alias("checks"))
    rows = blocks.select("tree", F.explode(F.arrays_zip("ids", "checks")).alias("row")).join(over.drop("above"), "tree")
    text = {"leaf": "row.checks.leaf", "subroot": "subroot", "root": "root", "proof_sha256": "row.checks.proof", "folded_root": "row.checks.folded"}
    found = rows.select(F.col("row.ids.doc_id").alias("doc_id"), *(F.lower(F.hex(c)).alias(name) for name, c in text.items()))
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
