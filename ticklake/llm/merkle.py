"""A manifest that proves what a dataset holds: hash trees over its rows, with a proof for each row."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.session import stage

#: Levels of a tree that are built at once; a task then holds a block of 2^LEVELS nodes.
LEVELS = 10

_NODE = "tree string, block long, level int, low long, high long, digest string"
_PROOF = "subroot string, root string, siblings array<string>"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over values: each is its number of UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    framed = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*framed), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    other = lambda sibling: F.substring(sibling, 2, 64)
    return F.aggregate(siblings, leaf, lambda node, sibling: F.sha2(
        F.when(sibling.startswith("<"), F.concat(other(sibling), node)).otherwise(F.concat(node, other(sibling))), 256,
    ))


def proof_text(siblings: Column) -> Column:
    """The siblings' digests one after the other."""
    return F.array_join(F.transform(siblings, lambda sibling: F.substring(sibling, 2, 64)), "")


def _rank(leaves: DataFrame) -> DataFrame:
    """Add rank and size: a leaf's place in its tree by position and digest, and the tree's leaves.

    Leaves are dealt to tasks by ranges of this order, so a tree of any size is spread over many;
    each range starts at the number of the tree's leaves before it.
    """
    order = ["position", "digest"]
    dealt = stage(leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "merkle_leaves")
    parts = dealt.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    all_parts = Window.partitionBy("tree").orderBy("part")
    starts = parts.select(
        "tree", "part", (F.sum("rows").over(all_parts) - F.col("rows")).alias("start"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    ranked = dealt.withColumn("rank", within.cast("long")).join(stage(starts, "merkle_parts"), ["tree", "part"])
    return stage(ranked.withColumn("rank", F.col("rank") + F.col("start")).drop("part", "start", "position"), "merkle_ranks")


def _height(size: int, levels: int) -> int:
    """Levels above the leaves that a block of a tree with so many leaves has."""
    return min(levels, (size - 1).bit_length())


def _build(leaves: pd.DataFrame, levels: int) -> pd.DataFrame:
    """All nodes above the leaves of one block, each with the interval of ranks that it covers."""
    leaves = leaves.sort_values("rank")
    first, last = int(leaves["rank"].iat[0]), int(leaves["rank"].iat[-1])
    nodes, rows = list(leaves["digest"]), []
    height = _height(int(leaves["size"].iat[0]), levels)
    for level in range(1, height + 1):
        nodes = [_digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        rows += [(level, low := first + (i << level), min(low + (1 << level) - 1, last), node) for i, node in enumerate(nodes)]
    if not height:
        rows = [(0, first, last, nodes[0])]
    out = pd.DataFrame(rows, columns=["level", "low", "high", "digest"])
    return out.assign(tree=leaves["tree"].iat[0], block=first >> levels)


def _attach(leaves: pd.DataFrame, nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Add to each leaf of a block its siblings on all levels, then those of the block itself.

    The nodes that contain a leaf are its ancestors. What a parent covers besides an ancestor is the
    interval of that ancestor's sibling.
    """
    top = nodes[nodes["root"].notna()].iloc[0]
    inner = nodes[nodes["root"].isna()]
    known = {(0, low): (low, digest) for low, digest in zip(leaves["rank"], leaves["digest"])}
    known |= {(level, low): (high, digest) for level, low, high, digest in zip(inner["level"], inner["low"], inner["high"], inner["digest"])}
    height, above, proofs = _height(int(leaves["size"].iat[0]), levels), list(top["siblings"]), []
    for rank in leaves["rank"]:
        low, high, siblings = rank, rank, []
        for level in range(height):
            start = rank >> (level + 1) << (level + 1)
            end = known[level + 1, start][0]
            if start < low:
                siblings.append("<" + known[level, start][1])
            elif high < end:
                siblings.append(">" + known[level, high + 1][1])
            else:
                siblings.append("")
            low, high = start, end
        proofs.append(siblings + above)
    return leaves.assign(subroot=top["subroot"], root=top["root"], siblings=proofs)


def _prove(leaves: DataFrame, join_trees: bool, levels: int) -> DataFrame:
    """Add subroot, root and siblings to ranked leaves (tree, rank, size, digest and any others).

    ``levels`` levels are built and attached at a time: the tops of the blocks are leaves of the next
    levels' trees. With ``join_trees`` the trees' own roots become leaves of one more tree.
    """
    block = F.shiftright("rank", levels).alias("block")
    nodes = stage(leaves.select("tree", "rank", "size", "digest").groupBy("tree", block).applyInPandas(lambda rows: _build(rows, levels), _NODE), "merkle_nodes")
    most = leaves.agg(F.max("size")).first()[0] or 0
    tops = nodes.groupBy("tree", "block").agg(F.max_by("digest", "level").alias("digest"))
    if most > 1 << levels:
        sizes = tops.groupBy("tree").agg(F.count("*").alias("size"))
        above = _prove(stage(tops.withColumnRenamed("block", "rank").join(sizes, "tree"), "merkle_tops"), join_trees, levels)
    elif join_trees and most:
        crown = _rank(tops.select(F.lit("").alias("tree"), F.col("tree").alias("position"), "digest", F.col("tree").alias("of")))
        above = _prove(crown, False, levels).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("rank"), F.col("digest").alias("subroot"), "root", "siblings")
    else:
        none = F.array().cast("array<string>").alias("siblings")
        above = tops.select("tree", F.col("block").alias("rank"), F.col("digest").alias("subroot"), F.col("digest").alias("root"), none)
    above = stage(above.select("tree", F.col("rank").alias("block"), "subroot", "root", "siblings"), "merkle_proofs")
    sides = nodes.unionByName(above, allowMissingColumns=True)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema), _PROOF])
    return leaves.groupBy("tree", block).cogroup(sides.groupBy("tree", "block")).applyInPandas(lambda rows, sides: _attach(rows, sides, levels), schema)


def build_manifest(
    rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang", keep: tuple[str, ...] = (), levels: int = LEVELS
) -> DataFrame:
    """One row per row: its key, leaf, subroot, root and siblings, and the columns named in ``keep``.

    ``leaf`` is the digest of ``columns``. The leaves of each ``group`` in order of ``key`` are the
    lowest level of a tree: every two nodes that follow each other have one parent, and a last single
    node has one of its own. Its top is the group's ``subroot``; the subroots in order of the groups
    (null first) are the leaves of a tree with the dataset's ``root``. ``siblings`` are what is needed,
    from the leaf up, to compute the root from the leaf with ``fold``: digests marked ``<`` or ``>`` for
    their side, or an empty text where a node has no sibling.

    Null keys come first in their group. Rows with equal keys are ordered by their leaves, so the
    root doesn't depend on how the rows are stored. ``keep`` takes columns that can be written as text. A table without rows has no manifest rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    # As text, whole numbers stay exact on their way through pandas also where some are null.
    kept = [F.col(name).cast("string").alias(f"kept_{i}") for i, name in enumerate([key, *keep])]
    leaves = rows.select(tree, F.col(key).alias("position"), leaf_digest(*map(F.col, columns)).alias("digest"), *kept)
    proved = _prove(_rank(leaves), True, levels)
    back = [F.col(f"kept_{i}").cast(rows.schema[name].dataType).alias(name) for i, name in enumerate([key, *keep])]
    return proved.select(back[0], F.col("digest").alias("leaf"), "subroot", "root", "siblings", *back[1:])
