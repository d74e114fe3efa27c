"""Group near-duplicate embeddings: cover trees compared node by node, with exact results."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import connect
from ticklake.session import stage

SIMILARITY = 0.9
#: Vectors that stand for the cells of the space; more than so many are never used.
PIVOTS = 256
#: Vectors in a block, which is one tree. Small tables have smaller blocks, so all executors work.
LEAST_BLOCK, MOST_BLOCK = 2_048, 65_536
#: Covering radii of a tree's levels, as distances between unit vectors. Below them are the vectors.
RADII = (0.5, 0.25, 0.125, 0.0625)
#: Pairs of nodes that are held in memory at once.
PIECE = 1 << 16
_SLACK = 1e-6


def _reach(similarity: float) -> float:
    """Distance between unit vectors of this cosine."""
    return (2 - 2 * similarity) ** 0.5


def _cosine(distance):
    return 1 - np.minimum(distance, 2.0) ** 2 / 2


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def unit_vectors(embeddings: pd.Series, width: int) -> list[bytes | None]:
    """Each vector at length 1 as bytes; None for those that have no direction."""
    out: list[bytes | None] = []
    for values in embeddings:
        values = np.zeros(0) if values is None else np.asarray(values, np.float64)
        most = np.abs(values).max(initial=0.0)
        if not np.isfinite(most) or most == 0:
            out.append(None)
            continue
        row = np.zeros(width)
        row[: len(values)] = values / most
        out.append((row / np.sqrt(row @ row) + 0.0).tobytes())
    return out


def plant_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cover tree over unit vectors: their order, and for each the first level whose centre it is.

    A level's nodes are runs of the order that begin at a centre, and all their members lie within
    the level's radius of it. A centre stays one on all further levels, so these numbers are all
    there is to store.
    """
    single = vectors.astype(np.float32)
    order: list[np.ndarray] = []
    levels: list[np.ndarray] = []

    def split(members: np.ndarray, level: int, top: int) -> None:
        """Place the members of one node; the first is its centre, from level ``top`` on."""
        if len(members) == 1 or level == len(RADII):
            order.append(members)
            levels.append(np.append(top, np.full(len(members) - 1, len(RADII))))
            return
        rest, near = members, single[members]
        while len(rest):
            inside = near @ near[0] >= _cosine(RADII[level])
            inside[0] = True
            split(rest[inside], level + 1, top)
            rest, near, top = rest[~inside], near[~inside], level

    alone = np.zeros(len(single), bool)
    rows = max(1, (1 << 23) // max(1, len(single)))
    for at in range(0, len(single), rows):
        alone[at : at + rows] = np.count_nonzero(single[at : at + rows] @ single.T >= _cosine(RADII[0]) - _SLACK, axis=1) <= 1
    order.append(np.flatnonzero(alone))
    levels.append(np.zeros(alone.sum(), int))
    if not alone.all():
        split(np.flatnonzero(~alone), 0, 0)
    return np.concatenate(order), np.concatenate(levels)


class _Tree:
    """A planted tree: for each level where nodes begin and end, their radii and their copies."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, copies: np.ndarray):
        self.vectors, self.copies = vectors, copies
        total = np.concatenate([[0], np.cumsum(copies)])
        self.starts, self.ends, self.radii, self.weights = [], [], [], []
        for level in range(len(RADII) + 1):
            starts = np.flatnonzero(levels <= level)
            ends = np.append(starts[1:], len(levels))
            radii = np.zeros(len(starts))
            wide = np.flatnonzero(ends - starts > 1)
            if len(wide):
                sizes = (ends - starts)[wide]
                first = np.cumsum(sizes) - sizes
                members = np.arange(sizes.sum()) + np.repeat(starts[wide] - first, sizes)
                apart = vectors[members] - np.repeat(vectors[starts[wide]], sizes, axis=0)
                radii[wide] = np.sqrt(np.maximum.reduceat(np.einsum("ij,ij->i", apart, apart), first)) + _SLACK
            self.starts.append(starts)
            self.ends.append(ends)
            self.radii.append(radii)
            self.weights.append(total[ends] - total[starts])


def _merge(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number each of ``count`` items by the smallest one that the links a-b connect it with."""
    names = np.arange(count)
    while True:
        low, high = np.minimum(names[a], names[b]), np.maximum(names[a], names[b])
        if (low == high).all():
            return names
        np.minimum.at(names, high, low)
        while (names != names[names]).any():
            names = names[names]


class _Traversal:
    """Walk two trees (or one with itself) from the top and count the links of each vector."""

    def __init__(self, one: _Tree, other: _Tree, similarity: float):
        self.one, self.other, self.similarity, self.reach = one, other, similarity, _reach(similarity)
        self.shift = 0 if one is other else len(one.vectors)
        self.count = self.shift + len(other.vectors)
        #: Changes from one vector to the next: in links, in whether it was counted as linked with
        #: itself, and in whether it is joined with the one before it.
        self.links, self.itself, self.joined = np.zeros((3, self.count + 1), np.int64)
        self.ends: list[tuple[np.ndarray, np.ndarray]] = []

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Links of each vector, and the number of its group among these vectors."""
        for a, b in self._top():
            self._visit(0, a, b)
        run = np.cumsum(np.cumsum(self.joined)[:-1] == 0) - 1
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*self.ends) if self.ends else ([], [])))
        groups = _merge(run[-1] + 1, run[a], run[b])
        first = np.flatnonzero(np.diff(run, prepend=-1))
        links = np.cumsum(self.links)[:-1]
        if self.one is self.other:
            links = links - np.cumsum(self.itself)[:-1] * self.one.copies
        return links, first[groups[run]]

    def _top(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of first-level nodes that are near enough, from products of whole matrices."""
        one, other = self.one, self.other
        by = np.argsort(one.radii[0], kind="stable")
        left, right = (t.vectors[t.starts[0]].astype(np.float32) for t in (one, other))
        rows = max(1, (1 << 23) // len(right))
        for at in range(0, len(by), rows):
            part = by[at : at + rows]
            least = _cosine(self.reach + one.radii[0][part[-1]] + other.radii[0]) - 10 * _SLACK
            a, b = np.nonzero(left[part] @ right.T >= least.astype(np.float32))
            a = part[a]
            if one is other:
                a, b = a[a <= b], b[a <= b]
            for piece in range(0, len(a), PIECE):
                yield a[piece : piece + PIECE], b[piece : piece + PIECE]

    def _visit(self, level: int, a: np.ndarray, b: np.ndarray) -> None:
        """Link all members of close nodes, drop distant ones and look into the others."""
        one, other = self.one, self.other
        i, j = one.starts[level][a], other.starts[level][b]
        same = (i == j) if one is other else np.zeros(len(a), bool)
        cosine = np.einsum("ij,ij->i", one.vectors[i], other.vectors[j])
        spread = one.radii[level][a] + other.radii[level][b]
        distance = np.where(same, 0.0, np.sqrt(np.maximum(2 - 2 * cosine, 0)))
        single = spread == 0
        inside = np.where(single, (cosine >= self.similarity) & ~same, distance + spread <= self.reach - _SLACK)
        self._link(level, a[inside], b[inside], same[inside])
        open_ = ~single & ~inside & (distance - spread <= self.reach + _SLACK)
        if open_.any():
            for pair in self._children(level, a[open_], b[open_]):
                self._visit(level + 1, *pair)

    def _link(self, level: int, a: np.ndarray, b: np.ndarray, same: np.ndarray) -> None:
        one, other = self.one, self.other
        i, j = one.starts[level][a], other.starts[level][b] + self.shift
        i_end, j_end = one.ends[level][a], other.ends[level][b] + self.shift
        self._add(self.links, i, i_end, other.weights[level][b])
        self._add(self.links, j[~same], j_end[~same], one.weights[level][a][~same])
        self._add(self.itself, i[same], i_end[same], 1)
        for start, end in ((i, i_end), (j, j_end)):
            self._add(self.joined, start + 1, end, 1)
        self.ends.append((i[~same], j[~same]))

    @staticmethod
    def _add(changes: np.ndarray, starts: np.ndarray, ends: np.ndarray, what) -> None:
        np.add.at(changes, starts, what)
        np.subtract.at(changes, ends, what)

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of the nodes' children, some at a time."""
        spans = []
        for tree, nodes in ((self.one, a), (self.other, b)):
            below = tree.starts[level + 1]
            spans.append((np.searchsorted(below, tree.starts[level][nodes]), np.searchsorted(below, tree.ends[level][nodes])))
        (a0, a1), (b0, b1) = spans
        same = (a == b) if self.one is self.other else np.zeros(len(a), bool)
        # One row of the product is a child of a with all children of b.
        lines = np.repeat(np.arange(len(a)), a1 - a0)
        child = np.arange(len(lines)) - np.repeat(np.cumsum(a1 - a0) - (a1 - a0), a1 - a0) + a0[lines]
        begin = np.where(same[lines], child, b0[lines])
        widths = b1[lines] - begin
        sums = np.cumsum(widths)
        at = 0
        while at < len(lines):
            to = max(at + 1, int(np.searchsorted(sums, (sums[at - 1] if at else 0) + PIECE, side="right")))
            wide = widths[at:to]
            offset = np.arange(wide.sum()) - np.repeat(np.cumsum(wide) - wide, wide)
            yield np.repeat(child[at:to], wide), np.repeat(begin[at:to], wide) + offset
            at = to


def _chain(pivots: np.ndarray) -> np.ndarray:
    """The pivots in an order in which each is followed by the nearest one left."""
    left, order = list(range(1, len(pivots))), [0]
    while left:
        order.append(left.pop(int(np.argmax(pivots[left] @ pivots[order[-1]]))))
    return pivots[order]


def _blocks(cells: pd.DataFrame, pivots: np.ndarray, similarity: float) -> tuple[dict[int, tuple[int, int]], list[tuple[int, int, int]]]:
    """Where each cell's vectors go (first block, number of blocks), and all (block, one, other) to compare.

    Small cells that follow each other share a block; a large one fills several. Blocks whose cells
    are all too far apart, by the cells' radii, are not compared.
    """
    size = int(np.clip(cells["members"].sum() // 8, LEAST_BLOCK, MOST_BLOCK))
    places: dict[int, tuple[int, int]] = {}
    holds: list[list[int]] = []
    room = 0
    for place, (cell, members) in enumerate(zip(cells["cell"], cells["members"])):
        if members <= room:
            places[cell] = (len(holds) - 1, 1)
            holds[-1].append(place)
            room -= members
            continue
        parts = -(-int(members) // size)
        places[cell] = (len(holds), parts)
        holds += [[place] for _ in range(parts)]
        room = size - members if parts == 1 else 0
    centres, radii = pivots[cells["cell"].to_numpy(int)], cells["radius"].to_numpy()
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0)) - radii[:, None] - radii
    near = apart <= _reach(similarity) + _SLACK
    pairs = [(i, j) for i in range(len(holds)) for j in range(i, len(holds)) if i == j or near[np.ix_(holds[i], holds[j])].any()]
    return places, [(end, i, j) for i, j in pairs for end in dict.fromkeys((i, j))]


def group_near_vectors(
    vectors: DataFrame, similarity: float = SIMILARITY, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors whose cosine, in double precision, is at least ``similarity`` are linked. ``n_links``
    counts the other vectors linked with one, ``component_id`` is the smallest id that links reach
    from it, and ``kept`` marks the vectors that give their group its id.

    Vectors are dealt to cells around some of them, and cells to blocks of bounded size. Each block
    becomes a cover tree, whose levels have halving radii. Pairs of trees are walked from the top:
    the distance of two nodes' centres and their covering radii tell whether none or all of their
    members are linked, and only nodes for which neither holds are opened. So a large group of
    copies costs few comparisons, and no link is missed. Where vectors have no structure, as in
    random directions, most first-level nodes hold one vector, and all pairs of them are compared in
    matrix products.

    Vectors that are null, empty or zero or hold a null or a non-finite number are linked with nothing.
    A shorter vector counts as if it ended in zeros. Rows without an id take part and never name a
    group; a group without any id has none. Repeated rows are copies of each other.
    """
    width = vectors.agg(F.max(F.size(embedding))).first()[0] or 0
    kind = vectors.schema[vec_id].dataType.simpleString()

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = unit_vectors(batch["embedding"], width)
            names = [None if row is None else hashlib.blake2b(row, digest_size=16).digest() for row in rows]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "node": names, "vector": rows})

    read = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    prepared = stage(read.mapInPandas(prepare, f"vec_id {kind}, node binary, vector binary"), "vectors")
    nodes = prepared.where("node IS NOT NULL").groupBy("node").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    nodes = stage(nodes, "vector_nodes")

    chosen = nodes.orderBy("node").limit(PIVOTS).select("vector").toPandas()
    pivots = _chain(_matrix(chosen["vector"])) if len(chosen) else np.zeros((0, width))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = _matrix(batch["vector"]) @ pivots.T
                away = np.sqrt(np.maximum(2 - 2 * near.max(axis=1), 0)) + _SLACK
                yield batch.assign(cell=near.argmax(axis=1), away=away)

    settled = nodes.select("node", "copies", "vector").mapInPandas(settle, "node binary, copies long, vector binary, cell int, away double")
    settled = stage(settled, "vector_cells")
    cells = settled.groupBy("cell").agg(F.count("*").alias("members"), F.max("away").alias("radius")).orderBy("cell").toPandas()
    places, pairs = _blocks(cells, pivots, similarity)

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        order, levels = plant_tree(_matrix(rows["vector"]))
        return rows.iloc[order].assign(place=np.arange(len(rows)), level=levels)

    spark = vectors.sparkSession
    dealt = spark.createDataFrame([(int(c), *p) for c, p in places.items()], "cell int, first int, parts int")
    block = (F.col("first") + F.pmod(F.xxhash64("node"), F.col("parts"))).cast("int").alias("block")
    blocks = settled.join(dealt, "cell").select(block, "node", "copies", "vector")
    planted = blocks.groupBy("block").applyInPandas(plant, "block int, node binary, copies long, vector binary, place int, level int")
    planted = stage(planted, "vector_trees")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "place"], ignore_index=True)
        trees = [
            _Tree(_matrix(part["vector"]), part["level"].to_numpy(), part["copies"].to_numpy()) for _, part in rows.groupby("block")
        ]
        # Of a pair of blocks one can be empty; each block meets itself in a pair of its own.
        if rows["one"].iat[0] != rows["other"].iat[0] and len(trees) == 1:
            return pd.DataFrame({"node": rows["node"][:0], "links": rows["copies"][:0], "near": rows["node"][:0]})
        links, groups = _Traversal(trees[0], trees[-1], similarity).run()
        found = np.flatnonzero(links)
        names = rows["node"].to_numpy()
        return pd.DataFrame({"node": names[found], "links": links[found], "near": names[groups[found]]})

    met = planted.join(spark.createDataFrame(pairs, "block int, one int, other int"), "block")
    found = stage(met.groupBy("one", "other").applyInPandas(compare, "node binary, links long, near binary"), "vector_links")
    groups = connect(found.where("node != near").select("node", "near").distinct(), "node", "near")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.select("node", "first_id", "copies").join(groups, "node", "left").join(links, "node", "left")
    placed = stage(placed.withColumn("component", F.coalesce("component", "node")), "vector_groups")
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(names, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = prepared.select("vec_id", "node").join(placed, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept")
    )
