"""Group near-duplicate documents by weighted similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.components import connect
from ticklake.llm.shingles import mix, shingle_hashes, word_hashes
from ticklake.session import stage

SHINGLE, SIMILARITY = 5, 0.8
#: A signature has BANDS x ROWS samples; texts that agree on all rows of a band are compared.
BANDS, ROWS = 24, 6
#: Texts of unfinished buckets are compared with about so many leaders, or a few times as many, in each round.
LEADERS = 8
#: Words are counted under this many bits of their hash, which bounds the table of counts.
WORD_BITS = 16
#: Weights of looked-up shingles are stored in single precision; bounds on them leave this much room.
ROOM = 1e-5


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def count_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of words, by the first bits of their hash."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, documents = np.zeros(1 << WORD_BITS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                total[np.unique(_places(word_hashes(text)))] += 1
                documents += 1
        used = np.flatnonzero(total)
        yield pd.DataFrame({"place": np.append(used, -1), "documents": np.append(total[used], documents)})

    counts = texts.select("text").mapInPandas(tally, "place int, documents long")
    found = counts.groupBy("place").agg(F.sum("documents").alias("documents")).toPandas()
    seen = dict(zip(found["place"], found["documents"]))
    total = seen.pop(-1, 0)
    frequency = np.zeros(1 << WORD_BITS)
    frequency[list(seen)] = list(seen.values())
    return 1 + np.log((total + 1) / (frequency + 1))


def weighted_shingles(text: str | None, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their weights: occurrences x mean rarity of the shingle's words."""
    words = word_hashes(text)
    shingles = shingle_hashes(words, SHINGLE)
    if not len(shingles):
        return shingles, np.zeros(0)
    size = len(words) - len(shingles) + 1
    sums = np.cumsum(np.concatenate([[0.0], rarity[_places(words)]]))
    distinct, first, times = np.unique(shingles, return_index=True, return_counts=True)
    return distinct, times * (sums[first + size] - sums[first]) / size


#: For each part of a signature, all parts in a random order of its own.
_LENDERS = np.random.default_rng(11).permuted(np.tile(np.arange(BANDS * ROWS), (BANDS * ROWS, 1)), axis=1)


def _uniforms(hashes: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers between 0 and 1 for each hash."""
    mixed = mix(hashes + np.uint64(number * 0x632BE59BD9B4E019 % 2**64))
    return ((mixed >> np.uint64(32)) + 0.5) / 2.0**32, ((mixed & np.uint64(0xFFFFFFFF)) + 0.5) / 2.0**32


def signature(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted samples, one from each of BANDS x ROWS parts to which shingles are dealt by hash.

    In each part improved consistent weighted sampling gives a shingle a rank, of which the least
    wins, and a token that also depends on its weight. Parts without a shingle, as in short
    texts, borrow the sample of another part; which one is tried first doesn't depend on the text.
    """
    size = BANDS * ROWS
    a, b = _uniforms(shingles, 1)
    r = -np.log(a * b)
    a, b = _uniforms(shingles, 2)
    c = -np.log(a * b)
    part, b = _uniforms(shingles, 3)
    part = (part * size).astype(np.int64)
    t = np.floor(np.log(weights) / r + b)
    order = np.lexsort((np.log(c) - r * (t - b + 1), part))
    part = part[order]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    best = order[first]
    out, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
    out[part[first]] = mix(shingles[best] + t[best].astype(np.int64).astype(np.uint64))
    filled[part[first]] = True
    empty = np.flatnonzero(~filled)
    lenders = _LENDERS[empty]
    out[empty] = out[lenders[np.arange(len(empty)), filled[lenders].argmax(axis=1)]]
    return out


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = signed.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key + rows[:, i])
    return key.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard: sum of the smaller weights over sum of the larger ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    whole = a[1].sum() + b[1].sum() - both
    return float(both / whole) if whole else 0.0


def _compare(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """Keep the pairs (a, b) that are similar enough."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, led = None, None
        for batch in batches:
            keep = []
            for leader, one, other in zip(batch["b"], batch["one"], batch["other"]):
                if leader != last:
                    last, led = leader, weighted_shingles(other, rarity.value)
                keep.append(similarity(weighted_shingles(one, rarity.value), led) >= SIMILARITY)
            yield batch.loc[keep, ["a", "b"]]

    one, other = (texts.select(F.col("node").alias(x), F.col("text").alias(y)) for x, y in (("a", "one"), ("b", "other")))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInPandas(verify, "a binary, b binary")


def _rarest(texts: DataFrame, rarity) -> DataFrame:
    """The rarest shingles of each text that others have too: shingle, weight, left, node.

    Let two texts' shingles be sorted from rare to common. What they share weighs at least
    SIMILARITY of either text, so the first shared shingle stands where at least that much weight
    is ``left``, its own included. Texts that only share a common template mostly don't meet.
    Shingles are counted exactly: with collisions, common ones would pass for rare as texts grow more.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = [weighted_shingles(text, rarity.value) for text in part["text"]]
                sizes = [len(shingles) for shingles, _ in found]
                yield pd.DataFrame({
                    "shingle": np.concatenate([shingles for shingles, _ in found]).view(np.int64),
                    "part": np.concatenate([weights for _, weights in found]).astype(np.float32),
                    "weight": np.repeat([weights.sum() for _, weights in found], sizes).astype(np.float32),
                    "number": np.repeat(part["number"].to_numpy(), sizes),
                })

    texts = stage(texts.withColumn("number", F.monotonically_increasing_id()), "near_apart")
    every = stage(texts.select("number", "text").mapInPandas(spread, "shingle long, part float, weight float, number long"), "near_shingles")
    shared = every.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    from_common = Window.partitionBy("number").orderBy(F.desc("texts"), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    left = every.join(shared, "shingle").withColumn("left", F.sum("part").over(from_common))
    rarest = left.where(F.col("left") >= F.col("weight") * (SIMILARITY - ROOM))
    return rarest.join(texts.select("number", "node"), "number").select("shingle", "weight", "left", "node")


def _merged(groups: DataFrame, news: DataFrame) -> DataFrame:
    """Groups after new links: only the groups that these join are connected, not all links again.

    ``groups`` names every node's group by its smallest member, and so does the result.
    """
    one, other = (groups.select(F.col("node").alias(x), F.col("group").alias(y)) for x, y in (("a", "one"), ("b", "other")))
    joined = connect(news.join(one, "a").join(other, "b").where("one != other"), "one", "other")
    renamed = groups.join(joined.withColumnRenamed("node", "group"), "group", "left")
    return stage(renamed.select("node", F.coalesce("component", "group").alias("group")), "near_groups")


def _led(looked: DataFrame, groups: DataFrame, number: int) -> DataFrame:
    """Pairs of a text and the leader of a shingle that both have, where their groups differ.

    Each shingle is led by a text of the group that a hash chooses, so small groups lead as often as
    large ones. Shingles fall into LEADERS classes with a hash each; within a class the same few
    texts lead most shingles of a template. Other texts lead in the next round.

    A pair counts where enough weight is left in both texts to make them similar, if this is the
    first shingle that they share. Similar texts always have such a shingle.
    """
    at = looked.join(groups, "node")
    class_ = F.pmod("shingle", F.lit(LEADERS)) + number * LEADERS
    rank = F.struct(F.xxhash64("group", class_).alias("first"), F.xxhash64("node", class_).alias("then"), "node", "group", "weight", "left")
    at = stage(at, "near_at")
    lead = at.groupBy("shingle").agg(F.max(rank).alias("lead"), F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    close = F.least("left", "lead.left") >= (F.col("weight") + F.col("lead.weight")) * (SIMILARITY / (1 + SIMILARITY) - ROOM)
    met = at.join(lead, "shingle").where((F.col("group") != F.col("lead.group")) & close)
    return met.select(F.col("node").alias("a"), F.col("lead.node").alias("b")).distinct()


def _turned(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))


def group_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id (smallest id of its class), copies and links.

    Documents with equal texts are one node. Nodes whose weighted Jaccard similarity over
    TF-IDF shingles of five words is at least 0.8 are linked; classes are what links connect. In
    each bucket of texts that agree on a band, the best-connected text leads and all others are
    compared with it, so a group costs about as many comparisons as it has members. Texts of
    buckets where separate groups remain are compared with leaders of their rarest shingles, round by
    round with other leaders, until a round finds no link. ``copies``
    counts documents with the same text and ``links`` the links found for it, which needn't be all:
    members of a group are mostly compared with leaders only.

    A null text is empty; texts without words are similar only to equal ones. Null ids are
    kept and never name a class unless no member has an id. A repeated row is a further copy.
    """
    spark = documents.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(content)).alias("node"), content.alias("text"))
    rarity = spark.sparkContext.broadcast(count_rarity(texts))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = []
            for content in batch["text"]:
                shingles, weights = weighted_shingles(content, rarity.value)
                keys.append(band_keys(signature(shingles, weights)) if len(shingles) else [])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "node": batch["node"], "bands": keys})

    kind = texts.schema["doc_id"].dataType.simpleString()
    sketched = stage(texts.mapInPandas(sketch, f"doc_id {kind}, node binary, bands array<long>"), "near_sketches")
    nodes = stage(sketched.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "near_nodes")

    banded = sketched.select("node", F.explode("bands").alias("key")).distinct()
    shared = banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stage(banded.join(stage(shared, "near_buckets"), "key"), "near_members")
    central = members.groupBy("node").agg(F.sum("size").alias("score"))
    members = stage(members.join(central, "node").select("key", "node", "score"), "near_members")
    wanted = members.select("node").distinct()
    found = texts.join(nodes.join(wanted, "node"), "node").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    found = stage(found.select("node", "text").dropDuplicates(["node"]), "near_texts")

    lead = members.groupBy("key").agg(F.max(F.struct("score", "node")).alias("lead"))
    pairs = members.join(lead, "key").where("node != lead.node").select(F.col("node").alias("a"), F.col("lead.node").alias("b")).distinct()
    links = stage(_compare(stage(pairs, "near_pairs"), found, rarity), "near_links")
    groups = found.select("node").join(connect(links, "a", "b"), "node", "left")
    groups = stage(groups.select("node", F.coalesce("component", "node").alias("group")), "near_groups")

    at = members.join(groups, "node").select("key", "node", "group")
    apart = at.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    apart = stage(at.join(apart, "key").select("node", "group").distinct(), "near_apart")
    looked = stage(_rarest(found.join(apart.select("node").distinct(), "node"), rarity), "near_rarest")
    for number in count():
        pairs = stage(_led(looked, groups, number), "near_pairs")
        news = stage(_compare(pairs, found, rarity), "near_links")
        if news.isEmpty():
            break
        links = links.unionByName(news)
        groups = _merged(groups, news)

    ends = links.unionByName(_turned(links)).distinct()
    degree = ends.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("links"))
    placed = nodes.join(groups, "node", "left").join(degree, "node", "left").withColumn("group", F.coalesce("group", "node"))
    placed = stage(placed, "near_placed")
    classes = placed.groupBy("group").agg(F.min("first_id").alias("class_id"))
    result = stage(placed.join(classes, "group").select("node", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links")), "near_classes")
    return sketched.select("node", "doc_id").join(result, "node").drop("node")
