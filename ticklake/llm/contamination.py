"""Find benchmark items inside documents by containment of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.shingles import shingle_hashes, word_hashes

SHINGLE = 5
#: Items and characters compared in one pass over the documents; more of either take more passes.
BLOCK, BLOCK_CHARS = 20_000, 30_000_000


class _Size:
    """Items of similar size: their MinHash samples and how many sampled shingles must be found."""

    def __init__(self, items: dict[int, np.ndarray], sample: int, least: int):
        samples = [(np.sort(shingles)[:sample], number) for number, shingles in items.items()]
        self.hashes = np.concatenate([s for s, _ in samples])
        self.owners = np.concatenate([np.full(len(s), number) for s, number in samples])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.owners = self.hashes[order], self.owners[order]
        self.distinct = np.unique(self.hashes)
        self.least = least

    def candidates(self, document: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.distinct, document), len(self.distinct) - 1)
        found = np.unique(document[self.distinct[at] == document])
        if not len(found):
            return found
        low, high = np.searchsorted(self.hashes, found), np.searchsorted(self.hashes, found, side="right")
        owners, hits = np.unique(np.concatenate([self.owners[a:b] for a, b in zip(low, high)]), return_counts=True)
        return owners[hits >= self.least]


def _by_size(items: dict[int, np.ndarray], threshold: float) -> list[_Size]:
    """Partition items by the power of two of their size and give each its own search.

    A sample holds an item's smallest shingle hashes, up to 16, so a document that contains a
    share of the item contains about that share of the sample. The number that must be found
    lies so far below the expected one that fewer than one in a thousand items is missed;
    the smallest items are sampled whole, and there the number follows from the threshold.
    """
    partitions: dict[int, dict[int, np.ndarray]] = {}
    for number, shingles in items.items():
        partitions.setdefault(len(shingles).bit_length(), {})[number] = shingles
    sizes = []
    for part in partitions.values():
        sample = min(16, min(map(len, part.values())))
        expected = threshold * sample
        least = max(1, int(expected - 3.5 * (sample * threshold * (1 - threshold)) ** 0.5))
        sizes.append(_Size(part, sample, least))
    return sizes


def find_contained(
    documents: DataFrame, items: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id",
    text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``threshold`` of the shingles.

    Shingles are five words; an item of fewer words is found where exactly its words follow each other,
    and one without words never. MinHash samples
    of the items, partitioned by size, name candidates in each whole document; the exact share
    of shingles then decides. Items go to the tasks in blocks of at most ``BLOCK`` items, closed once
    they hold ``BLOCK_CHARS`` characters, so the size of what is sent doesn't depend on the number
    of items; the documents are not shuffled. Null texts hold nothing.
    A repeated row gives its pairs again.

    Columns: doc_id, item_id, containment.
    """
    spark = documents.sparkSession
    rows = items.select(F.col(item_id).cast("long"), F.col(item_text)).where(F.col(item_text).isNotNull()).toLocalIterator()
    result = None
    block: list[tuple] = []

    def search(block: list[tuple]) -> DataFrame:
        hashed = {i: (word_hashes(content)) for i, (_, content) in enumerate(block)}
        shingles = {i: np.unique(shingle_hashes(w, SHINGLE)) for i, w in hashed.items() if len(w) >= SHINGLE}
        short: dict[int, tuple[list, list]] = {}
        for i, w in hashed.items():
            if 0 < len(w) < SHINGLE:
                runs, numbers = short.setdefault(len(w), ([], []))
                runs.append(shingle_hashes(w, len(w))[0])
                numbers.append(i)
        short = {size: (np.array(runs), np.array(numbers)) for size, (runs, numbers) in short.items()}
        sent = spark.sparkContext.broadcast((_by_size(shingles, threshold), shingles, short, [number for number, _ in block]))

        def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sizes, exact, short, ids = sent.value
            for batch in batches:
                found = []
                for doc, content in zip(batch["doc_id"], batch["text"]):
                    words = word_hashes(content)
                    for size, (runs, numbers) in short.items():
                        if len(words) >= size:
                            found += [(doc, ids[i], 1.0) for i in numbers[np.isin(runs, shingle_hashes(words, size))]]
                    document = shingle_hashes(words, SHINGLE)
                    for size in sizes:
                        for i in size.candidates(document):
                            share = np.isin(exact[i], document).mean()
                            if share >= threshold:
                                found.append((doc, ids[i], float(share)))
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "containment"]).astype({"doc_id": "Int64", "item_id": "Int64"})

        texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        return texts.mapInPandas(look, "doc_id long, item_id long, containment double")

    held = 0
    for row in rows:
        block.append(tuple(row))
        held += len(row[1])
        if len(block) == BLOCK or held >= BLOCK_CHARS:
            result = search(block) if result is None else result.unionByName(search(block))
            block, held = [], 0
    if block or result is None:
        result = search(block) if result is None else result.unionByName(search(block))
    return result
