"""Pack tokenized documents into training sequences of one length with little padding."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two other characters always starts a new piece of that split.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_SPACES = re.compile(r"\s | \s")

#: Documents' ends are packed in groups of this many sequences, in pieces of at most PIECE tokens.
GROUP, PIECE = 64, 256
#: Share of a group's capacity that is filled, so that near-equal sums stay under it.
FILL = 0.993


class _Words(dict):
    """Text between word starts -> its token ids as little-endian 32-bit bytes."""

    MOST = 400_000

    def __init__(self, encoding: tiktoken.Encoding):
        self.encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        ids = self[word] = np.array(self.encode(word), "<u4").tobytes()
        return ids


class Encoder:
    """Token ids of the byte-level BPE in a ``tokenizers`` file, computed word by word.

    Words repeat, so each is encoded once and looked up after that. Texts that hold one of the
    vocabulary's special strings go through ``tokenizers`` itself.
    """

    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        self.special = [x["content"] for x in spec.get("added_tokens", [])]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        rest = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.words = _Words(tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}))

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = _WORD_START.split(text) if _SPACES.search(text) else text.split(" ")
        if first == "" or (rest and rest[-1] == ""):  # a space at either end
            first, *rest = _WORD_START.split(text)
        look = self.words.__getitem__
        return look(first) + b"".join([look(" " + word) for word in rest])


@cache
def _encoder(vocabulary: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(vocabulary)


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Karmarkar-Karp: deal item numbers to ``windows`` lists with near-equal sums.

    Each item starts as a partition of its own. The two partitions with the widest spread of
    sums merge again and again, the fullest window of one with the emptiest of the other.
    """
    turn = count()
    heap = []
    for item in range(len(sizes)):
        partition = [(0, ())] * (windows - 1) + [(sizes[item], (item,))]
        heap.append((-sizes[item], next(turn), partition))
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(x[0] + y[0], (x[1], y[1]) if x[1] and y[1] else x[1] or y[1]) for x, y in zip(a, reversed(b))]
        merged.sort(key=lambda window: window[0])
        heapq.heappush(heap, (merged[0][0] - merged[-1][0], next(turn), merged))

    def items(tree: tuple) -> Iterator[int]:
        waiting = [tree]
        while waiting:
            x = waiting.pop()
            if isinstance(x, tuple):
                waiting.extend(x)
            else:
                yield x

    return [sorted(items(tree)) for _, tree in heap[0][2]] if heap else []


def pack_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Deal items to as few windows as differencing can fill without exceeding ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = differencing(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in dealt):
            return [window for window in dealt if window]
        windows += 1


def pack_documents(
    documents: DataFrame, vocabulary: str, length: int = 1024, doc_id: str = "doc_id", text: str = "text", end_id: int = 0
) -> DataFrame:
    """Cut every document's tokens into pieces and place them in sequences of ``length`` tokens.

    A document is its text's token ids and then ``end_id``; a null text is empty. Its full
    stretches of ``length`` tokens are sequences of their own. What remains is cut into pieces,
    and differencing packs those of many documents together; when a window would overflow, one
    more is used. Each task packs the rows it reads, so nothing is shuffled, and numbers its
    sequences from its partition's number.

    One row per piece: doc_id, start, length, ids (binary, little-endian 32-bit), doc_tokens,
    sequence_id, offset. A repeated row is packed again.
    ``vocabulary`` is the content of a ``tokenizers`` file with a byte-level BPE.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    piece = min(PIECE, length)
    target = max(length, int(GROUP * length * FILL))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(shared.value)
        sequence = count(TaskContext.get().partitionId() << 33)
        waiting: list[tuple] = []
        held = 0
        rows: list[tuple] = []

        def place() -> None:
            for window in pack_windows([len(x[2]) // 4 for x in waiting], length):
                number, offset = next(sequence), 0
                for doc, start, ids, tokens in (waiting[i] for i in window):
                    rows.append((doc, start, len(ids) // 4, ids, tokens, number, offset))
                    offset += len(ids) // 4
            waiting.clear()

        def flush() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            return out.astype({"doc_id": "Int64"})

        ending = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc, content in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = encode(content or "") + ending
                doc = None if pd.isna(doc) else int(doc)
                tokens = len(ids) // 4
                full = tokens - tokens % length
                for start in range(0, full, length):
                    rows.append((doc, start, length, ids[4 * start : 4 * (start + length)], tokens, next(sequence), 0))
                start = full
                while start < tokens:
                    size = min(piece, tokens - start, target - held)
                    waiting.append((doc, start, ids[4 * start : 4 * (start + size)], tokens))
                    start, held = start + size, held + size
                    if held == target:
                        place()
                        held = 0
                if len(rows) >= 5_000:
                    yield flush()
        place()
        yield flush()

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(pack, schema)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
