"""Group spelling variants: words one edit apart, found by Bloom filters and led back to common forms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.shingles import mix
from ticklake.session import stage

#: Shorter words and rarer ones are left out.
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word's common form occurs at least so many times as often.
MUCH_MORE = 2
#: A task sends its counts on when it has seen this many words.
COUNTED = 200_000
#: The filters have at most so many blocks of 64 bits (32 MB in all). Each length of word has a
#: shard of its own. With more words than they are made for, more false positives go to the join.
MOST_BLOCKS, WORDS_PER_BLOCK, BITS = 1 << 22, 4, 4

#: Characters of words whose edits a task looks up at once.
PROBED = 100_000

_LETTERS = [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]
_SPACED = bytes(code if code in _LETTERS else 0x20 for code in range(256))
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of ``A-Z a-z U+00C0-U+00FF`` in Latin-1, one byte a character, A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").lower().translate(_SPACED).split()


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """word and n, its occurrences in all texts, for words that are long and frequent enough."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        table = lambda: pd.DataFrame({"word": [w.decode("latin-1") for w in seen], "n": list(seen.values())})
        for batch in batches:
            for content in batch["text"]:
                seen.update(letter_runs(content))
                if len(seen) >= COUNTED:
                    yield table()
                    seen.clear()
        if seen:
            yield table()

    counts = documents.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return counts.where(F.char_length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _powers(length: int) -> np.ndarray:
    return np.array([pow(_FACTOR, i, 1 << 64) for i in range(length)], np.uint64)


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    """Words of equal length as a matrix of their characters' codes."""
    coded = [word.encode("latin-1") for word in words]
    lengths = np.fromiter(map(len, coded), int, len(coded))
    for length in np.unique(lengths):
        yield int(length), np.frombuffer(b"".join(coded[i] for i in np.flatnonzero(lengths == length)), np.uint8).reshape(-1, length)


def _places(hashes: np.ndarray, length: int, shards: dict[int, tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """For each hashed word its block in the shard of its length, and the bits it sets there."""
    first, blocks = shards[length]
    mixed = mix(hashes)
    bits = np.zeros(mixed.shape, np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return first + ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _build_filters(words: DataFrame) -> tuple[np.ndarray, dict[int, tuple[int, int]], np.ndarray]:
    """The filters' blocks, each length's shard (first block, number of blocks) and all characters used."""
    lengths = {r["length"]: r["words"] for r in words.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("words")).collect()}
    share = min(1.0, MOST_BLOCKS * WORDS_PER_BLOCK / max(1, sum(lengths.values())))
    shards, total = {}, 0
    for length, count in sorted(lengths.items()):
        shards[length] = (total, max(1, int(count * share) // WORDS_PER_BLOCK))
        total += shards[length][1]

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, codes in _by_length(batch["word"]):
                block, bits = _places((codes * _powers(length)).sum(axis=1, dtype=np.uint64), length, shards)
                yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})
            yield pd.DataFrame({"block": -1 - np.unique(list("".join(batch["word"]).encode("latin-1"))).astype(np.int64), "bits": 0})

    set_bits = words.select("word").mapInPandas(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters, used = np.zeros(total, np.uint64), set_bits["block"] >= 0
    filters[set_bits["block"][used]] = set_bits["bits"][used].to_numpy(np.int64).view(np.uint64)
    return filters, shards, np.sort(-1 - set_bits["block"][~used].to_numpy(np.int64)).astype(np.uint8)


def _edits(codes: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of each word with the character at each place left out (-1) or replaced by a letter.

    Of two words that differ in one character, the one with the smaller character asks for the other;
    of two that differ by one more character, the longer one does.
    """
    powers = _powers(codes.shape[1])
    parts = codes * powers
    whole = parts.sum(axis=1, dtype=np.uint64)[:, None]
    before = np.cumsum(parts, axis=1, dtype=np.uint64) - parts
    yield -1, before + (whole - before - parts) * _INVERSE
    for letter in letters:
        yield int(letter), whole + np.uint64(letter) * powers - parts


def _near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of words that are one edit apart, in both directions."""
    sent = words.sparkSession.sparkContext.broadcast(_build_filters(words))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters, shards, letters = sent.value
        for batch in batches:
            for length, all_codes in _by_length(batch["word"]):
                rows = max(1, PROBED // length)
                for codes in (all_codes[at : at + rows] for at in range(0, len(all_codes), rows)):
                    found: set[tuple[bytes, bytes]] = set()
                    for letter, hashes in _edits(codes, letters):
                        size = length - (letter < 0)
                        if size not in shards:
                            continue
                        block, bits = _places(hashes, size, shards)
                        hits = filters[block] & bits == bits
                        if letter >= 0:
                            hits &= codes < letter
                        for i, place in zip(*np.nonzero(hits)):
                            word = codes[i].tobytes()
                            found.add((word, word[:place] + (b"" if letter < 0 else bytes([letter])) + word[place + 1 :]))
                    yield pd.DataFrame([(a.decode("latin-1"), b.decode("latin-1")) for a, b in found], columns=["word", "near"])

    asked = words.select("word").mapInPandas(probe, "word string, near string")
    real = stage(asked.join(words.select(F.col("word").alias("near")), "near").select("word", "near"), "spelling_pairs")
    return real.unionByName(real.select(F.col("near").alias("word"), F.col("word").alias("near")))


def group_variants(words: DataFrame) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    ``words`` holds each word once with its count ``n``. Words are near if one inserted, deleted or
    replaced character turns one into the other. A word's ``form`` is its most frequent near word
    (of equally frequent ones the first in code-point order), if that occurs at least ``MUCH_MORE``
    times as often; else null. ``root`` is where following forms ends, the word itself without one.
    ``n_near`` counts near words.

    Each word's possible edits are looked up in Bloom filters of all words, which every task holds;
    what they may contain is joined with the words themselves, which leaves real ones only. Words are
    of characters up to U+00FF, as ``count_words`` gives them.
    """
    words = stage(words.select("word", "n"), "spelling_words")
    near = _near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    least_first = F.struct((-F.col("near_n")).alias("fewer"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(least_first).alias("best"))
    more = -F.col("best.fewer") >= MUCH_MORE * F.col("n")
    formed = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(more, F.col("best.near")).alias("form"), F.when(more, -F.col("best.fewer")).alias("form_n"),
    ), "spelling_forms")
    # Each round doubles how far a root lies ahead; counts double with each form, so rounds are few.
    roots = formed.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage(roots.join(further, "root"), "spelling_roots")
        roots = moved.select("word", F.col("further").alias("root"))
        if moved.where("further != root").isEmpty():
            break
    return formed.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
