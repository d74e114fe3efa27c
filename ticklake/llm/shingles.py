"""Words and word shingles as 64-bit hashes, computed on whole texts with numpy."""

from __future__ import annotations

import re

import numpy as np
import xxhash

_NOT_WORD = re.compile(r"\W+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Token -> hash of its lower-cased letters and digits; 0 for tokens that have none."""

    MOST = 500_000

    def __missing__(self, token: str) -> int:
        if len(self) >= self.MOST:
            self.clear()
        word = _NOT_WORD.sub("", token.lower())
        value = self[token] = (xxhash.xxh3_64_intdigest(word) or 1) if word else 0
        return value


_HASHES = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word. Words stand between white space; case and punctuation don't count."""
    tokens = (text or "").split()
    hashes = np.fromiter(map(_HASHES.__getitem__, tokens), np.uint64, len(tokens))
    return hashes[hashes != 0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift, twice)."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one shingle, an empty one none."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    count = len(words) - size + 1
    value = words[:count].copy()
    for i in range(1, size):
        value = value * _MULTIPLIER + words[i : i + count]
    return mix(value)
