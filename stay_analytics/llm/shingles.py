"""Word shingles of a text as sets of 64-bit hashes."""

from __future__ import annotations

import string

import numpy as np
import xxhash

# A-Z to a-z, every other byte as it is.
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
MIX = np.uint64(0x9E3779B97F4A7C15)


def spread(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words.

    Words are separated by ASCII white space and compared with A-Z
    lower-cased. A shorter text is one run; a text without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(h))
    runs = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        runs = spread(runs + h[i : len(h) - width + 1 + i])
    return np.unique(runs)
