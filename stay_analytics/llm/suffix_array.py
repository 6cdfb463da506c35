"""Suffix sorting in two stages.

Only suffixes smaller than the one that starts a byte later are sorted
directly. The others follow by scanning the buckets of first bytes upwards:
each suffix that is met puts its left neighbour at the end of what its bucket
holds so far.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix comes before the one a byte later; the last does not."""
    n = len(text)
    change = np.flatnonzero(text[:-1] != text[1:])
    # A run of equal bytes goes the way of the first different byte behind it.
    rising = np.append(text[change] < text[change + 1], False)
    return rising[np.searchsorted(change, np.arange(n))]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array in the order of their first ``depth`` bytes.

    Suffixes that agree on so many bytes stand together in any order. Bytes
    may go up to 254.
    """
    if not len(text):
        return np.empty(0, np.int64)
    direct = smaller_than_next(text)
    starts = np.flatnonzero(direct)
    # Zeros pad the end, so text bytes move up by one.
    windows = sliding_window_view(np.concatenate([text + np.uint8(1), np.zeros(depth, np.uint8)]), depth)
    order = starts[np.argsort(np.ascontiguousarray(windows[starts]).view(f"S{depth}").ravel(), kind="stable")]
    first = text[order]
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    out = []

    def left_neighbours(of: np.ndarray) -> np.ndarray:
        left = of[of > 0] - 1
        return left[~direct[left]]

    for byte in range(256):
        met = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        bucket = [met]
        while len(met):
            met = left_neighbours(met)
            met = met[text[met] == byte]
            bucket.append(met)
        bucket.append(order[np.searchsorted(first, byte) : np.searchsorted(first, byte, "right")])
        whole = np.concatenate(bucket)
        if not len(whole):
            continue
        out.append(whole)
        left = left_neighbours(whole)
        left = left[text[left] > byte]
        left = left[np.argsort(text[left], kind="stable")]
        found, at = np.unique(text[left], return_index=True)
        for value, part in zip(found, np.split(left, at[1:]), strict=True) if len(left) else ():
            waiting[value].append(part)
    return np.concatenate(out)


def repeated_windows(text: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each valid start equal those from another valid start.

    Neighbours in the suffix array are compared for their common prefix.
    """
    out = np.zeros(len(text), bool)
    order = suffix_array(text, length)
    order = order[valid[order]]
    if len(order) > 1:
        windows = sliding_window_view(text, length)
        for i in range(0, len(order) - 1, 1 << 16):
            part = order[i : i + (1 << 16) + 1]
            same = (windows[part[:-1]] == windows[part[1:]]).all(axis=1)
            out[part[:-1][same]] = True
            out[part[1:][same]] = True
    return out
