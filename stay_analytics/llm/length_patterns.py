"""Patterns of piece lengths that fill a sequence exactly, fitted to a histogram of lengths."""

from __future__ import annotations

import numpy as np

# Pieces that one pattern may hold.
MOST_PIECES = 8
# Times that patterns are added to one fit, and steps of the solver after each.
ADDITIONS, STEPS = 3, 60
# Fits, each to what the ones before left over; the last one places under 2 % of it.
FITS, WORTHWHILE = 8, 0.02


def _best_sums(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every s the largest a[i] + a[s - i] with i at most s / 2, and its i."""
    value, at = np.empty(len(a)), np.empty(len(a), np.int64)
    for s in range(len(a)):
        sums = a[: s // 2 + 1] + a[s - s // 2 : s + 1][::-1]
        at[s] = sums.argmax()
        value[s] = sums[at[s]]
    return value, at


def _promising_patterns(pull: np.ndarray) -> np.ndarray:
    """Patterns whose lengths the fit lacks most: the best one for every length, and for every way to halve a sequence.

    ``pull`` tells how much one more piece of a length improves the fit.
    Sums of two and of four lengths come from tables, so no combination is
    listed. A length of 0 stands for no piece.
    """
    size = len(pull) - 1
    two, first_of_two = _best_sums(pull)
    four, half_of_four = _best_sums(two)

    def pair(total: np.ndarray) -> np.ndarray:
        return np.stack([first_of_two[total], total - first_of_two[total]], axis=1)

    def quad(total: np.ndarray) -> np.ndarray:
        return np.concatenate([pair(half_of_four[total]), pair(total - half_of_four[total])], axis=1)

    half = np.arange(size + 1)
    halved = np.concatenate([quad(half), quad(size - half)], axis=1)
    length = np.flatnonzero(np.isfinite(pull))[1:]
    filled = np.pad(np.concatenate([length[:, None], quad(size - length)], axis=1), ((0, 0), (0, MOST_PIECES - 5)))
    gain = np.concatenate([four + four[::-1], pull[length] + four[size - length]])
    return np.unique(np.sort(np.concatenate([halved, filled])[gain > 1e-6], axis=1), axis=0)


def _pieces_used(patterns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), size + 1)


def non_negative_least_squares(patterns: np.ndarray, counts: np.ndarray, weights: np.ndarray, start: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Repeats >= 0 of each pattern with the least weighted squares between pieces used and ``counts``.

    Accelerated gradient steps, each pattern with a step length that can't
    overshoot. ``weights[0]`` must be 0.
    """
    size = len(counts) - 1
    stiffness = (weights * _pieces_used(patterns, np.ones(len(patterns)), size))[patterns].sum(axis=1)
    at = ahead = start
    pace = 1.0
    for _ in range(steps):
        slope = (weights * (_pieces_used(patterns, ahead, size) - counts))[patterns].sum(axis=1)
        moved = np.maximum(0, ahead - slope / stiffness)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - at)
        at, pace = moved, faster
    return at


def _fit(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and their repeats, not yet whole numbers; patterns come in while they improve the fit."""
    size = len(counts) - 1
    # Long pieces weigh more: short ones find a place later, too.
    weights = np.arange(size + 1) / size / np.sqrt(np.maximum(counts, 1))
    patterns, repeats = np.zeros((0, MOST_PIECES), np.int64), np.zeros(0)
    for _ in range(ADDITIONS):
        pull = np.where(counts > 0, weights * (counts - _pieces_used(patterns, repeats, size)), -np.inf)
        pull[0] = 0
        new = _promising_patterns(pull)
        patterns, first = np.unique(np.concatenate([patterns, new]), axis=0, return_index=True)
        if not len(patterns):
            break
        repeats = non_negative_least_squares(patterns, counts, weights, np.concatenate([repeats, np.zeros(len(new))])[first])
        used = repeats > 1e-6 * max(1.0, repeats.max())
        patterns, repeats = patterns[used], repeats[used]
    return patterns, repeats


def fitted_patterns(counts: dict[int, int], size: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Full sequences for most pieces of a length histogram, as (how many, ((length, copies), ...)).

    The repeats of each pattern are rounded down, then up where pieces are
    left, most frequent patterns first. No piece is used twice. Work depends
    on ``size``, not on the number of pieces.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        if length < size:
            left[length] = n
    out = []
    for _ in range(FITS):
        before = left.sum()
        patterns, repeats = _fit(left.astype(float))
        order = np.argsort(-repeats, kind="stable")
        for times_of in (np.floor(repeats), np.ceil(repeats % 1)):
            for i in order:
                lengths, copies = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
                times = min(int(times_of[i]), int((left[lengths] // copies).min()))
                if times:
                    left[lengths] -= times * copies
                    out.append((times, tuple(zip(lengths.tolist(), copies.tolist(), strict=True))))
        if before - left.sum() <= WORTHWHILE * before:
            break
    return out
