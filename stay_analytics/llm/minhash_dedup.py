"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes its set of word shingles; equal sets collapse to one class.
2. ``BANDS x ROWS`` minima per class form band keys. Classes that share a band
   key are candidates.
3. Only the low ``BITS`` bits of the first minima are kept, packed. Equal bits
   estimate the similarity after correction for chance hits. Beside them lies a
   parity map of the set, in which every member that only one of two sets has
   flips a bit: more flipped bits than the threshold allows rule a pair out for
   certain. Pairs that pass both are compared on full sets.
4. First each class is compared with the first class of its buckets. In buckets
   that this leaves in several components, the classes outside the largest one
   are compared with one class of it, drawn anew for each bucket, and those that
   are still outside with all others of the bucket. Classes already joined are
   never compared again, so a large group of copies costs a few comparisons per copy.

At similarity 0.75 a pair shares no band key in about 2 of 100,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import shingle_set, spread
from .storage import stored

ROWS = 7
BANDS = 75
BITS = 2
# Minima whose low bits are kept.
SIGNED = 512
# Bits of a set's parity map. It tells sets of up to some thousand members apart and lets larger ones pass.
PARITY_BITS = 4096
# Standard errors by which an estimate may miss the threshold before a pair is ruled out.
MARGIN = 4

_rng = np.random.default_rng(20240501)
_FACTOR = _rng.integers(0, 2**32, ROWS * BANDS, dtype=np.uint32)[:, None] | np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, ROWS * BANDS, dtype=np.uint32)[:, None]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a non-empty set under each hash function."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(ROWS * BANDS, 2**32 - 1, np.uint32)
    for i in range(0, len(x), 256):
        np.minimum(least, np.min(_FACTOR * x[i : i + 256] + _SHIFT, axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    key = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        key = spread(key * np.uint64(31) + row)
    return key.view(np.int64)


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of the first minima as longs: one plane of bits after another."""
    return np.concatenate([np.packbits((least[:SIGNED] >> np.uint32(b)) & np.uint32(1)).view(np.int64) for b in range(BITS)])


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of members falls on each bit, as longs, and the set's size."""
    counts = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.append(np.packbits(counts & 1).view(np.int64), len(shingles))


def estimate(left: Column, right: Column) -> Column:
    """Estimated similarity of two packed signatures."""
    words = SIGNED // 64
    differ = F.lit(0)
    for i in range(words):
        planes = [left[b * words + i].bitwiseXOR(right[b * words + i]) for b in range(BITS)]
        either = planes[0]
        for plane in planes[1:]:
            either = either.bitwiseOR(plane)
        differ = differ + F.bit_count(either)
    chance = 1 / 2**BITS
    return (1 - differ / SIGNED - chance) / (1 - chance)


def least_estimate(threshold: float) -> float:
    """The estimate below which a pair at the threshold is as good as impossible."""
    chance = 1 / 2**BITS
    hit = threshold + (1 - threshold) * chance
    return threshold - MARGIN * (hit * (1 - hit) / SIGNED) ** 0.5 / (1 - chance)


def _class_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"]]
        least = [minima(s) if len(s) else None for s in sets]
        marks = [spread(s + np.uint64(7)) for s in sets]
        yield pd.DataFrame({
            "id": batch["id"],
            "n": [len(s) for s in sets],
            # Two order-free sums of differently mixed members identify a set.
            "f1": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in marks],
            "f2": [int(spread(s * np.uint64(3)).sum(dtype=np.uint64).view(np.int64)) for s in marks],
            "keys": [band_keys(m) if m is not None else None for m in least],
            "bits": [np.append(packed(m), parity(x)) if m is not None else None for m, x in zip(least, sets, strict=True)],
        })


def _similar(left: Column, right: Column, threshold_pct: int) -> Column:
    start = BITS * SIGNED // 64
    size = start + PARITY_BITS // 64
    flipped = sum((F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(start, size)), F.lit(0))
    # At a similarity of t, two sets differ in (1 - t) / (1 + t) of their members taken together.
    allowed = flipped * (100 + threshold_pct) <= (left[size] + right[size]) * (100 - threshold_pct)
    return (estimate(left, right) >= least_estimate(threshold_pct / 100)) & allowed


def _set_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["head"]].assign(shingles=[shingle_set(t).tobytes() for t in batch["text"]])


def _confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Those of the pairs (a, b) that are linked: by estimate first, then on full sets."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right, strict=True):
            shared = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            out.append(100 * shared >= threshold_pct * ((len(a) + len(b)) // 8 - shared))
        return pd.Series(out, dtype=bool)

    side = lambda table, node, value, name: table.select(F.col("head").alias(node), F.col(value).alias(name))
    near = (
        pairs.join(side(signatures, "a", "bits", "x"), "a").join(side(signatures, "b", "bits", "y"), "b")
        .filter(_similar(F.col("x"), F.col("y"), threshold_pct)).select("a", "b")
    )
    full = stored(near, "near-pairs").join(side(sets, "b", "shingles", "right"), "b").join(side(sets, "a", "shingles", "left"), "a")
    return stored(full.filter(linked("left", "right")).select("a", "b"), "links")


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("x", "head").alias("a"), F.greatest("x", "head").alias("b")).distinct()


def _mixed_buckets(keyed: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with the largest of these."""
    components = stored(connected_components(links), "components").withColumnRenamed("node", "head")
    placed = keyed.join(components, "head", "left").select("key", "head", F.coalesce("component", "head").alias("component"))
    largest = (
        placed.groupBy("key", "component").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    )
    return stored(placed.join(largest, "key").select("key", "head", "component", "main"), "mixed-buckets")


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold_pct: int = 75
) -> DataFrame:
    """Component of every document under links of Jaccard similarity on five-word shingles.

    Two documents are linked if their shingle sets share at least
    ``threshold_pct`` percent of their union. Returns per row: the id,
    ``n_shingles`` (size of the set), ``component_id`` (the smallest id that
    links reach, its own included) and ``kept`` (whether the row is that one).

    A null text, or one without words, has an empty set and is linked with
    nothing. Rows that repeat an id are one node. A row without an id is kept
    and has no component.
    """
    base = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(
        base.mapInPandas(_class_rows, "id long, n long, f1 long, f2 long, keys array<long>, bits array<long>"), "signatures"
    )
    members = signed.filter("id IS NOT NULL AND n > 0").select("id", "f1", "f2")
    heads = stored(members.groupBy("f1", "f2").agg(F.min("id").alias("head")), "classes")
    signatures = signed.join(heads, (signed["id"] == heads["head"]) & (signed["f1"] == heads["f1"]) & (signed["f2"] == heads["f2"])).select(
        "head", "keys", "bits"
    ).dropDuplicates(["head"])

    keyed = signatures.select("head", F.explode("keys").alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.min("head").alias("first"), F.count("*").alias("n")).filter("n > 1"), "buckets")
    keyed = stored(keyed.join(shared, "key").select("key", "first", "head"), "bucket-members")
    alike = keyed.select("head").distinct()
    signatures = stored(signatures.join(alike, "head").select("head", "bits"), "near-signatures")
    sets = stored(
        base.withColumnRenamed("id", "head").join(alike, "head").dropDuplicates(["head"]).mapInPandas(_set_rows, "head long, shingles binary"),
        "near-sets",
    )
    pairs = keyed.filter("first < head").select(F.col("first").alias("a"), F.col("head").alias("b")).distinct()
    links = _confirmed(pairs, signatures, sets, threshold_pct)

    mixed = _mixed_buckets(keyed, links)
    drawn = mixed.filter("component = main").groupBy("key").agg(F.min_by("head", F.xxhash64("key", "head")).alias("x"))
    links = links.union(_confirmed(_pairs(mixed.filter("component <> main").join(drawn, "key")), signatures, sets, threshold_pct))

    mixed = _mixed_buckets(keyed, links)
    mixed = mixed.join(signatures, "head")
    others = mixed.filter("component <> main").select("key", F.col("head").alias("x"), F.col("component").alias("apart"), F.col("bits").alias("y"))
    # The estimate is part of the join, so pairs that only share a common passage are never written out.
    near = others.join(mixed, (others["key"] == mixed["key"]) & (F.col("apart") != F.col("component")) & _similar(F.col("y"), F.col("bits"), threshold_pct))
    links = links.union(_confirmed(_pairs(near), signatures, sets, threshold_pct))

    within = members.join(heads, ["f1", "f2"]).select("id", "head")
    near = connected_components(links).select(F.col("node").alias("head"), "component")
    found = within.join(near, "head", "left").groupBy("id").agg(F.min(F.coalesce("component", "head")).alias("component"))
    return (
        signed.select("id", "n").join(found, "id", "left")
        .select(
            F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
