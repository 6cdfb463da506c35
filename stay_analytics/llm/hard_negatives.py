"""Hard negatives by scanning only the blocks of vectors that can hold them.

1. Vectors are sorted by label and along a Hilbert curve through their most
   varied dimensions, and written as Parquet rows of one block each, beside
   the block's lowest and highest value in every dimension.
2. Anchors are packed the same way, into groups.
3. From a block's value ranges follows the range of scores that an anchor can
   have with its members. A block is read for an anchor only if that range
   meets one of the anchor's score windows and other labels occur in it.
4. Each group meets each of its blocks in one matrix product; the best of all
   blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored
from .vector_clusters import whole_parts

BLOCK = 4096
# Value ranges that one task holds against a group of anchors.
RANGES = 1024
# Anchors compared with a block at a time.
SLICE = 256
CURVE_DIMS, CURVE_BITS = 8, 7

BLOCKS = "labels array<long>, ids array<long>, parts binary, low binary, high binary, first_label long, last_label long"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of grid cells, given as rows of coordinates below ``2**bits``.

    Coordinates are turned to the curve's orientation from the coarsest level
    down, then Gray-decoded and interleaved (Skilling, 2004).
    """
    x = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[i] = x[i] ^ swapped
            x[0] = x[0] ^ np.where(upper, low, swapped if i else 0)
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            index = index << 1 | ((column ^ flips) >> level & 1)
    return index


def _place_on_curve(spans: list[tuple[int, int, int]]):
    """Column of curve positions; ``spans`` are dimensions with their lowest and highest value."""

    @F.pandas_udf("long")
    def place(parts: pd.Series) -> pd.Series:
        rows = np.stack(parts.to_numpy()).astype(np.int64)
        cells = [(rows[:, at] - low) * ((1 << CURVE_BITS) - 1) // max(high - low, 1) for at, low, high in spans]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), CURVE_BITS))

    return place


def _in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack rows in the order of label, curve and id into blocks of up to ``size`` with their value ranges."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            while len(waiting) >= size:
                yield one(waiting[:size])
                waiting = waiting[size:]
        if waiting is not None and len(waiting):
            yield one(waiting)

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        # Inside a block rows lie by id, which settles ties.
        rows = rows.sort_values("id", kind="stable")
        parts = np.stack(rows["parts"].to_numpy()).astype(np.int32)
        labels = rows["label"].to_numpy()
        return pd.DataFrame({
            "labels": [labels], "ids": [rows["id"].to_numpy()], "parts": [parts.tobytes()], "low": [parts.min(axis=0).tobytes()],
            "high": [parts.max(axis=0).tobytes()], "first_label": labels.min(), "last_label": labels.max(),
        })

    order = ["label", "curve", "id"]
    packed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "label", "parts").mapInPandas(pack, BLOCKS)
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def _vectors(parts: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(parts, np.int32).reshape(rows, -1).astype(np.float64)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles as long as these hold every sum, else in 64-bit integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def score_ranges(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``, per block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _scores(up, low) + _scores(down, high), _scores(up, high) + _scores(down, low)


def _first_of_each(row: np.ndarray, score: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """Entries that are among the first ``most`` of their row by falling score, then by place."""
    order = np.lexsort((at, -score, row))
    ordered = row[order]
    begins = np.r_[True, ordered[1:] != ordered[:-1]] if len(row) else np.empty(0, bool)
    rank = np.arange(len(row)) - np.maximum.accumulate(np.where(begins, np.arange(len(row)), 0))
    return order[rank < most]


def _positives_in_blocks(most: int):
    """Best members of each anchor's own label in a block."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                anchors, vectors = _vectors(pair.anchor_parts, len(pair.anchor_ids)), _vectors(pair.parts, len(pair.ids))
                for start in range(0, len(anchors), SLICE):
                    at = slice(start, start + SLICE)
                    scores = _scores(anchors[at], vectors)
                    other = (pair.anchor_labels[at, None] == pair.labels) & (pair.anchor_ids[at, None] != pair.ids)
                    ranked = np.where(other, scores, np.iinfo(np.int64).min)
                    least = np.partition(ranked, -most, axis=1)[:, -most, None] if len(vectors) > most else ranked.min(axis=1, keepdims=True)
                    row, column = np.nonzero(other & (ranked >= least))
                    best = _first_of_each(row, scores[row, column], column, most)
                    row, column = row[best], column[best]
                    yield pd.DataFrame({"anchors": pair.anchors, "at": row + start, "id": pair.ids[column], "score": scores[row, column]})

    return compare


def _windows(pair, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, rank and score of each positive of a group that leaves room for negatives."""
    found = np.array([(w["at"], w["rank"], w["score"]) for w in pair.windows], np.int64).reshape(-1, 3)
    return tuple(found[low * found[:, 2] <= high * found[:, 2]].T)


def _blocks_to_read(low: int, high: int):
    """Blocks whose range of scores meets a window, and the anchors it concerns."""

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                at, _, positive = _windows(pair, low, high)
                anchors = _vectors(pair.anchor_parts, len(pair.anchor_ids))
                ranges = list(pair.ranges)
                lows, highs = (np.concatenate([_vectors(r[side], 1) for r in ranges]) for side in ("low", "high"))
                first, last = (np.array([r[side] for r in ranges]) for side in ("first_label", "last_label"))
                least, greatest = score_ranges(anchors, lows, highs)
                meets = (100 * least[at] <= high * positive[:, None]) & (100 * greatest[at] >= low * positive[:, None])
                meets &= (first != last) | (first != pair.anchor_labels[at, None])
                for number in np.flatnonzero(meets.any(axis=0)):
                    yield pd.DataFrame({"anchors": [pair.anchors], "block": [ranges[number]["block"]], "concerned": [np.unique(at[meets[:, number]])]})

    return choose


def _negatives_in_blocks(low: int, high: int, most: int):
    """Best members of other labels in a block, for each window of the anchors it concerns."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                vectors, anchors = _vectors(pair.parts, len(pair.ids)), _vectors(pair.anchor_parts, len(pair.anchor_ids))
                at, rank, positive = _windows(pair, low, high)
                for start in range(0, len(pair.concerned), SLICE):
                    concerned = pair.concerned[start : start + SLICE].astype(np.int64)
                    scores = _scores(anchors[concerned], vectors)
                    other = pair.anchor_labels[concerned, None] != pair.labels
                    for turn in np.unique(rank):
                        limit = np.full(len(anchors), -1)
                        limit[at[rank == turn]] = positive[rank == turn]
                        limit = limit[concerned, None]
                        row, column = np.nonzero(other & (limit >= 0) & (100 * scores <= high * limit) & (100 * scores >= low * limit))
                        best = _first_of_each(row, scores[row, column], column, most)
                        row, column = row[best], column[best]
                        yield pd.DataFrame({
                            "anchor_id": pair.anchor_ids[concerned[row]], "anchor": pair.anchors * BLOCK + concerned[row], "turn": turn,
                            "negative_id": pair.ids[column], "negative_score": scores[row, column],
                        })

    return compare


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    dims: int = 64,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    block_rows: int = BLOCK,
) -> DataFrame:
    """Vectors of other labels that are almost as close to an anchor as one of its positives.

    A component x counts as ``floor(scale * x)``; the score of two vectors is
    their inner product. The positives of an anchor (a row for which the
    condition ``anchors`` holds) are its ``positives`` best other rows of the
    same label. For each, the best ``negatives`` rows of other labels are
    returned whose score lies between ``least_percent`` and ``most_percent``
    of the positive's. Equal scores are ordered by id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id or label take
    no part, nor do vectors that are null, have another length, or hold null,
    non-finite or huge components (beyond 2^25 / ``scale``). Rows that repeat
    an id count each, but are never their own positives.
    """
    if block_rows > BLOCK:
        raise ValueError(f"block_rows must be at most {BLOCK}")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.when(F.col(label_col).isNotNull(), whole_parts(F.col(vector_col), dims, scale)).alias("parts"),
    ).filter("parts IS NOT NULL AND id IS NOT NULL")
    # One row per dimension.
    spans = (
        rows.select(F.posexplode("parts").alias("at", "part")).groupBy("at")
        .agg(F.min("part").alias("low"), F.max("part").alias("high"), F.var_pop("part").alias("spread"))
        .orderBy(F.desc("spread"), "at").limit(CURVE_DIMS).collect()
    )
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not spans:
        return rows.sparkSession.createDataFrame([], result)
    rows = rows.withColumn("curve", _place_on_curve([(r["at"], r["low"], r["high"]) for r in spans])("parts"))
    blocks = _in_blocks(rows, block_rows)
    groups = _in_blocks(rows.filter("anchor"), block_rows).select(
        F.col("block").alias("anchors"), F.col("ids").alias("anchor_ids"), F.col("labels").alias("anchor_labels"), F.col("parts").alias("anchor_parts"),
        "first_label", "last_label",
    )
    # Every group of anchors looks at all value ranges, a bounded part of them at a time.
    parts = -(-blocks.count() // RANGES)
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))).alias("part")
    ranges = blocks.select(F.pmod(F.xxhash64("block"), F.lit(max(parts, 1))).cast("int").alias("part"), "block", "first_label", "last_label", "low", "high")
    members = blocks.select("block", "labels", "ids", F.col("parts"))

    spans_of = groups.select("anchors", F.col("first_label").alias("from"), F.col("last_label").alias("to"), everywhere)
    shared = spans_of.join(ranges, "part").filter("first_label <= to AND last_label >= from").select("anchors", "block")
    packed = groups.drop("first_label", "last_label")
    best = lambda *keys: Window.partitionBy(*keys)
    positive = stored(
        shared.join(packed, "anchors").join(members, "block")
        .mapInPandas(_positives_in_blocks(positives), "anchors long, at int, id long, score long")
        .withColumn("rank", F.row_number().over(best("anchors", "at").orderBy(F.desc("score"), "id"))).filter(F.col("rank") <= positives),
        "positives",
    )
    windows = positive.groupBy("anchors").agg(F.collect_list(F.struct("at", "rank", "score")).alias("windows"))
    seeking = stored(packed.join(windows, "anchors"), "anchor-windows")
    stacked = ranges.groupBy("part").agg(F.collect_list(F.struct("block", "first_label", "last_label", "low", "high")).alias("ranges"))
    to_read = stored(
        seeking.select("*", everywhere).join(stacked, "part").mapInPandas(_blocks_to_read(least_percent, most_percent), "anchors long, block long, concerned array<int>"),
        "blocks-to-read",
    )
    found = (
        to_read.join(seeking, "anchors").join(members, "block")
        .mapInPandas(_negatives_in_blocks(least_percent, most_percent, negatives), "anchor_id long, anchor long, turn int, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(best("anchor", "turn").orderBy(F.desc("negative_score"), "negative_id"))).filter(F.col("rank") <= negatives)
    )
    partner = positive.select(
        (F.col("anchors") * BLOCK + F.col("at")).alias("anchor"), F.col("rank").alias("turn"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return found.join(partner, ["anchor", "turn"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
