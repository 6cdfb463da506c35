"""Removal of long byte strings that occur more than once in a corpus.

1. Every window of ``LENGTH`` bytes has an anchor: the run of ``GRAM`` bytes in
   it with the least hash. Equal windows have equal anchors, so windows fall into
   stretches with one anchor, and only stretches whose anchor occurs again matter.
2. Equal stretches collapse to one.
3. Different stretches with a common anchor meet in one task, which sorts their
   suffixes and finds equal windows as neighbours with a long common prefix.
4. An anchor with very many different stretches is split: there each window is
   its own anchor, and equal windows collapse as in step 2.
5. What repeats in a stretch goes back to every document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import spread
from .storage import stored
from .suffix_array import repeated_windows

LENGTH = 200
GRAM = 64
# Bytes of text that are hashed, and that are sorted, at once.
PART = 1 << 20
# Different stretches up to which an anchor is not split.
WIDEST = 2000

_rng = np.random.default_rng(20240701)
_VALUE = _rng.integers(0, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_POWER = np.cumprod(np.concatenate([[np.uint64(1)], np.full(PART, _BASE)]), dtype=np.uint64)
_UNDO = np.cumprod(np.concatenate([[np.uint64(1)], np.full(PART, _INVERSE)]), dtype=np.uint64)
_PLACE = np.uint64(2 * PART - 1)


def stretches(text: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Stretches of windows with one anchor: rows of anchor hash, stretch hash, start, number of windows."""
    found = [np.empty((0, 4), np.int64)]
    for begin in range(0, len(text) - length + 1, PART - length + 1):
        part = text[begin : begin + PART]
        total = np.concatenate([[np.uint64(0)], np.cumsum(_VALUE[part] * _POWER[: len(part)], dtype=np.uint64)])
        grams = spread((total[gram:] - total[:-gram]) * _UNDO[: len(part) - gram + 1])
        # Of equal hashes the leftmost wins. The place in the low bits makes the least value tell it.
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        span, wanted = 1, length - gram + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor = (least & _PLACE).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(start, len(anchor)))
        anchor = anchor[start]
        whole = spread((total[start + count + length - 1] - total[start]) * _UNDO[start])
        offset = (anchor - start).astype(np.uint64) * np.uint64(1 << 12) + count.astype(np.uint64)
        found.append(np.stack([grams[anchor].view(np.int64), spread(whole + offset).view(np.int64), start + begin, count], axis=1))
    return np.concatenate(found)


def _stretch_rows(length: int, gram: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting, size = [], 0
            for i, text in enumerate([*batch["text"], None]):
                if text is not None:
                    found = stretches(np.frombuffer(text, np.uint8), length, gram)
                    waiting.append(np.column_stack([np.full(len(found), i), found]))
                    size += len(found)
                if waiting and (text is None or size > 200_000):
                    all_rows = np.concatenate(waiting)
                    keys = batch.drop(columns="text").iloc[all_rows[:, 0]].reset_index(drop=True)
                    yield keys.assign(anchor=all_rows[:, 1], stretch=all_rows[:, 2], start=all_rows[:, 3], windows=all_rows[:, 4].astype(np.int32))
                    waiting, size = [], 0

    return find


def _cut_stretches(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                rows = [(w["anchor"], w["stretch"], text[w["start"] : w["start"] + w["windows"] + length - 1]) for w in wanted]
                yield pd.DataFrame(rows, columns=["anchor", "stretch", "text"])

    return cut


def _runs(marked: np.ndarray) -> list[dict[str, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return [{"first": int(a), "n": int(b - a)} for a, b in zip(edge[::2], edge[1::2], strict=True)]


def _sorted_repeats(length: int):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        # Stretches of one anchor stay together, and each part that is sorted has whole anchors.
        rows = rows.sort_values("anchor", kind="stable")
        sizes = rows["text"].map(len).to_numpy()
        part = (np.cumsum(sizes) // PART)[np.searchsorted(rows["anchor"], rows["anchor"])]
        out = []
        for _, some in rows.groupby(part, sort=False):
            size = some["text"].map(len).to_numpy()
            end = np.cumsum(size)
            valid = np.zeros(int(end[-1]) + 1, np.int64)
            np.add.at(valid, end - size, 1)
            np.add.at(valid, end - length + 1, -1)
            again = repeated_windows(np.frombuffer(b"".join(some["text"]), np.uint8), np.cumsum(valid)[:-1] > 0, length)
            for anchor, stretch, a, b in zip(some["anchor"], some["stretch"], end - size, end, strict=True):
                if runs := _runs(again[a:b]):
                    out.append((anchor, stretch, runs))
        return pd.DataFrame(out, columns=["anchor", "stretch", "runs"])

    return find


def _removed(length: int):
    def remove(text: bytes, runs: list | None) -> tuple[bytes, int, int]:
        if runs is None or not len(runs):
            return text, 0, 0
        edge = np.zeros(len(text) + 1, np.int64)
        first = np.array([r["first"] for r in runs])
        np.add.at(edge, first, 1)
        np.add.at(edge, first + np.array([r["n"] for r in runs]) + length - 1, -1)
        gone = np.cumsum(edge)[:-1] > 0
        return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), len(_runs(gone))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [remove(t, r) for t, r in zip(batch["text"], batch["runs"], strict=True)]
            yield batch[["id"]].assign(n_bytes=[len(t) for t in batch["text"]], kept=[d[0] for d in done], n_removed=[d[1] for d in done], n_spans=[d[2] for d in done])

    return rows


def drop_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts count as UTF-8; strings never reach across documents, but may
    overlap and lie in one document. Returns per row: the id, ``n_bytes``
    (before), ``n_removed``, ``n_spans`` (unbroken removed runs) and ``kept``
    (binary, since a cut can part a character).

    A null text is empty. Rows with equal id and text are repeats of each
    other. A row without an id loses nothing, but counts as an occurrence.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    base = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    kind = base.schema["id"].dataType.simpleString()
    found = base.mapInPandas(
        _stretch_rows(length, GRAM), f"id {kind}, version long, anchor long, stretch long, start long, windows int"
    )
    # Stored, so that the join may split an anchor that very many documents hold.
    again = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "anchors-met-again")
    held = stored(found.join(again, "anchor", "left_semi"), "repeated-anchors")

    kinds = held.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "version", "start", "windows")).alias("sample")
    )
    kinds = stored(kinds, "stretches")
    whole = kinds.filter("copies > 1").select(
        "anchor", "stretch", F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("sample.windows").cast("long").alias("n"))).alias("runs")
    )
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.count_if(F.col("copies") == 1).alias("single")).filter("kinds > 1 AND single > 0")
    wanted = kinds.join(mixed, "anchor").groupBy("sample.id", "sample.version").agg(
        F.collect_list(F.struct("anchor", "stretch", "sample.start", "sample.windows")).alias("wanted")
    )
    of_sample = base["id"].eqNullSafe(wanted["id"]) & (base["version"] == wanted["version"])
    texts = stored(
        base.join(wanted, of_sample).select("text", "wanted")
        .mapInPandas(_cut_stretches(length), "anchor long, stretch long, text binary").dropDuplicates(["anchor", "stretch"])
        .join(mixed.select("anchor", "kinds"), "anchor"),
        "differing-stretches",
    )
    tasks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * PART)
    runs = "runs array<struct<first:long,n:long>>"
    sorted_runs = (
        texts.filter(F.col("kinds") <= WIDEST).select("anchor", "stretch", "text")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks))).applyInPandas(_sorted_repeats(length), f"anchor long, stretch long, {runs}")
    )
    # Single windows of widespread anchors.
    single = texts.filter(F.col("kinds") > WIDEST).select("anchor", "stretch", "text").withColumnsRenamed({"anchor": "of", "stretch": "within"}).mapInPandas(
        _stretch_rows(length, length), "of long, within long, anchor long, stretch long, start long, windows int"
    )
    twice = single.groupBy("anchor", "stretch").agg(F.count("*").alias("n")).filter("n > 1")
    split_runs = (
        single.join(twice, ["anchor", "stretch"], "left_semi").groupBy("of", "within")
        .agg(F.collect_list(F.struct(F.col("start").alias("first"), F.col("windows").cast("long").alias("n"))).alias("runs"))
        .select(F.col("of").alias("anchor"), F.col("within").alias("stretch"), "runs")
    )
    repeats = stored(whole.union(sorted_runs).union(split_runs), "repeats")
    marks = (
        held.join(repeats, ["anchor", "stretch"]).select("id", "version", "start", F.explode("runs").alias("run"))
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("run.first")).alias("first"), F.col("run.n").alias("n"))).alias("runs"))
    )
    return (
        base.join(marks, ["id", "version"], "left").select("id", "text", "runs")
        .mapInPandas(_removed(length), f"id {kind}, n_bytes long, kept binary, n_removed long, n_spans long")
        .withColumnRenamed("id", id_col)
    )
