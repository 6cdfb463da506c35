"""Near-duplicate vectors by sorted projection passes.

1. Equal vectors collapse to one class.
2. In each pass every class gets a string of random hash bits, which side of
   random planes it lies on. The planes go through the mean of its label, so
   they part vectors that all point in similar directions. Classes are sorted
   by the bits, and each is compared with its next neighbours. Similar vectors
   share a long start in some pass; large and dense labels get more passes.
3. Verified pairs of all passes form components.
4. Inside a component, links are counted in blocks of bounded size.

A pair that a partition's border parts in one pass meets in the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

# Passes of any label, and those that a label can get if it is large or dense.
PASSES = 12
MOST_PASSES = 96
# Share of linked pairs that may lie outside the window in every pass.
MISSED = 0.002
NEIGHBOURS = 48
BITS = 64
# Classes of one component that a counting task holds from either side.
BLOCK = 2048


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    # Dividing by the largest part first keeps squares in range.
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number and sum of the unit vectors of each label in a batch."""
    for batch in batches:
        rows = [(label, dims, len(at), _unit(at["vector"]).sum(axis=0)) for (label, dims), at in batch.groupby(["label", "dims"], sort=False)]
        yield pd.DataFrame(rows, columns=["label", "dims", "n", "total"])


def passes_needed(n: int, spread: float, least: float) -> int:
    """Passes after which all but ``MISSED`` of the pairs at cosine ``least`` have met.

    ``spread`` is the mean squared distance of the label's ``n`` unit vectors from their mean.
    """
    # Seen from the mean, a pair at the least cosine lies at this one.
    cosine = 1 - (1 - least) / max(spread, 1e-9)
    agree = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    # So many bits part a label into groups as large as the window; a pair must agree in all.
    bits = max(0.0, np.log2(n / NEIGHBOURS))
    meet = agree**bits
    needed = np.log(MISSED) / np.log1p(-meet) if 0 < meet < 1 else (1 if meet else MOST_PASSES)
    return int(np.clip(np.ceil(needed), PASSES, MOST_PASSES))


def _label_means(classes: DataFrame, least: float) -> DataFrame:
    """Mean unit vector and passes of every label with more vectors than a window holds."""
    sized = classes.select("label", F.size("vector").alias("dims"), "vector")
    large = sized.groupBy("label", "dims").agg(F.count("*").alias("n")).filter(F.col("n") > NEIGHBOURS).select("label", "dims")
    label_type = classes.schema["label"].dataType.simpleString()
    sums = stored(
        sized.join(large, ["label", "dims"], "left_semi").mapInPandas(_sums, f"label {label_type}, dims int, n long, total array<double>"), "label-sums"
    )
    means = (
        sums.select("label", "dims", "n", F.posexplode("total").alias("at", "part"))
        .groupBy("label", "dims", "at").agg((F.sum("part") / F.sum("n")).alias("part"), F.sum("n").alias("n"))
        .groupBy("label", "dims").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "part")))["part"].alias("mean"))
    )

    @F.pandas_udf("int")
    def passes(n: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series([passes_needed(a, b, least) for a, b in zip(n, spread, strict=True)], dtype="int32")

    spread = 1 - F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x)
    return stored(means.select("label", "dims", "mean", passes("n", spread).alias("passes")), "label-means")


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each class once per pass of its label, with its hash bits as a sortable string."""
    for batch in batches:
        for (size, passes), rows in batch.groupby(["dims", "passes"], sort=False):
            unit = _unit(rows["vector"])
            for _, at in rows.reset_index(drop=True).groupby("label", sort=False):
                if at["mean"].iloc[0] is not None:
                    unit[at.index] -= at["mean"].iloc[0]
            rows = rows[["head", "label", "vector", "dims"]]
            for turn in range(passes):
                planes = np.random.default_rng((20240601, turn)).standard_normal((size, BITS))
                bits = np.packbits(unit @ planes > 0, axis=1)
                yield rows.assign(turn=turn, bits=[b.tobytes() for b in bits])


def _neighbour_links(least: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
            before = rows.tail(NEIGHBOURS)
            group = rows.groupby(["turn", "label", "dims"], sort=False).ngroup().to_numpy()
            head = rows["head"].to_numpy()
            links = []
            for g in range(group.max() + 1):
                at = np.flatnonzero(group == g)
                unit = _unit(rows["vector"].iloc[at])
                for step in range(1, min(NEIGHBOURS + 1, len(at))):
                    near = np.flatnonzero(np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= least)
                    links.append(np.stack([head[at[near]], head[at[near + step]]], axis=1))
            found = np.concatenate(links) if links else np.empty((0, 2), np.int64)
            yield pd.DataFrame({"a": found.min(axis=1), "b": found.max(axis=1)}) if len(found) else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return compare


def _block_counts(least: float):
    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, meeting = key
        unit, copies, block = _unit(rows["vector"]), rows["copies"].to_numpy(), rows["block"].to_numpy()
        low, high = block == meeting["low"], block == meeting["high"]
        near = unit[low] @ unit[high].T >= least
        if meeting["low"] == meeting["high"]:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"head": rows["head"][low], "n": near @ copies[high]})
        return pd.DataFrame({
            "head": np.concatenate([rows["head"][low], rows["head"][high]]),
            "n": np.concatenate([near @ copies[high], near.T @ copies[low]]),
        })

    return count


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least_cosine: float = 0.98
) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of at least ``least_cosine``.

    Returns per row: the id, ``n_links`` (other rows linked with it),
    ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (whether the row is that one). A vector that is null or all zero,
    holds null or non-finite components or has no label is linked with
    nothing; so are vectors of different lengths. A row without an id is kept
    and has no component.
    """
    # Numbers that no double holds finitely turn to infinity in the cast and are sorted out with the rest.
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
                          F.coalesce(sound & F.col(label_col).isNotNull() & F.col(id_col).isNotNull(), F.lit(False)).alias("sound"))
    keyed = rows.withColumn("h1", F.xxhash64("label", "vector")).withColumn("h2", F.xxhash64(F.lit(1), "label", "vector"))
    classes = stored(
        keyed.filter("sound").groupBy("h1", "h2").agg(
            F.min("id").alias("head"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
        ),
        "vector-classes",
    )
    label_type = classes.schema["label"].dataType.simpleString()
    order = ["turn", "label", "dims", "bits", "head"]
    links = (
        classes.select("head", "label", F.size("vector").alias("dims"), "vector")
        .join(_label_means(classes, least_cosine), ["label", "dims"], "left").fillna(PASSES, "passes")
        .mapInPandas(_hashed, f"head long, label {label_type}, vector array<double>, turn int, dims int, bits binary")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInPandas(_neighbour_links(least_cosine), "a long, b long")
    )
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda x: F.struct(F.least(x, "block").alias("low"), F.greatest(x, "block").alias("high")),
    )
    counts = (
        groups.join(sizes, "component").join(classes.select(F.col("head").alias("node"), "copies", "vector"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .select(F.col("node").alias("head"), "component", "copies", "vector", "block", F.explode(meetings).alias("meeting"))
        .groupBy("component", "meeting").applyInPandas(_block_counts(least_cosine), "head long, n long")
        .groupBy("head").agg(F.sum("n").alias("near"))
    )
    found = classes.select("h1", "h2", "head", "copies").join(counts, "head", "left").join(
        groups.select(F.col("node").alias("head"), "component"), "head", "left"
    )
    component = F.coalesce("component", "head", "id")
    return keyed.select("id", "sound", *[F.when(F.col("sound"), F.col(h)).alias(h) for h in ("h1", "h2")]).join(
        stored(found, "vector-links"), ["h1", "h2"], "left"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("copies") - 1 + F.coalesce("near", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
