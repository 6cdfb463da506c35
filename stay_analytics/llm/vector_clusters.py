"""Exact k-means in integers, with most distances ruled out by a rotated bound.

The vectors are rotated onto their principal axes. Stored are the leading
coordinates and the length of the rest. The distance between leading
coordinates, with the difference of the rests' lengths, is never above the
true distance, so a centroid whose bound exceeds a known distance is out. The
others are compared on whole integer vectors, so rounding in the rotation
never changes a result.

Every round is one job over the stored vectors. Only sums per cluster leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

# Integer parts beyond this would let squared distances and their sums leave 64 bits.
LARGEST = 2**25


def whole_parts(vector: Column, dims: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null unless there are ``dims`` finite ones in range."""
    parts = vector.cast("array<double>")
    # Comparisons with NaN and infinities fail here: Spark sorts NaN above every number.
    sound = (F.size(parts) == dims) & F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < LARGEST / scale))
    return F.when(sound, F.transform(parts, lambda x: F.floor(x * scale).cast("int")))


def _matrix(parts: pd.Series) -> np.ndarray:
    return np.stack(parts.to_numpy()).astype(np.int64)


def _moments(dims: int):
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            if len(batch):
                rows = np.c_[np.ones(len(batch)), _matrix(batch["parts"])]
                total += rows.T @ rows
        yield pd.DataFrame({"products": [total.ravel()]})

    return add_up


def principal_axes(rows: DataFrame, dims: int, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the column ``parts``, and its ``lead`` directions of largest spread (as columns)."""
    sums = (
        rows.select("parts").mapInPandas(_moments(dims), "products array<double>")
        .select(F.posexplode("products").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("part"))
    )
    # One number per pair of dimensions, however many vectors there are.
    found = {r["at"]: r["part"] for r in sums.collect()}
    total = np.array([found[i] for i in range((dims + 1) ** 2)]).reshape(dims + 1, dims + 1)
    mean = total[0, 1:] / total[0, 0]
    _, axes = np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :lead]


def rotated(parts: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates from the mean, and the length of what they leave."""
    centred = parts - mean
    lead = centred @ axes
    return lead, np.sqrt(np.maximum((centred**2).sum(axis=1) - (lead**2).sum(axis=1), 0))


def nearest(parts: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, c_lead: np.ndarray, c_rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and the squared distance to it."""
    bound = (rest[:, None] - c_rest) ** 2
    for axis in range(lead.shape[1]):
        bound += (lead[:, axis, None] - c_lead[:, axis]) ** 2
    # More than the rotation can be off by rounding.
    bound -= 1e-3 + 1e-6 * (((lead**2).sum(axis=1) + rest**2)[:, None] + (c_lead**2).sum(axis=1) + c_rest**2)
    chosen = bound.argmin(axis=1)
    best = ((parts - centroids[chosen]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, number] <= best) & (chosen != number))
        distance = ((parts[left] - centroid) ** 2).sum(axis=1)
        nearer = (distance < best[left]) | ((distance == best[left]) & (number < chosen[left]))
        best[left[nearer]], chosen[left[nearer]] = distance[nearer], number
    return chosen, best


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dims: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
    lead: int = 16,
) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    A component x counts as the integer ``floor(scale * x)``. The first
    centroids are the vectors with the smallest SHA-256 of ``seed:id``; each
    round replaces a centroid by its vectors' mean, rounded down, and leaves
    one without vectors as it is.

    Returns per vector the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256``, of the final centroid's parts joined by
    commas. Vectors that are null, have another length, or hold null,
    non-finite or huge components (beyond 2^25 / ``scale``) are left out.
    Repeated rows count each; rows without an id are assigned too, but start
    a centroid only if there are too few others. With fewer vectors than
    ``clusters`` there are as many centroids as vectors.
    """
    rows = vectors.select(F.col(id_col).alias("id"), whole_parts(F.col(vector_col), dims, scale).alias("parts")).filter("parts IS NOT NULL")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(rank.asc_nulls_last(), "parts").limit(clusters).collect()
    id_type = rows.schema["id"].dataType.simpleString()
    if not first:
        return rows.sparkSession.createDataFrame(
            [], f"`{id_col}` {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = np.array([r["parts"] for r in first], np.int64)
    mean, axes = principal_axes(rows, dims, lead)

    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at, rest = rotated(_matrix(batch["parts"]), mean, axes)
                yield batch.assign(lead=list(at), rest=rest)

    table = stored(rows.mapInPandas(rotate, f"id {id_type}, parts array<int>, lead array<double>, rest double"), "rotated-vectors")

    def assign(batch: pd.DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = _matrix(batch["parts"])
        return parts, *nearest(parts, np.stack(batch["lead"].to_numpy()), batch["rest"].to_numpy(), centroids, *rotated(centroids, mean, axes))

    for _ in range(rounds):

        def add_up(batches: Iterator[pd.DataFrame], centroids: np.ndarray = centroids) -> Iterator[pd.DataFrame]:
            sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                if len(batch):
                    parts, chosen, _ = assign(batch, centroids)
                    for number in np.unique(chosen):
                        sums[number] += parts[chosen == number].sum(axis=0)
                    sizes += np.bincount(chosen, minlength=len(centroids))
            yield pd.DataFrame({"cluster": np.arange(len(centroids)), "n": sizes, "sums": list(sums)})

        sums = table.mapInPandas(add_up, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(dims)]).alias("sums")
        )
        centroids = centroids.copy()
        for r in sums.filter("n > 0").collect():
            centroids[r["cluster"]] = np.array(r["sums"], np.int64) // r["n"]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                _, chosen, distance = assign(batch, centroids)
                yield pd.DataFrame({"id": batch["id"], "cluster": chosen, "distance": distance})

    placed = stored(table.mapInPandas(place, f"id {id_type}, cluster int, distance long"), "clustered-vectors")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row per cluster.
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = rows.sparkSession.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), digest) for number, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return placed.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
