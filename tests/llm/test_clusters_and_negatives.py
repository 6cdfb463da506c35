"""Integer clusters and hard negatives against plain loops; all vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest

from stay_analytics.llm.hard_negatives import hilbert_index, mine_hard_negatives, score_ranges
from stay_analytics.llm.vector_clusters import cluster_vectors, nearest, rotated

DIMS = 64
ODD = [None, [], [0.1] * 63, [0.1] * 63 + [None], [0.1] * 63 + [float("nan")], [float("inf")] + [0.1] * 63, [1e300] + [0.1] * 63]


def made_up(n: int, seed: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, DIMS)) * 0.15
    found = (centres[rng.integers(0, 6, n)] + rng.standard_normal((n, DIMS)) * 0.06).tolist()
    found[n // 2 : n // 2 + 20] = [found[0]] * 20  # one vector many times over
    return found


def table(spark, vectors, labels=None):
    labels = labels or [1] * len(vectors)
    rows = [(i, v, label, "x") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    # Columns named as the operators name theirs inside.
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, parts string")


def test_clusters_equal_plain_kmeans(spark):
    vectors = made_up(700, 5)
    parts = [[int(np.floor(1024 * x)) for x in v] for v in vectors]
    first = sorted(range(700), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    centroids = [parts[i] for i in first]
    assign = lambda: [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for v in parts]
    for _ in range(10):
        chosen = [k for _, k in assign()]
        for k in set(chosen):
            mine = [v for v, c in zip(parts, chosen, strict=True) if c == k]
            centroids[k] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    last = assign()
    inertia = {k: sum(d for d, c in last if c == k) for k in range(8)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = {i: (k, d, inertia[k], sum(inertia.values()), digest[k]) for i, (d, k) in enumerate(last)}
    got = cluster_vectors(table(spark, vectors + ODD)).collect()
    assert len(got) == 700 and {r.vec_id: tuple(r)[1:] for r in got} == want


def test_few_and_no_vectors(spark):
    assert cluster_vectors(table(spark, ODD)).count() == 0
    few = cluster_vectors(table(spark, [[0.5] * DIMS, [0.5] * DIMS, [-0.5] * DIMS])).collect()
    assert len(few) == 3 and {r.inertia for r in few} == {0}
    # Equal vectors go to the smaller number, the other centroid stays empty.
    assert len({r.cluster for r in few if r.vec_id < 2}) == 1


@pytest.mark.parametrize("size", [1, 10**4, 2**25])
def test_bound_never_rules_out_the_nearest(size):
    rng = np.random.default_rng(size)
    parts = rng.integers(-size, size, (400, DIMS), endpoint=True)
    centroids = np.r_[parts[:5], parts[:5] + rng.integers(0, 2, (5, DIMS))]
    axes = np.linalg.qr(rng.standard_normal((DIMS, DIMS)))[0][:, :16]
    mean = parts.mean(axis=0)
    chosen, best = nearest(parts, *rotated(parts, mean, axes), centroids, *rotated(centroids, mean, axes))
    distances = ((parts[:, None] - centroids) ** 2).sum(axis=2)
    assert (chosen == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


@pytest.mark.parametrize(("dims", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_every_cell_and_moves_one_step(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    path = cells[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_score_ranges_hold_every_score():
    rng = np.random.default_rng(2)
    members, anchors = rng.integers(-300, 300, (50, DIMS)), rng.integers(-300, 300, (9, DIMS))
    least, greatest = score_ranges(anchors.astype(float), members.min(axis=0)[None].astype(float), members.max(axis=0)[None].astype(float))
    scores = anchors @ members.T
    assert (scores >= least).all() and (scores <= greatest).all()


def plain_negatives(parts, labels, anchors):
    found = set()
    for a in anchors:
        score = lambda i: sum(x * y for x, y in zip(parts[a], parts[i], strict=True))
        ranked = sorted((-score(i), i) for i in parts if i != a)
        for minus, positive in [(s, i) for s, i in ranked if labels[i] == labels[a]][:5]:
            near = [(s, i) for s, i in ranked if labels[i] != labels[a] and -80 * minus <= -100 * s <= -100 * minus]
            found |= {(a, positive, rank, i, -minus, -s) for rank, (s, i) in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_hard_negatives_equal_plain_search(spark, block_rows):
    vectors = made_up(600, 9)
    labels = [int(x) for x in np.random.default_rng(1).choice([0, 1, 2, 3], 600, p=[0.6, 0.2, 0.195, 0.005])]
    labels[5] = None
    df = table(spark, vectors + ODD, labels + [0] * len(ODD))
    parts = {i: [int(np.floor(256 * x)) for x in v] for i, v in enumerate(vectors) if labels[i] is not None}
    want = plain_negatives(parts, labels, [i for i in parts if i % 10 == 0])
    # Without coalescing, blocks come from several partitions, as in a large table.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = mine_hard_negatives(df, df["vec_id"] % 10 == 0, block_rows=block_rows).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want


def test_no_anchors_no_rows(spark):
    df = table(spark, made_up(40, 3))
    assert mine_hard_negatives(df, df["vec_id"] < 0).count() == 0
    assert mine_hard_negatives(df, df["vec_id"] == 1).count() == 0  # no other label
    assert mine_hard_negatives(df.limit(0), df["vec_id"] == 1).count() == 0
