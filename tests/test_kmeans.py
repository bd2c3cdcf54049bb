import hashlib
import random

import numpy as np
import pytest

from userseg.operators import kmeans, wide
from userseg.functions.vectors import nearest

COLS = ["x", "y", "z"]
SMALL = [("a", 0.0, 0.0, 0.0), ("b", 0.0, 0.0, 2.0), ("c", 10.0, 0.0, 0.0), ("d", 10.0, 0.0, 2.0), ("e", 5.0, 0.0, 1.0)]


def _pts(spark, rows=SMALL):
    return spark.createDataFrame(rows, "id string, x double, y double, z double")


def test_small_case_two_passes(spark):
    res = kmeans.kmeans_fit(_pts(spark), COLS, init=[[0, 0, 0], [10, 0, 0]])
    assert res.iterations == 2 and res.converged and res.movement == 0.0
    assert res.centroids[0] == pytest.approx([5 / 3, 0, 1])
    assert res.centroids[1] == pytest.approx([10, 0, 1])
    first = kmeans.fit_many(_pts(spark), [kmeans.FitSpec(0, COLS, [[0, 0, 0], [10, 0, 0]])], max_iter=1)[0]
    assert first.movement == pytest.approx(43 / 9)
    labels = {r["id"]: r["cluster"] for r in res.labelled(_pts(spark)).collect()}
    assert labels == {"a": 0, "b": 0, "e": 0, "c": 1, "d": 1}


def test_empty_cluster_stays(spark):
    res = kmeans.kmeans_fit(_pts(spark), COLS, init=[[0, 0, 0], [10, 0, 0], [100, 100, 100]])
    assert res.centroids[2] == [100.0, 100.0, 100.0]
    assert res.pass_sizes[2] == 0


def test_too_few_distinct_points(spark):
    with pytest.raises(ValueError):
        kmeans.sample_seeds(_pts(spark), COLS, 6)


def test_fixed_pass_count(spark):
    res = kmeans.kmeans_fit(_pts(spark), COLS, init=[[0, 0, 0], [1, 0, 0]], max_iter=2, tol=0.0)
    assert res.iterations == 2


def test_ties_go_to_lowest_index(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0.0)], "x double, y double, z double")
    got = df.select(nearest(COLS, [[2, 0, 0], [0, 0, 0], [1, 1, 0]]).alias("c")).collect()[0]["c"]
    assert got == 0


def test_seed_order_is_md5_of_seed_and_id(spark):
    rows = [(f"u{i}", float(i % 7), float(i % 3), 0.0) for i in range(40)]
    pts = _pts(spark, rows)
    best = {}
    for rid, x, y, z in rows:
        best[(x, y, z)] = min(best.get((x, y, z), rid), rid)
    order = sorted(best.items(), key=lambda kv: (hashlib.md5(f"42:{kv[1]}".encode()).hexdigest(), kv[1], kv[0]))
    expect = [list(v) for v, _ in order[:4]]
    assert kmeans.sample_seeds(pts, COLS, 4, 42) == expect
    assert kmeans.sample_seeds(pts.repartition(5), COLS, 4, 42) == expect


def _numpy_lloyd(x, init, max_iter=300, tol=1e-8):
    c = np.array(init, dtype=float)
    for it in range(1, max_iter + 1):
        d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
        lab = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                new[j] = x[lab == j].mean(axis=0)
        move = ((new - c) ** 2).sum()
        c = new
        if move < tol:
            break
    d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    return c, d.argmin(axis=1), it


def test_matches_numpy_lloyd_with_repeats(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        centre = rnd.choice([(0, 0, 0), (5, 5, 0), (0, 6, 3)])
        v = tuple(round(c + rnd.gauss(0, 1.2), 1) for c in centre)
        rows.append((f"p{i:03d}", *v))
    rows += rows[:40]
    pts = _pts(spark, rows).repartition(4)
    init = kmeans.sample_seeds(pts, COLS, 3)
    res = kmeans.kmeans_fit(pts, COLS, init=init)
    x = np.array([r[1:] for r in rows])
    c, lab, it = _numpy_lloyd(x, init)
    assert res.iterations == it
    assert np.allclose(res.centroids, c, atol=1e-9)
    got = {r["id"]: r["cluster"] for r in res.labelled(pts).collect()}
    assert [got[r[0]] for r in rows] == list(lab)


def test_fused_fits_equal_separate_fits(spark):
    rnd = random.Random(5)
    rows = [(f"q{i}", rnd.random(), rnd.random(), rnd.random()) for i in range(200)]
    pts = _pts(spark, rows)
    specs = [
        kmeans.FitSpec(("xy", 3), ["x", "y"], kmeans.sample_seeds(pts, ["x", "y"], 3)),
        kmeans.FitSpec(("xyz", 4), COLS, kmeans.sample_seeds(pts, COLS, 4)),
        kmeans.FitSpec(("z", 2), ["z"], kmeans.sample_seeds(pts, ["z"], 2)),
    ]
    fused = kmeans.fit_many(pts, specs)
    for spec, res in zip(specs, fused):
        alone = kmeans.fit_many(pts, [spec])[0]
        assert res.iterations == alone.iterations
        assert np.allclose(res.centroids, alone.centroids, rtol=0, atol=1e-12)


def test_update_table_keeps_empty_cluster(spark):
    got = {r["cluster"]: tuple(r) for r in kmeans.update_table(_pts(spark), COLS, [[0, 0, 0], [10, 0, 0], [99, 99, 99]]).collect()}
    assert got[0][1] == 3 and got[0][2:5] == pytest.approx((5 / 3, 0.0, 1.0))
    assert got[2][1:] == (0, 99.0, 99.0, 99.0, 0.0)
    assert got[1][5] == pytest.approx(1.0)


def test_a_pass_reads_each_distinct_vector_once(spark, monkeypatch):
    """Repeated points are grouped before the first pass, and every pass sees their vectors only."""
    seen = []

    def sums(points, specs, weight):
        seen.append((points.count(), weight))
        return kmeans.update_sums(points, specs, weight)

    monkeypatch.setattr(kmeans.fit_many, "__defaults__", (*kmeans.fit_many.__defaults__[:-1], sums))
    res = kmeans.kmeans_fit(_pts(spark, SMALL * 20), COLS, init=[[0, 0, 0], [10, 0, 0]])
    assert seen == [(len(SMALL), "n")] * res.iterations
    assert res.pass_sizes == [60, 40]


def test_array_steps_equal_column_steps(spark):
    rnd = random.Random(8)
    rows = [(f"w{i}", rnd.choice([0.0, 5.0]) + rnd.random(), rnd.random(), rnd.random()) for i in range(150)]
    pts = _pts(spark, rows)
    vectors = pts.selectExpr("id", "array(x, y, z) AS features", "1L AS n").repartition(3)
    inits = [("a", [0, 1, 2], kmeans.sample_seeds(pts, COLS, 4)), ("b", [2, 0], kmeans.sample_seeds(pts, ["z", "x"], 3))]
    by_array = kmeans.fit_many(vectors, [kmeans.FitSpec(*i) for i in inits], weight="n", sums=wide.update_sums)
    by_column = kmeans.fit_many(pts, [kmeans.FitSpec(n, [COLS[d] for d in dims], c) for n, dims, c in inits])
    for one, other in zip(by_array, by_column):
        assert one.iterations == other.iterations and one.pass_sizes == other.pass_sizes
        assert np.allclose(one.centroids, other.centroids, rtol=0, atol=1e-12)
    got = {r["id"]: r for r in wide.label(vectors, [(r.cols, r.centroids) for r in by_array]).collect()}
    for j, res in enumerate(by_column):
        assert {r["id"]: r["cluster"] for r in res.labelled(pts).collect()} == {i: r["clusters"][j] for i, r in got.items()}
