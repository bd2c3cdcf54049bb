"""How well clusters separate: the silhouette with squared Euclidean distances.

A point's mean squared distance to all points of a cluster is its squared
distance to the cluster's mean plus the cluster's variance. So the score of
every point follows from each cluster's size, mean and variance, and no pair of
points is ever formed: one scan sums up the clusters of all fits, a second one
scores the points against them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg.functions.vectors import quote, sql_double, squared_distance_sql
from userseg.operators.kmeans import FitResult, label_runs


@dataclass
class Cluster:
    size: float
    mean: list[float]
    variance: float


def cluster_moments(vectors: DataFrame, results: Sequence[FitResult]) -> list[dict[int, Cluster]]:
    """Per fit, size, mean and variance of its non-empty clusters, from vectors that count ``n`` times.

    The variance is taken around the centroid, which lies next to the mean,
    and then moved there, so that it does not vanish in rounding.
    """
    width = max(len(r.cols) for r in results)
    structs = []
    for r, res in enumerate(results):
        own = " ".join(f"WHEN {j} THEN {squared_distance_sql(res.cols, c)}" for j, c in enumerate(res.centroids))
        xs = [f"'x{i}', n * {quote(c)}" for i, c in enumerate(res.cols)]
        xs += [f"'x{i}', CAST(NULL AS DOUBLE)" for i in range(len(res.cols), width)]
        structs.append(
            f"named_struct('run', {r}, 'cluster', _l{r}, 'n', n, 'q', n * CASE _l{r} {own} END, {', '.join(xs)})"
        )
    rows = label_runs(vectors, [(r.cols, r.centroids) for r in results]).selectExpr(f"inline(array({', '.join(structs)}))")
    sums = [F.sum(c).alias(c) for c in ("n", "q", *(f"x{i}" for i in range(width)))]
    found: list[dict[int, Cluster]] = [{} for _ in results]
    for row in rows.groupBy("run", "cluster").agg(*sums).collect():
        res = results[row["run"]]
        mean = [row[f"x{i}"] / row["n"] for i in range(len(res.cols))]
        shift = sum((m - c) ** 2 for m, c in zip(mean, res.centroids[row["cluster"]]))
        found[row["run"]][row["cluster"]] = Cluster(row["n"], mean, max(0.0, row["q"] / row["n"] - shift))
    return found


def silhouettes(vectors: DataFrame, results: Sequence[FitResult]) -> list[float]:
    """Mean silhouette of every fit over all points, between -1 and 1.

    A point scores ``(b - a) / max(a, b)``: ``a`` is its mean squared distance
    to the other points of its cluster, ``b`` the least one to those of another
    cluster. It scores 0 if it is alone, if there is no other cluster, or if
    both are 0.
    """
    clusters = cluster_moments(vectors, results)
    labelled = label_runs(vectors, [(r.cols, r.centroids) for r in results])
    means, scores = [], []
    for r, (res, own) in enumerate(zip(results, clusters)):
        means += [
            f"{squared_distance_sql(res.cols, c.mean)} + {sql_double(c.variance)} AS _m{r}_{j}" for j, c in own.items()
        ]
        cases = []
        for j, c in own.items():
            others = [f"_m{r}_{i}" for i in own if i != j]
            if c.size <= 1 or not others:
                continue
            a = f"_m{r}_{j} * {sql_double(c.size / (c.size - 1))}"
            b = others[0] if len(others) == 1 else f"least({', '.join(others)})"
            cases.append(f"WHEN _l{r} = {j} THEN coalesce(try_divide({b} - {a}, greatest({a}, {b})), 0D)")
        scores.append(f"{'CASE ' + ' '.join(cases) + ' ELSE 0D END' if cases else '0D'} AS _s{r}")
    scored = labelled.selectExpr("*", *means).selectExpr("n", *scores)
    total = scored.agg(*[(F.sum(F.col("n") * F.col(f"_s{r}")) / F.sum("n")).alias(f"_s{r}") for r in range(len(results))])
    return list(total.collect()[0])
