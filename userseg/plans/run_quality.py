"""Judging the runs of the users job: how well clusters separate and how stable they are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userseg import config
from userseg.operators import kmeans, separation, stability, wide
from userseg.plans import queries as q
from userseg.plans import users as users_job


def choose_k_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of every run, and per mask the run that has the highest (ties to the smaller k)."""
    grid = q.runs(spark, base_dir, "users")
    with users_job.prepare_points(q.users(spark, base_dir), [m for m, _ in grid]) as prepared:
        vectors = prepared.scaled_vectors()
        results = users_job.fit_runs(vectors, grid)
        scores = {res.key: s for res, s in zip(results, separation.silhouettes(vectors, results))}
    best = {m: max((k for n, k in scores if n == m), key=lambda k: (scores[m, k], -k)) for m, _ in scores}
    rows = [(m, k, float(s), best[m] == k) for (m, k), s in scores.items()]
    return spark.createDataFrame(rows, "mask string, k int, silhouette double, chosen boolean")


def cluster_stability_users(spark: SparkSession, base_dir: str, seeds: Sequence[int] = range(42, 47)) -> DataFrame:
    """Refit every run from several seeds; per fit, its cost and its mean agreement with the run's other fits.

    All fits of all seeds advance in the same scan of the distinct vectors.
    """
    grid = q.runs(spark, base_dir, "users")
    with users_job.prepare_points(q.users(spark, base_dir), [m for m, _ in grid]) as prepared:
        columns = prepared.attributes
        vectors = prepared.scaled_vectors()
        specs = []
        for mask in sorted({m for m, _ in grid}):
            cols = config.mask_attributes(mask)
            dims = [columns.index(c) for c in cols]
            ks = [k for m, k in grid if m == mask]
            starts = {seed: kmeans.sample_seeds(vectors, cols, max(ks), seed) for seed in seeds}
            specs += [kmeans.FitSpec((mask, k, seed), dims, starts[seed][:k]) for k in ks for seed in seeds]
        arrays = vectors.select(F.array(*columns).alias(wide.FEATURES), "n")
        results = kmeans.fit_many(arrays, specs, weight="n", sums=wide.update_sums)
        labelled = wide.label(arrays, [(r.cols, r.centroids) for r in results])
        width = len(seeds)
        agreement = stability.mean_agreement(labelled, [range(i, i + width) for i in range(0, len(results), width)])
        cost = labelled.agg(*[F.sum(F.col("n") * F.get("costs", F.lit(i))).alias(f"c{i}") for i in range(len(results))])
        costs = cost.collect()[0]
    rows = [(*res.key, float(costs[i]), agreement[i]) for i, res in enumerate(results)]
    return spark.createDataFrame(rows, "mask string, k int, seed int, cost double, agreement double")
