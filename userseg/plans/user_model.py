"""A saved users-job model that labels accounts it was not fitted on.

``fit_model`` fits the runs on some users and writes what labelling needs: the
bounds of every attribute and the final centroids of every run. ``SavedModel``
reads them back and labels any users. A label depends only on that user's
record and the model, so new accounts can be labelled as they come.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userseg import config, runtime
from userseg.functions.values import date_or_null
from userseg.operators import features as feat
from userseg.operators import kmeans
from userseg.operators.records import drop_unkeyed
from userseg.plans import queries as q
from userseg.plans import users as users_job
from userseg.sources import sinks


def fit_model(points: DataFrame, runs: Sequence[users_job.Run], out: str, seed: int | str = config.SEED) -> None:
    """Fit every run on stored raw points ``id`` and attributes, and write the model to ``out``."""
    spark = points.sparkSession
    sinks.refuse_existing(spark, [out])
    attributes = users_job.mask_union([m for m, _ in runs])
    with users_job.user_points(points, attributes) as prepared:
        results = users_job.fit_runs(prepared.scaled_vectors(), runs, seed)
        bounds = [(a, *prepared.bounds[a]) for a in attributes]
    spark.createDataFrame(bounds, "attribute string, low double, high double").write.parquet(f"{out}/bounds")
    for res in results:
        sinks.write_run(users_job.centroid_table(spark, [res]), f"{out}/centroids", *res.key)


@dataclass
class SavedModel:
    bounds: dict[str, tuple[float, float]]
    fits: list[kmeans.FitResult]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> SavedModel:
        bounds = {r["attribute"]: (r["low"], r["high"]) for r in spark.read.parquet(f"{path}/bounds").collect()}
        centroids: dict[users_job.Run, list[list[float]]] = {}
        table = sinks.read_centroids_table(spark, f"{path}/centroids")
        for r in sorted(table.collect(), key=lambda r: (r["mask"], r["k"], r["cluster"], r["dim"])):
            run = centroids.setdefault((r["mask"], r["k"]), [])
            if r["dim"] == 0:
                run.append([])
            run[-1].append(r["value"])
        return cls(bounds, [kmeans.FitResult(run, config.mask_attributes(run[0]), c) for run, c in centroids.items()])

    def label(self, points: DataFrame) -> DataFrame:
        """Raw points labelled by every run: ``mask, k, id, cluster, f0..``.

        Features are scaled with the model's bounds and not clipped.
        """
        scaled = [feat.scaled_column(F.col(a), *bounds).alias(a) for a, bounds in self.bounds.items()]
        return kmeans.labelled_long(points.select("id", *scaled), self.fits)


def points_with_age(users: DataFrame, attributes: Sequence[str], since: str) -> DataFrame:
    """Keyed users as raw points, ``is_new`` if created on or after ``since``; without a valid date they are old."""
    created = date_or_null(F.col("CreationDate"))
    return drop_unkeyed(users, "AccountId").select(
        F.col("AccountId").alias("id"),
        *[feat.attribute_feature(a).alias(a) for a in attributes],
        F.coalesce(created >= F.lit(since).cast("date"), F.lit(False)).alias("is_new"),
    )


def label_new_users(spark: SparkSession, base_dir: str, since: str = "2016-01-01") -> DataFrame:
    """Fit on the accounts created before ``since`` and label the later ones from the written model."""
    runs = q.runs(spark, base_dir, "users")
    attributes = users_job.mask_union([m for m, _ in runs])
    points = runtime.materialize(points_with_age(q.users(spark, base_dir), attributes, since), "dated-points")
    out = runtime.scratch_path(spark, "user-model")
    fit_model(points.where(~F.col("is_new")), runs, out)
    labelled = SavedModel.read(spark, out).label(points.where("is_new"))
    return labelled.select("mask", "k", "id", "cluster", "f0", "f1", "f2")
