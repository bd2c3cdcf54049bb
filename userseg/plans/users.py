"""The users job: segment keyed users for every feature mask and cluster count.

Plan of one run of the job:

1. parse the users dump once and keep keyed records (non-empty ``AccountId``);
2. store one table of raw features for the union of all masks' attributes,
   so the dump is never parsed again, and group it into distinct vectors with
   their counts, which all fitting reads instead of the points;
3. take the bounds of every attribute in one aggregate and scale each
   feature as ``(x - min) / max`` inside later projections;
4. per mask, find the distinct scaled vectors and the first ``max(k)`` of
   them in seed order; every k of that mask starts from a prefix of them;
5. fit every ``(mask, k)`` run together, one scan of the vectors per pass;
6. label the points of all runs in one scan and write them partitioned by
   ``mask`` and ``k``, next to a long table of the final centroids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userseg import config, runtime
from userseg.operators import features as feat
from userseg.operators import kmeans
from userseg.sources import dump, sinks

Run = tuple[str, int]


def read_runs(spark: SparkSession, grid_path: str, job: str) -> list[Run]:
    """``(mask, k)`` runs of one job from a run grid table, in mask then k order."""
    grid = spark.read.parquet(grid_path).where(F.col("job") == job).select("mask", "k").distinct()
    rows = runtime.collect_small(grid, "run grid")
    return sorted({(r["mask"], int(r["k"])) for r in rows}, key=lambda r: (r[0], r[1]))


def mask_union(masks: Sequence[str]) -> list[str]:
    """Attributes used by any of the masks, in mask bit order."""
    used = {a for m in masks for a in config.mask_attributes(m)}
    return [a for a in config.USER_MASK_ATTRIBUTES if a in used]


@dataclass
class UserPoints:
    """Raw user points, their distinct vectors with counts ``n``, and the bounds of every attribute."""

    raw: DataFrame
    vectors: DataFrame
    attributes: list[str]
    bounds: dict[str, tuple[float | None, float | None]]
    method: str = "max"

    def _scale(self, df: DataFrame, keep: Sequence[str], attributes: Sequence[str]) -> DataFrame:
        cols = [feat.scaled_column(F.col(a), *self.bounds[a], method=self.method).alias(a) for a in attributes]
        return df.select(*keep, *cols)

    def scaled(self, attributes: Sequence[str] | None = None) -> DataFrame:
        """Points with scaled features; the scaling is a projection over ``raw``."""
        return self._scale(self.raw, ["id"], attributes or self.attributes)

    def scaled_vectors(self) -> DataFrame:
        """Distinct vectors, scaled, with their smallest ``id`` and count ``n``."""
        return self._scale(self.vectors, ["id", "n"], self.attributes)

    def count(self) -> int:
        """Number of points, repeats included."""
        return self.vectors.agg(F.sum("n")).collect()[0][0] or 0


@contextmanager
def user_points(raw: DataFrame, attributes: Sequence[str], method: str = "max") -> Iterator[UserPoints]:
    """Points for fitting, from a stored table of raw ones; their vectors are deleted at the block's end."""
    with runtime.scratch_table(kmeans.distinct_vectors(raw, attributes), "user-vectors") as vectors:
        bounds = feat.collect_bounds(vectors, attributes)
        yield UserPoints(raw, vectors, list(attributes), dict(zip(attributes, bounds)), method)


def prepare_points(
    users: DataFrame, masks: Sequence[str], method: str = "max", as_of: str = config.AS_OF_DATE
) -> AbstractContextManager[UserPoints]:
    """Parse-once points of all masks, with their vectors and the bounds for scaling.

    The points stay readable after the block, since labelled points are returned lazily.
    """
    attributes = mask_union(masks)
    raw = runtime.materialize(feat.user_points(users, attributes, as_of=as_of), "user-points")
    return user_points(raw, attributes, method)


def fit_runs(
    vectors: DataFrame,
    runs: Sequence[Run],
    seed: int | str = config.SEED,
    max_iter: int = config.MAX_ITER,
    tol: float = config.TOLERANCE,
) -> list[kmeans.FitResult]:
    """Seed and fit every ``(mask, k)`` run on scaled vectors with counts ``n``, all runs per pass."""
    specs = []
    for mask in sorted({m for m, _ in runs}):
        cols = config.mask_attributes(mask)
        ks = sorted(k for m, k in runs if m == mask)
        seeds = kmeans.sample_seeds(vectors, cols, max(ks), seed)
        specs += [kmeans.FitSpec((mask, k), cols, seeds[:k]) for k in ks]
    return kmeans.fit_many(vectors, specs, max_iter, tol, weight="n")


def labelled_runs(points: DataFrame, results: Sequence[kmeans.FitResult]) -> DataFrame:
    """All runs' labelled points in one scan: ``mask, k, id, cluster, f0..``."""
    return kmeans.labelled_long(points, results)


def centroid_table(spark: SparkSession, results: Sequence[kmeans.FitResult]) -> DataFrame:
    """Final centroids of all runs as ``mask, k, cluster, dim, value, iterations, converged``."""
    return spark.createDataFrame(kmeans.centroid_rows(results, ("mask", "k")), sinks.CENTROID_ROW)


@dataclass
class UsersJobOutput:
    out: str
    runs: list[Run]
    results: list[kmeans.FitResult]
    bounds: dict[str, tuple[float | None, float | None]]
    n_points: int

    @property
    def assignments_path(self) -> str:
        return f"{self.out}/assignments"

    @property
    def centroids_path(self) -> str:
        return f"{self.out}/centroids"

    def assignments(self, spark: SparkSession) -> DataFrame:
        return sinks.read_assignments_table(spark, self.assignments_path)

    def centroids(self, spark: SparkSession) -> DataFrame:
        return sinks.read_centroids_table(spark, self.centroids_path)


def _write_runs(
    spark: SparkSession, prepared: UserPoints, results: list[kmeans.FitResult], out: UsersJobOutput, mode: str
) -> None:
    """Write each run's centroids and labelled points as partitions of their own."""
    scaled = prepared.scaled()
    for res in results:
        sinks.write_run(centroid_table(spark, [res]), out.centroids_path, *res.key, mode)
        sinks.write_run(labelled_runs(scaled, [res]), out.assignments_path, *res.key, mode)


def cluster_users(
    spark: SparkSession,
    users_lines: DataFrame,
    runs: Sequence[Run],
    out: str,
    seed: int | str = config.SEED,
    method: str = "max",
    max_iter: int = config.MAX_ITER,
    tol: float = config.TOLERANCE,
) -> UsersJobOutput:
    """The whole users job: parse once, fit all runs, write labels and centroids.

    Refuses to start if ``out`` already holds labelled points or centroids.
    """
    runs = list(runs)
    sinks.refuse_existing(spark, [f"{out}/assignments", f"{out}/centroids"])
    users = dump.ingest_users(users_lines)
    with prepare_points(users, [m for m, _ in runs], method) as prepared:
        results = fit_runs(prepared.scaled_vectors(), runs, seed, max_iter, tol)
        output = UsersJobOutput(out, runs, results, prepared.bounds, prepared.count())
        _write_runs(spark, prepared, results, output, "errorifexists")
    return output


def done_runs(spark: SparkSession, out: str, runs: Sequence[Run]) -> set[Run]:
    """Those of ``runs`` whose labelled points and centroids were both written to the end."""
    tables = [f"{out}/assignments", f"{out}/centroids"]
    return {(mask, k) for mask, k in runs if all(sinks.run_is_complete(spark, t, mask, k) for t in tables)}


def resume_users_job(
    spark: SparkSession,
    users_lines: DataFrame,
    runs: Sequence[Run],
    out: str,
    seed: int | str = config.SEED,
    method: str = "max",
    max_iter: int = config.MAX_ITER,
    tol: float = config.TOLERANCE,
) -> list[Run]:
    """Finish the users job in ``out`` after a stop; returns the runs it computed.

    A run is done once the writes of both its outputs have ended, wherever the
    earlier attempt stopped. Missing runs are refitted (seeding depends only on
    the data and the seed, so they equal an uninterrupted job) and replace what
    the stopped attempt left in their partitions; done runs are left alone.
    """
    finished = done_runs(spark, out, runs)
    missing = [r for r in runs if r not in finished]
    if not missing:
        return []
    users = dump.ingest_users(users_lines)
    # Bounds cover every keyed user whichever runs are missing, so refitted
    # runs scale exactly like the runs already written.
    with prepare_points(users, [m for m, _ in missing], method) as prepared:
        results = fit_runs(prepared.scaled_vectors(), missing, seed, max_iter, tol)
        output = UsersJobOutput(out, missing, results, prepared.bounds, 0)
        _write_runs(spark, prepared, results, output, "overwrite")
    return missing
