"""The posts job: segment askers by the languages of their questions.

Plan: parse the posts dump once, keep owned questions, flag each question per
vocabulary word, sum the flags per asker (a map-side combined aggregate) and
turn the sums into a percentage profile. The distinct profiles with their counts
are clustered with k-means without scaling; labels and centroids are written
partitioned by ``mask`` and ``k`` like the users job's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from userseg import config, runtime
from userseg.operators import kmeans, profiles
from userseg.operators.records import without_answers
from userseg.sources import dump, sinks


def asker_profiles(posts_lines: DataFrame, vocab: Sequence[str] = config.DEFAULT_TAG_VOCAB) -> DataFrame:
    """Percentage profile ``p0..`` per asker ``id`` from raw post lines."""
    return profiles.tag_profiles(dump.ingest_posts(without_answers(posts_lines)), vocab)


def distinct_profiles(profile_points: DataFrame, width: int) -> DataFrame:
    """Distinct profiles with their smallest asker id and number of askers.

    Profiles are compared exactly. Sums in the same proportion give the same
    quotients, so equal proportions always meet in one group.
    """
    return kmeans.distinct_vectors(profile_points, [f"p{i}" for i in range(width)])


@dataclass
class AskersJobOutput:
    out: str
    mask: str
    results: list[kmeans.FitResult]
    n_askers: int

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


def fit_profiles(
    points: DataFrame,
    width: int,
    ks: Sequence[int],
    mask: str,
    seed: int | str = config.SEED,
    max_iter: int = config.MAX_ITER,
    tol: float = config.TOLERANCE,
) -> list[kmeans.FitResult]:
    """Fit every k on the profiles, which are read once to group them into distinct ones."""
    cols = [f"p{i}" for i in range(width)]
    with runtime.scratch_table(distinct_profiles(points, width), "profile-vectors") as vectors:
        seeds = kmeans.sample_seeds(vectors, cols, max(ks), seed)
        specs = [kmeans.FitSpec((mask, k), cols, seeds[:k]) for k in sorted(ks)]
        return kmeans.fit_many(vectors, specs, max_iter, tol, weight="n")


def labelled_profiles(points: DataFrame, results: Sequence[kmeans.FitResult]) -> DataFrame:
    """``mask, k, id, cluster, f0..`` for every run, in one scan of the profiles."""
    return kmeans.labelled_long(points, results)


def fit_and_write(
    spark: SparkSession,
    profile_points: DataFrame,
    width: int,
    runs: Sequence[tuple[str, int]],
    out: str,
    seed: int | str = config.SEED,
    max_iter: int = config.MAX_ITER,
    tol: float = config.TOLERANCE,
) -> AskersJobOutput:
    """Cluster profiles ``id, p0..`` and write labelled profiles and centroids to ``out``."""
    masks = {m for m, _ in runs}
    if len(masks) != 1:
        raise ValueError(f"the posts job has one mask; got {sorted(masks)}")
    mask = masks.pop()
    sinks.refuse_existing(spark, [f"{out}/assignments", f"{out}/centroids"])
    with runtime.scratch_table(profile_points, "asker-profiles") as points:
        results = fit_profiles(points, width, [k for _, k in runs], mask, seed, max_iter, tol)
        output = AskersJobOutput(out, mask, results, points.count())
        for res in results:
            cents = spark.createDataFrame(kmeans.centroid_rows([res], ("mask", "k")), sinks.CENTROID_ROW)
            sinks.write_run(cents, output.centroids_path, *res.key)
            sinks.write_run(labelled_profiles(points, [res]), output.assignments_path, *res.key)
    return output


def cluster_askers(
    spark: SparkSession,
    posts_lines: DataFrame,
    vocab: Sequence[str],
    runs: Sequence[tuple[str, int]],
    out: str,
    seed: int | str = config.SEED,
    max_iter: int = config.MAX_ITER,
    tol: float = config.TOLERANCE,
) -> AskersJobOutput:
    """The whole posts job: profiles, fit, labelled askers and centroids written to ``out``."""
    return fit_and_write(spark, asker_profiles(posts_lines, vocab), len(vocab), runs, out, seed, max_iter, tol)
