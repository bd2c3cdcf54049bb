"""Reports on answers: the answerers' language clusters, experts, open questions and waiting times.

Each parses the posts dump once and stores the few short attributes it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userseg import config, runtime
from userseg.operators import answers, kmeans, profiles, ranking
from userseg.plans import askers as askers_job
from userseg.plans import queries as q
from userseg.sources import dump, sinks


def parsed_posts(spark: SparkSession, base_dir: str, fields: Sequence[str] = answers.FIELDS) -> DataFrame:
    """Well-formed posts with the attributes that link answers to questions, parsed once and stored."""
    posts = dump.well_formed(dump.parse_records(q.post_lines(spark, base_dir), fields))
    return runtime.materialize(posts, "posts")


def fit_answerers(posts: DataFrame, vocab: Sequence[str], out: str, k: int = 3, seed: int | str = config.SEED) -> None:
    """Cluster answerers by the languages they answer on; writes ``out/answerers`` and ``out/centroids``."""
    spark = posts.sparkSession
    sinks.refuse_existing(spark, [f"{out}/answerers", f"{out}/centroids"])
    width = len(vocab)
    counts = answers.answerer_profile_counts(posts, vocab)
    with runtime.scratch_table(profiles.profiles_from_counts(counts, width, keep=["n_answers"]), "answerers") as people:
        res = askers_job.fit_profiles(people, width, [k], "answerers", seed)[0]
        spark.createDataFrame(kmeans.centroid_rows([res], ("mask", "k")), sinks.CENTROID_ROW).drop("mask").write.parquet(f"{out}/centroids")
        features = [F.col(c).alias(f"f{i}") for i, c in enumerate(res.cols)]
        res.labelled(people).select("id", "n_answers", "cluster", *features).write.parquet(f"{out}/answerers")


def cluster_answerers(spark: SparkSession, base_dir: str) -> DataFrame:
    out = runtime.scratch_path(spark, "answerers-job")
    fit_answerers(parsed_posts(spark, base_dir), q.vocab(spark, base_dir), out)
    return spark.read.parquet(f"{out}/answerers")


def rank_experts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who helps people that help others: PageRank over links from asker to answerer."""
    links = answers.helper_links(parsed_posts(spark, base_dir, answers.LINK_FIELDS))
    ranks = ranking.rank_by_links(links.select(F.col("asker").alias("source"), F.col("answerer").alias("target")))
    return ranks.select("id", F.col("n_in").alias("n_helped"), F.col("n_out").alias("n_helpers"), "rank")


def route_open_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each unanswered question, the three people who answered most on its tags."""
    return answers.open_question_experts(parsed_posts(spark, base_dir))


def time_to_answer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag and year: questions, the share answered and the median wait for a first answer."""
    return answers.waits_by_tag(parsed_posts(spark, base_dir))
