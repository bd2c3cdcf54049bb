"""Reports on the posts job's clusters: moves between years, typical tags, activity of the members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userseg import config, runtime
from userseg.functions.tags import tag_flags, tag_list
from userseg.functions.values import date_or_null, number_or_zero
from userseg.functions.vectors import nearest
from userseg.operators import profiles
from userseg.operators.records import drop_unkeyed, questions_only, without_answers
from userseg.plans import askers as askers_job
from userseg.plans import queries as q
from userseg.sources import dump

# Lower ends of the reputation bands.
REPUTATION_BANDS = (0, 10, 100, 1000, 10000)


def asker_cluster_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Askers moving between the posts job's clusters, from one of their active years to the next.

    The centroids come from the whole-time profiles; every year of an asker
    is then labelled by that year's profile. Both start from one stored parse.
    """
    words = q.vocab(spark, base_dir)
    width = len(words)
    posts = dump.parse_records(without_answers(q.post_lines(spark, base_dir)), (*config.POST_FIELDS, "CreationDate"))
    flags = [f.alias(f"f{i}") for i, f in enumerate(tag_flags(tag_list(F.col("Tags")), words))]
    year = F.year(date_or_null(F.col("CreationDate"))).alias("year")
    questions = questions_only(posts).select(F.col("OwnerUserId").alias("id"), year, *flags)
    sums = [F.sum(f"f{i}").alias(f"s{i}") for i in range(width)]
    yearly = runtime.materialize(questions.groupBy("id", "year").agg(*sums), "yearly-flags")

    totals = yearly.groupBy("id").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(width)])
    mask, k = q.runs(spark, base_dir, "posts")[0]
    fit = askers_job.fit_profiles(profiles.profiles_from_counts(totals, width), width, [k], mask)[0]

    dated = profiles.profiles_from_counts(yearly.where("year is not null"), width, keep=["year"])
    labelled = dated.select("id", "year", nearest(fit.cols, fit.centroids).alias("to_cluster"))
    before = F.lag("to_cluster").over(Window.partitionBy("id").orderBy("year"))
    moves = labelled.withColumn("from_cluster", before).where("from_cluster is not null")
    return moves.groupBy("year", "from_cluster", "to_cluster").agg(F.count("*").alias("n"))


def cluster_askers_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tag of every cluster of askers: its questions, their share, and how typical it is of the cluster.

    The dump is parsed once, for the posts job and the counts. Questions are
    counted per asker and tag before they meet the labels. A row without tag
    counts all of an asker's questions in the same aggregate.
    """
    words = q.vocab(spark, base_dir)
    out = runtime.scratch_path(spark, "askers-job")
    with runtime.scratch_table(profiles.question_tags(q.asking_posts(spark, base_dir)), "question-tags") as questions:
        flags = questions.select("id", *[f.alias(f"f{i}") for i, f in enumerate(tag_flags(F.col("tags"), words))])
        people = profiles.profiles_from_counts(profiles.asker_counts(flags, len(words)), len(words))
        job = askers_job.fit_and_write(spark, people, len(words), q.runs(spark, base_dir, "posts"), out)
        labels = job.assignments(spark).select("id", "cluster")
        tags = F.array_append(F.array_distinct("tags"), F.lit(None).cast("string"))
        used = questions.select("id", F.explode(tags).alias("tag"))
        counts = used.groupBy("id", "tag").agg(F.count("*").alias("n")).join(labels, "id")
        counts = runtime.materialize(counts.groupBy("cluster", "tag").agg(F.sum("n").alias("n_questions")), "cluster-tags")

    sizes = counts.where("tag is null").select("cluster", F.col("n_questions").alias("size"))  # one row per cluster
    total = sizes.agg(F.sum("size")).collect()[0][0]
    everywhere = F.sum("n_questions").over(Window.partitionBy("tag")) / F.lit(float(total or 1))
    share = F.col("n_questions") / F.col("size")
    tagged = counts.where("tag is not null").withColumn("everywhere", everywhere).join(F.broadcast(sizes), "cluster")
    return tagged.select("cluster", "tag", "n_questions", share.alias("share"), (share / F.col("everywhere")).alias("lift"))


def reputation_band(reputation: Column) -> Column:
    """The lower end of the band that holds a reputation, as text; ``none`` without one."""
    band = F.when(reputation.isNull(), F.lit("none"))
    for low in sorted(REPUTATION_BANDS[1:], reverse=True):
        band = band.when(reputation >= low, F.lit(str(low)))
    return band.otherwise(F.lit(str(REPUTATION_BANDS[0])))


def cluster_sizes_askers_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Askers of each cluster by the band of their highest reputation on record."""
    labels = q.run_askers_job(spark, base_dir).assignments(spark).select("id", "cluster")
    records = dump.parse_records(q.user_lines(spark, base_dir), ("Id", "Reputation"))
    best = drop_unkeyed(records, "Id").groupBy(F.col("Id").alias("id"))
    best = best.agg(F.max(number_or_zero(F.col("Reputation"))).alias("reputation"))
    banded = labels.join(best, "id", "left").select("cluster", reputation_band(F.col("reputation")).alias("band"))
    sizes = banded.groupBy("cluster", "band").agg(F.count("*").alias("n"))
    return sizes.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("cluster")))
