"""Matching answers with the questions they belong to.

Posts are parsed records with ``Id, ParentId, PostTypeId, OwnerUserId`` and
``Tags``. An answer names its question's id in ``ParentId``. Ids are compared as
text. Question records that share an id are one question, and answers are
counted per question and person before they meet it, so copies of lines and
popular questions send few rows through the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userseg import config, runtime
from userseg.functions.tags import tag_flags, tag_list
from userseg.functions.values import millis_or_null
from userseg.operators.records import drop_unkeyed

FIELDS = ("Id", "ParentId", "CreationDate", *config.POST_FIELDS)
# What links an asker to an answerer.
LINK_FIELDS = ("Id", "ParentId", "OwnerUserId", "PostTypeId")


def is_question() -> Column:
    """A post counts as a question if its type is absent or exactly "1"."""
    return F.col("PostTypeId").isNull() | (F.col("PostTypeId") == config.QUESTION_TYPE)


def questions(posts: DataFrame) -> DataFrame:
    """Question records with a non-empty ``Id``, owned or not; several may share one."""
    return drop_unkeyed(posts.where(is_question()), "Id")


def answers(posts: DataFrame) -> DataFrame:
    """Answer records, owned or not."""
    return posts.where(F.col("PostTypeId") == config.ANSWER_TYPE)


def answerer_profile_counts(posts: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Per answerer: number of answers and the summed flags ``s<i>`` of the questions answered.

    A flag is 1 if any record of the question has it; an answer whose question
    is missing counts with flags 0.
    """
    flags = [f.alias(f"f{i}") for i, f in enumerate(tag_flags(tag_list(F.col("Tags")), vocab))]
    names = [f"f{i}" for i in range(len(vocab))]
    flagged = questions(posts).select(F.col("Id").alias("question"), *flags)
    # A question without any flag adds what a missing one adds.
    flagged = flagged.where(" + ".join(names) + " > 0").groupBy("question").agg(*[F.max(f).alias(f) for f in names])
    given = drop_unkeyed(answers(posts), "OwnerUserId").groupBy(
        F.col("ParentId").alias("question"), F.col("OwnerUserId").alias("id")
    ).agg(F.count("*").alias("n"))
    sums = [F.coalesce(F.sum(F.col("n") * F.col(f)), F.lit(0.0)).alias(f"s{i}") for i, f in enumerate(names)]
    return given.join(flagged, "question", "left").groupBy("id").agg(F.sum("n").alias("n_answers"), *sums)


def helper_links(posts: DataFrame) -> DataFrame:
    """Distinct ``asker, answerer`` pairs where the answerer answered a question of the asker, never oneself."""
    asked = drop_unkeyed(questions(posts), "OwnerUserId").select(
        F.col("Id").alias("question"), F.col("OwnerUserId").alias("asker")
    )
    given = drop_unkeyed(answers(posts), "OwnerUserId").select(
        F.col("ParentId").alias("question"), F.col("OwnerUserId").alias("answerer")
    )
    return asked.distinct().join(given.distinct(), "question").where("asker <> answerer").select("asker", "answerer").distinct()


def tag_skill(tags: DataFrame, answered: DataFrame) -> DataFrame:
    """Per ``tag`` and person ``id``, the number ``n`` of different questions with that tag that the person answered."""
    return tags.join(answered, "question").groupBy("tag", "id").agg(F.count("*").alias("n"))


def best_for_tags(sets: DataFrame, skill: DataFrame) -> DataFrame:
    """For every ``set`` of ``tags``, the ``wanted`` people with the highest summed skill, as ``people`` in order.

    Summing everybody's skill for every set would pair all sets of a popular
    tag with all people on it. So the leaders of the single tags are summed
    first; the ``wanted``-th best of these sums is the goal that everybody else
    has to reach. The goal is shared out among the set's tags in proportion to
    the tag's own ``wanted``-th best: who stays below every share stays below
    the goal. Only the few others are summed. They are found once for each tag
    and share, by equality on the tag and the power of two of the skill.
    """
    most = sets.agg(F.max("wanted")).collect()[0][0] or 0
    order = Window.partitionBy("tag").orderBy(F.desc("n"), "id")
    top = skill.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    with runtime.scratch_table(top, "tag-leaders") as top:
        per_tag = sets.select("set", "wanted", F.explode("tags").alias("tag"))
        leaders = per_tag.join(top, "tag").where("rank <= wanted").select("set", "id")
        goals = _best_sums(per_tag, leaders, skill).where("rank = wanted").select("set", F.col("score").alias("goal"))

        share = top.select("tag", F.col("rank").alias("wanted"), F.col("n").alias("share"))
        shares = per_tag.join(share, ["tag", "wanted"], "left").na.fill(1, ["share"])
        shares = shares.withColumn("total", F.sum("share").over(Window.partitionBy("set"))).join(goals, "set", "left")
        # Without a goal the leaders are fewer than wanted, and so is everybody on these tags.
        least = F.coalesce(F.expr("(goal * share + total - 1) div total"), F.lit(1))
        with runtime.scratch_table(shares.select("set", "tag", least.alias("least")), "tag-shares") as shares:
            highest = top.where("rank = 1").select("tag", F.col("n").alias("highest"))
            levels = shares.select("tag", "least").distinct().join(highest, "tag").where("least <= highest")
            levels = levels.select("tag", "least", F.explode(F.sequence(_power("least"), _power("highest"))).alias("power"))
            able = levels.join(skill.withColumn("power", _power("n")), ["tag", "power"]).where("n >= least")
            able = shares.join(able.select("tag", "least", "id"), ["tag", "least"]).select("set", "id")
            ranked = _best_sums(per_tag, able, skill).where("rank <= wanted")
            people = F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("people")
            return runtime.materialize(ranked.groupBy("set").agg(people), "tag-experts")


def _power(n: str) -> Column:
    return F.floor(F.log2(F.col(n).cast("double")))


def _best_sums(per_tag: DataFrame, people: DataFrame, skill: DataFrame) -> DataFrame:
    """The summed ``score`` and ``rank`` of each of the ``people`` chosen for a set."""
    scores = people.distinct().join(per_tag, "set").join(skill, ["tag", "id"])
    scores = scores.groupBy("set", "wanted", "id").agg(F.sum("n").alias("score"))
    return scores.withColumn("rank", F.row_number().over(Window.partitionBy("set").orderBy(F.desc("score"), "id")))


def open_question_experts(posts: DataFrame, places: int = 3) -> DataFrame:
    """For every unanswered question, the people who answered most questions on its tags.

    A person's score is the number of different questions answered, summed over
    the question's tags; the question's owners are left out. Open questions
    with the same tags share their experts, so experts are found per set of
    tags, as many as its questions can need after leaving out their owners.
    """
    asked = questions(posts)
    tags = asked.select(F.col("Id").alias("question"), F.explode(tag_list(F.col("Tags"))).alias("tag")).distinct()
    owners = drop_unkeyed(asked, "OwnerUserId").groupBy(F.col("Id").alias("question"))
    owners = owners.agg(F.collect_set("OwnerUserId").alias("owners"))
    answered = answers(posts).select(F.col("ParentId").alias("question"), F.col("OwnerUserId").alias("id")).distinct()

    opened = tags.join(answered, "question", "left_anti").groupBy("question").agg(F.sort_array(F.collect_set("tag")).alias("tags"))
    nobody = F.array().cast("array<string>")
    opened = opened.join(owners, "question", "left").withColumn("owners", F.coalesce("owners", nobody))
    opened = runtime.materialize(opened, "open-questions")
    sets = opened.groupBy("tags").agg((F.max(F.size("owners")) + places).alias("wanted"))
    # Numbers name the sets in later joins; they are stored, as another run could number anew.
    sets = runtime.materialize(sets.withColumn("set", F.monotonically_increasing_id()), "tag-sets")
    with runtime.scratch_table(tag_skill(tags, drop_unkeyed(answered, "id")), "tag-skill") as skill:
        people = best_for_tags(sets, skill).join(sets, "set").select("tags", "people")
    others = F.slice(F.filter("people", lambda p: ~F.array_contains("owners", p["id"])), 1, places)
    chosen = opened.join(people, "tags").select("question", F.posexplode(others).alias("place", "person"))
    return chosen.select(
        F.col("question").alias("question_id"), (F.col("place") + 1).cast("int").alias("place"), "person.id", "person.score"
    )


def first_answers(posts: DataFrame) -> DataFrame:
    """Questions with a time: ``question``, ``asked`` and the ``hours`` to the first answer (null without one).

    A question counts from the earliest time of its records, and answers dated
    before it are ignored.
    """
    asked = questions(posts).select(F.col("Id").alias("question"), millis_or_null(F.col("CreationDate")).alias("asked"))
    asked = asked.groupBy("question").agg(F.min("asked").alias("asked")).where("asked is not null")
    given = answers(posts).select(F.col("ParentId").alias("question"), millis_or_null(F.col("CreationDate")).alias("given"))
    first = given.join(asked, "question").where("given >= asked").groupBy("question").agg(F.min("given").alias("given"))
    hours = (F.col("given") - F.col("asked")) / F.lit(3_600_000.0)
    return asked.join(first, "question", "left").select("question", "asked", hours.alias("hours"))


def waits_by_tag(posts: DataFrame) -> DataFrame:
    """Per tag and year: number of questions, share with an answer and exact median hours to the first one.

    The median is found by position in sorted order, which spills to disk,
    instead of gathering a popular tag's waits in memory.
    """
    tags = questions(posts).select(F.col("Id").alias("question"), F.explode(tag_list(F.col("Tags"))).alias("tag")).distinct()
    year = F.year(F.date_from_unix_date(F.floor(F.col("asked") / 86_400_000).cast("int")))
    waits = runtime.materialize(tags.join(first_answers(posts), "question").select("tag", year.alias("year"), "hours"), "waits")
    totals = waits.groupBy("tag", "year").agg(F.count("*").alias("n_questions"), F.count("hours").alias("n"))
    place = F.row_number().over(Window.partitionBy("tag", "year").orderBy("hours"))
    placed = waits.where("hours is not null").withColumn("place", place).join(totals, ["tag", "year"])
    middle = placed.where("place in (floor((n + 1) / 2), floor((n + 2) / 2))")
    medians = middle.groupBy("tag", "year").agg(F.avg("hours").alias("median_hours"))
    share = (F.col("n") / F.col("n_questions")).alias("share_answered")
    return totals.join(medians, ["tag", "year"], "left").select("tag", "year", "n_questions", share, "median_hours")
