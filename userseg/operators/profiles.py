"""Asker tag profiles: per question flags, per asker sums and percentages.

A question is flagged 1.0 for each vocabulary word that equals one of its
lower-cased tags. An asker's profile sums the flags over all its questions and
turns the sums into percentages once, so the result does not depend on the
order in which questions are merged. The per-asker sum is a plain grouped
aggregate: Spark combines it map-side, so an asker with a large share of all
posts sends one partial row per partition through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg import config, runtime
from userseg.functions.tags import percent_shares, tag_flags, tag_list
from userseg.operators.records import questions_only


def read_vocab(vocab_table: DataFrame) -> list[str]:
    """Words of a ``(slot, tag)`` vocabulary table in slot order."""
    rows = runtime.collect_small(vocab_table.select("slot", "tag"), "tag vocabulary")
    rows = sorted(rows, key=lambda r: r["slot"])
    return [r["tag"] for r in rows]


def question_tags(posts: DataFrame) -> DataFrame:
    """Questions as ``id`` (the owner) and their lower-cased ``tags``."""
    return questions_only(posts).select(F.col("OwnerUserId").alias("id"), tag_list(F.col("Tags")).alias("tags"))


def question_flags(posts: DataFrame, vocab: Sequence[str] = config.DEFAULT_TAG_VOCAB) -> DataFrame:
    """One row per question: owner ``id`` and a flag ``f<i>`` per vocabulary word."""
    tags = tag_list(F.col("Tags"))
    flags = tag_flags(tags, vocab)
    return questions_only(posts).select(
        F.col("OwnerUserId").alias("id"), *[f.alias(f"f{i}") for i, f in enumerate(flags)]
    )


def question_shares(flags: DataFrame, width: int) -> DataFrame:
    """Per question, each flag as a percentage of the row's flags."""
    shares = percent_shares([F.col(f"f{i}") for i in range(width)])
    return flags.select("id", *[s.alias(f"p{i}") for i, s in enumerate(shares)])


def asker_counts(flags: DataFrame, width: int) -> DataFrame:
    """Per asker: number of questions and the sum of each flag."""
    return flags.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_questions"),
        *[F.sum(f"f{i}").alias(f"s{i}") for i in range(width)],
    )


def profiles_from_counts(counts: DataFrame, width: int, keep: Sequence[str] = ()) -> DataFrame:
    """Percentage profile ``p<i>`` from summed flags ``s<i>``; all zero for a zero total."""
    shares = percent_shares([F.col(f"s{i}") for i in range(width)])
    return counts.select("id", *keep, *[s.alias(f"p{i}") for i, s in enumerate(shares)])


def tag_profiles(posts: DataFrame, vocab: Sequence[str] = config.DEFAULT_TAG_VOCAB) -> DataFrame:
    """One percentage profile per asker over the vocabulary, from parsed posts."""
    width = len(vocab)
    return profiles_from_counts(asker_counts(question_flags(posts, vocab), width), width)
