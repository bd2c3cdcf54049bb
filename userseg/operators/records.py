"""Filters and projections over parsed dump records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg import config
from userseg.sources.dump import CORRUPT, only_double_quotes


def drop_unkeyed(records: DataFrame, key: str) -> DataFrame:
    """Well-formed records whose ``key`` is present and not empty.

    The key is kept exactly as written: ``007`` and ``Empty`` are ordinary
    keys, and two records with one key stay two rows.
    """
    keep = F.col(key).isNotNull() & (F.col(key) != "")
    if CORRUPT in records.columns:
        keep = keep & F.col(CORRUPT).isNull()
        records = records.where(keep).drop(CORRUPT)
        return records
    return records.where(keep)


def without_answers(post_lines: DataFrame) -> DataFrame:
    """Post lines without the answers that a plain search finds, which spares parsing them where only questions count.

    ``questions_only`` drops every answer after parsing, malformed or not. In a
    well-formed line with double quotes only, the text searched for is always
    the attribute itself. Answers written in another way stay.
    """
    value = F.col("value")
    return post_lines.where(~(value.contains(f' PostTypeId="{config.ANSWER_TYPE}"') & only_double_quotes(value)))


def questions_only(posts: DataFrame) -> DataFrame:
    """Owned posts that count as questions: post type absent or exactly "1"."""
    owned = drop_unkeyed(posts, "OwnerUserId")
    t = F.col("PostTypeId")
    return owned.where(t.isNull() | (t == config.QUESTION_TYPE))


def select_features(users: DataFrame, mask: str, key: str = "AccountId") -> DataFrame:
    """Keyed user records as ``id`` and the mask's attributes, as text."""
    chosen = config.mask_attributes(mask)
    return drop_unkeyed(users, key).select(F.col(key).alias("id"), *chosen)
