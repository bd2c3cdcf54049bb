"""Column expressions over a post's tag list, such as ``<java><php>``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each text between a "<" and the next ">", across line breaks.
TAG_PATTERN = r"(?s)<(.*?)>"


def tag_list(tags: Column) -> Column:
    """Lower-cased tags in order of appearance; an empty list for no tags."""
    found = F.regexp_extract_all(F.lower(tags), F.lit(TAG_PATTERN), 1)
    return F.coalesce(found, F.array().cast("array<string>"))


def tag_flags(tags: Column, vocab: Sequence[str]) -> list[Column]:
    """One 0.0/1.0 flag per vocabulary word: 1.0 if some whole tag equals it."""
    return [F.array_contains(tags, w).cast("double") for w in vocab]


def percent_shares(values: Sequence[Column]) -> list[Column]:
    """Each value divided by the row's total, times 100; zeros for a zero total."""
    total = values[0]
    for v in values[1:]:
        total = total + v
    divisor = F.when(total == 0, F.lit(1.0)).otherwise(total)
    return [v / divisor * 100 for v in values]
