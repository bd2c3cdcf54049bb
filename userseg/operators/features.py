"""User points: numeric and date features, bounds and scaling.

A *point* is a row with an ``id`` and one double column per feature. The
feature columns are named after the attributes they come from, so several
feature masks can share one table of points; ``flatten`` renames them to
``f0, f1, ...`` in mask order for output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userseg import config
from userseg.functions.values import (
    date_feature,
    days_before,
    is_invalid_date,
    is_invalid_number,
    number_or_zero,
)
from userseg.operators.records import drop_unkeyed

Bounds = list[tuple[float | None, float | None]]


def attribute_feature(attribute: str, as_of: str = config.AS_OF_DATE) -> Column:
    """The double feature of one user attribute: a number, or days before ``as_of``."""
    value = F.col(attribute)
    if attribute in config.USER_DATE_ATTRIBUTES:
        return date_feature(value, as_of)
    return number_or_zero(value)


def user_points(
    users: DataFrame,
    attributes: Sequence[str],
    key: str = "AccountId",
    as_of: str = config.AS_OF_DATE,
) -> DataFrame:
    """Keyed user records as ``id`` plus one double column per attribute."""
    keyed = drop_unkeyed(users, key)
    return keyed.select(
        F.col(key).alias("id"),
        *[attribute_feature(a, as_of).alias(a) for a in attributes],
    )


def mask_points(users: DataFrame, mask: str, as_of: str = config.AS_OF_DATE) -> DataFrame:
    """Points of one feature mask, features named after their attributes."""
    return user_points(users, config.mask_attributes(mask), as_of=as_of)


def as_vector(points: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Points with their features gathered in a ``features`` array column."""
    return points.select("id", F.array(*[F.col(c) for c in cols]).alias("features"))


def flatten(points: DataFrame, cols: Sequence[str], prefix: str = "f", keep: Sequence[str] = ("id",)) -> DataFrame:
    """Rename feature columns to ``f0, f1, ...`` in the given order."""
    return points.select(*keep, *[F.col(c).alias(f"{prefix}{i}") for i, c in enumerate(cols)])


def feature_bounds(points: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``min_f<i>`` and ``max_f<i>`` of every feature, in one pass."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"min_f{i}"), F.max(c).alias(f"max_f{i}")]
    return points.agg(*aggs)


def collect_bounds(points: DataFrame, cols: Sequence[str]) -> Bounds:
    """Minimum and maximum of each feature, as driver-side numbers."""
    row = feature_bounds(points, cols).collect()[0]
    return [(row[f"min_f{i}"], row[f"max_f{i}"]) for i in range(len(cols))]


def scaled_column(col: Column, low: float | None, high: float | None, method: str = "max") -> Column:
    """Scale one feature with bounds known on the driver.

    ``method="max"`` is the users job's rule ``(x - min) / max``; the divisor
    is the maximum, not the range. ``method="range"`` is true min-max scaling
    ``(x - min) / (max - min)`` into 0..1. A zero divisor gives 0.0.
    """
    if low is None or high is None:
        return F.lit(0.0)
    if method == "max":
        divisor = high
    elif method == "range":
        divisor = high - low
    else:
        raise ValueError(f"unknown scaling method {method!r}")
    if divisor == 0:
        return F.lit(0.0)
    return (col - F.lit(float(low))) / F.lit(float(divisor))


def scale_features(
    points: DataFrame, cols: Sequence[str], bounds: Bounds | None = None, method: str = "max"
) -> DataFrame:
    """Scale each feature with table-wide bounds, computed here unless given."""
    if bounds is None:
        bounds = collect_bounds(points, cols)
    scaled = {c: scaled_column(F.col(c), lo, hi, method) for c, (lo, hi) in zip(cols, bounds, strict=True)}
    return points.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in points.columns])


def date_days(users: DataFrame, attribute: str, as_of: str = config.AS_OF_DATE, key: str = "AccountId") -> DataFrame:
    """Keyed users with the date text and its whole days before ``as_of`` (null if invalid)."""
    keyed = drop_unkeyed(users, key)
    return keyed.select(
        F.col(key).alias("id"),
        F.col(attribute).alias("value"),
        days_before(F.col(attribute), as_of).alias("days"),
    )


def invalid_values(users: DataFrame, key: str = "AccountId") -> DataFrame:
    """One row per record and attribute whose present, non-empty value is invalid.

    Records are all well-formed user records, keyed or not; ``id`` is the
    key's text (null if absent). The unpivot runs as a generator inside the
    scan stage, so no extra shuffle is added.
    """
    if "corrupt_record" in users.columns:
        users = users.where(F.col("corrupt_record").isNull())
    checks = []
    for a in config.USER_MASK_ATTRIBUTES:
        v = F.col(a)
        bad = is_invalid_date(v) if a in config.USER_DATE_ATTRIBUTES else is_invalid_number(v)
        checks.append(F.struct(F.lit(a).alias("attribute"), v.alias("value"), bad.alias("bad")))
    return (
        users.select(F.col(key).alias("id"), F.inline(F.array(*checks)))
        .where(F.col("bad"))
        .select("id", "attribute", "value")
    )


def repeated_keys(records: DataFrame, key: str = "AccountId") -> DataFrame:
    """Keys found on two or more keyed records, with record and distinct-line counts.

    ``records`` must carry the original line in ``value``. Lines are counted
    by key and digest first, which combines copies before the shuffle, and
    then by key; both steps are plain aggregates over one parse of the dump.
    """
    keyed = drop_unkeyed(records, key).select(F.col(key).alias("id"), F.sha2("value", 256).alias("line"))
    lines = keyed.groupBy("id", "line").agg(F.count("*").alias("n"))
    counts = lines.groupBy("id").agg(F.sum("n").alias("n_records"), F.count("*").alias("n_distinct"))
    return counts.where("n_records >= 2")
