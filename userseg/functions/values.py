"""Column expressions that read attribute text as numbers and dates.

Dump values are text. A number is accepted only if it is a plain decimal
literal with a finite value; a date only if its first ten characters form a
real ``yyyy-MM-dd`` calendar date. Anything else is missing, which the
feature builders turn into 0.0. All of this is built-in Spark SQL, evaluated
inside whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from userseg import config

# Optional sign, digits with an optional point (or a point and digits), optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Shape of the date part of a timestamp: four-digit year, two-digit month and day.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def number_or_null(value: Column) -> Column:
    """The value as a double if it is a finite decimal literal, else null."""
    parsed = value.try_cast("double")
    finite = ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    return F.when(value.rlike(DECIMAL_LITERAL) & finite, parsed)


def number_or_zero(value: Column) -> Column:
    """The value as a double, with absent, empty or invalid text as 0.0."""
    return F.coalesce(number_or_null(value), F.lit(0.0))


def date_or_null(value: Column) -> Column:
    """The calendar date in the first ten characters, or null if there is none."""
    head = F.substring(value, 1, 10)
    return F.when(head.rlike(DATE_PREFIX), F.try_to_date(head, "yyyy-MM-dd"))


# A full time: date, "T", hours, minutes, seconds and milliseconds.
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$"


def millis_or_null(value: Column) -> Column:
    """A ``yyyy-MM-ddTHH:mm:ss.fff`` time as milliseconds since 1970, or null; every day has 24 hours."""
    hours, minutes, seconds, millis = (value.substr(a, n).cast("long") for a, n in ((12, 2), (15, 2), (18, 2), (21, 3)))
    of_day = ((hours * 60 + minutes) * 60 + seconds) * 1000 + millis
    return F.when(value.rlike(TIME), F.unix_date(date_or_null(value)) * F.lit(86_400_000).cast("long") + of_day)


def days_before(value: Column, as_of: str = config.AS_OF_DATE) -> Column:
    """Whole days from the date in ``value`` to ``as_of``; null for a bad date.

    Positive for earlier dates, 0 on the day itself and negative after it.
    """
    return F.datediff(F.to_date(F.lit(as_of)), date_or_null(value))


def date_feature(value: Column, as_of: str = config.AS_OF_DATE) -> Column:
    """``days_before`` as a double, with a missing or bad date as 0.0."""
    return F.coalesce(days_before(value, as_of).cast("double"), F.lit(0.0))


def is_invalid_number(value: Column) -> Column:
    """True for present, non-empty text that is not a finite decimal literal."""
    return value.isNotNull() & (value != "") & number_or_null(value).isNull()


def is_invalid_date(value: Column) -> Column:
    """True for present, non-empty text without a real date in front."""
    return value.isNotNull() & (value != "") & date_or_null(value).isNull()
