"""Distance and nearest-centroid expressions over scalar feature columns.

Points are kept as one double column per feature and centroids are small
driver-side lists, so every distance is plain arithmetic on literals that
whole-stage code generation compiles into the scan loop. Squares are written
as products and summed in feature order, and the square root is kept, so that
ties are decided on the same numbers as a textbook Euclidean distance.

Expressions are assembled as SQL text and handed to Spark in one call: a
k-means pass over several runs has hundreds of arithmetic nodes, and one
parse on the JVM is much cheaper than one Python-to-JVM call per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = Sequence[float]


def sql_double(v: float) -> str:
    """A SQL double literal that reads back as exactly ``v``."""
    v = float(v)
    if v != v or v in (float("inf"), float("-inf")):
        raise ValueError(f"centroid coordinates must be finite: {v}")
    return f"({v!r}D)"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def squared_distance_sql(cols: Sequence[str], centre: Vector) -> str:
    terms = []
    for c, v in zip(cols, centre, strict=True):
        diff = f"({quote(c)} - {sql_double(v)})"
        terms.append(f"{diff} * {diff}")
    return " + ".join(terms)


def distance_sql(cols: Sequence[str], centre: Vector) -> str:
    return f"sqrt({squared_distance_sql(cols, centre)})"


def nearest_sql(cols: Sequence[str], centres: Sequence[Vector]) -> str:
    """Index of the nearest centre: the least ``(distance, index)`` pair.

    Pairs compare by distance first, so equal distances go to the lowest
    index, and each distance appears once in the expression.
    """
    if len(centres) == 1:
        return "0"
    pairs = [f"named_struct('d', {distance_sql(cols, c)}, 'j', {j})" for j, c in enumerate(centres)]
    return f"least({', '.join(pairs)}).j"


def _names(cols: Sequence[Column | str]) -> list[str]:
    out = []
    for c in cols:
        if not isinstance(c, str):
            raise TypeError("feature columns are given by name")
        out.append(c)
    return out


def distance(cols: Sequence[str], centre: Vector) -> Column:
    """Euclidean distance from the point in ``cols`` to ``centre``."""
    return F.expr(distance_sql(_names(cols), centre))


def nearest(cols: Sequence[str], centres: Sequence[Vector]) -> Column:
    """0-based index of the nearest centre; equal distances go to the lowest index."""
    return F.expr(nearest_sql(_names(cols), centres))
