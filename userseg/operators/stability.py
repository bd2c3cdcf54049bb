"""How much fits that differ only in their random start agree."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(n: int) -> int:
    return n * (n - 1) // 2


def adjusted_rand(counts: Mapping[tuple[int, int], int]) -> float:
    """Adjusted Rand index of two groupings, from the number of points in each pair of their clusters."""
    first, second = Counter(), Counter()
    for (a, b), n in counts.items():
        first[a] += n
        second[b] += n
    together = sum(map(_pairs, counts.values()))
    one, other = (sum(map(_pairs, side.values())) for side in (first, second))
    if together == one == other:  # both group alike
        return 1.0
    expected = one * other / _pairs(first.total())
    return (together - expected) / ((one + other) / 2 - expected)


def grouping_overlaps(
    labelled: DataFrame, pairs: Sequence[tuple[int, int]]
) -> dict[tuple[int, int], dict[tuple[int, int], int]]:
    """For pairs of fits, the number of points in each pair of their clusters.

    ``labelled`` has the cluster of every fit in the array ``clusters`` and
    counts ``n`` times. One aggregate serves all pairs; its result has at most
    one row per pair of fits and pair of clusters.
    """
    rows = [
        F.struct(
            F.lit(i).alias("i"), F.lit(j).alias("j"),
            F.get("clusters", F.lit(i)).alias("a"), F.get("clusters", F.lit(j)).alias("b"), "n",
        )
        for i, j in pairs
    ]
    counted = labelled.select(F.inline(F.array(*rows))).groupBy("i", "j", "a", "b").agg(F.sum("n").alias("n"))
    out: dict[tuple[int, int], dict[tuple[int, int], int]] = {p: {} for p in pairs}
    for r in counted.collect():
        out[r["i"], r["j"]][r["a"], r["b"]] = int(r["n"])
    return out


def mean_agreement(labelled: DataFrame, groups: Sequence[Sequence[int]]) -> dict[int, float]:
    """Per fit, its mean adjusted Rand index with the other fits of its group."""
    pairs = [p for group in groups for p in combinations(group, 2)]
    index = {p: adjusted_rand(c) for p, c in grouping_overlaps(labelled, pairs).items()}
    return {
        i: sum(v for p, v in index.items() if i in p) / max(1, len(group) - 1) for group in groups for i in group
    }
