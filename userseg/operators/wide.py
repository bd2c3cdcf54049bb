"""k-means steps over one array column, with NumPy on each Arrow batch.

For vectors too wide, or sweeps of too many fits, to be written out as one
arithmetic expression. Vectors stand in ``features`` (an array of doubles) and
count ``n`` times. A task keeps only the running sums of its clusters and sends
one number per fit, cluster and dimension through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = "features"

# The dimensions of the array that a fit uses, and its centroids.
Fit = tuple[Sequence[int], Sequence[Sequence[float]]]


def matrix(column: pa.ListArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``x`` to every centre."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)


def _nearest(distances: np.ndarray) -> np.ndarray:
    """Column of the least distance; equal ones go to the lowest."""
    return np.sqrt(distances).argmin(axis=1)


def update_sums(vectors: DataFrame, fits: Sequence[Fit], weight: str | None = "n") -> list[dict]:
    """One assignment pass for several fits: per fit and cluster, size and feature sums."""
    given = [(list(dims), np.array(centres, float)) for dims, centres in fits]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), c.shape[1] + 1)) for _, c in given]
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(0))
            n = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            for total, (dims, centres) in zip(sums, given):
                own = x[:, dims]
                label = _nearest(squared_distances(own, centres))
                member = np.where(label[:, None] == np.arange(len(centres)), n[:, None], 0.0)
                total += member.T @ np.hstack([np.ones((len(own), 1)), own])
        for run, total in enumerate(sums):
            cluster, dim = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict(
                {
                    "run": np.full(total.size, run, np.int32),
                    "cluster": cluster.ravel().astype(np.int32),
                    "dim": dim.ravel().astype(np.int32),
                    "value": total.ravel(),
                }
            )

    counted = vectors.select(FEATURES, F.col(weight) if weight else F.lit(1).alias("n"))
    parts = counted.mapInArrow(partial, "run int, cluster int, dim int, value double")
    rows: dict[tuple[int, int], dict] = {}
    for r in parts.groupBy("run", "cluster", "dim").agg(F.sum("value").alias("value")).collect():
        row = rows.setdefault((r["run"], r["cluster"]), {"run": r["run"], "cluster": r["cluster"]})
        row["n" if r["dim"] == 0 else f"s{r['dim'] - 1}"] = r["value"]
    return list(rows.values())


def label(vectors: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Vectors with ``clusters`` and ``costs``: per fit, the nearest centroid and the squared distance to it."""
    given = [(list(dims), np.array(centres, float)) for dims, centres in fits]
    keep = [c for c in vectors.columns if c != FEATURES]
    schema = vectors.select(*keep).schema
    schema = schema.add("clusters", T.ArrayType(T.IntegerType())).add("costs", T.ArrayType(T.DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(FEATURES))
            found = [squared_distances(x[:, dims], centres) for dims, centres in given]
            labels = np.stack([_nearest(d) for d in found], axis=1)
            costs = np.stack([np.take_along_axis(d, _nearest(d)[:, None], 1)[:, 0] for d in found], axis=1)
            ends = pa.array(np.arange(0, labels.size + 1, len(given)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep)]
                + [pa.ListArray.from_arrays(ends, pa.array(v.ravel())) for v in (labels.astype(np.int32), costs)],
                [*keep, "clusters", "costs"],
            )

    return vectors.mapInArrow(run, schema)
