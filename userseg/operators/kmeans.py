"""Reproducible k-means over scalar feature columns.

The fit is Lloyd's algorithm with fixed rules:

* seeds are the first k distinct vectors in the order of the MD5 digest of
  ``"<seed>:<id>"``, where a vector is named by the smallest id holding it;
  the cluster number is the rank in that order;
* a pass labels every point with its nearest centroid (Euclidean, ties to the
  lowest index) and moves every centroid to the mean of its points; a
  centroid without points stays where it is;
* after each pass the squared movement is summed over clusters and features,
  and the fit stops at the first pass whose movement is below ``tol`` or after
  ``max_iter`` passes;
* final labels come from the final centroids.

Points that are equal always move together, so a fit first groups them into
distinct vectors with their number ``n`` and every pass sums ``n * x`` and
``n`` over those; the points themselves are read again only for final labels.

Each pass is one Spark job: the centroids are literals inside a projection
that labels every vector, followed by a grouped aggregate on the cluster
number. Only one partial row per cluster and partition crosses the shuffle,
and only k rows come back to the driver, so a pass costs one scan of the
vectors no matter how many there are. Wide vectors, or more fits than fit into
one expression, take the NumPy steps of ``userseg.operators.wide`` instead. ``fit_many`` advances several fits in the
same pass (for example every k of a sweep and every feature mask), so a sweep
of eight fits costs as many scans as its slowest fit, not the sum of all.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userseg import config, runtime
from userseg.functions.vectors import (
    distance,
    distance_sql,
    nearest,
    nearest_sql,
    quote,
    sql_string,
    squared_distance_sql,
)

Vector = list[float]


def seed_key(seed: int | str, name: str = "id") -> Column:
    """Sampling order of a candidate: MD5 hex of ``"<seed>:<name>"``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(name).cast("string")))


def distinct_vectors(points: DataFrame, cols: Sequence[str], name: str = "id") -> DataFrame:
    """One row per distinct feature vector: its smallest ``name`` and its count ``n``.

    A plain grouped aggregate: duplicates collapse map-side, so a vector
    shared by a large share of the points sends one partial row per
    partition through the shuffle.
    """
    return points.groupBy(*cols).agg(F.min(name).alias(name), F.count(F.lit(1)).alias("n"))


def seed_order(cols: Sequence[str], seed: int | str, name: str = "id") -> list[Column]:
    """Seed digest, then the name, then the features: a total order of candidates."""
    return [seed_key(seed, name), F.col(name), *[F.col(c) for c in cols]]


def seed_candidates(
    points: DataFrame, cols: Sequence[str], k: int, seed: int | str = config.SEED, name: str = "id"
) -> DataFrame:
    """The first ``k`` distinct vectors in seed order (lazy, unranked)."""
    cands = distinct_vectors(points, cols, name)
    return cands.orderBy(*seed_order(cols, seed, name)).limit(k)


def seed_rows(
    points: DataFrame, cols: Sequence[str], k: int, seed: int | str = config.SEED, name: str = "id"
) -> list:
    """The first ``k`` distinct vectors in seed order, as rows of name and features.

    The ordered limit runs as a per-partition top-k followed by a merge, so
    only k rows per partition move. Raises ``ValueError`` if there are fewer
    than ``k`` distinct vectors.
    """
    rows = seed_candidates(points, cols, k, seed, name).select(name, *cols).collect()
    if len(rows) < k:
        raise ValueError(f"k = {k} needs {k} distinct vectors; the points have only {len(rows)}")
    return rows


def sample_seeds(
    points: DataFrame, cols: Sequence[str], k: int, seed: int | str = config.SEED, name: str = "id"
) -> list[Vector]:
    """Starting centroids: the features of ``seed_rows``."""
    return [[float(r[c]) for c in cols] for r in seed_rows(points, cols, k, seed, name)]


def centroid_distances(points: DataFrame, cols: Sequence[str], centroids: Sequence[Vector], keep=("id",)) -> DataFrame:
    """Distance ``d<j>`` from every point to every centroid, in cluster order."""
    return points.select(*keep, *[distance(cols, c).alias(f"d{j}") for j, c in enumerate(centroids)])


def assign_clusters(points: DataFrame, cols: Sequence[str], centroids: Sequence[Vector], keep=None) -> DataFrame:
    """Points with the number of their nearest centroid in ``cluster``."""
    keep = list(points.columns) if keep is None else list(keep)
    return points.select(*keep, nearest(cols, centroids).alias("cluster"))


@dataclass
class FitSpec:
    """One k-means fit: a name, the feature columns and the starting centroids."""

    key: Hashable
    cols: Sequence[str]
    init: Sequence[Vector]


@dataclass
class FitResult:
    key: Hashable
    cols: list[str]
    centroids: list[Vector]
    iterations: int = 0
    movement: float = float("inf")
    converged: bool = False
    pass_sizes: list[int] = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.centroids)

    def labelled(self, points: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Points labelled with their nearest final centroid."""
        return assign_clusters(points, self.cols, self.centroids, keep)


def label_runs(points: DataFrame, specs: Sequence[tuple[Sequence[str], Sequence[Vector]]]) -> DataFrame:
    """Points with a label ``_l<r>`` per fit ``r``, distances computed once.

    The first projection computes every point-to-centroid distance, the second
    picks the lowest index at the least distance. Each distance is used
    several times by the second projection, so the optimizer keeps the two
    projections apart instead of repeating the arithmetic.
    """
    keep = [quote(c) for c in points.columns]
    dists = []
    for r, (cols, centres) in enumerate(specs):
        dists += [f"{distance_sql(cols, c)} AS _d{r}_{j}" for j, c in enumerate(centres)]
    labels = []
    for r, (_, centres) in enumerate(specs):
        ds = [f"_d{r}_{j}" for j in range(len(centres))]
        if len(ds) == 1:
            labels.append(f"0 AS _l{r}")
            continue
        best = f"least({', '.join(ds)})"
        cases = " ".join(f"WHEN {d} = {best} THEN {j}" for j, d in enumerate(ds[:-1]))
        labels.append(f"CASE {cases} ELSE {len(ds) - 1} END AS _l{r}")
    return points.selectExpr(*keep, *dists).selectExpr(*keep, *labels)


def update_sums(
    points: DataFrame, specs: Sequence[tuple[Sequence[str], Sequence[Vector]]], weight: str | None = None
) -> list:
    """One assignment pass for several fits: per fit and cluster, size and feature sums.

    A generator emits one ``(run, cluster, n, x...)`` row per point and fit
    inside the scan stage, and a grouped aggregate on ``(run, cluster)`` sums
    them with map-side combining. A row counts ``weight`` times (once if not
    given). The result has at most one row per fit and non-empty cluster,
    whatever the number of points.
    """
    width = max(len(cols) for cols, _ in specs)
    n = f"CAST({quote(weight)} AS DOUBLE)" if weight else "1D"
    structs = []
    for r, (cols, _) in enumerate(specs):
        xs = [f"'x{i}', {quote(c)} * {n}" for i, c in enumerate(cols)]
        xs += [f"'x{i}', CAST(NULL AS DOUBLE)" for i in range(len(cols), width)]
        structs.append(f"named_struct('run', {r}, 'cluster', _l{r}, 'n', {n}, {', '.join(xs)})")
    rows = label_runs(points, specs).selectExpr(f"inline(array({', '.join(structs)}))")
    sums = [F.sum(f"x{i}").alias(f"s{i}") for i in range(width)]
    return rows.groupBy("run", "cluster").agg(F.sum("n").alias("n"), *sums).collect()


def _step(old: Sequence[Vector], rows: list) -> tuple[list[Vector], float, list[int]]:
    """New centroids, summed squared movement and cluster sizes from pass sums."""
    d = len(old[0])
    by_cluster = {r["cluster"]: r for r in rows}
    new, sizes, movement = [], [], 0.0
    for j, centre in enumerate(old):
        r = by_cluster.get(j)
        n = 0 if r is None else int(r["n"])
        moved = list(centre) if n == 0 else [r[f"s{i}"] / n for i in range(d)]
        for i in range(d):
            diff = moved[i] - centre[i]
            movement += diff * diff
        new.append(moved)
        sizes.append(n)
    return new, movement, sizes


def fit_many(
    points: DataFrame,
    specs: Sequence[FitSpec],
    max_iter: int = config.MAX_ITER,
    tol: float = config.TOLERANCE,
    weight: str | None = None,
    sums: Callable[..., list] = update_sums,
) -> list[FitResult]:
    """Run several k-means fits over the same points, one shared scan per pass.

    ``points`` should be stored (see ``userseg.runtime.scratch_table``): every
    pass reads it again. A row counts ``weight`` times. ``sums`` makes one
    pass. Each fit keeps its own pass budget and stop rule; a fit that has
    stopped drops out of later passes.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    results = [FitResult(s.key, list(s.cols), [list(map(float, c)) for c in s.init]) for s in specs]
    for res in results:
        if not res.centroids:
            raise ValueError(f"fit {res.key!r} has no starting centroids")
    active = list(results)
    while active:
        rows = sums(points, [(r.cols, r.centroids) for r in active], weight)
        per_run: dict[int, list] = {i: [] for i in range(len(active))}
        for row in rows:
            per_run[row["run"]].append(row)
        still = []
        for i, res in enumerate(active):
            res.centroids, res.movement, res.pass_sizes = _step(res.centroids, per_run[i])
            res.iterations += 1
            res.converged = res.movement < tol
            if not res.converged and res.iterations < max_iter:
                still.append(res)
        active = still
    return results


def kmeans_fit(
    points: DataFrame,
    cols: Sequence[str],
    k: int | None = None,
    seed: int | str = config.SEED,
    init: Sequence[Vector] | None = None,
    max_iter: int = config.MAX_ITER,
    tol: float = config.TOLERANCE,
    name: str = "id",
) -> FitResult:
    """One fit from sampled seeds (``k``, ``seed``) or from given centroids (``init``).

    The points are read once, to group them into distinct vectors.
    """
    if init is None and k is None:
        raise ValueError("give k or init")
    with runtime.scratch_table(distinct_vectors(points, cols, name), "vectors") as vectors:
        if init is None:
            init = sample_seeds(vectors, cols, k, seed, name)
        return fit_many(vectors, [FitSpec(0, cols, init)], max_iter, tol, weight="n")[0]


def cluster_sizes(labelled: DataFrame, runs: Sequence[tuple], keys: Sequence[str] = ()) -> DataFrame:
    """Size ``n`` of every cluster of every run, empty clusters included.

    ``runs`` lists ``(*key_values, k)`` per run and ``keys`` names the key
    columns of ``labelled``. Counting is one grouped aggregate; the cluster
    numbers 0..k-1 of each run come from the driver-side run list, which is
    as small as the run grid.
    """
    counts = labelled.groupBy(*keys, "cluster").agg(F.count(F.lit(1)).alias("n"))
    spark = labelled.sparkSession
    grid_rows = [(*run[:-1], j) for run in runs for j in range(run[-1])]
    schema = ", ".join([f"`{k}` {labelled.schema[k].dataType.simpleString()}" for k in keys] + ["cluster int"])
    grid = spark.createDataFrame(grid_rows, schema)
    return (
        grid.join(counts, [*keys, "cluster"], "left")
        .select(*keys, "cluster", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


def centroid_rows(results: Sequence[FitResult], key_names: Sequence[str]) -> list[tuple]:
    """Long rows ``(*key, cluster, dim, value, iterations, converged)`` of final centroids."""
    out = []
    for res in results:
        key = res.key if isinstance(res.key, tuple) else (res.key,)
        if len(key) != len(key_names):
            raise ValueError("key names do not match the fit keys")
        for j, centre in enumerate(res.centroids):
            for i, v in enumerate(centre):
                out.append((*key, j, i, float(v), res.iterations, res.converged))
    return out


def update_table(points: DataFrame, cols: Sequence[str], centroids: Sequence[Vector]) -> DataFrame:
    """One lazy update step: ``cluster, n, c0.., movement`` for clusters 0..k-1.

    Points are labelled against ``centroids`` and averaged per cluster in one
    grouped aggregate; a cluster without points keeps its position (n = 0).
    ``movement`` is the squared distance between new and given positions.
    """
    spark = points.sparkSession
    d = len(cols)
    labelled = assign_clusters(points, cols, centroids, keep=list(cols))
    sums = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"_s{i}") for i, c in enumerate(cols)]
    )
    given = spark.createDataFrame(
        [(j, *map(float, c)) for j, c in enumerate(centroids)],
        ", ".join(["cluster int"] + [f"_g{i} double" for i in range(d)]),
    )
    joined = given.join(sums, "cluster", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    new = [F.when(n > 0, F.col(f"_s{i}") / n).otherwise(F.col(f"_g{i}")) for i in range(d)]
    moved = None
    for i in range(d):
        diff = new[i] - F.col(f"_g{i}")
        moved = diff * diff if moved is None else moved + diff * diff
    return joined.select(
        "cluster", n.alias("n"), *[c.alias(f"c{i}") for i, c in enumerate(new)], moved.alias("movement")
    )


def run_costs(vectors: DataFrame, results: Sequence[FitResult]) -> DataFrame:
    """Within-cluster sum of squared distances of every fit, in one aggregate over distinct vectors.

    Each vector's squared distance to the centroid it is labelled with counts
    ``n`` times in a single global aggregate; the result has one ``(mask, k, cost, n_points)`` row per fit.
    """
    labelled = vectors.selectExpr(
        "*", *[f"{nearest_sql(res.cols, res.centroids)} AS _l{r}" for r, res in enumerate(results)]
    )
    aggs = []
    for r, res in enumerate(results):
        cases = " ".join(
            f"WHEN _l{r} = {j} THEN {squared_distance_sql(res.cols, c)}" for j, c in enumerate(res.centroids)
        )
        aggs.append(F.expr(f"sum(n * CASE {cases} END)").alias(f"_c{r}"))
    totals = labelled.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("_n"), *aggs)
    rows = []
    for r, res in enumerate(results):
        mask, k = res.key
        rows.append(
            F.struct(
                F.lit(mask).alias("mask"),
                F.lit(k).alias("k"),
                F.coalesce(F.col(f"_c{r}"), F.lit(0.0)).alias("cost"),
                F.col("_n").alias("n_points"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def labelled_long(points: DataFrame, results: Sequence[FitResult]) -> DataFrame:
    """Every fit's labelled points in one scan: ``mask, k, id, cluster, f0..``.

    Fits are keyed ``(mask, k)``. Labels come from the final centroids through
    ``label_runs``; a generator then emits one row per point and fit inside
    the scan stage, so labelling all fits of a sweep reads the points once.
    Narrower fits get null in the extra ``f`` columns.
    """
    width = max(len(r.cols) for r in results)
    labelled = label_runs(points, [(r.cols, r.centroids) for r in results])
    structs = []
    for r, res in enumerate(results):
        mask, k = res.key
        fs = [f"'f{i}', {quote(c)}" for i, c in enumerate(res.cols)]
        fs += [f"'f{i}', CAST(NULL AS DOUBLE)" for i in range(len(res.cols), width)]
        structs.append(
            f"named_struct('mask', {sql_string(mask)}, 'k', {int(k)}, 'id', id, 'cluster', _l{r}, {', '.join(fs)})"
        )
    return labelled.selectExpr(f"inline(array({', '.join(structs)}))")
