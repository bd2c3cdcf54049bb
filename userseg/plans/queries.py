"""Named queries over a folder of dump tables.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables ``user_lines``, ``post_lines``, ``tag_vocab``, ``run_grid`` (and
``embeddings`` for the wide-vector fit) as ``<name>.parquet``, and returns a
DataFrame. Jobs that write output place it in a new folder under the
session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userseg import config, runtime
from userseg.functions.values import number_or_zero
from userseg.functions.vectors import nearest
from userseg.operators import features as feat
from userseg.operators import kmeans, profiles, wide
from userseg.operators.records import drop_unkeyed, questions_only, select_features, without_answers
from userseg.plans import askers as askers_job
from userseg.plans import users as users_job
from userseg.sources import dump, sinks, tables

# ---------------------------------------------------------------- inputs


def user_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return dump.read_dump(spark, base_dir, "user_lines")


def post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return dump.read_dump(spark, base_dir, "post_lines")


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return dump.ingest_users(user_lines(spark, base_dir))


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dump.ingest_posts(post_lines(spark, base_dir))


def asking_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed posts for queries about questions."""
    return dump.ingest_posts(without_answers(post_lines(spark, base_dir)))


def vocab(spark: SparkSession, base_dir: str) -> list[str]:
    return profiles.read_vocab(spark.read.parquet(dump.table_path(base_dir, "tag_vocab")))


def runs(spark: SparkSession, base_dir: str, job: str) -> list[tuple[str, int]]:
    return users_job.read_runs(spark, dump.table_path(base_dir, "run_grid"), job)


def _user_masks(spark: SparkSession, base_dir: str) -> list[str]:
    return sorted({m for m, _ in runs(spark, base_dir, "users")})


# ---------------------------------------------------------------- scans and ingest


def scan_user_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_lines(spark, base_dir)


def scan_post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_lines(spark, base_dir)


def ingest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return users(spark, base_dir)


def ingest_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts(spark, base_dir)


def corrupt_user_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return dump.corrupt_lines(user_lines(spark, base_dir))


def corrupt_post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return dump.corrupt_lines(post_lines(spark, base_dir))


def dump_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return dump.line_report({"users": user_lines(spark, base_dir), "posts": post_lines(spark, base_dir)})


def drop_unkeyed_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_unkeyed(users(spark, base_dir), "AccountId")


def drop_unowned_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_unkeyed(posts(spark, base_dir), "OwnerUserId")


def questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return questions_only(asking_posts(spark, base_dir)).select("OwnerUserId", "Tags")


def invalid_user_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.invalid_values(users(spark, base_dir))


def load_users_table(spark: SparkSession, base_dir: str) -> DataFrame:
    out = runtime.scratch_path(spark, "users-table")
    return tables.load_table(user_lines(spark, base_dir), config.USER_FIELDS, f"{out}/users", f"{out}/quarantine")


def load_posts_table(spark: SparkSession, base_dir: str) -> DataFrame:
    out = runtime.scratch_path(spark, "posts-table")
    fields = ("Id",) + config.POST_FIELDS
    return tables.load_table(post_lines(spark, base_dir), fields, f"{out}/posts", f"{out}/quarantine")


# ---------------------------------------------------------------- user features


def _select(spark: SparkSession, base_dir: str, mask: str) -> DataFrame:
    return select_features(users(spark, base_dir), mask)


def select_features_100110(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(spark, base_dir, "100110")


def select_features_100011(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(spark, base_dir, "100011")


def _numeric(spark: SparkSession, base_dir: str, mask: str) -> DataFrame:
    return feat.as_vector(feat.mask_points(users(spark, base_dir), mask), config.mask_attributes(mask))


def numeric_features_100110(spark: SparkSession, base_dir: str) -> DataFrame:
    return _numeric(spark, base_dir, "100110")


def numeric_features_100011(spark: SparkSession, base_dir: str) -> DataFrame:
    return _numeric(spark, base_dir, "100011")


def numeric_features_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return _numeric(spark, base_dir, "111111")


def user_date_features(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = feat.mask_points(users(spark, base_dir), "011000")
    return pts.select(
        "id", F.col("CreationDate").alias("created_days"), F.col("LastAccessDate").alias("last_access_days")
    )


def days_before_creation(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.date_days(users(spark, base_dir), "CreationDate")


def days_before_last_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.date_days(users(spark, base_dir), "LastAccessDate")


def flatten_user_points(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = config.mask_attributes("100110")
    return feat.flatten(feat.mask_points(users(spark, base_dir), "100110"), cols)


def _bounds(spark: SparkSession, base_dir: str, mask: str) -> DataFrame:
    cols = config.mask_attributes(mask)
    return feat.feature_bounds(feat.mask_points(users(spark, base_dir), mask), cols)


def feature_bounds_100110(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bounds(spark, base_dir, "100110")


def feature_bounds_100011(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bounds(spark, base_dir, "100011")


def scaled_mask_points(spark: SparkSession, base_dir: str, mask: str, method: str = "max") -> DataFrame:
    """Scaled points of one mask with features named after their attributes."""
    cols = config.mask_attributes(mask)
    pts = feat.mask_points(users(spark, base_dir), mask)
    return feat.scale_features(pts, cols, method=method)


def _scaled(spark: SparkSession, base_dir: str, mask: str, method: str = "max") -> DataFrame:
    return feat.flatten(scaled_mask_points(spark, base_dir, mask, method), config.mask_attributes(mask))


def scale_features_100110(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, "100110")


def scale_features_100011(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, "100011")


def scale_features_range_100110(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, "100110", method="range")


def repeated_account_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    records = dump.parse_records(user_lines(spark, base_dir), ("AccountId",), keep_line=True)
    return feat.repeated_keys(records, "AccountId")


def approx_distinct_points(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per users mask: estimated distinct scaled vectors (HyperLogLog++) and exact point count."""
    masks = _user_masks(spark, base_dir)
    with users_job.prepare_points(users(spark, base_dir), masks) as prepared:
        scaled = prepared.scaled()
    parts = []
    for mask in masks:
        cols = [F.col(c) for c in config.mask_attributes(mask)]
        parts.append(
            F.struct(
                F.lit(mask).alias("mask"),
                F.approx_count_distinct(F.struct(*cols), rsd).cast("double").alias("n_distinct"),
                F.count(F.lit(1)).alias("n_points"),
            )
        )
    return scaled.agg(F.array(*parts).alias("_r")).select(F.inline("_r"))


# ---------------------------------------------------------------- tags and profiles


def extract_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.question_tags(asking_posts(spark, base_dir))


def tag_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.question_flags(asking_posts(spark, base_dir), vocab(spark, base_dir))


def percent_shares_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    words = vocab(spark, base_dir)
    return profiles.question_shares(profiles.question_flags(asking_posts(spark, base_dir), words), len(words))


def asker_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    words = vocab(spark, base_dir)
    return profiles.asker_counts(profiles.question_flags(asking_posts(spark, base_dir), words), len(words))


def tag_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.tag_profiles(asking_posts(spark, base_dir), vocab(spark, base_dir))


def distinct_asker_points(spark: SparkSession, base_dir: str) -> DataFrame:
    words = vocab(spark, base_dir)
    cols = [f"p{i}" for i in range(len(words))]
    d = askers_job.distinct_profiles(profiles.tag_profiles(asking_posts(spark, base_dir), words), len(words))
    return d.select("id", *cols, "n")


def distinct_user_points(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = config.mask_attributes("100110")
    d = kmeans.distinct_vectors(scaled_mask_points(spark, base_dir, "100110"), cols)
    return d.select("id", *[F.col(c).alias(f"f{i}") for i, c in enumerate(cols)], "n")


def _ranked_seeds(points: DataFrame, cols: Sequence[str], k: int, out_prefix: str) -> DataFrame:
    rows = kmeans.seed_rows(points, cols, k)
    spark = points.sparkSession
    fields = ", ".join(["cluster int", "id string"] + [f"{out_prefix}{i} double" for i in range(len(cols))])
    return spark.createDataFrame([(j, r["id"], *[float(r[c]) for c in cols]) for j, r in enumerate(rows)], fields)


def sample_seeds_users(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    cols = config.mask_attributes("100110")
    return _ranked_seeds(scaled_mask_points(spark, base_dir, "100110"), cols, k, "f")


def sample_seeds_askers(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    words = vocab(spark, base_dir)
    cols = [f"p{i}" for i in range(len(words))]
    return _ranked_seeds(profiles.tag_profiles(asking_posts(spark, base_dir), words), cols, k, "p")


# ---------------------------------------------------------------- assignment and update steps

# Fixed centroids for inspecting single steps on scaled user points.
USER_PROBE_CENTROIDS = [[0.0, 0.0, 0.0], [0.01, 0.01, 0.01], [0.1, 0.1, 0.1]]

# The pure-language profiles: all scala, all java, all php.
PURE_PROFILES = [[100.0, 0.0, 0.0], [0.0, 100.0, 0.0], [0.0, 0.0, 100.0]]


def centroid_distances_users(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = config.mask_attributes("100110")
    return kmeans.centroid_distances(scaled_mask_points(spark, base_dir, "100110"), cols, USER_PROBE_CENTROIDS)


def assign_clusters_users(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = config.mask_attributes("100110")
    pts = feat.flatten(scaled_mask_points(spark, base_dir, "100110"), cols)
    return kmeans.assign_clusters(pts, ["f0", "f1", "f2"], USER_PROBE_CENTROIDS)


def update_centroids_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """One update from fixed centroids, as a lazy grouped aggregate."""
    cols = config.mask_attributes("100110")
    pts = feat.flatten(scaled_mask_points(spark, base_dir, "100110"), cols)
    return kmeans.update_table(pts, ["f0", "f1", "f2"], USER_PROBE_CENTROIDS)


def _asker_profiles(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    words = vocab(spark, base_dir)
    return profiles.tag_profiles(asking_posts(spark, base_dir), words), [f"p{i}" for i in range(len(words))]


def centroid_distances_askers(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, cols = _asker_profiles(spark, base_dir)
    return kmeans.centroid_distances(pts, cols, PURE_PROFILES)


def assign_clusters_askers(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, cols = _asker_profiles(spark, base_dir)
    return kmeans.assign_clusters(pts, cols, PURE_PROFILES, keep=["id"])


# ---------------------------------------------------------------- single fits


def _fit_users_100110(spark: SparkSession, base_dir: str, init=None, k: int = 3):
    cols = config.mask_attributes("100110")
    with users_job.prepare_points(users(spark, base_dir), ["100110"]) as prepared:
        vectors = prepared.scaled_vectors()
        init = init or kmeans.sample_seeds(vectors, cols, k)
        res = kmeans.fit_many(vectors, [kmeans.FitSpec(0, cols, init)], weight="n")[0]
        return prepared.scaled(cols), cols, res


def kmeans_fit_users(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, cols, res = _fit_users_100110(spark, base_dir)
    return _labelled_flat(pts, cols, res)


def _labelled_flat(pts: DataFrame, cols: Sequence[str], res: kmeans.FitResult) -> DataFrame:
    return pts.select(
        "id",
        *[F.col(c).alias(f"f{i}") for i, c in enumerate(cols)],
        nearest(cols, res.centroids).alias("cluster"),
    )


def kmeans_fit_users_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, cols, res = _fit_users_100110(spark, base_dir)
    sizes = kmeans.cluster_sizes(_labelled_flat(pts, cols, res), [(res.k,)])
    cents = spark.createDataFrame(
        [(j, *c, res.iterations, res.converged) for j, c in enumerate(res.centroids)],
        "cluster int, c0 double, c1 double, c2 double, iterations int, converged boolean",
    )
    return cents.join(sizes, "cluster").select("cluster", "c0", "c1", "c2", "n", "iterations", "converged")


def refit_users_from_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, cols, res = _fit_users_100110(spark, base_dir, init=USER_PROBE_CENTROIDS)
    return _labelled_flat(pts, cols, res)


def embedding_points(embeddings: DataFrame) -> DataFrame:
    """Valid embeddings as ``vec_id`` and ``features``, an array of doubles.

    Valid: not null, not empty, no null or non-finite element. The width is
    that of the valid row with the smallest ``vec_id``; rows of another
    length are left out.
    """
    ok = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    valid = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ok)
    first = valid.agg(F.min_by(F.size("embedding"), F.col("vec_id")).alias("d")).collect()[0]["d"]
    if first is None:
        raise ValueError("no valid embedding")
    same = valid.where(F.size("embedding") == first)
    return same.select("vec_id", F.col("embedding").cast("array<double>").alias(wide.FEATURES))


def kmeans_fit_embeddings(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    points = embedding_points(spark.read.parquet(dump.table_path(base_dir, "embeddings")))
    cols = [wide.FEATURES]
    with runtime.scratch_table(kmeans.distinct_vectors(points, cols, "vec_id"), "embedding-vectors") as vectors:
        seeds = [r[wide.FEATURES] for r in kmeans.seed_rows(vectors, cols, k, name="vec_id")]
        spec = kmeans.FitSpec("embeddings", range(len(seeds[0])), seeds)
        res = kmeans.fit_many(vectors, [spec], weight="n", sums=wide.update_sums)[0]
    return wide.label(points, [(res.cols, res.centroids)]).select("vec_id", F.get("clusters", F.lit(0)).alias("cluster"))


# ---------------------------------------------------------------- sweeps and whole jobs


def sweep_k_users(spark: SparkSession, base_dir: str, ks: Sequence[int] = config.USERS_KS) -> DataFrame:
    with users_job.prepare_points(users(spark, base_dir), ["100110"]) as prepared:
        results = users_job.fit_runs(prepared.scaled_vectors(), [("100110", k) for k in ks])
        return users_job.labelled_runs(prepared.scaled(), results).select("k", "id", "f0", "f1", "f2", "cluster")


def sweep_features_users(spark: SparkSession, base_dir: str) -> DataFrame:
    grid = runs(spark, base_dir, "users")
    with users_job.prepare_points(users(spark, base_dir), [m for m, _ in grid]) as prepared:
        results = users_job.fit_runs(prepared.scaled_vectors(), grid)
        labelled = users_job.labelled_runs(prepared.scaled(), results)
    return labelled.select("mask", "k", "id", "cluster", "f0", "f1", "f2")


def run_users_job(spark: SparkSession, base_dir: str, out: str | None = None) -> users_job.UsersJobOutput:
    """The users job over ``base_dir`` into ``out`` (a new scratch folder by default)."""
    out = out or runtime.scratch_path(spark, "users-job")
    return users_job.cluster_users(spark, user_lines(spark, base_dir), runs(spark, base_dir, "users"), out)


def cluster_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_users_job(spark, base_dir).assignments(spark).select(
        "mask", "k", "id", "cluster", "f0", "f1", "f2"
    )


def cluster_users_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_users_job(spark, base_dir).centroids(spark)


def cluster_users_resume(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Finish the users job in ``out``; a new folder means a full run."""
    out = out or runtime.scratch_path(spark, "users-job")
    users_job.resume_users_job(spark, user_lines(spark, base_dir), runs(spark, base_dir, "users"), out)
    return sinks.read_assignments_table(spark, f"{out}/assignments").select(
        "mask", "k", "id", "cluster", "f0", "f1", "f2"
    )


def run_askers_job(spark: SparkSession, base_dir: str, out: str | None = None) -> askers_job.AskersJobOutput:
    out = out or runtime.scratch_path(spark, "askers-job")
    return askers_job.cluster_askers(
        spark, post_lines(spark, base_dir), vocab(spark, base_dir), runs(spark, base_dir, "posts"), out
    )


def cluster_askers(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_askers_job(spark, base_dir).assignments(spark).select(
        "mask", "k", "id", "cluster", "f0", "f1", "f2"
    )


def cluster_askers_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_askers_job(spark, base_dir).centroids(spark)


def cluster_askers_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    job = run_askers_job(spark, base_dir)
    labelled = job.assignments(spark)
    sizes = kmeans.cluster_sizes(labelled, [(m, k, k) for m, k in [r.key for r in job.results]], ["mask", "k"])
    return _with_share(sizes, job.n_askers).select("cluster", "n", "share")


def fit_report_askers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run of the posts job: passes, final movement, convergence, askers and distinct profiles."""
    words = vocab(spark, base_dir)
    width = len(words)
    grid = runs(spark, base_dir, "posts")
    rows = []
    with runtime.scratch_table(askers_job.asker_profiles(post_lines(spark, base_dir), words), "asker-profiles") as points:
        n_points = points.count()
        n_distinct = askers_job.distinct_profiles(points, width).count()
        for mask in sorted({m for m, _ in grid}):
            results = askers_job.fit_profiles(points, width, [k for m, k in grid if m == mask], mask)
            rows += _report_rows(results, n_points, {mask: n_distinct})
    return spark.createDataFrame(rows, FIT_REPORT)


FIT_REPORT = (
    "mask string, k int, iterations int, movement double, converged boolean, n_points bigint, n_distinct bigint"
)


def _report_rows(results: Sequence[kmeans.FitResult], n_points: int, n_distinct: dict[str, int]) -> list[tuple]:
    return [(*r.key, r.iterations, float(r.movement), r.converged, n_points, n_distinct[r.key[0]]) for r in results]


def _with_share(sizes: DataFrame, total: int) -> DataFrame:
    share = F.col("n") / F.lit(float(total)) if total else F.lit(0.0)
    return sizes.withColumn("share", share)


def fit_report_users(spark: SparkSession, base_dir: str) -> DataFrame:
    grid = runs(spark, base_dir, "users")
    with users_job.prepare_points(users(spark, base_dir), [m for m, _ in grid]) as prepared:
        vectors = prepared.scaled_vectors()
        results = users_job.fit_runs(vectors, grid)
        n_distinct = {
            m: kmeans.distinct_vectors(vectors, config.mask_attributes(m)).count() for m in {m for m, _ in grid}
        }
        return spark.createDataFrame(_report_rows(results, prepared.count(), n_distinct), FIT_REPORT)


def cluster_sizes_users(spark: SparkSession, base_dir: str) -> DataFrame:
    job = run_users_job(spark, base_dir)
    sizes = kmeans.cluster_sizes(job.assignments(spark), [(m, k, k) for m, k in job.runs], ["mask", "k"])
    return _with_share(sizes, job.n_points)


def centroids_in_units(spark: SparkSession, base_dir: str) -> DataFrame:
    job = run_users_job(spark, base_dir)
    rows = []
    for res in job.results:
        mask, k = res.key
        for j, centre in enumerate(res.centroids):
            for i, v in enumerate(centre):
                a = res.cols[i]
                lo, hi = job.bounds[a]
                value = None if lo is None else (lo if hi == 0 else v * hi + lo)
                rows.append((mask, k, j, i, a, float(v), value))
    return spark.createDataFrame(
        rows, "mask string, k int, cluster int, dim int, attribute string, scaled double, value double"
    )


def sweep_cost_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squares of every run, all runs in one aggregate."""
    grid = runs(spark, base_dir, "users")
    with users_job.prepare_points(users(spark, base_dir), [m for m, _ in grid]) as prepared:
        vectors = prepared.scaled_vectors()
        costs = kmeans.run_costs(vectors, users_job.fit_runs(vectors, grid))
        return spark.createDataFrame(costs.collect(), costs.schema)  # one row per run


def _write_job(spark: SparkSession, base_dir: str) -> tuple[users_job.UsersJobOutput, str]:
    job = run_users_job(spark, base_dir)
    return job, runtime.scratch_path(spark, "users-text")


def write_assignments_text(spark: SparkSession, base_dir: str) -> DataFrame:
    job, out = _write_job(spark, base_dir)
    sinks.write_assignments_text(job.assignments(spark), out, job.runs)
    return sinks.read_assignments_text(spark, out)


def write_assignments_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster_users(spark, base_dir)


def write_centroids_text(spark: SparkSession, base_dir: str) -> DataFrame:
    job, out = _write_job(spark, base_dir)
    sinks.write_centroids_text(job.centroids(spark), out, job.runs)
    return sinks.read_centroids_text(spark, out)


def write_centroids_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster_users_centroids(spark, base_dir)


# ---------------------------------------------------------------- combined views


def asker_user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asker profiles next to the activity counts of the user record with the same id.

    Profiles hold one row per asker, so an asker of many posts is no hot key.
    Copies of a user record count once; different records of one id each give
    a row.
    """
    prof, cols = _asker_profiles(spark, base_dir)
    fields = ("Id", "Reputation", "Views", "UpVotes")
    recs = dump.well_formed(dump.parse_records(user_lines(spark, base_dir), fields, keep_line=True))
    recs = drop_unkeyed(recs, "Id").withColumn("value", F.sha2(F.trim("value"), 256)).distinct()
    acts = recs.select(
        F.col("Id").alias("id"),
        number_or_zero(F.col("Reputation")).alias("reputation"),
        number_or_zero(F.col("Views")).alias("views"),
        number_or_zero(F.col("UpVotes")).alias("upvotes"),
    )
    return prof.join(acts, "id", "left").select("id", *cols, "reputation", "views", "upvotes")
