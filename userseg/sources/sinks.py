"""Writing and reading back labelled points and centroids.

Two layouts are supported:

* tables: one Parquet table of labelled points and one long table of
  centroids, both partitioned by ``mask`` and ``k`` so a run can be read
  alone through partition pruning. Reads pass an explicit schema, so a mask
  such as ``010110`` stays text instead of turning into a number.
* text: the original layout, one folder per run, ``<out>/<mask>/<k>/`` with
  ``(cluster,id,f0,f1,...)`` lines and ``<out>/Centroid<mask>/<k>/`` with one
  coordinate per line, cluster by cluster.

Writers refuse to overwrite: an existing target folder is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userseg import runtime


def feature_columns(columns: Sequence[str]) -> list[str]:
    """The feature columns ``f0``, ``f1``, ... among ``columns``, in order."""
    return sorted((c for c in columns if c[:1] == "f" and c[1:].isdigit()), key=lambda c: int(c[1:]))


def assignment_schema(features: Sequence[str]) -> T.StructType:
    """Schema of labelled points with the given feature columns."""
    return T.StructType(
        [T.StructField("id", T.StringType()), T.StructField("cluster", T.IntegerType())]
        + [T.StructField(f, T.DoubleType()) for f in features]
        + [T.StructField("mask", T.StringType()), T.StructField("k", T.IntegerType())]
    )


CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("dim", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("mask", T.StringType()),
        T.StructField("k", T.IntegerType()),
    ]
)


# Rows of a centroid table as the fits make them.
CENTROID_ROW = "mask string, k int, cluster int, dim int, value double, iterations int, converged boolean"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    fs, p = runtime.hadoop_path(spark, path)
    return bool(fs.exists(p))


def refuse_existing(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise before any work is done if one of the output folders exists."""
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output already exists: {', '.join(taken)}")


def run_path(path: str, mask: str, k: int) -> str:
    """The partition of one run in a table of runs."""
    return f"{path}/mask={mask}/k={k}"


def write_run(df: DataFrame, path: str, mask: str, k: int, mode: str = "errorifexists") -> None:
    """Write one run's partition of a table that is partitioned by ``mask`` and ``k``.

    Spark leaves its ``_SUCCESS`` marker in the partition once all of it is
    written, which tells a finished run from a stopped one.
    """
    df.drop("mask", "k").write.mode(mode).parquet(run_path(path, mask, k))


def run_is_complete(spark: SparkSession, path: str, mask: str, k: int) -> bool:
    """True if the partition of a run was written to the end."""
    return path_exists(spark, f"{run_path(path, mask, k)}/_SUCCESS")


def read_assignments_table(spark: SparkSession, path: str) -> DataFrame:
    """Labelled points with as many features as the runs have; a shorter run has nulls at the end."""
    features = feature_columns(spark.read.option("mergeSchema", True).parquet(path).columns)
    return spark.read.schema(assignment_schema(features)).parquet(path).select("mask", "k", "id", "cluster", *features)


def read_centroids_table(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(CENTROID_SCHEMA).parquet(path)
    return df.select("mask", "k", "cluster", "dim", "value", "iterations", "converged")


def assignment_line(cols: Sequence[str]):
    """``(cluster,id,f0,f1,...)``; doubles print in a form that reads back exactly."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))


def write_assignments_text(labelled: DataFrame, out: str, runs: Sequence[tuple[str, int]]) -> list[str]:
    """Write each run's labelled points to ``<out>/<mask>/<k>/`` as text lines."""
    spark = labelled.sparkSession
    targets = [f"{out}/{mask}/{k}" for mask, k in runs]
    refuse_existing(spark, targets)
    for (mask, k), target in zip(runs, targets):
        run = labelled.where((F.col("mask") == mask) & (F.col("k") == k))
        line = assignment_line(["cluster", "id", *feature_columns(labelled.columns)])
        run.select(line.alias("value")).write.mode("errorifexists").text(target)
    return targets


def read_assignments_text(spark: SparkSession, out: str) -> DataFrame:
    """Lines of every ``<out>/<mask>/<k>/`` folder with mask and k from the path."""
    pattern = r"/([01]+)/([0-9]+)/[^/]+$"
    lines = spark.read.text(f"{out}/*/*").select("value", F.col("_metadata.file_path").alias("path"))
    lines = lines.where(F.col("path").rlike(pattern))
    return lines.select(
        F.regexp_extract("path", pattern, 1).alias("mask"),
        F.regexp_extract("path", pattern, 2).cast("int").alias("k"),
        F.col("value").alias("line"),
    )


def write_centroids_text(centroids: DataFrame, out: str, runs: Sequence[tuple[str, int]]) -> list[str]:
    """Write each run's centroids to ``<out>/Centroid<mask>/<k>/``, one number per line.

    A run has k * d numbers, so each run is written as a single file with
    its lines in cluster, then dimension order.
    """
    spark = centroids.sparkSession
    targets = [f"{out}/Centroid{mask}/{k}" for mask, k in runs]
    refuse_existing(spark, targets)
    for (mask, k), target in zip(runs, targets):
        run = centroids.where((F.col("mask") == mask) & (F.col("k") == k))
        (
            run.coalesce(1)
            .sortWithinPartitions("cluster", "dim")
            .select(F.col("value").cast("string").alias("value"))
            .write.mode("errorifexists")
            .text(target)
        )
    return targets


def read_centroids_text(spark: SparkSession, out: str) -> DataFrame:
    """Numbers of every ``Centroid<mask>/<k>`` folder with their line position.

    Each file is read whole, so line positions follow the file order.
    """
    files = spark.read.text(f"{out}/Centroid*/*", wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("path")
    )
    pattern = r"/Centroid([^/]+)/([0-9]+)/[^/]+$"
    lines = files.select(
        F.regexp_extract("path", pattern, 1).alias("mask"),
        F.regexp_extract("path", pattern, 2).cast("int").alias("k"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "text"),
    )
    return lines.where(F.col("text") != "").select(
        "mask", "k", F.col("pos").cast("int").alias("pos"), F.col("text").cast("double").alias("value")
    )
