"""Session helpers: shared scratch storage and reliable materialization.

Iterative work (k-means passes, sweeps) reads the same points many times. The
points are written once as a Parquet table under the folder the cluster names
in ``spark.checkpoint.dir`` and read back, so a lost executor costs a re-read
of that table rather than a re-parse of the dump, and the plans of later
passes start at that table instead of the whole ingest lineage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from userseg import config


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a folder set with
    ``setCheckpointDir``). Only a local-mode session without one gets a new
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="userseg-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/userseg-{label}-{uuid.uuid4().hex}"


# Size of one partition of a materialized table, as stored.
MATERIALIZED_PARTITION_BYTES = 32 * 1024 * 1024


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path itself, for existence and size checks."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, which may be a pattern."""
    fs, p = hadoop_path(spark, path)
    return sum(int(fs.getContentSummary(found.getPath()).getLength()) for found in fs.globStatus(p) or [])


def store(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a new scratch folder; returns the table read back and the folder.

    The copy is read in partitions sized by its stored volume (about
    ``MATERIALIZED_PARTITION_BYTES`` each), not by how the input happened to
    be split: iterative jobs scan it many times, and every extra task costs
    on each pass, while a large table still gets one task per slice.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    wanted = max(1, -(-stored_bytes(spark, path) // MATERIALIZED_PARTITION_BYTES))
    if out.rdd.getNumPartitions() > wanted:
        out = out.coalesce(wanted)
    return out, path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and return a short-lineage copy that outlives the caller.

    For results that are returned lazily: the copy stays in the checkpoint folder.
    """
    return store(df, label)[0]


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``store`` made in this run."""
    fs, p = hadoop_path(spark, path)
    fs.delete(p, True)


@contextmanager
def scratch_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """A stored and cached copy of ``df`` for passes inside a ``with`` block, deleted at its end."""
    table, path = store(df, label)
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield table
    finally:
        table.unpersist()
        drop_scratch(df.sparkSession, path)


def collect_small(df: DataFrame, what: str, limit: int = config.MAX_SMALL_TABLE_ROWS) -> list:
    """Collect a dimension table whose size is bounded, refusing a large one."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is expected to be a small fixed table")
    return rows
