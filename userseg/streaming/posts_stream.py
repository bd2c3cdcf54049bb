"""Incremental ingest of post lines and incrementally maintained asker profiles.

Both streams read dump lines with the file stream source, so new dump files
dropped into the watched folder are picked up as they arrive and progress is
kept in a checkpoint folder.

* ``start_posts_ingest`` parses each micro-batch once and appends it through
  Spark's file sink, partitioned into ``kind=record`` (the posts table) and
  ``kind=quarantine`` (malformed record lines). The file sink's commit log
  makes the output exactly-once: a restart neither loses nor repeats a line.

* ``start_profile_updates`` keeps per-asker question counts and flag sums as
  streaming aggregation state and writes the asker rows that changed in each
  micro-batch to a ``BatchTable``. The current profile of an asker is its row
  from the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from userseg import config, runtime
from userseg.operators import profiles
from userseg.operators.records import without_answers
from userseg.sources import dump
from userseg.streaming.batch_table import BatchTable

POST_TABLE_FIELDS = ("Id",) + config.POST_FIELDS


def watch_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch.

    The source watches folders; a single file is watched through a pattern
    that matches only its own name.
    """
    fs, p = runtime.hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def stream_lines(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Dump lines as a stream: Parquet tables of ``value`` or raw text files.

    A file counts however old it is: by default the source would skip files
    last changed a week before the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = watch_path(spark, path)
    if fmt == "text":
        return reader.text(source)
    if fmt == "parquet":
        return reader.schema("value string").parquet(source).select("value")
    raise ValueError(f"unknown line format {fmt!r}")


def stream_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """The posts dump under ``base_dir`` as a stream, dealt over all cores if it is stored in few pieces."""
    path = dump.table_path(base_dir, "post_lines")
    lines, tasks = stream_lines(spark, path), dump.tasks_to_deal(spark, path)
    return lines.repartition(tasks) if tasks else lines


# ---------------------------------------------------------------- ingest


def ingest_rows(lines: DataFrame, fields: Sequence[str] = POST_TABLE_FIELDS) -> DataFrame:
    """Record lines as posts-table rows or quarantine rows, told apart by ``kind``."""
    parsed = dump.parse_records(lines, fields, keep_line=True)
    bad = F.col(dump.CORRUPT).isNotNull()
    return parsed.select(
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("record")).alias("kind"),
        *[F.col(f) for f in fields],
        F.when(bad, F.col("value")).alias("value"),
        F.when(bad, dump.corruption_reason(F.col("value"))).alias("reason"),
    )


def start_posts_ingest(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append parsed post records and quarantined lines to ``out`` as lines arrive."""
    writer = (
        ingest_rows(lines)
        .writeStream.format("parquet")
        .partitionBy("kind")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out)


def read_ingested(spark: SparkSession, out: str, kind: str = "record") -> DataFrame:
    """Rows of the ingest sink: the posts table or, with ``kind="quarantine"``, the bad lines.

    Reading the sink's root goes through its commit log, so files of a batch
    that never committed are not seen.
    """
    fields = ", ".join(f"{f} string" for f in POST_TABLE_FIELDS)
    schema = f"{fields}, value string, reason string, kind string"
    df = spark.read.schema(schema).parquet(out).where(F.col("kind") == kind)
    if kind == "record":
        return df.select(*POST_TABLE_FIELDS)
    return df.select("value", "reason")


# ---------------------------------------------------------------- asker profiles


def question_updates(lines: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Streaming per-asker question count and flag sums (update mode state)."""
    flags = profiles.question_flags(dump.ingest_posts(without_answers(lines)), vocab)
    return profiles.asker_counts(flags, len(vocab))


def profile_table(out: str, width: int) -> BatchTable:
    """Profiles by batch; an asker's latest row counts."""
    numbers = [f"{c}{i}" for c in "sp" for i in range(width)]
    schema = ", ".join(["batch_id long", "id string", "n_questions long", *(f"{c} double" for c in numbers)])

    def latest(rows: DataFrame) -> DataFrame:
        last = F.max_by(F.struct("batch_id", "n_questions", *numbers), "batch_id").alias("last")
        return rows.groupBy("id").agg(last).select("last.batch_id", "id", "last.n_questions", *[f"last.{c}" for c in numbers])

    return BatchTable(out, schema, latest)


def start_profile_updates(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    vocab: Sequence[str] = config.DEFAULT_TAG_VOCAB,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep asker profiles in ``out`` up to date as post lines arrive."""
    width = len(vocab)
    table = profile_table(out, width)

    def add(changed: DataFrame, batch_id: int) -> None:
        rows = profiles.profiles_from_counts(changed, width, keep=["n_questions", *(f"s{i}" for i in range(width))])
        table.write(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    writer = (
        question_updates(lines, vocab)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(add)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_profiles(spark: SparkSession, out: str, width: int) -> DataFrame:
    """Current profile of every asker."""
    return profile_table(out, width).read(spark).drop("batch_id")


# ---------------------------------------------------------------- named queries


def load_posts_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the posts dump of ``base_dir`` into a new table and return the table."""
    root = runtime.scratch_path(spark, "posts-stream")
    lines = stream_dump(spark, base_dir)
    query = start_posts_ingest(lines, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return read_ingested(spark, f"{root}/table")


def asker_profiles_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the posts dump of ``base_dir`` through the profile updater and return the profiles."""
    root = runtime.scratch_path(spark, "profiles-stream")
    vocab = profiles.read_vocab(spark.read.parquet(dump.table_path(base_dir, "tag_vocab")))
    lines = stream_dump(spark, base_dir)
    query = start_profile_updates(lines, f"{root}/profiles", f"{root}/checkpoint", vocab)
    query.awaitTermination()
    return read_profiles(spark, f"{root}/profiles", len(vocab))
