"""Weekly questions and askers per tag, kept up to date while post lines arrive.

Every question gives one fact per tag: "this question id was asked on this tag
in this week", and another for its owner. The stream remembers which facts it
has seen, so copies of a line, in whatever batch, count once. Each batch turns
its new facts into increments, and the table is the sum of the increments. Late
lines simply add to the week of their date; no watermark ever closes a week, so
the state grows with the distinct facts. Use the RocksDB state store for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from userseg import runtime
from userseg.functions.tags import tag_list
from userseg.functions.values import date_or_null
from userseg.operators import answers
from userseg.operators.records import without_answers
from userseg.sources import dump
from userseg.streaming.batch_table import BatchTable
from userseg.streaming.posts_stream import stream_dump


def tag_facts(lines: DataFrame) -> DataFrame:
    """Distinct ``week, tag, kind, key``: the questions and the owners seen on a tag in a week."""
    posts = dump.parse_records(without_answers(lines), ("Id", "CreationDate", "PostTypeId", "OwnerUserId", "Tags"))
    week = F.date_trunc("week", date_or_null(F.col("CreationDate"))).cast("date")
    keys = F.array(
        F.struct(F.lit("question").alias("kind"), F.col("Id").alias("key")),
        F.struct(F.lit("asker").alias("kind"), F.col("OwnerUserId").alias("key")),
    )
    tagged = answers.questions(posts).select(week.alias("week"), F.explode(tag_list(F.col("Tags"))).alias("tag"), keys.alias("keys"))
    facts = tagged.where("week is not null").select("week", "tag", F.inline("keys"))
    return facts.where("key <> ''").dropDuplicates(["week", "tag", "kind", "key"])


def trend_table(out: str) -> BatchTable:
    """Questions and askers per ``week`` and ``tag``, summed over the batches' increments."""
    sums = [F.sum(c).alias(c) for c in ("n_questions", "n_askers")]
    return BatchTable(
        out, "week date, tag string, n_questions long, n_askers long", lambda rows: rows.groupBy("week", "tag").agg(*sums)
    )


def start_tag_trends(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the trend table in ``out`` up to date as post lines arrive."""
    table = trend_table(out)

    def add(facts: DataFrame, batch_id: int) -> None:
        counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}s") for kind in ("question", "asker")]
        table.write(facts.groupBy("week", "tag").agg(*counts), batch_id)

    writer = tag_facts(lines).writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(add)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def tag_trends_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the posts dump of ``base_dir`` through the trend table and return it."""
    root = runtime.scratch_path(spark, "tag-trends")
    lines = stream_dump(spark, base_dir)
    start_tag_trends(lines, f"{root}/trends", f"{root}/checkpoint").awaitTermination()
    return trend_table(f"{root}/trends").read(spark)
