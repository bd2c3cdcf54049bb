"""Streams over dump files that arrive one after another, with a restart in between."""

import os
import time

from pyspark.sql import functions as F

from helpers import POST_LINES, lines_df
from userseg.operators import profiles
from userseg.sources import dump
from userseg.streaming import posts_stream, tag_trends
from userseg.streaming.batch_table import BatchTable

# Made-up later dump file: a repeated question, a malformed line, a new asker.
MORE_LINES = [
    "<posts>",
    '  <row Id="30" PostTypeId="1" OwnerUserId="1" Tags="&lt;php&gt;" />',
    '  <row Id="3" PostTypeId="1" OwnerUserId="1" Tags="&lt;php&gt;" />',
    '  <row Id="31" PostTypeId="1" OwnerUserId="9" Tags="&lt;SCALA&gt;" ',
    '  <row Id="32" PostTypeId="1" OwnerUserId="9" Tags="&lt;scala&gt;" />',
    "</posts>",
]


def _drop(spark, folder, name, lines):
    """A new dump file appears in the watched folder."""
    lines_df(spark, lines).coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_stream_survives_restart(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    _drop(spark, src, "part1", POST_LINES)
    posts_stream.start_posts_ingest(posts_stream.stream_lines(spark, src), out, ck).awaitTermination()
    _drop(spark, src, "part2", MORE_LINES)
    posts_stream.start_posts_ingest(posts_stream.stream_lines(spark, src), out, ck).awaitTermination()
    posts_stream.start_posts_ingest(posts_stream.stream_lines(spark, src), out, ck).awaitTermination()
    batch = dump.well_formed(dump.parse_records(lines_df(spark, POST_LINES + MORE_LINES), posts_stream.POST_TABLE_FIELDS))
    assert _sorted(posts_stream.read_ingested(spark, out)) == _sorted(batch)
    bad = posts_stream.read_ingested(spark, out, "quarantine").collect()
    assert [r["value"] for r in bad] == [MORE_LINES[3]]


def test_old_files_are_not_skipped(spark, scratch):
    src, out, ck = f"{scratch}/raw", f"{scratch}/table", f"{scratch}/ck"
    os.makedirs(src)
    for name, lines, days in (("new", POST_LINES, 0), ("old", MORE_LINES, 10)):
        with open(f"{src}/{name}.xml", "w") as f:
            f.write("\n".join(lines))
        then = time.time() - days * 86_400
        os.utime(f"{src}/{name}.xml", (then, then))
        posts_stream.start_posts_ingest(posts_stream.stream_lines(spark, src, "text"), out, ck).awaitTermination()
    expected = dump.well_formed(dump.ingest_posts(lines_df(spark, POST_LINES + MORE_LINES))).count()
    assert posts_stream.read_ingested(spark, out).count() == expected


def test_profile_stream_equals_batch_profiles(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/profiles", f"{scratch}/ck"
    _drop(spark, src, "part1", POST_LINES)
    posts_stream.start_profile_updates(posts_stream.stream_lines(spark, src), out, ck).awaitTermination()
    _drop(spark, src, "part2", MORE_LINES)
    posts_stream.start_profile_updates(posts_stream.stream_lines(spark, src), out, ck).awaitTermination()
    got = posts_stream.read_profiles(spark, out, 3)
    posts = dump.ingest_posts(lines_df(spark, POST_LINES + MORE_LINES))
    counts = profiles.asker_counts(profiles.question_flags(posts), 3)
    expect = profiles.profiles_from_counts(counts, 3, keep=("n_questions", "s0", "s1", "s2"))
    assert _sorted(got.select("id", "n_questions", "s0", "s1", "s2", "p0", "p1", "p2")) == _sorted(expect)


def test_tag_trends_survive_restarts_and_late_copies(spark, scratch):
    """Made-up lines: a late one, and copies of earlier ones in a later file."""
    first = ['<row Id="1" CreationDate="2015-03-04" OwnerUserId="a" Tags="&lt;X&gt;&lt;y&gt;" />', '<row Id="2" CreationDate="2015-03-08" OwnerUserId="a" Tags="&lt;x&gt;" />']
    later = [first[0], '<row Id="3" CreationDate="2015-03-02" Tags="&lt;x&gt;" />', '<row Id="4" CreationDate="never" Tags="&lt;x&gt;" />']
    src, out, ck = f"{scratch}/in", f"{scratch}/trends", f"{scratch}/ck"
    for part in (first, later, []):
        if part:
            _drop(spark, src, "part", part)
        tag_trends.start_tag_trends(posts_stream.stream_lines(spark, src), out, ck).awaitTermination()
    got = sorted((str(r["week"]), *tuple(r)[1:]) for r in tag_trends.trend_table(out).read(spark).collect())
    assert got == [("2015-03-02", "x", 3, 1), ("2015-03-02", "y", 1, 1)]


def test_batch_table_replays_and_snapshots(spark, scratch):
    def latest(rows):
        return rows.groupBy("id").agg(F.max("n").alias("n"))

    table = BatchTable(f"{scratch}/table", "id string, n long", latest, every=3)
    for n in range(8):
        table.write(spark.createDataFrame([("a", n), (f"b{n}", n)], "id string, n long"), n)
        assert len(table.current_folders(spark)) <= 3
    want = _sorted(table.read(spark))
    assert want == sorted([("a", 7)] + [(f"b{n}", n) for n in range(8)], key=str)
    table.write(spark.createDataFrame([("a", 99)], "id string, n long"), 7)  # a replay of a complete batch
    assert _sorted(table.read(spark)) == want
    # An attempt that died before its end is not read, and its replay is.
    dead = f"{scratch}/table/batch=8-dead"
    spark.createDataFrame([("dead", 1)], "id string, n long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(dead)
    assert _sorted(table.read(spark)) == want
    table.write(spark.createDataFrame([("c", 8)], "id string, n long"), 8)
    assert _sorted(table.read(spark)) == sorted([*want, ("c", 8)], key=str)
