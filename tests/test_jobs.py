"""Whole jobs on a small generated users dump: writes, refusals, resume, text layout."""

import random

import os

import pytest
from pyspark.sql import functions as F

from helpers import USER_LINES, lines_df
from userseg.plans import users as users_job
from userseg.sources import sinks

RUNS = [("100110", 3), ("100110", 4), ("100011", 3)]


def _dump(spark):
    # Made-up users: activity drawn from a fixed random generator.
    rnd = random.Random(11)
    lines = ['<?xml version="1.0" encoding="utf-8"?>', "<users>"]
    for i in range(120):
        rep = rnd.choice([1, 1, 1, 15, 101, 2500, 40000])
        lines.append(
            f'  <row Id="{i}" Reputation="{rep}" Views="{rnd.randint(0, 300)}" UpVotes="{rnd.randint(0, 50)}" '
            f'DownVotes="{rnd.randint(0, 5)}" AccountId="{1000 + i}" />'
        )
    lines += [lines[5], lines[9], '  <row Id="900" Reputation="abc" />', "</users>"]
    return lines_df(spark, lines)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_users_job_writes_and_refuses_to_overwrite(spark, scratch):
    out = f"{scratch}/job"
    job = users_job.cluster_users(spark, _dump(spark), RUNS, out)
    got = job.assignments(spark)
    assert got.count() == 122 * len(RUNS)
    assert dict(got.dtypes)["mask"] == "string"
    assert {(r["mask"], r["k"]) for r in got.select("mask", "k").distinct().collect()} == set(RUNS)
    cents = job.centroids(spark)
    assert cents.count() == sum(3 * k for _, k in RUNS)
    with pytest.raises(FileExistsError):
        users_job.cluster_users(spark, _dump(spark), RUNS, out)


def test_resume_finishes_only_missing_runs(spark, scratch):
    full = users_job.cluster_users(spark, _dump(spark), RUNS, f"{scratch}/full")
    out = f"{scratch}/resumed"
    assert users_job.resume_users_job(spark, _dump(spark), RUNS[:1], out) == RUNS[:1]
    # A stopped attempt left labelled points of the next run without Spark's completion marker.
    stale = sinks.read_assignments_table(spark, f"{out}/assignments").select(
        "id", F.lit(9).alias("cluster"), "f0", "f1", "f2"
    )
    unmarked = stale.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    unmarked.parquet(sinks.run_path(f"{out}/assignments", *RUNS[1]))
    assert users_job.resume_users_job(spark, _dump(spark), RUNS, out) == RUNS[1:]
    assert users_job.resume_users_job(spark, _dump(spark), RUNS, out) == []
    assert _sorted(sinks.read_assignments_table(spark, f"{out}/assignments")) == _sorted(full.assignments(spark))
    # Partial sums of different partitions merge in any order, so centroids agree up to rounding.
    got = _sorted(sinks.read_centroids_table(spark, f"{out}/centroids"))
    want = _sorted(full.centroids(spark))
    assert [r[:4] + r[5:] for r in got] == [r[:4] + r[5:] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want], rel=1e-12, abs=1e-15)


def test_text_layout_round_trip(spark, scratch):
    job = users_job.cluster_users(spark, _dump(spark), RUNS, f"{scratch}/job")
    text = f"{scratch}/text"
    sinks.write_assignments_text(job.assignments(spark), text, RUNS)
    sinks.write_centroids_text(job.centroids(spark), text, RUNS)
    lines = sinks.read_assignments_text(spark, text)
    back = lines.select(
        "mask", "k", F.split(F.regexp_replace("line", r"^\(|\)$", ""), ",").alias("p")
    ).select(
        "mask", "k", F.col("p")[1].alias("id"), F.col("p")[0].cast("int").alias("cluster"),
        *[F.col("p")[i + 2].cast("double").alias(f"f{i}") for i in range(3)],
    )
    assert _sorted(back) == _sorted(job.assignments(spark))
    nums = sinks.read_centroids_text(spark, text)
    expect = job.centroids(spark).select("mask", "k", (F.col("cluster") * 3 + F.col("dim")).alias("pos"), "value")
    assert _sorted(nums) == _sorted(expect)
    with pytest.raises(FileExistsError):
        sinks.write_centroids_text(job.centroids(spark), text, RUNS)


def test_four_features_read_back(spark, scratch):
    job = users_job.cluster_users(spark, lines_df(spark, USER_LINES), [("100111", 2)], f"{scratch}/wide")
    labelled = job.assignments(spark)
    assert labelled.columns[-4:] == ["f0", "f1", "f2", "f3"]
    assert labelled.where("f3 is null").count() == 0
    sinks.write_assignments_text(labelled, f"{scratch}/text", job.runs)
    assert all(r["line"].count(",") == 5 for r in sinks.read_assignments_text(spark, f"{scratch}/text").collect())


def test_runs_finished_before_a_stop_are_kept(spark, scratch):
    """A stop after some runs of a mask, before the job's end, costs only the unfinished run."""
    out, lines = f"{scratch}/job", lines_df(spark, USER_LINES)
    runs = [("100110", 2), ("100110", 3)]
    users_job.cluster_users(spark, lines, runs, out)
    os.remove(sinks.run_path(f"{out}/centroids", *runs[1]) + "/_SUCCESS")
    before = os.stat(sinks.run_path(f"{out}/assignments", *runs[0])).st_mtime_ns
    assert users_job.resume_users_job(spark, lines, runs, out) == runs[1:]
    assert os.stat(sinks.run_path(f"{out}/assignments", *runs[0])).st_mtime_ns == before
    assert sinks.read_assignments_table(spark, f"{out}/assignments").count() == 8
