"""Ranking people by who helps whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg import runtime


def rank_by_links(links: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_iter: int = 500, chunk: int = 4) -> DataFrame:
    """PageRank of distinct ``source, target`` links: ``id, n_in, n_out, rank``; ranks sum to 1.

    The rank that ids without links out spread over everybody only scales all
    ranks alike. So the passes solve ``x = 1 + damping * (sum of x(u) / n_out(u)
    over the links u -> x)`` without it and divide by the total at the end,
    which needs no global sum within a pass and settles sooner.

    A pass joins the ranks with the links and sums them per target, which
    combines map-side, so an id that a large share of all links names is no hot
    task. The ranks are stored after every ``chunk`` passes, which keeps plans
    short and makes a lost executor cheap.
    """
    spark = links.sparkSession
    asked = links.groupBy(F.col("source").alias("id")).agg(F.count("*").alias("n_out"))
    helped = links.groupBy(F.col("target").alias("id")).agg(F.count("*").alias("n_in"))
    nodes = asked.join(helped, "id", "full").na.fill(0).withColumn("x", F.lit(1.0))
    with runtime.scratch_table(links, "links") as stored:
        ranks, path = runtime.store(nodes, "ranks")
        for _ in range(0, max_iter, chunk):
            new = ranks
            for _ in range(chunk):
                new = _pass(new, stored, damping)
            change = new.join(ranks.select("id", F.col("x").alias("before")), "id")
            change = change.withColumn("moved", F.abs(F.col("x") - F.col("before")) / F.col("x")).drop("before")
            new, new_path = runtime.store(change, "ranks")
            moved = new.agg(F.max("moved")).collect()[0][0]
            runtime.drop_scratch(spark, path)
            ranks, path = new.drop("moved"), new_path
            if moved is None or moved < tol:
                break
    total = ranks.agg(F.sum("x")).collect()[0][0]
    return ranks.select("id", "n_in", "n_out", (F.col("x") / F.lit(total or 1.0)).alias("rank"))


def _pass(ranks: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    share = ranks.where("n_out > 0").select(F.col("id").alias("source"), (F.col("x") / F.col("n_out")).alias("part"))
    got = links.join(share, "source").groupBy(F.col("target").alias("id")).agg(F.sum("part").alias("got"))
    return ranks.join(got, "id", "left").select("id", "n_in", "n_out", (1 + damping * F.coalesce("got", F.lit(0.0))).alias("x"))
