"""Repairing the structure of conversations with the fewest edits.

``plan_repairs`` finds faults and the cheapest edits per conversation; it moves
only ids, turns, hashes of the texts and one letter per turn. ``repaired_turns``
and ``repair`` then carry the texts through a single shuffle and apply the edits
while they stream by. A long conversation is cut into pieces for finding its
edits, and none is ever held in memory with its texts.

Rows have ``conv_id, turn, role`` and ``text``. They are taken by turn, nulls first;
rows of one turn follow by role and a hash of the text. A null role or text
counts as one space, and rows without ``conv_id`` are one conversation. A table without
rows gives none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from userseg.llm.edit_grammar import DELETE, FAULTS, INSERT, KEEP, ROLES, task_repairer, turn_symbol
from userseg.llm.texts import slices

SPACE = r"\x20\x09-\x0D"
ORDER = ("turn", "role", "hash", "other_hash")
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

# Neighbouring roles that may follow each other.
FOLLOWS = {"su", "ua", "au"}


def ordered_turns(rows: DataFrame) -> DataFrame:
    """The columns that matter, without nulls in role and text, and two hashes that tell texts apart."""
    text, role = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("text", "role"))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).withColumns(
        {"hash": F.xxhash64("text"), "other_hash": F.xxhash64(F.lit(1), "text")}
    )


def turn_letters(turns: DataFrame) -> DataFrame:
    """Each turn as a letter for its role and its first fault."""
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "hash", "other_hash").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), FAULTS.index("blank"))
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), FAULTS.index("truncated"))
        .otherwise(0)
    )
    role = F.coalesce(F.nullif(F.instr(F.lit(ROLES), F.left("role", F.lit(1))), F.lit(0)), F.lit(len(ROLES) + 1)) - 1
    role = F.when(F.col("role") == "", len(ROLES)).otherwise(role)
    marked = turns.select("conv_id", *ORDER, role.alias("place"), fault.alias("fault")).withColumn("copy", copy)
    blank = F.col("fault") == FAULTS.index("blank")
    fault = F.when(~blank & F.col("copy"), FAULTS.index("duplicate")).otherwise(F.col("fault"))
    return marked.select("conv_id", *ORDER, "copy", F.char(ord(turn_symbol(0, 0)) + 4 * F.col("place") + fault).alias("letter"))


def pieces(letters: DataFrame) -> DataFrame:
    """Letters of each conversation in order, in one piece per partition that holds a part of it.

    Partitions are ranges of conversation and turn, so a long conversation is
    spread over several of them.
    """
    place = ["conv_id", F.col("turn").asc_nulls_first(), *ORDER[1:], "copy"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for n, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            ids, turns = batch.column("conv_id"), batch.column("turn")
            codes = np.asarray(ids.dictionary_encode().indices.fill_null(-1))
            starts = np.flatnonzero(np.diff(codes, prepend=-2))
            ends = np.append(starts[1:], len(codes))
            text = "".join(batch.column("letter").to_pylist())
            known = np.asarray(turns.is_valid())
            number = np.asarray(turns.fill_null(0))
            own = [number[a:b][known[a:b]] for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_pydict(
                {
                    "conv_id": ids.take(pa.array(starts)),
                    "part": np.full(len(starts), part, np.int64) << 32 | n,
                    "letters": [text[a:b] for a, b in zip(starts, ends)],
                    "first": pa.array([int(t[0]) if len(t) else None for t in own], pa.int64()),
                    "last": pa.array([int(t[-1]) if len(t) else None for t in own], pa.int64()),
                    "turns": pa.array([int(np.count_nonzero(np.diff(t))) + 1 if len(t) else 0 for t in own], pa.int64()),
                }
            )

    key = letters.schema["conv_id"].dataType.simpleString()
    ranged = letters.repartitionByRange(*place).sortWithinPartitions(*place).select("conv_id", "turn", "letter")
    return ranged.mapInArrow(join, f"conv_id {key}, part long, letters string, first long, last long, turns long")


def plan_one(parts: list[dict]) -> tuple[str, int]:
    """Letters of a whole conversation and the number of turns missing between its first and its last."""
    numbered = [p for p in parts if p["turns"]]
    if not numbered:
        return "".join(p["letters"] for p in parts), 0
    shared = sum(a["last"] == b["first"] for a, b in zip(numbered, numbered[1:]))
    distinct = sum(p["turns"] for p in numbered) - shared
    return "".join(p["letters"] for p in parts), numbered[-1]["last"] - numbered[0]["first"] + 1 - distinct


def count_faults(letters: str) -> tuple[int, int, int, int]:
    """Blank, duplicate and truncated turns, and neighbours whose roles may not follow each other."""
    codes = np.frombuffer(letters.encode(), np.uint8) - ord(turn_symbol(0, 0))
    role = codes // 4
    allowed = np.zeros((4, 4), bool)
    for a, b in FOLLOWS:
        allowed[ROLES.index(a), ROLES.index(b)] = True
    return *(int((codes % 4 == f).sum()) for f in (1, 2, 3)), int((~allowed[role[:-1], role[1:]]).sum())


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Per ``conv_id``: gaps in the turns, turns by fault, illegal neighbours, cost and edits (``audit``) of the repair.

    The audit has one letter per edit in order: K keeps a turn, R changes its
    role, D deletes it and I inserts an empty one.
    """
    found = pieces(turn_letters(ordered_turns(rows)))
    joined = found.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "letters", "first", "last", "turns"))).alias("parts"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            letters, gaps = zip(*map(plan_one, batch.column("parts").to_pylist()))
            cost, audit = zip(*task_repairer().repair(list(letters)))
            counts = zip(*map(count_faults, letters))
            columns = [pa.array(c, pa.int64()) for c in (gaps, *counts, cost)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns, pa.array(audit)], names)

    schema = f"conv_id {joined.schema['conv_id'].dataType.simpleString()}, {PLAN}"
    names = [c.split()[0] for c in schema.split(", ")]
    return joined.mapInArrow(plan, schema)


def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn after the edits."""
    before = ""
    for edit in audit:
        expected = "assistant" if before == "u" else "user"
        role, text = (expected, "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        role = role if edit == KEEP else expected
        before = role[0]
        yield role, text


def with_plans(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns in order, conversation by conversation, each led by a row that holds its plan."""
    turns = ordered_turns(rows)
    heads = plans.select("conv_id", F.struct(*[c for c in plans.columns if c != "conv_id"]).alias("plan"))
    both = turns.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    order = ["conv_id", F.col("plan").isNull(), F.col("turn").asc_nulls_first(), *ORDER[1:]]
    return both.sortWithinPartitions(*order).select("conv_id", "role", "text", "plan")


def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict, Iterator[tuple[str, str]]]]:
    """Each conversation's id, plan and edited turns, while the rows stream by."""
    parts = (part for batch in batches for part in slices(batch))
    rows = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
    for conv_id, own in groupby(rows, key=itemgetter(0)):
        plan = next(own)[3]
        yield conv_id, plan, edited(plan["audit"], ((role, text) for _, role, text, _ in own))


def stream(planned: DataFrame, make: Callable[..., Iterator[dict]], columns: str) -> DataFrame:
    """Rows that ``make`` yields for each conversation (from id, plan and edited turns), in small batches."""
    schema = T._parse_datatype_string(f"conv_id {planned.schema['conv_id'].dataType.simpleString()}, {columns}")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for conversation in conversations_of(batches) for row in make(*conversation))
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    return planned.mapInArrow(run, schema)


def repaired_turns(rows: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text`` with places 0, 1, ... in order."""

    def turns_of(conv_id, plan, turns):
        return ({"conv_id": conv_id, "place": n, "role": role, "text": text} for n, (role, text) in enumerate(turns))

    return stream(with_plans(rows, plan_repairs(rows)), turns_of, "place long, role string, text string")


def repair(rows: DataFrame) -> DataFrame:
    """The plan of every conversation and ``repaired_sha256``, over its repaired turns as lines of ``role:text``."""

    def digest(conv_id, plan, turns):
        lines = sha256()
        for place, (role, text) in enumerate(turns):
            lines.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield {"conv_id": conv_id, **plan, "repaired_sha256": lines.hexdigest()}

    return stream(with_plans(rows, plan_repairs(rows)), digest, f"{PLAN}, repaired_sha256 string")
