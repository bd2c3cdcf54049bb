"""Shared helpers: walking over text columns in bounded slices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userseg import runtime
from userseg.llm.memory import free_others

# UTF-8 bytes of text that one step of a task handles at once; a longer text is a step of its own.
SLICE_BYTES = 4_000_000


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the key and the text of ``docs``; a null text counts as empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a ``text`` column into runs of rows holding about ``limit`` bytes of text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def map_slices(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str, limit: int = SLICE_BYTES
) -> DataFrame:
    """Run a function over bounded slices of rows.

    ``make`` runs once per task and returns the function that turns a slice
    into the output columns, so models are built once per task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_others(make.__module__)
        step = None
        for batch in batches:
            for part in slices(batch, limit):
                step = step or make()
                yield pa.RecordBatch.from_pydict(step(part))

    return df.mapInArrow(run, schema)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, and the start of each text in it (one more for the end)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=starts[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), starts


def gram_hashes(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the character n-grams that start at each character, and their bounds per text.

    The end of a text is padded with line ends, so a gram never depends on
    the text after it. Text ``i`` owns ``hashes[bounds[i, 0]:bounds[i, 1]]``.
    """
    codes, starts = code_points([t + "\n" * (n - 1) for t in texts])
    count = max(0, len(codes) - n + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += codes[i : i + count]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes, np.stack([starts[:-1], starts[1:] - (n - 1)], 1)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back, which cuts its lineage."""
    path = runtime.scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
