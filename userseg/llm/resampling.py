"""Drawing the documents that look most like a target collection.

Documents and targets are read as bags of hashed word n-grams. A bucket gains
what the target's share of it exceeds the documents' by, and a document's weight
is its mean gain. Adding Gumbel noise that depends only on the id and taking
the highest sums draws without replacement in proportion to the weights.

N-grams come from one scan of the text: separators are collapsed to single
spaces, and an overlapped search for runs of words, held to word borders by
lookarounds, gives every n-gram as a span that is hashed as it stands.
"""

from __future__ import annotations

import math
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userseg.llm.texts import id_and_text, map_slices, store

# A word: digits, letters a to z, and everything outside ASCII.
SEPARATORS = regex.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# N-grams whose bucket a Python worker remembers. A full memory starts afresh.
MAX_CACHED = 1_000_000


class Buckets(dict):
    """Bucket of each n-gram: the CRC-32 of its UTF-8 bytes modulo their number."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, gram: str) -> int:
        if len(self) >= MAX_CACHED:
            self.clear()
        bucket = self[gram] = crc32(gram.encode()) % self.count
        return bucket


@lru_cache(1)
def task_buckets(count: int) -> Buckets:
    """The buckets of this Python worker, kept from one task to the next."""
    return Buckets(count)


def ngram_patterns(longest: int) -> list[regex.Pattern]:
    """One pattern per length: that many words in a row, from border to border."""
    return [regex.compile(r"(?<![^ ])[^ ]+" + r" [^ ]+" * (n - 1) + r"(?![^ ])") for n in range(1, longest + 1)]


def features(docs: DataFrame, longest: int, buckets: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words`` and the ``buckets`` of all its n-grams, packed as 32-bit integers."""

    def make():
        patterns, bucket_of = ngram_patterns(longest), task_buckets(buckets)

        def grams(text: str) -> tuple[int, bytes]:
            line = SEPARATORS.sub(" ", text.encode().lower().decode()).strip(" ")  # bytes lower-case A to Z only
            found = [[bucket_of[m.group()] for m in p.finditer(line, overlapped=True)] for p in patterns]
            return len(found[0]), np.array(sum(found[1:], found[0]), np.uint32).tobytes()

        def step(part: pa.RecordBatch) -> dict:
            words, packed = zip(*map(grams, part.column("text").to_pylist()))
            return {"doc_id": part.column("doc_id"), "n_words": pa.array(words, pa.int64()), "buckets": pa.array(packed, pa.binary())}

        return step

    rows = id_and_text(docs, id_col, text_col)
    return map_slices(rows, make, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, buckets binary")


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all documents; tasks send one row per bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    parts = found.select("buckets").mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its smoothed share in the target over that in the documents, floored."""
    all_docs, all_target, extra = int(docs.sum()), int(target.sum()), len(docs)
    pairs = zip(docs.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_docs + extra) / ((s + 1) * (all_target + extra)))) for s, t in pairs])


def weigh(found: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain (0 without features)."""

    def run(batches):
        for batch in batches:
            own = [np.frombuffer(b.as_buffer(), np.uint32) for b in batch.column("buckets")]
            sizes = np.array([len(b) for b in own], np.int64)
            sums = np.array([int(gains[b].sum()) for b in own], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    key = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(run, f"doc_id {key}, n_words long, n_features long, weight long")


def rank_highest(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """Add ``rank`` 1, 2, ... to the highest ``percent`` of the eligible rows by ``score``, ties to the smaller ``doc_id``.

    Scores are whole numbers of a bounded range, so their counts fit on the
    driver: they give every score its first rank, and rows are only ordered
    among those of equal score.
    """
    taking_part = scored.where(eligible)
    counts = sorted(taking_part.groupBy("score").count().collect(), reverse=True)
    total, first, before = sum(r["count"] for r in counts) * percent // 100, [], 0
    for r in counts:
        if before < total:
            first.append((r["score"], before))
        before += r["count"]
    lowest = min((s for s, _ in first), default=None)
    drawn = eligible & (F.col("score") >= F.lit(lowest)) if first else F.lit(False)
    starts = scored.sparkSession.createDataFrame(first, "score long, before long")
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(drawn).withColumn("place", place).join(F.broadcast(starts), "score")
    rank = F.when(F.col("before") + F.col("place") <= total, F.col("before") + F.col("place"))
    top = ranked.select(*scored.columns, rank.cast("long").alias("rank"))
    return top.unionByName(scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long")))


def resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
) -> DataFrame:
    """Draw the documents that look most like the texts of ``target``.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``; the rank is null unless it was drawn. Only documents of at
    least ``least_words`` words take part, of which ``percent`` per cent are
    drawn. A null or empty text has no features and weight 0, and is never
    drawn. Repeated rows are drawn one by one. Other columns are not read.
    """
    found = store(features(docs, longest, buckets, id_col), "ngram-buckets")
    wanted = features(target.withColumn("doc_id", F.lit(0)), longest, buckets)
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))
    digits = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256).substr(1, 8)
    even = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    score = (F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))).cast("long")
    scored = store(weigh(found, gains).withColumn("score", score), "document-scores")
    return rank_highest(scored, F.col("n_words") >= least_words, percent).drop("n_words")
