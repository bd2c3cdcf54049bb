"""Document fingerprints that keep a fixed share of all shingle hashes.

A sketch holds every hash of a text's word shingles below a fixed fraction of
the hash range. The size of a sketch follows the size of its text, the sketch
of joined texts is the union of their sketches, and the overlap of two sketches
estimates how much of the smaller text the larger one contains, however
unequal they are. The smallest hash is always kept, so that a text with words
never has an empty sketch; unions keep that rule.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg.llm.texts import id_and_text, slices

SHINGLE_WORDS = 5
# Share of the hash range that a sketch keeps.
KEPT = 1 / 2
# Odd factors that give each place in a shingle its own weight.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def sketch(text: str) -> np.ndarray:
    """Sorted distinct 32-bit shingle hashes of ``text`` below the threshold, and at least the smallest."""
    words = np.array([xxhash.xxh64_intdigest(w) for w in text.lower().split()], np.uint64)
    if not len(words):
        return words.astype(np.uint32)
    width = min(SHINGLE_WORDS, len(words))
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        hashes += PLACES[i] * words[i : i + len(hashes)]
        hashes ^= hashes >> np.uint64(29)
    hashes *= PLACES[0]
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    return kept(np.unique(hashes))


def kept(hashes: np.ndarray) -> np.ndarray:
    """Those of sorted hashes that a sketch keeps: all below the threshold, and at least the smallest."""
    return hashes[hashes <= max(np.uint32(KEPT * 2**32), hashes[0])] if len(hashes) else hashes


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts taken together: a smallest hash kept for one alone goes if the other has hashes."""
    return kept(np.union1d(a, b))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other holds; 1 for two texts without words."""
    least = min(len(a), len(b))
    if not least:
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / least


def as_text(a: np.ndarray) -> str:
    """A sketch as lowercase hex, 8 digits a hash."""
    return a.astype(">u4").tobytes().hex()


def fingerprint_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, and compare it with an edit of it and with the document after it.

    Documents follow each other by descending ``doc_id``, the first after the
    last. The edit replaces the last half of the characters by as many from the
    start of the next document. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and the
    estimated containments ``near_edited`` and ``near_next``.

    Null texts count as empty, rows without a ``doc_id`` come last, equal ids
    are ordered by text. Other columns of ``docs`` are not read.

    One small aggregation over the ids finds range bounds. The texts are then
    dealt out by range once; the document at a bound goes to both sides, so
    that every task can finish its own rows.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col).withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("place", [i / ranges for i in range(1, ranges)], 10 * ranges)
    found = rows.agg(cuts.alias("cuts"), F.max("place").alias("top")).first()
    if found.top is None:
        found_cuts, top = np.zeros(0, np.int64), 0
    else:
        found_cuts, top = np.unique(np.array(found.cuts, np.int64)), found.top

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_numpy()
            # Range r holds the places above cut r - 1 and up to cut r.
            home = np.searchsorted(found_cuts, places, "left")
            at_cut = np.flatnonzero(np.isin(places, found_cuts))
            first = np.flatnonzero(places == top)
            take = np.concatenate([np.arange(len(places)), at_cut, first])
            part = np.concatenate([home, home[at_cut] + 1, np.zeros(len(first), np.int64)])
            guest = np.repeat([0, 1, 2], [len(places), len(at_cut), len(first)])
            out = batch.take(pa.array(take))
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(guest.astype(np.int32)), *out.columns], names=["part", "guest", *out.schema.names])

    kind = rows.schema["doc_id"].dataType.simpleString()
    dealt = rows.select("doc_id", "text", "place").mapInArrow(deal, f"part int, guest int, doc_id {kind}, text string, place long")
    ordered = dealt.repartition("part").sortWithinPartitions("part", "guest", F.desc("place"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that waits for its successor
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for piece in slices(batch):
                out = []
                for row in zip(*(piece.column(c).to_pylist() for c in ("part", "guest", "doc_id", "text"))):
                    part, guest, key, text = row
                    own = sketch(text)
                    if last and last[0] == part and not last[1]:
                        _, _, before, old, its = last
                        half = len(old) // 2
                        edited = old[: len(old) - half] + text[:half]
                        new = sketch(edited)
                        out.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), as_text(its), as_text(new), containment(its, new), containment(its, own)))
                    last = (part, guest, key, text, own)
                columns = list(zip(*out)) or [[]] * 7
                types = (kind, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
                names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))

    return ordered.mapInArrow(
        compare,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
