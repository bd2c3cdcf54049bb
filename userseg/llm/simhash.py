"""Near-copies by SimHash fingerprints and covering locality-sensitive hashing.

Bit ``i`` of a fingerprint gets a non-zero 3-bit vector; the mask of table
``v`` (1 to 7) keeps the bits whose vector has an odd overlap with ``v``. For
any two bit positions some ``v`` is orthogonal to both vectors, so fingerprints
that differ in at most two bits agree on that whole mask: every such pair
collides in at least one of the seven tables, and no pair is left to chance.

Collisions only say who may have a partner. Fingerprints within two bits share
a value within one bit of both, so the colliding ones meet exactly at these
midpoints, of which each has at most 65 fingerprints around it. No list of
pairs is made and no group grows with the data. Equal fingerprints are merged
before any of this.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg.llm.components import connected_components
from userseg.llm.texts import id_and_text, map_slices, store

SHINGLE_WORDS = 3
SEED = 42
# One bit of each byte of a 64-bit lane.
LOW_BITS = np.uint64(0x0101010101010101)


def signed(x: int) -> int:
    """A 64-bit pattern as Spark's long."""
    return x - (1 << 64) if x >> 63 else x


MASKS = [signed(sum(1 << i for i in range(64) if (1 + i % 7 & v).bit_count() % 2)) for v in range(1, 8)]


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of the word shingles of a text, repeats included; 0 without words.

    Only A-Z are lower-cased and only ASCII white space separates words. A
    text with fewer words than a shingle is one shingle.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(min(words, len(tokens))))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    counts = np.zeros((8, 8), np.int64)
    blocks = np.arange(0, len(hashes), 255)  # so many ones fit into a byte
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LOW_BITS, blocks)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the SimHash of the text as a long."""

    def make():
        def step(part: pa.RecordBatch) -> dict:
            bits = np.array([simhash(t) for t in part.column("text").to_pylist()], np.uint64)
            return {"doc_id": part.column("doc_id"), "bits": pa.array(bits.view(np.int64))}

        return step

    rows = id_and_text(docs, id_col, text_col)
    return map_slices(rows, make, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def links(distinct: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that join all fingerprints (column ``bits``) within two bits of each other."""
    tables = F.explode(F.array(*(F.struct(F.lit(v).alias("v"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for v, m in enumerate(MASKS))))
    keyed = distinct.select("bits", tables.alias("t")).select("bits", "t.v", "t.key")
    shared = keyed.groupBy("v", "key").agg(F.count("*").alias("n")).where("n > 1")
    colliding = keyed.join(shared, ["v", "key"]).select("bits").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(signed(1 << i)) for i in range(64)))
    midpoints = colliding.select("bits", F.explode(flips).alias("flip")).groupBy(F.col("bits").bitwiseXOR(F.col("flip")).alias("mid"))
    meeting = midpoints.agg(F.min("bits").alias("b"), F.collect_set("bits").alias("all")).where(F.size("all") > 1)
    return meeting.select(F.explode("all").alias("a"), "b").where("a <> b").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` of the group. Null and empty texts have
    fingerprint zero and link like any other. Repeated rows stay repeated; a
    row without a ``doc_id`` is grouped, but never names a group. Other
    columns of ``docs`` are not read.
    """
    prints = store(fingerprints(docs, id_col, text_col), "fingerprints")
    distinct = store(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    joined = connected_components(links(distinct))
    named = distinct.join(joined, distinct.bits == joined.node, "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    groups = named.join(named.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(groups.select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
