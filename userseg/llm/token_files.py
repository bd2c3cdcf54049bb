"""Token ids in files of fixed-width bit-packed blocks.

Every id takes the smallest number of bits that can hold the vocabulary's
largest id. A file row is one block of whole documents:

=============  ==============================================================
shard          number of the writing partition; shards follow document order
shard_offset   ids of the shard before this block
doc_ids        keys of the block's documents, in order
n_tokens       number of ids of each of them
bits           width of an id
payload        the ids, most significant bit first, padded to a whole byte
=============  ==============================================================

Document ``i`` of a block starts at bit ``bits * sum(n_tokens[:i])``, so any
document, or any single id, is read without unpacking what lies before it. The
rows are stored as Parquet, so writes are committed as a whole, a lost task is
simply run again, and readers skip blocks by their statistics.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userseg import runtime
from userseg.llm.bpe import byte_letters
from userseg.llm.texts import id_and_text, slices

# Ids per block; a longer document is a block of its own.
BLOCK_IDS = 65_536
END_ID = 1


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store ``ids`` in ``bits`` bits each."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on, touching only the bytes that hold them."""
    if bits == 16:
        return np.frombuffer(payload, ">u2", count, 2 * start).astype(np.uint32)
    first, skip = divmod(start * bits, 8)
    need = np.frombuffer(payload, np.uint8, -(-(skip + count * bits) // 8), first)
    out = np.zeros((count, 32), np.uint8)
    out[:, 32 - bits :] = np.unpackbits(need)[skip : skip + count * bits].reshape(count, bits)
    return np.packbits(out).view(">u4").astype(np.uint32)


class CachedTokenizer:
    """Token ids of texts from the tokenizers library, which sees each distinct word once.

    For a vocabulary that ignores case and drops white space, text between
    spaces encodes independently of what surrounds it, and so do a word and the
    full stop or comma after it. Words of plain Latin letters need no other
    normalising than lower case and go straight to the library's model;
    everything else goes through its whole chain.
    """

    MARK = "\0"
    MAX_WORDS = 400_000
    LATIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.stops = {stop: self.whole(stop) for stop in ("", ".", ",")}
        (self.mark,) = np.frombuffer(self.whole(self.MARK), "<u4")
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """Ids of a text through the library's whole chain."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn_latin(self, word: str, core: str, stop: str) -> None:
        """Encode a word that is Latin letters and perhaps a full stop or comma."""
        core = core.lower()
        ids = self.known.get(core)
        if ids is None:
            letters = core if core.isascii() else core.encode().decode("latin-1").translate(self.letters)
            ids = self.known[core] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        self.known[word] = ids + self.stops[stop]

    def learn_others(self, words: list[str]) -> None:
        """Encode many words as few long texts, with a mark of one known id between them."""
        marked = [w for w in words if self.MARK in w]
        words = [w for w in words if self.MARK not in w]
        groups = [words[i : i + 200] for i in range(0, len(words), 200)]
        for i in range(0, len(groups), 50):
            texts = [f" {self.MARK} ".join(g) for g in groups[i : i + 50]]
            for group, coded in zip(groups[i : i + 50], self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(coded.ids, "<u4")
                ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
                data, start = ids.tobytes(), 0
                for word, end in zip(group, ends):
                    self.known[word] = data[4 * start : 4 * end]
                    start = end + 1
        self.known.update((w, self.whole(w)) for w in marked)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        words = set().union(*parts)
        if len(self.known) + len(words) > self.MAX_WORDS:
            self.known.clear()
        others = []
        for word in words - self.known.keys():
            if latin := self.LATIN.fullmatch(word):
                self.learn_latin(word, *latin.groups())
            else:
                others.append(word)
        self.learn_others(others)
        return [b"".join(map(self.known.__getitem__, ps)) for ps in parts]


@lru_cache(1)
def task_tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer of this Python worker, which keeps its words from one task to the next."""
    return CachedTokenizer(path)


def id_bits(tokenizer_file: str) -> int:
    """Bits that hold the largest id of a vocabulary."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    return max(*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]), END_ID).bit_length()


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode documents and write their ids to the new folder ``path``, in ascending key order.

    Every document ends with the id ``END_ID``; a null or empty text is only
    that. Rows with equal keys are ordered by text, null keys come first.
    The texts are sorted across the cluster once, and each task encodes its
    range and streams blocks out.
    """
    bits = id_bits(tokenizer_file)
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, end, tokenizer = TaskContext.get().partitionId(), np.array([END_ID], "<u4").tobytes(), task_tokenizer(tokenizer_file)
        written = size = 0
        keys, held = [], []

        def block(key_type: pa.DataType) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "shard_offset": pa.array([written], pa.int64()),
                    "doc_ids": pa.array([keys], pa.list_(key_type)),
                    "n_tokens": pa.array([[len(x) // 4 for x in held]], pa.list_(pa.int64())),
                    "bits": pa.array([bits], pa.int32()),
                    "payload": pa.array([pack(ids, bits)], pa.binary()),
                }
            )

        for batch in batches:
            key_type = batch.schema.field("doc_id").type
            for part in slices(batch):
                for key, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text").to_pylist())):
                    count = len(ids) // 4 + 1
                    if held and size + count > BLOCK_IDS:
                        yield block(key_type)
                        written, size, keys, held = written + size, 0, [], []
                    keys.append(key)
                    held.append(ids + end)
                    size += count
        if held:
            yield block(key_type)

    schema = f"shard int, shard_offset long, doc_ids array<{kind}>, n_tokens array<long>, bits int, payload binary"
    ordered.mapInArrow(run, schema).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it. ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["n_tokens"])
                ids = unpack(row["payload"], row["bits"], 0, int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(np.full(len(ends), row["shard"], np.int32)),
                        "at": pa.array(row["shard_offset"] + ends - row["n_tokens"]),
                        "doc_id": pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                        "n_tokens": pa.array(row["n_tokens"], pa.int64()),
                        "ids": pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                    }
                )

    docs = blocks.mapInArrow(run, f"shard int, at long, doc_id {kind}, n_tokens long, ids binary")
    # One row per shard, that is per partition of the write, whatever the number of documents.
    ids = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    shards = blocks.groupBy("shard").agg(F.sum(ids).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = shards.select("shard", before.alias("base"))
    return docs.join(F.broadcast(bases), "shard").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")


def token_file_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write documents as token files in a new shared folder and describe what the files hold."""
    spark = docs.sparkSession
    path = runtime.scratch_path(spark, "token-files")
    write_token_files(docs, tokenizer_file, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
