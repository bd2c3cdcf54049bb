"""Byte-level encoding by backtracking over longest matches.

Bytes are read as Latin-1 characters, so that an Aho-Corasick automaton over the
vocabulary can match them. The encoder takes the longest entry at each place, as long as it is compatible with the token before it: the
two together must merge to just these two. When nothing fits it steps back to the next
shorter entry. A sequence in which all neighbours are compatible is what merging by
rank gives, and the text up to any place has only one such sequence. So a place
that failed once is never tried again, and the time is linear in the word.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userseg.llm.memory import Memory, keep
from userseg.llm.texts import id_and_text, map_slices

# Contractions, then letters, numbers and other signs with a space before them, then white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Words, and pairs of tokens, that a Python worker remembers at least.
MAX_CACHED = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one token in base64 and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class ByteEncoder:
    def __init__(self, path: str, split: str = SPLIT):
        ranks = read_ranks(path)
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(split)
        self.longest = max(map(len, self.ranks))
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.matches.add_word(token)
        self.words = Memory(lambda words: map(self.packed, words), MAX_CACHED)
        self.pairs: dict[int, bool] = {}

    def merge(self, word: str) -> list[int]:
        """Join the best-ranked neighbours, leftmost first, until none join; for texts of two tokens."""
        parts, ranks = list(word), self.ranks
        while len(parts) > 1:
            joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best == len(ranks):
                break
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]

    def compatible(self, a: int, b: int) -> bool:
        """True if the text of two tokens encodes to just them."""
        pair = a << 32 | b
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= MAX_CACHED:
                self.pairs.clear()
            known = self.pairs[pair] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return known

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word in Latin-1 letters."""
        ranks, longest, compatible = self.ranks, self.longest, self.compatible
        if word in ranks:
            return [ranks[word]]
        dead = bytearray(len(word) + 1)
        path: list[int] = []
        place, last, size = 0, -1, None  # size: of the entry to look for at this place, at most
        while place < len(word):
            if size is None:
                size = self.matches.longest_prefix(word[place : place + longest])
            while size and (token := ranks.get(word[place : place + size])) is None:
                size -= 1
            if not size:
                dead[place] = 1
                size = len(self.tokens[path.pop()])
                place -= size
                last = path[-1] if path else -1
                size -= 1
            elif dead[place + size] or not (last < 0 or compatible(last, token)):
                size -= 1
            else:
                path.append(token)
                place, last, size = place + size, token, None
        return path

    def packed(self, word: str) -> bytes:
        """Token ids of a word as 32-bit integers."""
        return array("i", self.encode_word(word.encode().decode("latin-1"))).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; every match of the split pattern is encoded by itself."""
        return np.frombuffer(b"".join(self.words.all(self.split.findall(text))), np.int32)


def task_encoder(path: str, split: str = SPLIT) -> ByteEncoder:
    """The encoder of this Python worker, which keeps what it has seen from one task to the next."""
    return keep(__name__, path + split, lambda: ByteEncoder(path, split))


@lru_cache(1)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, and the start and length of each token in it."""
    ranks = read_ranks(path)
    sizes = np.zeros(1 + max(ranks.values()), np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8), np.cumsum(sizes) - sizes, sizes


def decode(ids: np.ndarray, path: str) -> np.ndarray:
    """The bytes that token ids stand for."""
    data, starts, sizes = token_bytes(path)
    size = sizes[ids]
    shift = starts[ids] - (np.cumsum(size) - size)
    return data[np.arange(size.sum()) + np.repeat(shift, size)]


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    split: str = SPLIT,
    id_col: str = "doc_id",
    text_col: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``, an array; with ``decoded`` also the bytes they decode to.

    A null or empty text has no ids. Special strings are ordinary text. Repeated
    rows stay repeated; other columns of ``docs`` are not read.
    """

    def make():
        encoder = task_encoder(ranks_file, split)

        def step(part: pa.RecordBatch) -> dict:
            coded = [encoder.encode(t) for t in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
            out = {"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(ends, np.concatenate(coded))}
            if decoded:
                out["decoded"] = pa.array([decode(ids, ranks_file).tobytes() for ids in coded], pa.binary())
            return out

        return step

    rows = id_and_text(docs, id_col, text_col)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return map_slices(rows, make, schema + ", decoded binary" * decoded)


def decode_documents(coded: DataFrame, ranks_file: str) -> DataFrame:
    """``coded`` documents with the bytes of their ``ids`` in ``decoded``."""

    def run(batches):
        for batch in batches:
            lists = (row.values for row in batch.column("ids"))
            decoded = [b"" if ids is None else decode(ids.to_numpy(), ranks_file).tobytes() for ids in lists]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return coded.mapInArrow(run, T.StructType([*coded.schema, T.StructField("decoded", T.BinaryType())]))


def round_trip_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the bytes they decode to."""
    coded = encode_documents(docs, ranks_file, decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
