"""Token counts by a compiled finite-state transducer.

Byte-pair encoding of a piece of text is turned into a deterministic
transducer over bytes. Its state after a prefix is what later bytes can still
depend on: the longest end of the prefix that begins some token, and the last
token and relative token count at each position inside that end. A transition
is annotated with the change in the number of tokens. States and transitions
are compiled when first reached and reused from then on.

A text is cut into chunks. Each chunk is summarised by what it does to the
machine: from the open piece carried in to the open piece carried out and the
tokens counted on the way. Since a piece that closes resets the machine, three
values state that map for every possible entry. Maps compose associatively,
so a prefix scan over the chunks gives the count of the whole text, and no
step holds more than a chunk's pieces however long the text is.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg.llm.bpe import MAX_CACHED_WORDS, Merges
from userseg.llm.texts import id_and_text, map_slices

CHUNK_CHARS = 65_536
# Compiled transitions a task keeps before it starts afresh.
MAX_TRANSITIONS = 400_000


class Transducer:
    """Counts the tokens of a piece, one byte at a time."""

    def __init__(self, bpe: Merges):
        self.bpe = bpe
        self.begins = {t[:n] for t in bpe.vocab for n in range(1, len(t))}
        self.reset()

    def reset(self) -> None:
        # A state: open end of the prefix, last token at each position from its start on, counts relative to now.
        self.states: list[tuple[str, tuple, tuple]] = [("", (None,), (0,))]
        self.numbers = {self.states[0]: 0}
        self.arcs: dict[tuple[int, str], tuple[int, int]] = {}

    def compile(self, state: int, letter: str) -> tuple[int, int]:
        """The transition from ``state`` on ``letter``: next state and change in the token count."""
        end, lasts, counts = self.states[state]
        grown = end + letter
        for at in range(len(grown)):
            token = self.bpe.vocab.get(grown[at:])
            if token is not None and (lasts[at] is None or self.bpe.compatible(lasts[at], token)):
                break
        change = counts[at] + 1
        lasts, counts = (*lasts, token), (*(c - change for c in counts), 0)
        cut = 0
        while cut < len(grown) and grown[cut:] not in self.begins:
            cut += 1
        new = (grown[cut:], lasts[cut:], counts[cut:])
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        self.arcs[state, letter] = number, change
        return number, change

    def count(self, piece: str) -> int:
        """Tokens of a piece given in byte letters."""
        if len(self.arcs) > MAX_TRANSITIONS:
            self.reset()
        state, total, arcs = 0, 0, self.arcs
        for letter in piece:
            state, change = arcs.get((state, letter)) or self.compile(state, letter)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk does: ``head`` finishes the piece carried in, ``count`` is for closed pieces, ``tail`` stays open.

    ``closes`` is false where no piece is sure to end in the chunk; then all of it is ``head``.
    """

    head: str
    count: int
    tail: str
    closes: bool


class TokenCounter:
    """Token counts of whole texts for a byte-level vocabulary with optional leading spaces."""

    PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
    # A single space between other characters: a piece always begins there.
    CUT = regex.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")
    SPACES = regex.compile(r"[\s\x1c-\x1f]{2}")

    def __init__(self, path: str):
        self.machine = Transducer(Merges(path))
        added = self.machine.bpe.added
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> list[str]:
        """Cut at single spaces; a cut's space is dropped and belongs to the part after it."""
        return self.CUT.split(text) if self.SPACES.search(text) else text.split(" ")

    def count_part(self, part: str) -> int:
        """Tokens of a part that begins and ends with a piece; short parts are remembered."""
        n = self.known.get(part)
        if n is None:
            table, count = self.machine.bpe.table, self.machine.count
            n = sum([count(p.encode().decode("latin-1").translate(table)) for p in self.PIECE.findall(part)])
            if len(part) <= 64:
                if len(self.known) >= 2 * MAX_CACHED_WORDS:
                    self.known.clear()
                self.known[part] = n
        return n

    def chunk_map(self, chunk: str) -> ChunkMap:
        parts = self.pieces(chunk)
        if len(parts) < 3:
            return ChunkMap(chunk, 0, "", False)
        known, count = self.known, self.count_part
        total = 0
        for part in parts[1:-1]:
            part = " " + part
            n = known.get(part)
            total += count(part) if n is None else n
        return ChunkMap(parts[0], total, " " + parts[-1], True)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks that follow each other."""
        if not a.closes:
            return self.chunk_map(a.head + b.head) if not b.closes else ChunkMap(a.head + b.head, b.count, b.tail, True)
        if not b.closes:
            return ChunkMap(a.head, a.count, a.tail + b.head, True)
        return ChunkMap(a.head, a.count + self.count_part(a.tail + b.head) + b.count, b.tail, True)

    def count(self, text: str) -> int:
        if self.special and self.special.search(text):
            return len(self.special.findall(text)) + sum(map(self.count, self.special.split(text)))
        maps = [self.chunk_map(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [reduce(self.compose, maps[i : i + 2]) for i in range(0, len(maps), 2)]
        return sum(self.count_part(m.head) + m.count + self.count_part(m.tail) for m in maps)


@lru_cache(1)
def task_counter(path: str) -> TokenCounter:
    """The counter of this Python worker, which keeps its transducer and counts from one task to the next."""
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every document under a byte-level vocabulary.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). A null or empty text has 0 bytes and 0
    tokens. A special token's string inside a text counts as that one token.
    Repeated rows stay repeated; other columns of ``docs`` are not read.
    """

    def make():
        counter = task_counter(tokenizer_file)

        def step(part: pa.RecordBatch) -> dict:
            counts = [counter.count(t) for t in part.column("text").to_pylist()]
            return {"doc_id": part.column("doc_id"), "n_bytes": part.column("n_bytes"), "n_tokens": pa.array(counts, pa.int64())}

        return step

    rows = id_and_text(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = map_slices(rows, make, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
