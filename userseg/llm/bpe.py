"""Byte-pair encoding: merge tables, exact merging, and encoding by speculation.

A word is first cut greedily into its longest matching vocabulary entries.
A cut into tokens is the true encoding exactly when every two neighbours
encode, on their own, to themselves. That is tested for all neighbouring
pairs of a slice of text at once by undoing the merges that built them, and
only the words with a failing pair go through exact merging.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg.llm.memory import Memory, keep
from userseg.llm.texts import id_and_text, map_slices

# Distinct pieces of text whose encodings a Python worker remembers at least.
MAX_CACHED_WORDS = 300_000
# Bytes of text encoded at once; the pieces and tokens of such a slice are Python objects of many times its size.
ENCODED_BYTES = 1_000_000

# Letters up to which a word is merged without a heap.
SHORT = 40


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte value."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """Vocabulary and ranked merges of a tokenizer file, with exact merging."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.added.items()}
        self.merges = {}
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            self.merges[self.vocab[a], self.vocab[b]] = (rank, self.vocab[a + b])
        self.width = 1 + max(self.names)
        pairs, results = np.array(list(self.merges)), np.array(list(self.merges.values()))
        keys = pairs[:, 0] * self.width + pairs[:, 1]
        order = np.argsort(keys)
        self.pairs, self.pair_ranks = keys[order], results[order, 0]
        # Per token the rank of the merge that makes it (-1 for a letter) and the two tokens it joins.
        self.made, self.halves = np.full(self.width, -1), np.zeros((self.width, 2), np.int64)
        self.made[results[::-1, 1]], self.halves[results[::-1, 1]] = results[::-1, 0], pairs[::-1]
        self.built = list(zip(self.made.tolist(), *self.halves.T.tolist()))
        # Tokens whose own text encodes to them: nothing joins their halves, or the halves' parts, earlier.
        self.whole = np.ones(self.width, bool)
        tokens = results[np.argsort(results[:, 0]), 1]
        apart = self.apart(*self.halves[tokens].T, self.made[tokens])
        for token, (left, right), fits in zip(tokens.tolist(), self.halves[tokens].tolist(), apart.tolist()):
            self.whole[token] = fits and self.whole[left] and self.whole[right]
        self.letters = byte_letters()
        self.table = dict(enumerate(self.letters))

    def symbols(self, word: str) -> list[int]:
        """Ids of the single letters of ``word``; a word end is part of its last letter."""
        end = self.suffix if self.suffix and word.endswith(self.suffix) else ""
        body = word[: len(word) - len(end)]
        return [self.vocab[c] for c in body[:-1]] + [self.vocab[body[-1] + end]]

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the best-ranked merge, leftmost first, until none applies; n log n in the length."""
        if len(ids) <= SHORT:
            return self.merge_short(ids)
        n, merges = len(ids), self.merges
        ids, nxt, prev = list(ids), list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*m, i) for i in range(n - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heap = [(rank, i, new) for rank, new, i in heap]
        heapq.heapify(heap)
        while heap:
            rank, i, new = heapq.heappop(heap)
            j = nxt[i]
            if ids[i] < 0 or j >= n or merges.get((ids[i], ids[j])) != (rank, new):
                continue
            ids[i], ids[j], nxt[i] = new, -1, nxt[j]
            if nxt[i] < n:
                prev[nxt[i]] = i
                if m := merges.get((new, ids[nxt[i]])):
                    heapq.heappush(heap, (m[0], i, m[1]))
            if prev[i] >= 0 and (m := merges.get((ids[prev[i]], new))):
                heapq.heappush(heap, (m[0], prev[i], m[1]))
        return [x for x in ids if x >= 0]

    def merge_short(self, ids: list[int]) -> list[int]:
        """``merge`` for few letters, for which searching all ranks is quicker than a heap."""
        find, none = self.merges.get, (len(self.merges), -1)
        ids = list(ids)
        found = [find(pair, none) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) is not none:
            i = found.index(best)
            ids[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = find((ids[i - 1], ids[i]), none)
            if i < len(found):
                found[i] = find((ids[i], ids[i + 1]), none)
        return ids

    def compatible(self, a: int, b: int) -> bool:
        """``compatible_pairs`` for a single pair."""
        if not (self.whole[a] and self.whole[b]):
            return False
        limit = len(self.merges)
        while (joined := self.merges.get((a, b))) is None or joined[0] >= limit:
            (made_a, _, right), (made_b, left, _) = self.built[a], self.built[b]
            if made_a > made_b:
                limit, a = made_a, right
            elif made_b >= 0:
                limit, b = made_b + 1, left
            else:
                return True
        return False

    def compatible_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens encodes, on its own, to itself."""
        return self.whole[a] & self.whole[b] & self.apart(a, b, np.full(len(a), len(self.merges)))

    def apart(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether no merge ranked below ``limit`` joins the tokens ``a`` and ``b`` while they are built.

        The merges that built the two tokens are undone, latest first. A merge
        across the border that ranks before the one just undone would have come first;
        of equal merges the left one does.
        """
        good, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            pairs = a * self.width + b
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            joined = (self.pairs[at] == pairs) & (self.pair_ranks[at] < limit)
            good[live[joined]] = False
            more = ~joined & (np.maximum(self.made[a], self.made[b]) >= 0)
            live, a, b = live[more], a[more], b[more]
            left = self.made[a] > self.made[b]
            limit = np.where(left, self.made[a], self.made[b] + 1)
            a, b = np.where(left, self.halves[a, 1], a), np.where(left, b, self.halves[b, 0])
        return good


class SpeculativeEncoder:
    """Encodes lower-cased words with word ends, remembering what it has seen."""

    # Words of the vocabulary's own split: contractions, letter runs, single digits, other runs.
    WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

    def __init__(self, path: str):
        self.bpe = Merges(path)
        self.longest = max(map(len, self.bpe.vocab))
        self.entries = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.bpe.vocab:
            self.entries.add_word(token)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.bpe.added)) + ")") if self.bpe.added else None
        self.words = Memory(self.word_texts, MAX_CACHED_WORDS)
        self.seen = Memory(self.encode_pieces, MAX_CACHED_WORDS)

    def greedy(self, word: str) -> list[int]:
        """Longest vocabulary entry first, from the left; the last one holds the word end."""
        find, reach, longest = self.bpe.vocab.get, self.entries.longest_prefix, self.longest
        whole, n, i, out = word + self.bpe.suffix, len(word), 0, []
        while i < n:
            token, j = None, i + reach(whole[i : i + longest])
            if j >= n:
                token, j = find(whole[i:]), n
            if token is None:
                j = min(j, max(n - 1, i + 1))
                while (token := find(word[i:j])) is None:
                    j -= 1
            out.append(token)
            i = j
        return out

    def failing(self, tokens: np.ndarray, word_of: np.ndarray) -> np.ndarray:
        """Words in which some neighbouring pair of tokens does not encode to itself."""
        inner = word_of[1:] == word_of[:-1]
        fits = self.bpe.compatible_pairs(tokens[:-1][inner], tokens[1:][inner])
        return np.unique(word_of[1:][inner][~fits])

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of distinct words given in byte letters, without their word end."""
        guesses = [self.greedy(w) for w in words]
        if not guesses:
            return guesses
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        tokens = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
        for i in self.failing(tokens, np.repeat(np.arange(len(words)), sizes)).tolist():
            guesses[i] = self.bpe.merge(self.bpe.symbols(words[i] + self.bpe.suffix))
        return guesses

    def split(self, piece: str) -> list[str]:
        """Words of a piece of text after normalisation, in byte letters."""
        if not piece.isascii():
            piece = unicodedata.normalize("NFC", piece)
            if "Σ" in piece:  # letters are lower-cased one by one, without a rule for word ends
                piece = piece.replace("Σ", "σ")
            return [w.encode().decode("latin-1").translate(self.bpe.table) for w in self.WORD.findall(piece.lower())]
        words = self.WORD.findall(piece.lower())
        return words if piece.isprintable() else [w.translate(self.bpe.table) for w in words]

    def word_texts(self, words: list[str]) -> list[tuple[str, str]]:
        """Ids and decoded text of distinct words."""
        names = self.bpe.names
        return [(" ".join(map(str, ts)), " ".join([names[t] for t in ts])) for ts in self.encode_words(words)]

    def encode_pieces(self, pieces: list[str]) -> list[tuple[str, str]]:
        """Ids and decoded text of distinct pieces; words that several of them share are encoded once."""
        added = self.bpe.added
        split = [[] if p in added else self.split(p) for p in pieces]
        words = list({w for ws in split for w in ws})
        coded = dict(zip(words, self.words.all(words)))
        out = []
        for piece, ws in zip(pieces, split):
            if len(ws) == 1:
                out.append(coded[ws[0]])
            elif ws:
                out.append(tuple(map(" ".join, zip(*(coded[w] for w in ws)))))
            else:
                out.append((str(added[piece]), piece) if piece in added else ("", ""))
        return out

    def parts(self, text: str) -> list[str]:
        """Pieces of a text that encode independently: between spaces, and special strings by themselves."""
        if self.special and self.special.search(text):
            return [p for i, s in enumerate(self.special.split(text)) for p in ([s] if i % 2 else s.replace("\n", " ").split(" "))]
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Per text: number of tokens, ids joined by spaces, decoded text."""
        parts = [self.parts(t) for t in texts]
        coded = iter(self.seen.all([p for ps in parts for p in ps]))
        out = []
        for ps in parts:
            rows = [r for r in islice(coded, len(ps)) if r[0]]
            ids = " ".join([r[0] for r in rows])
            out.append((ids.count(" ") + 1 if ids else 0, ids, " ".join([r[1] for r in rows])))
        return out


def task_encoder(path: str) -> SpeculativeEncoder:
    """The encoder of this Python worker, which keeps what it has seen from one task to the next."""
    return keep(__name__, path, lambda: SpeculativeEncoder(path))


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids and decoded text of every document.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by one space)
    and ``decoded`` (the tokens' strings joined by one space, as a vocabulary
    without a decoder gives them). A null or empty text has no tokens and
    two empty strings. Repeated rows stay repeated; other columns of ``docs``
    are not read.
    """

    def make():
        encoder = task_encoder(tokenizer_file)

        def step(part: pa.RecordBatch) -> dict:
            n, ids, decoded = zip(*encoder.encode(part.column("text").to_pylist()))
            return {
                "doc_id": part.column("doc_id"),
                "n_tokens": pa.array(n, pa.int64()),
                "ids": pa.array(ids, pa.string()),
                "decoded": pa.array(decoded, pa.string()),
            }

        return step

    rows = id_and_text(docs, id_col, text_col)
    return map_slices(rows, make, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids string, decoded string", ENCODED_BYTES)


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: number of tokens and SHA-256 of its ids and of its decoded text."""
    coded = encode_documents(docs, tokenizer_file)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
