"""Benchmark passages inside documents, exact or paraphrased, by latent semantic retrieval.

1. The benchmark is cut into passages. Their words are weighed by inverse
   document frequency over all documents, and a randomised singular value
   decomposition of the TF-IDF rows, computed in partial sums by the
   executors, gives a latent space. A space holds as many passages as it has
   dimensions, so a benchmark of more passages gets several, each over the words
   of its own passages.
2. Every document is read in overlapping windows of words. A window whose words
   weigh enough is placed in those spaces, and passages with a similar direction
   become candidates.
3. A candidate counts as a leak if the words around the window hold most of its
   answer, the words it ends with, without which a similar text gives nothing
   away, and most of the passage in order (longest common subsequence).

A large benchmark is handled in blocks of passages, each against all documents,
so what tasks receive stays bounded.
"""

from __future__ import annotations

import string
from collections import Counter
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userseg.llm.texts import id_and_text, map_slices

PASSAGE_WORDS = 60
# Windows are two steps long, so a stretch of one step is always inside some window.
STEP = 16
RANK = 256
BLOCK_ITEMS = 2_000
# Candidates: least part of the passage's vector in the window, and least cosine.
LEAST_PART, LEAST_COSINE = 0.35, 0.35
LEAST_COMMON, LEAST_ANSWER, ANSWER_WORDS = 0.8, 0.6, 5
NO_MARKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(NO_MARKS).split()


def common_words(passage: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, one machine step per word."""
    places: dict[int, int] = {}
    for i, w in enumerate(passage):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(passage)) - 1
    free = full
    for w in words:
        if hit := free & places.get(w, 0):
            free = ((free + hit) | (free - hit)) & full
    return len(passage) - free.bit_count()


def latent_space(rows: DataFrame, size: int, rank: int = RANK, rounds: int = 3) -> np.ndarray:
    """Leading right singular vectors of sparse ``rows`` (``ids``, ``weights``) with ``size`` columns.

    Randomised range finding: random directions are multiplied by the rows'
    Gram matrix and made orthogonal again. Each task adds up its own rows, so
    one matrix of bounded size comes back per task.
    """

    def gram(q: np.ndarray) -> np.ndarray:
        shared = rows.sparkSession.sparkContext.broadcast(q)

        def run(batches):
            total = np.zeros_like(shared.value)
            for batch in batches:
                for row in batch.to_pylist():
                    ids, weights = np.array(row["ids"], int), np.array(row["weights"])
                    total[ids] += np.outer(weights, weights @ shared.value[ids])
            yield pa.RecordBatch.from_pydict({"m": pa.array([total.tobytes()], pa.binary())})

        parts = rows.mapInArrow(run, "m binary").toLocalIterator()
        return reduce(np.add, (np.frombuffer(r["m"]).reshape(q.shape) for r in parts), np.zeros_like(q))

    q = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(size, rank))))[0]
    for _ in range(rounds):
        q = np.linalg.qr(gram(q))[0]
    return q @ np.linalg.eigh(q.T @ gram(q))[1]


class PassageIndex:
    """Passages of a benchmark block and their places in latent spaces."""

    def __init__(self, vocabulary: dict[bytes, int], weights: np.ndarray, passages: list[tuple]):
        self.vocabulary = vocabulary
        self.items = [item for item, _ in passages]
        self.passages = [words for _, words in passages]
        self.weights = weights
        self.answers = [set(p[-ANSWER_WORDS:]) for p in self.passages]
        # A passage longer than a window fills it only in part.
        self.fill = np.array([LEAST_PART * min(1, 2 * STEP / len(p)) for p in self.passages])
        self.spaces: list[tuple[np.ndarray, ...]] = []

    def add_space(self, spark: SparkSession, group: range) -> None:
        """Place a group of at most ``RANK`` passages in a space over their own words."""
        words = np.unique(np.concatenate([self.passages[p] for p in group]))
        number = np.full(len(self.vocabulary) + 1, len(words), np.int32)  # words of other groups share the last place
        number[words] = np.arange(len(words))
        counts = [Counter(number[self.passages[p]].tolist()) for p in group]
        weights = self.weights[words]
        norms = [np.sqrt(sum((n * weights[w]) ** 2 for w, n in c.items())) for c in counts]
        rows = [(list(c), [float(n * weights[w] / norm) for w, n in c.items()]) for c, norm in zip(counts, norms)]
        space = latent_space(spark.createDataFrame(rows, "ids array<int>, weights array<double>").coalesce(4), len(words))
        vectors = np.vstack([space * weights[:, None], np.zeros((1, space.shape[1]))]).astype(np.float32)
        places = np.array([vectors[number[self.passages[p]]].sum(0) for p in group])
        length = np.linalg.norm(places, axis=1)
        mass = np.append(weights**2, 0.0).astype(np.float32)
        self.spaces.append((number, mass, vectors, places / length[:, None], np.array(group), length * self.fill[group.start : group.stop]))

    def find(self, texts: list[str]) -> list[tuple[int, int, float]]:
        """Leaks as (text, passage, common share)."""
        none, number = len(self.vocabulary), self.vocabulary.get
        parts, first = [], [0]
        for text in texts:  # every text ends with an empty step, so no window spans two texts
            own = list(map(number, words_of(text), repeat(none)))
            parts.append(np.array(own + [none] * (STEP + -len(own) % STEP), np.int32))
            first.append(first[-1] + len(parts[-1]) // STEP)
        words = np.concatenate(parts)
        best: dict[tuple[int, int], float] = {}
        for number, weight, vectors, places, passages, least in self.spaces:
            steps = number[words].reshape(-1, STEP)
            mass = weight[steps].sum(1)
            mass = mass[:-1] + mass[1:]
            at = np.flatnonzero(mass >= least.min() ** 2)
            for i in range(0, len(at), 1_024):
                part = at[i : i + 1_024]
                found = vectors[steps[part]].sum(1) + vectors[steps[part + 1]].sum(1)
                along = found @ places.T
                near = (along >= least) & (along >= LEAST_COSINE * np.linalg.norm(found, axis=1)[:, None])
                for window, place in zip(*np.nonzero(near)):
                    passage, start = int(passages[place]), int(part[window]) * STEP
                    text = int(np.searchsorted(first, part[window], "right")) - 1
                    p, answer = self.passages[passage], self.answers[passage]
                    around = words[max(first[text] * STEP, start - len(p)) : min(first[text + 1] * STEP, start + 2 * STEP + len(p))].tolist()
                    if len(answer.intersection(around)) < LEAST_ANSWER * len(answer):
                        continue
                    share = common_words(p, around) / len(p)
                    if share >= LEAST_COMMON:
                        best[text, passage] = max(share, best.get((text, passage), 0))
        return [(text, passage, share) for (text, passage), share in best.items()]


def passages_of(item: str) -> list[list[bytes]]:
    """An item's words in passages of even length, at most ``PASSAGE_WORDS``."""
    words = words_of(item)
    parts = -(-len(words) // PASSAGE_WORDS)
    return [words[len(words) * i // parts : len(words) * (i + 1) // parts] for i in range(parts)]


def index(texts: DataFrame, items: list[tuple]) -> PassageIndex | None:
    """Weigh and place the passages of one block of ``(item_id, text)``; None without any words."""
    passages = [(key, p) for key, text in items for p in passages_of(text or "")]
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, p in passages for w in p}))}
    if not vocabulary:
        return None
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def make():
        known = shared.value

        def step(part: pa.RecordBatch) -> dict:
            counts = Counter({-1: part.num_rows})  # -1 counts the texts themselves
            for text in part.column("text").to_pylist():
                counts.update(map(known.__getitem__, known.keys() & set(words_of(text))))
            return {"word": pa.array(counts.keys(), pa.int32()), "n": pa.array(counts.values(), pa.int64())}

        return step

    found = dict(map(tuple, map_slices(texts, make, "word int, n long").groupBy("word").agg(F.sum("n")).collect()))
    seen = np.array([found.get(w, 0) for w in range(len(vocabulary))])
    # Squared, so that a few rare words outweigh many common ones.
    weights = np.log((found.get(-1, 0) + 2) / (seen + 1)) ** 2
    ready = PassageIndex(vocabulary, weights, [(key, [vocabulary[w] for w in p]) for key, p in passages])
    for start in range(0, len(passages), RANK):
        ready.add_space(spark, range(start, min(start + RANK, len(passages))))
    return ready


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Documents that hold a benchmark passage, exactly or paraphrased.

    Returns one row per document and item: ``doc_id``, ``item_id`` and
    ``common``, the share of the passage's words found in order. Of an item
    longer than ``PASSAGE_WORDS`` words, one passage is enough. Null or empty
    documents and items match nothing; a repeated document row repeats its
    leaks. Other columns of both tables are not read.
    """
    texts = id_and_text(docs, id_col, text_col)
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col("text")).distinct()
    key, item = (df.schema[c].dataType.simpleString() for df, c in ((texts, "doc_id"), (items, "item_id")))
    schema = f"doc_id {key}, item_id {item}, common double"
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        ready = index(texts.select("text"), [tuple(r) for r in rows])
        if ready is None:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(ready)

        def make(shared=shared):
            own = shared.value

            def step(part: pa.RecordBatch) -> dict:
                best: dict[tuple, float] = {}
                for text, passage, common in own.find(part.column("text").to_pylist()):
                    pair = text, own.items[passage]
                    best[pair] = max(common, best.get(pair, 0))
                keys = part.column("doc_id").take(pa.array([t for t, _ in best], pa.int64()))
                return {"doc_id": keys, "item_id": pa.array([i for _, i in best], ITEM_TYPES.get(item)), "common": pa.array(best.values(), pa.float64())}

            return step

        found.append(map_slices(texts, make, schema))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


ITEM_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
