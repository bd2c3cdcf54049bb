"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A feature is how often a character n-gram occurs in a text, on a logarithmic
scale, times its naive Bayes ratio: the logarithm of how much more of the toxic
than of the other training texts hold it. A logistic regression over the most
telling n-grams weighs these features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg.llm.texts import gram_hashes, id_and_text, map_slices, slices

GRAMS = (4, 5, 6)
# Labelled texts of each label that training takes at most, in expectation.
SAMPLE_PER_LABEL = 2_500
# N-grams that the model weighs, and how many training texts each must be in.
FEATURES = 1_024
LEAST_TEXTS = 4
FILTER_BITS = 20


def key_hits(texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, key and number of occurrences of each of the sorted n-gram hashes ``keys`` in ``texts``."""
    texts = [t.lower() for t in texts]
    bucket = np.uint64(64 - FILTER_BITS)
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[keys >> bucket] = True
    found = []
    for n in GRAMS:
        hashes, bounds = gram_hashes(texts, n)
        at = np.flatnonzero(maybe[hashes >> bucket])
        place = np.searchsorted(keys, hashes[at])
        same = keys[np.minimum(place, len(keys) - 1)] == hashes[at]
        at, place = at[same], place[same]
        text = np.searchsorted(bounds[:, 0], at, "right") - 1
        own = at < bounds[text, 1]
        found.append(text[own] * len(keys) + place[own])
    pairs, counts = np.unique(np.concatenate(found), return_counts=True)
    return pairs // len(keys), pairs % len(keys), counts


class ToxicityModel:
    """Weights of n-gram counts, with naive Bayes scaling folded in."""

    def __init__(self, keys: np.ndarray, ratios: np.ndarray, x: np.ndarray, y: np.ndarray, penalty: float = 1.0):
        """``x`` holds the count of each of ``keys`` per training text, ``y`` its labels."""
        self.keys = keys
        scaled = np.hstack([np.log1p(x) * ratios, np.ones((len(x), 1))])
        w = np.zeros(scaled.shape[1])
        ridge = np.full(len(w), penalty)
        ridge[-1] = 1e-6
        for _ in range(25):  # Newton steps of a ridge logistic regression
            p = 1 / (1 + np.exp(-np.clip(scaled @ w, -30, 30)))
            step = np.linalg.solve((scaled.T * (p * (1 - p) + 1e-6)) @ scaled + np.diag(ridge), scaled.T @ (y - p) - ridge * w)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        self.weights, self.bias = w[:-1] * ratios, w[-1]

    def score(self, texts: list[str]) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        if len(self.keys):
            text, key, counts = key_hits(texts, self.keys)
            np.add.at(total, text, self.weights[key] * np.log1p(counts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train on the documents that ``labels`` marks with 0 or 1.

    At most about ``SAMPLE_PER_LABEL`` texts of each label are used, chosen by
    a hash of their id. Null labels and ids are skipped.
    """
    named = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("y")).where("doc_id is not null and y in (0, 1)").distinct()
    sizes = {r["y"]: r["count"] for r in named.groupBy("y").count().collect()}
    share = F.when(F.col("y") == 1, SAMPLE_PER_LABEL / max(1, sizes.get(1, 0))).otherwise(SAMPLE_PER_LABEL / max(1, sizes.get(0, 0)))
    sample = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(sample), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1_000_000):
                y = part.column("y").to_numpy()
                grams = [([], []) for _ in (0, 1)]
                lowered = [t.lower() for t in part.column("text").to_pylist()]
                for n in GRAMS:
                    hashes, bounds = gram_hashes(lowered, n)
                    for (a, b), label in zip(bounds.tolist(), y.tolist()):
                        grams[label][0].append(np.unique(hashes[a:b]))
                keys, where = np.unique(np.concatenate([g for side in grams for g in side[0]]), return_inverse=True)
                toxic = np.arange(len(where)) >= sum(len(g) for g in grams[0][0])
                counts = [np.bincount(where[m], minlength=len(keys)) for m in (~toxic, toxic)]
                yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n0": counts[0], "n1": counts[1]})

    found = texts.mapInArrow(count, "key long, n0 long, n1 long").groupBy("key").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    total = sample.groupBy("y").count().collect()
    n0, n1 = (next((r["count"] for r in total if r["y"] == v), 0) for v in (0, 1))
    ratio = F.log((F.col("n1") + 1) / (n1 + 2)) - F.log((F.col("n0") + 1) / (n0 + 2))
    # How far the two shares differ, in standard errors.
    pooled = (F.col("n0") + F.col("n1") + 1) / (n0 + n1 + 2)
    telling = F.abs((F.col("n1") / max(1, n1) - F.col("n0") / max(1, n0)) / F.sqrt(pooled * F.greatest(1 - pooled, F.lit(1e-6))))
    best = found.where(F.col("n0") + F.col("n1") >= LEAST_TEXTS).select("key", ratio.alias("r"), telling.alias("t")).orderBy(F.desc("t"), "key").limit(FEATURES)
    chosen = sorted((r["key"] % 2**64, r["r"]) for r in best.collect())
    keys = np.array([k for k, _ in chosen], np.uint64)
    if not len(keys):
        return ToxicityModel(keys, np.zeros(0), np.zeros((n0 + n1, 0)), np.repeat([0.0, 1.0], [n0, n1]))

    def make():
        def step(part: pa.RecordBatch) -> dict:
            x = np.zeros((part.num_rows, len(keys)), np.uint32)
            text, key, counts = key_hits(part.column("text").to_pylist(), keys)
            x[text, key] = counts
            return {"y": part.column("y"), "x": pa.array([r.tobytes() for r in x], pa.binary())}

        return step

    rows = sorted(map(tuple, map_slices(texts, make, "y int, x binary").collect()))
    x = np.frombuffer(b"".join(r[1] for r in rows), np.uint32).reshape(len(rows), -1)
    return ToxicityModel(keys, np.array([r for _, r in chosen]), x, np.array([r[0] for r in rows], float))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) of every document.

    A null or empty text gets the score of a text without any telling n-gram.
    Repeated rows stay repeated; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most FEATURES weights

    def make():
        def step(part: pa.RecordBatch) -> dict:
            return {"doc_id": part.column("doc_id"), "score": pa.array(shared.value.score(part.column("text").to_pylist()))}

        return step

    rows = id_and_text(docs, id_col, text_col)
    return map_slices(rows, make, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
