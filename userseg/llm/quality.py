"""Document quality from a weak-label model and a hashed linear scorer.

Several simple labellers vote good, bad or nothing on every text. No votes are
trusted in advance: expectation-maximisation over the counts of all vote
patterns estimates how often each labeller votes each way on good and on bad
texts. The resulting probability of each pattern labels a bounded sample, on
which a logistic scorer over hashed shape features is trained. The scorer judges
every text, also where the labellers disagree or stay silent.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg.llm.texts import code_points, id_and_text, map_slices

# Texts that the scorer is trained on at most, in expectation.
SAMPLE = 4_000
BUCKETS = 1_024
SHAPE = 5

# Kinds of characters: lower-case and uncased letters, capitals, digits, white space, prose punctuation, the rest.
LETTER, CAPITAL, DIGIT, SPACE, STOP, SYMBOL = range(6)


def kind(c: str) -> int:
    if c.isalpha():
        return CAPITAL if c.isupper() else LETTER
    return DIGIT if c.isdigit() else SPACE if c.isspace() else STOP if c in ".,;:?¿¡'\"()-–—“”‘’«»" else SYMBOL


KINDS = np.array([kind(chr(i)) for i in range(0x10000)], np.uint8)

# Measures of a text, and up to where each votes good and from where it votes bad. They overlap on
# purpose: what is wrong with a text should draw more than one complaint. Short texts draw few votes.
LABELLERS = {
    "symbols": (0.01, 0.06),  # share of characters outside letters, digits, spaces and prose punctuation
    "capitals": (0.15, 0.4),  # share of capitals among letters
    "echoes": (0.02, 0.15),  # share of words equal to the word before
    "repeated_words": (0.6, 0.85),  # share of words seen before, of texts with 50 words or more
    "repeated_lines": (0.1, 0.3),  # share of lines seen before, of texts with 4 lines or more
    "bare_words": (0.1, 0.3),  # share of space-separated items without a letter, of 20 or more
    "symbol_runs": (0.05, 0.2),  # doubled symbols for each word
}


def measure(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per text the measures of ``LABELLERS`` (NaN: too short to tell) and its hashed shape features."""
    codes, starts = code_points([t + " " * SHAPE for t in texts])
    kinds = KINDS[np.minimum(codes, 0xFFFF)].astype(np.int64)
    shapes = np.zeros(max(0, len(kinds) - SHAPE + 1), np.int64)
    for i in range(SHAPE):
        shapes = shapes * 6 + kinds[i : i + len(shapes)]
    shapes = shapes * 40_503 % 65_521 % BUCKETS
    measures, features = np.full((len(texts), len(LABELLERS)), np.nan), np.zeros((len(texts), BUCKETS), np.float32)
    for i, text in enumerate(texts):
        a, b = starts[i], starts[i + 1] - SHAPE
        words, lines = text.split(), text.splitlines()
        if not words:
            continue
        count = np.bincount(kinds[a:b], minlength=6)
        if b - a >= 100:
            measures[i, 0] = count[SYMBOL] / (b - a)
        if count[LETTER] + count[CAPITAL] >= 20:
            measures[i, 1] = count[CAPITAL] / (count[LETTER] + count[CAPITAL])
        measures[i, 2] = sum(map(eq, words, words[1:])) / len(words)
        if len(words) >= 50:
            # The first 50 words of each stretch of text, averaged, so that long texts are not judged by their length.
            measures[i, 3] = np.mean([1 - len(set(words[j : j + 50])) / 50 for j in range(0, len(words) - 49, 50)])
        if len(lines) >= 4:
            measures[i, 4] = 1 - len(set(lines)) / len(lines)
        if len(words) >= 20:
            measures[i, 5] = sum(not (w[0].isalpha() or any(map(str.isalpha, w))) for w in words) / len(words)
        symbols = kinds[a:b] == SYMBOL
        measures[i, 6] = (symbols[1:] & symbols[:-1]).sum() / len(words)
        features[i] = np.bincount(shapes[a:b], minlength=BUCKETS) / (b - a)
        for j, value in enumerate(measures[i]):  # each measure also adds one feature for its tenth
            if value == value:
                features[i, (j * 11 + min(10, int(10 * value))) * 7_919 % BUCKETS] += 0.3
    return measures, features


def votes(measures: np.ndarray) -> np.ndarray:
    """1 good, -1 bad, 0 no vote."""
    good, bad = np.array(list(LABELLERS.values())).T
    return np.where(measures <= good, 1, np.where(measures >= bad, -1, 0))


class WeakLabels:
    """Probability that a text is good given the votes on it."""

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, rounds: int = 200):
        """``patterns`` holds the distinct rows of votes, ``counts`` how many texts have each."""
        seen = np.stack([patterns == v for v in (-1, 0, 1)], 2).astype(float)
        good = np.where((patterns == -1).any(1), 0.1, 0.9)  # one complaint is the first guess of a bad text
        for _ in range(rounds):
            rates, prior = [], []
            for share in (1 - good, good):
                weight = share * counts
                prior.append(weight.sum() + 1)
                rates.append(((weight[:, None, None] * seen).sum(0) + 0.5) / (weight.sum() + 1.5))
            self.rates, self.prior = np.array(rates), np.array(prior) / sum(prior)
            new = self.probability(patterns)
            if np.abs(new - good).max(initial=0) < 1e-9:
                break
            good = new

    def probability(self, patterns: np.ndarray) -> np.ndarray:
        at = np.arange(patterns.shape[1])
        bad, good = (np.log(p) + np.log(r[at, patterns + 1]).sum(1) for p, r in zip(self.prior, self.rates))
        return 1 / (1 + np.exp(np.clip(bad - good, -30, 30)))

    def accuracies(self) -> dict[str, float]:
        """Share of each labeller's votes that are right, as estimated."""
        right = self.prior[0] * self.rates[0, :, 0] + self.prior[1] * self.rates[1, :, 2]
        wrong = self.prior[0] * self.rates[0, :, 2] + self.prior[1] * self.rates[1, :, 0]
        return dict(zip(LABELLERS, (right / (right + wrong)).tolist()))


def fit_scorer(x: np.ndarray, y: np.ndarray, penalty: float = 0.02) -> np.ndarray:
    """Logistic regression for labels that are probabilities; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def train(docs: DataFrame, text_col: str = "text") -> tuple[WeakLabels, np.ndarray]:
    """Estimate the labellers over all documents and train the scorer on a bounded sample."""
    texts = docs.select(F.col(text_col).alias("text")).where(F.trim("text") != "")

    def make_votes():
        def step(part: pa.RecordBatch) -> dict:
            rows, counts = np.unique(votes(measure(part.column("text").to_pylist())[0]), axis=0, return_counts=True)
            return {"votes": pa.array(rows.tolist(), pa.list_(pa.int32())), "n": pa.array(counts)}

        return step

    # At most 3 ** len(LABELLERS) rows come back, whatever the number of documents.
    found = map_slices(texts, make_votes, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect()
    patterns = np.array([r["votes"] for r in found], int).reshape(-1, len(LABELLERS))
    counts = np.array([r["n"] for r in found], float)
    weak = WeakLabels(patterns, counts)

    def make_features():
        def step(part: pa.RecordBatch) -> dict:
            measures, features = measure(part.column("text").to_pylist())
            return {"y": pa.array(weak.probability(votes(measures))), "x": pa.array([f.tobytes() for f in features], pa.binary())}

        return step

    # Copies count once, so they do not displace other texts.
    different = texts.select(F.xxhash64("text")).distinct().count()
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < min(1.0, SAMPLE / max(1, different)) * 1_000_003)
    rows = sorted(map(tuple, map_slices(drawn.distinct(), make_features, "y double, x binary").collect()))
    x = np.frombuffer(b"".join(r[1] for r in rows), np.float32).reshape(-1, BUCKETS)
    return weak, fit_scorer(x, np.array([r[0] for r in rows]))


def score(docs: DataFrame, model: tuple[WeakLabels, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every document.

    Returns ``doc_id``, ``weak_label`` (probability of a good text by the
    votes), ``score`` (by the scorer, 0 to 1) and ``keep`` (``score`` of 0.5 or
    more). A text that is null, empty or white space gets 0 and is not kept.
    Repeated rows stay repeated; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS weights and one table per labeller

    def make():
        weak, weights = shared.value

        def step(part: pa.RecordBatch) -> dict:
            texts = part.column("text").to_pylist()
            measures, features = measure(texts)
            some = np.array([not t.isspace() and t != "" for t in texts])
            points = 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
            return {"doc_id": part.column("doc_id"), "weak_label": pa.array(weak.probability(votes(measures)) * some), "score": pa.array(points * some)}

        return step

    rows = id_and_text(docs, id_col, text_col)
    scored = map_slices(rows, make, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, weak_label double, score double")
    return scored.withColumn("keep", F.col("score") >= 0.5)
