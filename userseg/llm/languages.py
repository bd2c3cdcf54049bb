"""Language identification in two steps: the family first, then the language within it.

Both steps are votes of one-versus-one linear support vector machines over
hashed character n-grams. Machines between families see all their languages
together; machines within a family only have to tell its close relatives
apart. The models are trained on a bounded sample of labelled texts, whose
n-gram counts the executors compute; all machines are scored in one pass.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userseg.llm.memory import free_others
from userseg.llm.texts import gram_hashes, id_and_text, map_slices, slices

GRAMS = (1, 2, 3)
BUCKET_BITS = 12
# Labelled texts per language that training takes at most, in expectation.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"

# Language families by ISO 639-1 code; a code in none of them is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "indo-aryan": "hi ur bn pa gu mr ne si",
    "semitic": "ar he am mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def gram_rates(texts: list[str], weights: np.ndarray | None = None) -> np.ndarray:
    """Per text the share of its n-grams in every bucket, or those shares times ``weights``."""
    texts = [t.lower() for t in texts]
    size = 1 << BUCKET_BITS
    out = np.zeros((len(texts), size if weights is None else weights.shape[1]))
    for n in GRAMS:
        hashes, bounds = gram_hashes(texts, n)
        buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        for i, (a, b) in enumerate(bounds.tolist()):
            if b > a:
                counts = np.bincount(buckets[a:b], minlength=size)
                out[i] += (counts if weights is None else counts @ weights) / (b - a)
    return out


def train_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, for labels -1 and 1.

    Newton steps in the space of the examples: solve for the examples inside
    the margin until that set stays the same.
    """
    kernel = x @ x.T
    inside, beta = np.ones(len(y), bool), np.zeros(len(y))
    for _ in range(30):
        at = np.flatnonzero(inside)
        beta = np.zeros(len(y))
        beta[at] = np.linalg.solve(kernel[np.ix_(at, at)] + penalty * np.eye(len(at)), y[at])
        now = y * (kernel @ beta) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return x.T @ beta


class LanguageModel:
    """Pairwise machines between families and between the languages of each family."""

    def __init__(self, rates: np.ndarray, langs: list[str]):
        langs_of = np.array(langs, object)
        family = np.array([FAMILY_OF.get(c, c) for c in langs], object)
        self.families = {f: sorted(set(langs_of[family == f])) for f in sorted(set(family))}
        # Common n-grams would outweigh the rest: each bucket is centred and divided by its spread.
        self.centre = rates.mean(0) if len(rates) else np.zeros(1 << BUCKET_BITS)
        self.spread = np.sqrt(rates.var(0) + 1e-6) * np.sqrt(1 << BUCKET_BITS) if len(rates) else np.ones(1 << BUCKET_BITS)
        x = np.hstack([(rates - self.centre) / self.spread, np.ones((len(rates), 1))])
        self.pairs, columns = [], []
        for labels, names in [(family, list(self.families)), *((langs_of, v) for v in self.families.values())]:
            for a, b in combinations(names, 2):
                rows = (labels == a) | (labels == b)
                self.pairs.append((a, b))
                columns.append(train_svm(x[rows], np.where(labels[rows] == a, 1.0, -1.0)))
        machines = np.array(columns).reshape(-1, x.shape[1]).T
        self.weights = machines[:-1] / self.spread[:, None]
        self.bias = machines[-1] - self.centre @ self.weights

    def choose(self, names: list[str], margins: dict) -> tuple[str, float]:
        """The name with most won pairs, then the largest sum of margins, and its weakest margin."""
        def against(a: str) -> list[float]:
            return [margins[a, b] if (a, b) in margins else -margins[b, a] for b in names if b != a]

        best = max(names, key=lambda a: (sum(m > 0 for m in against(a)), sum(against(a))))
        return best, min(against(best), default=np.inf)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and a score from 0 to 1 for texts that have letters."""
        if not self.families:
            return [(UNKNOWN, 0.0)] * len(texts)
        out = []
        for row in (gram_rates(texts, self.weights) + self.bias).tolist():
            margins = dict(zip(self.pairs, row))
            family, sure = self.choose(list(self.families), margins)
            lang, surer = self.choose(self.families[family], margins)
            out.append((lang, float(1 / (1 + np.exp(-3 * min(sure, surer, 10))))))
        return out


def has_letters(text_col: str) -> Column:
    """Whether a text has any letter, without which it is in no language."""
    return F.col(text_col).rlike(r"\p{L}")


def train(docs: DataFrame, label_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Train on texts of ``docs`` with a label and letters, at most about ``SAMPLE_PER_LANGUAGE`` a language.

    Copies of a text count once, so they neither displace other texts nor add to the sample.
    """
    labelled = docs.where(F.col(label_col).isNotNull()).select(F.col(label_col).alias("lang"), F.col(text_col).alias("text")).where(has_letters("text"))
    texts = labelled.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.zeros((0, 1 << BUCKET_BITS)), [])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003

    def make():
        def step(part: pa.RecordBatch) -> dict:
            rates = gram_rates(part.column("text").to_pylist()).astype(np.float32)
            return {"lang": part.column("lang"), "rates": pa.array([r.tobytes() for r in rates], pa.binary())}

        return step

    sample = labelled.where(drawn).distinct()
    rows = sorted(map(tuple, map_slices(sample, make, "lang string, rates binary").collect()))
    rates = np.array([np.frombuffer(r[1], np.float32) for r in rows], float).reshape(-1, 1 << BUCKET_BITS)
    return LanguageModel(rates, [r[0] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    A text that is null or has no letters is ``und`` with score 0. Repeated
    rows stay repeated; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the number of languages only

    def make():
        def step(part: pa.RecordBatch) -> dict:
            found = iter(shared.value.predict([t for t, ok in zip(part.column("text").to_pylist(), part.column("letters").to_pylist()) if ok]))
            lang, score = zip(*(next(found) if ok else (UNKNOWN, 0.0) for ok in part.column("letters").to_pylist()))
            return {"doc_id": part.column("doc_id"), "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score, pa.float64())}

        return step

    rows = id_and_text(docs, id_col, text_col).withColumn("letters", has_letters("text"))
    return map_slices(rows, make, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def predicted(text_col: str, model: LanguageModel) -> Column:
    """The language of a text as a column: only the text goes to Python, the rest of its row stays in Spark."""

    @F.arrow_udf("string")
    def predict(texts: pa.Array) -> pa.Array:
        free_others(__name__)
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        return pa.array([lang for part in parts for lang, _ in model.predict(part.column(0).to_pylist())], pa.string())

    return F.when(has_letters(text_col), predict(F.when(has_letters(text_col), F.col(text_col)).otherwise(""))).otherwise(UNKNOWN)
