"""Importance resampling against plain counting."""

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from userseg.llm import queries, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text, longest, count):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(g.encode()) % count for g in grams]


def expected(docs, targets, longest=1, count=10_000, least=20):
    own = {i: buckets_of(t, longest, count) for i, t in docs}
    s, t = Counter(b for _, bs in own.values() for b in bs), Counter(b for x in targets for b in buckets_of(x, longest, count)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + count) / ((s[b] + 1) * (t.total() + count)))) for b in range(count)]
    rows, order = {}, []
    for i, (words, bs) in own.items():
        weight = sum(gain[b] for b in bs) // len(bs) if bs else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(bs), weight, score, None]
        order += [(-score, i)] if words >= least else []
    for rank, (_, i) in enumerate(sorted(order)[: 10 * len(order) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_plain_counting(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    docs = pq.read_table(f"{base}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    targets = pq.read_table(f"{base}/benchmark.parquet").column("text").to_pylist()
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.resampled_documents(spark, base).collect()}
    assert got == expected([(d["doc_id"], d["text"]) for d in docs], targets)


def test_longer_runs_of_words_and_odd_texts(spark):
    rnd = random.Random(3)
    texts = [" ".join(rnd.choices(["red", "Blue", "gré", "x1", "--", "a,b"], k=rnd.randint(0, 60))) for _ in range(120)]
    texts += [None, "", "?!", texts[0], texts[0]]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    target = spark.createDataFrame([("red blue x1",), (None,)], "text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in resampling.resample(df, target, longest=3, buckets=500).collect()}
    assert got == expected(list(enumerate(texts)), ["red blue x1", None], longest=3, count=500)
    assert resampling.resample(df.limit(0), target).count() == 0
