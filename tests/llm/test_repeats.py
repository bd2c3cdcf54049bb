"""Removal of repeated byte strings against a plain count of all of them."""

import random
from collections import Counter

import numpy as np

from userseg.llm import repeats
from userseg.llm.texts import documents


def plain(texts, length):
    """Per text the removed byte flags, by counting every string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(hash(d[i : i + length]) for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[hash(d[i : i + length])] > 1:
                gone[i : i + length] = b"\1" * length
        yield d, gone


def check(docs, length=repeats.LENGTH):
    rows = docs.select("doc_id", "text").collect()
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    removed = 0
    for row, (data, gone) in zip(rows, plain([r.text for r in rows], length)):
        found = got[row.doc_id]
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for a, b in zip(b"\0" + gone, gone) if b > a)
        assert (found.n_bytes, found.n_removed, found.n_spans, found.kept) == (len(data), sum(gone), spans, kept), row.doc_id
        removed += sum(gone)
    return removed


def test_documents(spark, sf001):
    assert check(documents(spark, sf001)) > 0


def test_made_up_texts(spark):
    rng = random.Random(3)

    def noise(n):
        return "".join(rng.choice("abcdeé ") for _ in range(n))

    shared, long = noise(400), noise(2000)
    texts = [None, "", "short", "short", "x" * 199, "y" * 200, "z" * 201, "ab" * 5000, "ab" * 150, long, long, long[:1000] + "!" + long[1000:]]
    texts += [noise(rng.randrange(300)) + shared[rng.randrange(150) : 400 - rng.randrange(150)] + noise(rng.randrange(300)) for _ in range(60)]
    texts += [long[a : a + rng.randrange(150, 500)] + noise(50) for a in range(0, 1500, 90)]
    texts += [noise(300_000) + long[300:900]]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int, gram int")
    assert check(docs) > 0
    assert check(docs.where("doc_id < 70"), 60) > 0
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    assert repeats.remove_repeats(docs.where("doc_id < 2")).count() == 2
    twice = repeats.remove_repeats(docs.where("doc_id = 9").union(docs.where("doc_id = 9"))).collect()
    assert [r.kept for r in twice] == [b"", b""]


def test_frequent_anchors_are_split(spark, monkeypatch):
    # Made-up texts: one passage in all of them, each time in other surroundings, and some copies.
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(700))
    texts = ["".join(rng.choice("stuvwxyz ") for _ in range(250)) + passage[rng.randrange(3) :] + str(rng.random()) * 9 for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:5])), "doc_id long, text string").repartition(4)
    gathered = []
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 5_000)
    assert check(docs) > 0
    spans = repeats.repeated_spans(docs.selectExpr("0L as place", "doc_id as row", "text"), repeats.LENGTH)
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 10**9)
    whole = repeats.repeated_spans(docs.selectExpr("0L as place", "doc_id as row", "text"), repeats.LENGTH)
    for first in (True, False):
        for found in (spans, whole):
            covered = {(r.row, i) for r in found.where(found["first"] == first).collect() for i in range(r.start, r.end)}
            gathered.append(covered)
    assert gathered[0] == gathered[1] and gathered[2] == gathered[3]


def later_cut(texts, length):
    """Texts by key without the strings that an earlier place holds, by looking at all of them in order."""
    seen, kept = set(), {}
    for key, data in sorted(texts.items()):
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        for i in [i for i in range(1, len(gone)) if gone[i] > gone[i - 1]]:
            for j in range(max(0, i - length), i):  # the first string overlaps its own copy
                if data[j : j + length] == data[i : i + length]:
                    gone[i : j + length] = bytes(j + length - i)
                    break
        kept[key] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


def test_passage_goes_even_if_its_surroundings_are_copied_later(spark):
    # Made-up texts: two share a passage, and each is copied whole.
    rng = random.Random(9)
    passage, *around = ("".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(5))
    texts = [around[0] + passage + around[1], around[2] + passage + around[3]]
    docs = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id long, text string")
    kept = {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(docs, first_by="doc_id").collect()}
    assert kept == {0: texts[0], 1: around[2] + around[3], 2: "", 3: ""}


def test_one_occurrence_stays(spark):
    # Made-up texts: passages shared in whole and in part, also within one text.
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(900))
    texts = [f"{rng.random()} " * 3 + passage[rng.randrange(300) : 900 - rng.randrange(300)] + f" {rng.random()}" * 3 for _ in range(30)]
    texts += [passage, passage, "tell " * 100 + passage + passage]
    docs = spark.createDataFrame([(90 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in repeats.remove_repeats(docs, first_by="doc_id").collect()}
    assert kept == later_cut({90 - i: t.encode() for i, t in enumerate(texts)}, repeats.LENGTH)
    assert sum(map(len, kept.values())) < 0.5 * sum(map(len, texts))


def test_maximal_repeats_hold_all_occurrences():
    rng = random.Random(8)
    for _ in range(200):
        data = bytes(rng.choice(b"abc") for _ in range(rng.randrange(2, 40)))
        starts = np.arange(len(data))
        array = repeats.SuffixArray(data, starts, np.full(len(data), len(data)))
        before = [data[i - 1] if i else -1 for i in array.order.tolist()]
        found = {data[array.order[a] :][:size]: sorted(array.order[a:b].tolist()) for size, a, b in repeats.maximal_repeats(array.common.tolist(), before, 2)}
        places = {}
        for i in range(len(data)):
            for j in range(i + 2, len(data) + 1):
                places.setdefault(data[i:j], []).append(i)
        expected = {}
        for string, at in places.items():
            left = {data[i - 1 : i] if i else None for i in at}
            right = {data[i + len(string) : i + len(string) + 1] for i in at}
            if len(at) > 1 and len(left) > 1 and len(right) > 1:
                expected[string] = at
        assert found == expected
