"""SimHash groups and threshold sketches against brute force."""

import hashlib
import itertools
import random
import re

import numpy as np
import xxhash

from userseg.llm import simhash, sketches
from userseg.llm.components import connected_components
from userseg.llm.texts import documents


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest reachable key of each key, by comparing all pairs of distinct fingerprints."""
    distinct = sorted(set(prints.values()))
    parent = {f: f for f in distinct}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for a, b in itertools.combinations(distinct, 2):
        if (a ^ b).bit_count() <= 2:
            parent[root(a)] = root(b)
    first = {}
    for key, f in sorted(prints.items()):
        first.setdefault(root(f), key)
    return {key: first[root(f)] for key, f in prints.items()}


def check(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    prints = {k: plain_simhash(t) for k, t in texts.items()}
    got = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    expected = groups(prints)
    assert got.keys() == texts.keys()
    for key in texts:
        assert got[key].fingerprint == f"{prints[key]:016x}"
        assert got[key].component_id == expected[key]
    return expected


def test_near_copies_equal_brute_force(spark, sf001):
    check(documents(spark, sf001))


def test_near_copies_odd_rows(spark):
    # Made-up texts: nothing, one word, other white space, chains of small edits, copies.
    rng = random.Random(1)
    base = [rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(40)) for _ in range(900)]
    texts = [None, "", " \n", "One", "ONE", "a b", "x y z", " ".join(base), " ".join(base).upper()]
    for i in range(40):
        base[rng.randrange(len(base))] = f"edit{i}"
        texts.append(" ".join(base))
    docs = spark.createDataFrame([(100 - i, t, "f") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    assert len(set(check(docs).values())) < len(texts) - 10
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_every_pair_within_two_bits_shares_a_mask():
    for i, j in itertools.product(range(64), repeat=2):
        difference = simhash.signed(1 << i | 1 << j)
        assert any(difference & mask == 0 for mask in simhash.MASKS)


def test_connected_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    parent = {x: x for e in edges for x in e}
    for _ in parent:
        for a, b in edges:
            parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: parent[x] for e in edges if e[0] != e[1] for x in e}


def neighbours(texts):
    """Key, edited text and next text in the order of descending keys."""
    keys = sorted(texts, reverse=True)
    for key, after in zip(keys, keys[1:] + keys[:1]):
        old, new = texts[key] or "", texts[after] or ""
        half = len(old) // 2
        yield key, old, old[: len(old) - half] + new[:half], new


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches(spark, sf001):
    docs = documents(spark, sf001)
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r for r in sketches.fingerprint_neighbours(docs).collect()}
    assert len(got) == len(texts)
    errors = []
    for key, old, edited, new in neighbours(texts):
        row = got[key]
        assert row.n_chars == len(old) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == sketches.as_text(sketches.sketch(old))
        a, b = shingles(old), shingles(edited)
        if min(len(a), len(b)) > 300:
            errors.append(row.near_edited - len(a & b) / min(len(a), len(b)))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1


def test_sketches_odd_rows(spark):
    texts = {1: None, 2: "", 3: "one", 5: "one", 8: "é" * 5, 9: "a b c d e f g h " * 5000, 12: "x y"}
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in texts.items()], "doc_id long, text string, near_next double")
    got = {r.doc_id: r for r in sketches.fingerprint_neighbours(docs).collect()}
    assert len(got) == len(texts)
    for key, old, edited, new in neighbours(texts):
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[5].near_next == 1.0 and got[2].near_next == 1.0
    assert sketches.fingerprint_neighbours(docs.where("doc_id = 3")).first().near_next == 1.0
    assert sketches.fingerprint_neighbours(docs.limit(0)).count() == 0
    twice = docs.union(docs).union(spark.createDataFrame([(None, "a", 0.0)], docs.schema))
    assert sketches.fingerprint_neighbours(twice).count() == 2 * len(texts) + 1
    a, b = sketches.sketch("one two three four five six " * 3), sketches.sketch("seven eight nine ten eleven " * 3)
    assert set(sketches.merge(a, b)) == set(a) | set(b)


def test_short_texts_are_found_in_longer_ones():
    rng = random.Random(4)
    words = [f"w{rng.randrange(5000)}" for _ in range(20_000)]
    for size, least in ((10, 0.95), (20, 0.999)):
        found = []
        for at in range(0, 19_000, 40):
            longer, part = (sketches.sketch(" ".join(words[at : at + n])) for n in (400, size))
            found.append(sketches.containment(part, longer) > 0)
        assert np.mean(found) >= least


def test_merged_sketches_follow_the_threshold():
    """A hash kept only because its text had no smaller one goes when the other text has some."""
    for i in range(300):
        one, other = (sketches.sketch(f"word{i}{side} of five made up") for side in "ab")
        merged, least = sketches.merge(one, other), min(one[0], other[0])
        limit = max(least, sketches.KEPT * 2**32)
        assert merged.tolist() == sorted({int(h) for h in (one[0], other[0]) if h <= limit})
