"""Token operators against the tokenizers library, on odd texts and on the documents table."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from userseg.llm import bpe, token_counts, token_files
from userseg.llm.texts import documents

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with special strings, odd white space, combining marks and very long runs.
ODD = [
    None, "", " ", "a<|endoftext|>b <|startoftext|><|endoftext|>", "ΑΣ ΣΑΣ. İstanbul ǅ ß ẞ", "x\x1cy\x1fz\x85a\xa0b　c \x1c \x1d",
    "it's I'LL we'Re 'tis ''s don''t", "a" * 70_000, "é ́x 한국어 日本語テスト 😀👍🏽 ١٢٣ ½", "\n\t a  b \r\n", "a   b \n c\n  d  \n\n e \n" * 9,
    "word " * 30_000, "­﻿x \x00\x01", "hello,world 3.14 --- a_b", "hello,world 3.14 --- a_b",
]


@pytest.fixture(scope="module")
def odd(spark):
    # Columns with names that the operators also use are made up for the test.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD)], "doc_id long, text string, ids string, n_tokens int")


def encodings(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def table(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("source", ["odd", "table"])
def test_tokens_equal_library(spark, odd, sf001, source):
    docs = odd if source == "odd" else documents(spark, sf001)
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    tokenizer, ids = encodings(WORDS, texts.values())
    coded = table(bpe.encoding_digests(docs, WORDS))
    packed = table(token_files.token_file_index(docs, WORDS))
    _, counted_ids = encodings(BYTES, texts.values())
    counted = table(token_counts.count_tokens(docs, BYTES))
    assert len(coded) == len(packed) == len(counted) == len(texts)
    for (key, text), x, y in zip(texts.items(), ids, counted_ids):
        decoded = tokenizer.decode(x, skip_special_tokens=False)
        assert coded[key][1:] == (len(x), sha256(" ".join(map(str, x)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest())
        assert counted[key][1:] == (len((text or "").encode()), len(y), len(y) > 512)
        assert packed[key]["ids_crc32"] == zlib.crc32(np.array([*x, 1], "<u4").tobytes())
    start = 0
    for key in sorted(packed):
        assert packed[key]["start"] == start
        start += packed[key]["n_tokens"]
    assert start == sum(map(len, ids)) + len(ids)


def test_chunks_do_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 5)
    counter = token_counts.TokenCounter(BYTES)
    texts = [t for t in ODD if t is not None and len(t) < 1000]
    assert [counter.count(t) for t in texts] == [len(x) for x in encodings(BYTES, texts)[1]]


def test_pack_any_width():
    rng = np.random.default_rng(0)
    for bits in (1, 7, 15, 16, 17, 31):
        ids = rng.integers(0, 2**bits, 1001)
        payload = token_files.pack(ids, bits)
        assert len(payload) == -(-1001 * bits // 8)
        assert (token_files.unpack(payload, bits, 0, 1001) == ids).all()
        assert (token_files.unpack(payload, bits, 333, 77) == ids[333:410]).all()


def test_empty_table(odd):
    none = odd.limit(0)
    assert bpe.encoding_digests(none, WORDS).count() == 0
    assert token_counts.count_tokens(none, BYTES).count() == 0
    assert token_files.token_file_index(none, WORDS).count() == 0


@pytest.mark.parametrize("vocabulary", [WORDS, BYTES])
def test_pairs_fit_exactly_when_merging_their_text_gives_them_back(vocabulary):
    merges = bpe.Merges(vocabulary)
    tokens = [t for t in list(merges.vocab)[::7] if t not in merges.added]
    inner = [t for t in tokens if not (merges.suffix and t.endswith(merges.suffix))]
    pairs = list(zip(inner, tokens[::-1]))
    pairs += [(t[:2], t[2:]) for t in tokens if t[:2] in merges.vocab and t[2:] in merges.vocab]  # likelier to clash
    a, b = np.array([(merges.vocab[x], merges.vocab[y]) for x, y in pairs]).T
    merged = [merges.merge([merges.vocab[c] for c in x] + merges.symbols(y)) for x, y in pairs]
    expected = [ids == [i, j] for ids, i, j in zip(merged, a.tolist(), b.tolist())]
    assert 0 < sum(expected) < len(expected)
    assert merges.compatible_pairs(a, b).tolist() == expected
    assert [merges.compatible(i, j) for i, j in zip(a.tolist(), b.tolist())] == expected
