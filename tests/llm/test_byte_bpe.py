"""Byte-level encoding against the library that defines it."""

import os
import random
from hashlib import sha256

import pytest
import tiktoken

from userseg.llm import byte_bpe

PIECES = ["the", "ing", "a", "e", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "é", "中文", "1", "22", "'s", "'", "!!", "<|endoftext|>", "😀", "=", "\x00"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=split, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


def test_documents_equal_the_library(spark, path, library):
    rnd = random.Random(2)
    texts = ["".join(rnd.choices(PIECES, k=rnd.randint(0, 80))) for _ in range(400)] + ["x" * 30_000 + "ab" * 5_000, "", None]
    texts += texts[:5]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    got = {r["doc_id"]: r["ids"] for r in byte_bpe.encode_documents(df, path).collect()}
    assert got == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    for r in byte_bpe.round_trip_digests(df, path).collect():
        ids, text = got[r["doc_id"]], texts[r["doc_id"]] or ""
        digests = [sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text)]
        assert [r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]] == [len(ids), *digests]
    back = byte_bpe.decode_documents(byte_bpe.encode_documents(df, path), path).collect()
    assert {r["doc_id"]: r["decoded"].decode() for r in back} == {i: t or "" for i, t in enumerate(texts)}
    assert byte_bpe.round_trip_digests(df.limit(0), path).count() == 0


def test_a_full_memory_changes_nothing(path, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_CACHED", 5)
    encoder = byte_bpe.ByteEncoder(path)
    for text in ("Backtracking tokenizers remember neighbours", "unbelievably antidisestablishmentarian words"):
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)
