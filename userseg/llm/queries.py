"""Named queries of the text operators over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userseg.llm import (
    bpe,
    byte_bpe,
    decontamination,
    languages,
    quality,
    repeats,
    resampling,
    simhash,
    sketches,
    token_counts,
    token_files,
    toxicity,
)
from userseg.llm.texts import documents

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and decoded text."""
    return bpe.encoding_digests(documents(spark, base_dir), tokenizer_file(WORD_VOCABULARY))


def token_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a 512-token window."""
    return token_counts.count_tokens(documents(spark, base_dir), tokenizer_file(BYTE_VOCABULARY))


def packed_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as packed token files in document order and index them from the files."""
    return token_files.token_file_index(documents(spark, base_dir), tokenizer_file(WORD_VOCABULARY))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, by SimHash of three-word shingles within two bits."""
    return simhash.near_copies(documents(spark, base_dir))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold sketches of all documents, of an edit of each, and how alike they are."""
    return sketches.fingerprint_neighbours(documents(spark, base_dir))


def remainder(divisor: int) -> Column:
    """Remainder of the CRC-32 of a document's id, by which rows are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training."""
    docs = documents(spark, base_dir)
    model = languages.train(docs.where(remainder(5) != 0))
    return languages.identify(docs, model).select("doc_id", (remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents is held out from training."""
    docs, labels = documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet")
    model = toxicity.train(docs, labels.where(remainder(3) != 1))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned without labels."""
    docs = documents(spark, base_dir)
    return quality.score(docs, quality.train(docs))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and how much of it."""
    return decontamination.find_leaks(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that repeat anywhere."""
    cut = repeats.remove_repeats(documents(spark, base_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts, by single words."""
    return resampling.resample(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document by bytes; digests of its ids and of the decoded bytes."""
    return byte_bpe.round_trip_digests(documents(spark, base_dir), tokenizer_file(BYTE_RANKS))
