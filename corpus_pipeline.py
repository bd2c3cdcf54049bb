"""From raw documents to training tokens, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, base_dir)``
and returns the documents it keeps, with the columns of the documents table; the
last returns token ids. ``run`` writes the result of each stage as Parquet in the
shared checkpoint folder, and the next stage starts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userseg.llm import bpe, decontamination, languages, queries, repeats, simhash
from userseg.llm.texts import documents, store


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no language, that is without any letter, and fill in the language where it is missing."""
    model = languages.train(docs)
    if not model.families:  # no row has a label to learn from
        return docs.where(languages.has_letters("text"))
    spoken = docs.where(languages.has_letters("text"))
    return spoken.withColumn("lang", F.coalesce("lang", languages.predicted("text", model)))


def with_key(docs: DataFrame) -> DataFrame:
    """Whole rows in ``doc``, their ``text``, and a ``key`` that tells rows apart by all their columns and sorts by id, nulls last."""
    number = F.coalesce("doc_id", F.lit(0)).alias("doc_id")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), number, F.xxhash64("text").alias("content"), F.xxhash64(*docs.columns).alias("whole"))
    return docs.select(F.struct("*").alias("doc"), "text", key.alias("key"))


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies, that with the smallest id."""
    keyed = with_key(docs)
    chosen = simhash.near_copies(keyed, id_col="key").where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return keyed.dropDuplicates(["key"]).join(chosen, "key", "left_semi").select("doc.*")


def without_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut long passages that repeat, except where the smallest id holds them; a document that is nothing else goes."""
    rest = [c for c in docs.columns if c != "text"]
    cut = repeats.remove_repeats(docs.select(F.struct(*rest).alias("doc"), "text", "doc_id"), id_col="doc", first_by="doc_id")
    kept = cut.where("n_removed = 0 or n_removed < n_bytes").select("doc_id.*", F.col("kept").cast("string").alias("text"))
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    keyed = with_key(docs)
    leaks = decontamination.find_leaks(keyed, spark.read.parquet(f"{base_dir}/benchmark.parquet"), id_col="key")
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("doc.*")


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_documents(docs, queries.tokenizer_file(queries.WORD_VOCABULARY))


STAGES = [
    ("language identification", known_language),
    ("near-copy removal", without_near_copies),
    ("repeated passage removal", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("tokenization", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table of ``base_dir``."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
