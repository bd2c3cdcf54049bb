"""Trained operators on held-out rows, benchmark search against plain search, and the whole pipeline."""

import re

import numpy as np
from pyspark.sql import functions as F
import pytest

import corpus_pipeline
from userseg.llm import decontamination, languages, quality, queries, toxicity
from userseg.llm.texts import documents

# Made-up rows: nothing, no letters, one letter, a very long text, a repeated key; clashing column names.
ODD = [(1, None), (2, ""), (3, "12 !? \n"), (4, "a"), (5, "the end of it " * 20_000), (5, "the end of it"), (None, "der die das")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(k, t, 1.0, "x", 0) for k, t in ODD], "doc_id long, text string, score double, lang_pred string, keep int")


@pytest.fixture(scope="module")
def larger(data_root):
    return f"{data_root}/sf0.1"


def test_languages(spark, sf001, odd):
    docs = documents(spark, sf001)
    rows = queries.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    model = languages.train(docs)
    got = languages.identify(odd, model).collect()
    assert sorted((r.doc_id or 0, r.lang_pred == "und", 0 <= r.score <= 1) for r in got) == [(0, False, True), (1, True, True), (2, True, True), (3, True, True), (4, False, True), (5, False, True), (5, False, True)]
    assert languages.identify(odd, languages.train(docs.limit(0))).where("lang_pred <> 'und'").count() == 0
    assert languages.identify(odd.limit(0), model).count() == 0


def test_support_vectors_separate():
    rng = np.random.default_rng(0)
    x = np.hstack([rng.normal(size=(200, 5)), np.ones((200, 1))])
    y = np.where(x @ [1, -2, 0, 0.5, 0, 0.3] > 0, 1.0, -1.0)
    assert (np.sign(x @ languages.train_svm(x, y)) == y).mean() > 0.97


def test_toxicity(spark, larger, odd):
    labels = spark.read.parquet(f"{larger}/labels.parquet")
    rows = queries.document_toxicity(spark, larger).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) > 0.8
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.01
    docs = documents(spark, larger)
    model = toxicity.train(docs, labels)
    assert {0 <= r.score <= 1 for r in toxicity.score(odd, model).collect()} == {True}
    assert toxicity.score(odd.limit(0), model).count() == 0
    assert toxicity.score(odd, toxicity.train(docs, labels.limit(0))).count() == len(ODD)


def test_quality(spark, sf001, odd):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.document_quality(spark, sf001).join(labels, "doc_id").collect()
    assert np.mean([r.keep for r in rows if r.quality == 1]) > 0.97
    assert np.mean([r.keep for r in rows if r.quality == 0]) < 0.15
    model = quality.train(documents(spark, sf001))
    assert all(a > 0.7 for a in model[0].accuracies().values())
    got = quality.score(odd, model).collect()
    assert len(got) == len(ODD) and all(r.score == 0 and not r.keep for r in got if r.doc_id in (1, 2))
    assert quality.score(odd.limit(0), quality.train(odd.limit(0))).count() == 0


def test_benchmark(spark, sf001, odd):
    def flat(text):
        return " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "

    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    docs = [(r.doc_id, flat(r.text)) for r in documents(spark, sf001).collect()]
    items = [(r.item_id, flat(r.text), r.text) for r in benchmark.collect()]
    got = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf001).collect()}
    assert got >= {(d, i) for d, text in docs for i, item, _ in items if item in text}
    # Every tenth word of each item is replaced.
    noise = docs[0][1]
    changed = []
    for i, _, text in items:
        words = text.split()
        words[3::10] = ["changed"] * len(words[3::10])
        changed.append((i, noise + " ".join(words) + noise))
    found = decontamination.find_leaks(spark.createDataFrame(changed, "doc_id long, text string"), benchmark).where("doc_id = item_id").count()
    assert found >= 0.9 * len(items)
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(odd.limit(0), benchmark).count() == 0


def test_common_words():
    assert decontamination.common_words([1, 2, 3, 4], [9, 1, 3, 2, 4, 4]) == 3


def test_pipeline(spark, sf001):
    docs = documents(spark, sf001)
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, sf001), "test")
        assert docs.columns == documents(spark, sf001).columns
        sizes.append(docs.count())
    assert 1000 >= sizes[0] > sizes[1] >= sizes[2] > sizes[3] > 500
    assert corpus_pipeline.run(spark, sf001).count() == sizes[-1]


def made_up_documents(spark, rows):
    return spark.createDataFrame([(k, t, lang, "made up", len(t)) for k, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars int")


def made_up_text(seed, words=120):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(words))


def test_a_repeated_passage_stays_once(spark):
    passage = made_up_text(1)
    docs = made_up_documents(spark, [(3, passage, "en"), (1, passage, "en"), (2, "before " + passage + " after", "en")])
    got = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert got == {1: passage, 2: "before  after"}


def test_repeated_and_missing_ids(spark, tmp_path):
    texts = [made_up_text(i) for i in range(5)]
    leak = made_up_text(9, 40)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (None, texts[4] + " " + leak), (None, "a b c")]
    docs = made_up_documents(spark, [(k, t, "en") for k, t in rows])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, str(tmp_path)), "test")
    expected = [(1, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (None, "a b c")]
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted((k or 0, t) for k, t in expected)


def test_missing_languages_are_filled_in(spark, sf001):
    """The language stage labels what has no label, by what it learns from the rest."""
    docs = documents(spark, sf001)
    hidden = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    part = docs.withColumn("lang", F.when(~hidden, F.col("lang"))).withColumn("key", F.lit("clash"))
    got = {r.doc_id: r for r in corpus_pipeline.known_language(spark, part, "").collect()}
    truth = {r.doc_id: r.lang for r in docs.where(hidden & F.col("lang").isNotNull() & F.col("text").rlike(r"\pL")).collect()}
    right = sum(got[i].lang == lang for i, lang in truth.items())
    assert right >= 0.95 * len(truth) and all(r.key == "clash" for r in got.values())


def test_stages_keep_clashing_columns_and_empty_tables(spark, sf001):
    docs = documents(spark, sf001).where("doc_id < 60").withColumns({"key": F.lit("own"), "row": F.lit(7), "lang_pred": F.lit("x")})
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, empty = (corpus_pipeline.store(stage(spark, d, sf001), "test") for d in (docs, empty))
        assert docs.columns == empty.columns and {r.key for r in docs.collect()} == {"own"}
        assert empty.count() == 0


def test_unrelated_passages_in_several_spaces(spark):
    """A made-up benchmark of more passages than one latent space holds, exact, changed and absent."""
    items = [(i, made_up_text(1000 + i, 30)) for i in range(600)]
    around = made_up_text(5, 80)
    changed = [" ".join(w if n % 10 else "other" for n, w in enumerate(t.split(), 1)) for _, t in items[::20]]
    docs = [(i, f"{around} {t} {around}") for i, t in items[::20]] + [(10_000 + 20 * n, f"{around} {t}") for n, t in enumerate(changed)]
    docs += [(20_000 + i, made_up_text(5000 + i, 200)) for i in range(50)]
    benchmark = spark.createDataFrame(items + items[:5] * 40, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert got == {(i % 10_000, i % 10_000) if i < 10_000 else (i, i - 10_000) for i, _ in docs[:60]}


def test_copies_leave_texts_to_train_the_scorer(spark, monkeypatch):
    """Made-up texts, of which one is copied thousands of times."""
    monkeypatch.setattr(quality, "SAMPLE", 400)
    rows = [(i, made_up_text(i, 60) + ".") for i in range(40)] + [(i, "### !!! " * 20) for i in range(20)] + [(i, made_up_text(99, 30)) for i in range(5_000)]
    _, weights = quality.train(spark.createDataFrame(rows, "doc_id long, text string"))
    assert np.abs(weights).max() > 0.01


def test_unlabelled_documents_stay(spark):
    docs = made_up_documents(spark, [(1, "some words", None), (2, "12 !?", None), (3, "der Text", None)])
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 3]


def test_copies_do_not_displace_training_texts(spark, monkeypatch):
    seen, hot = [], made_up_text(0, 20)
    monkeypatch.setattr(languages, "LanguageModel", lambda rates, langs: seen.extend(langs))
    rows = [(i, made_up_text(i, 20), "en") for i in range(60)] + [(i, hot, "en") for i in range(20_000)]
    languages.train(made_up_documents(spark, rows))
    assert seen == ["en"] * 60


def test_cuts_keep_characters_whole(spark):
    # Made-up texts; é and è share their first byte, é and ũ their last, and one text holds a replacement character of its own.
    passage = made_up_text(2)
    docs = made_up_documents(spark, [(1, "é" + passage + "é", "en"), (2, "a\ufffdb ũ" + passage + "è", "en")])
    got = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert got == {1: "é" + passage + "é", 2: "a\ufffdb ũè"}
