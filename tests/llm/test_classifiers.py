"""Learned filters: held-out accuracy, and defined results for odd rows."""

import random

from pyspark.sql import functions as F

from data_folders import data_dir
from toastline.llm.language import document_languages, learn_languages
from toastline.llm.quality import quality_scores
from toastline.llm.toxicity import THRESHOLD, drop_toxic, toxicity_model, toxicity_scores


def _auc(pairs):
    """Share of (positive, negative) pairs that the scores put in order."""
    good, bad = ([s for s, y in pairs if y == label] for label in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad))


def _held_out(spark, scores, label):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    return [(r.score, r[label]) for r in scores.where("held_out").join(labels, "doc_id").collect()]


def test_quality_and_toxicity_tell_held_out_labels_apart(spark):
    assert _auc(_held_out(spark, quality_scores(spark, data_dir("sf0.1")), "quality")) > 0.98
    pairs = _held_out(spark, toxicity_scores(spark, data_dir("sf0.1")), "toxic")
    assert _auc(pairs) > 0.95
    assert sum(s >= THRESHOLD for s, y in pairs if y == 0) <= 0.01 * len(pairs)  # clean texts stay


def _insults(spark, n=400):
    # Labelled texts made up for this test: "blurgh" stands for an insult.
    words, rng = ["one", "two", "three", "four", "five", "six"], random.Random(1)
    rows = [(i, " ".join(rng.choices(words, k=12) + ["blurgh"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "toxic")


def test_toxic_filter_handles_odd_rows_and_keeps_all_columns(spark):
    texts, labels = _insults(spark)
    model = toxicity_model(texts, labels.union(labels.limit(3)).union(spark.sql("SELECT 9L, CAST(NULL AS INT)")))
    odd = spark.createDataFrame([(1, None, 0.5), (None, "", 0.1), (3, "you BLURGH two one", 0.2),
                                 (4, "one two " * 50_000, 0.3), (4, "one two " * 50_000, 0.3)],
                                "doc_id long, text string, score double")
    kept = drop_toxic(odd, model)
    assert kept.columns == odd.columns
    assert sorted(r.score for r in kept.select("score").collect()) == [0.1, 0.3, 0.3, 0.5]
    assert drop_toxic(odd.limit(0), model).count() == 0


def test_without_labels_every_text_scores_one_half(spark):
    texts, labels = _insults(spark, 8)
    model = toxicity_model(texts, labels.limit(0))
    assert {r[0] for r in texts.select(model.probability(F.col("text"))).collect()} == {0.5}


def test_language_of_held_out_documents(spark):
    found = document_languages(spark, data_dir("sf0.01")).where("held_out")
    truth = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    share = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "fr"),
                                   (4, "123", "it"), (5, "no label", None)], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the dog",), ("die katze " * 40_000,)], "text string")
    got = [r[0].lang for r in texts.select(learn_languages(known).predict(F.col("text"))).collect()]
    assert got == ["und", "und", "und", "en", "de"]
    assert {r[0].lang for r in texts.select(learn_languages(known.limit(0)).predict(F.col("text"))).collect()} == {"und"}
