"""Toxicity scores: logistic regression over hashed words, word pairs and skip-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toastline.llm.linear_model import NgramModel, Weights, held_out, train, training_rows

# Toxic texts are rare, so each counts three times; the strong L1 term keeps only telling words.
MODEL = NgramModel(pairs=(1, 2), lower=True, alpha=3.0, l1=10.0, epochs=5, label_weights=(1.0, 3.0))
THRESHOLD = 0.5


def toxicity_model(documents: DataFrame, labels: DataFrame) -> Weights:
    """Model of `labels.toxic`, learned outside the held-out fold."""
    return train(documents, training_rows(labels), "toxic", MODEL)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of the corpus for toxicity, for filtering and for review.

    Returns doc_id, held_out (the row took no part in training), score (0 to 1) and predicted
    (1 from a score of 0.5). Null and empty texts get the score of a text without telling words.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = toxicity_model(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             model.probability(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(documents: DataFrame, model: Weights, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score below `threshold`, with all their columns."""
    return documents.where(model.probability(F.col("text")) < threshold)
