"""Text quality scores: logistic regression over hashed words and word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toastline.llm.linear_model import NgramModel, Weights, held_out, train, training_rows

# Case and symbols tell junk from prose, so words keep their case; poor texts are the rarer label.
MODEL = NgramModel(pairs=(1,), lower=False, alpha=3.0, l1=10.0, epochs=5, label_weights=(4.0, 1.0))
THRESHOLD = 0.3


def quality_model(documents: DataFrame, labels: DataFrame) -> Weights:
    """Model of `labels.quality`, learned outside the held-out fold."""
    return train(documents, training_rows(labels), "quality", MODEL)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of the corpus for quality; higher is better.

    Returns doc_id, held_out (the row took no part in training), score (0 to 1) and predicted
    (1 from a score of 0.3, so that only clearly poor texts are rejected). Null and empty texts get
    the score of a text without telling words.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = quality_model(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             model.probability(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
