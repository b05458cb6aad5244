"""Detecting soft errors: 200 HTML replies that are really error pages.

A Spark ML pipeline learns from reviewed pages only: words of the decoded text and a
few shape features (length, count of words) feed a class-weighted logistic
regression, so the rare error pages are not drowned out. The fitted model is saved and
every page is scored with the saved copy, which is what a scheduled scoring job reuses.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiretable.plans.content_reports import text_pages


def html_pages(replies: DataFrame) -> DataFrame:
    """Decodable 200 text/html replies with their review label (NULL if unreviewed)."""
    pages = text_pages(replies, html_only=True)
    return pages.select(
        "response_id",
        "text",
        F.col("soft_error").cast("double").alias("label"),
        F.log1p(F.char_length("text").cast("double")).alias("log_chars"),
    )


def soft_error_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="tfidf")
    features = VectorAssembler(inputCols=["tfidf", "log_chars"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.01)
    return Pipeline(stages=[tokens, tf, idf, features, lr])


def with_balanced_weights(labelled: DataFrame) -> DataFrame:
    """Weight each class by total / (2 * class count), so both classes count equally."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n_label"))
    weights = counts.select(
        "label", (F.sum("n_label").over(Window.partitionBy()) / (F.lit(2.0) * F.col("n_label"))).alias("weight")
    )
    # Joined by label instead, all pages of a class would land in one task.
    return labelled.join(F.broadcast(weights), "label")


def fit_soft_error_model(pages: DataFrame, model_path: str) -> PipelineModel:
    """Fit on reviewed pages only and save the model to ``model_path``."""
    labelled = with_balanced_weights(pages.filter(F.col("label").isNotNull()))
    model = soft_error_pipeline().fit(labelled)
    model.write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def score_pages(model: PipelineModel, pages: DataFrame) -> DataFrame:
    scored = model.transform(pages.withColumn("weight", F.lit(1.0)))
    p = vector_to_array("probability")[1]
    return scored.select("response_id", p.alias("p_soft_error"), (p >= 0.5).alias("is_soft_error"))


def soft_error_classifier(replies: DataFrame, out_dir: str) -> DataFrame:
    """Train on reviewed pages, save the model, and score every page with the saved model."""
    pages = html_pages(replies)
    model = fit_soft_error_model(pages, os.path.join(out_dir, "model"))
    return score_pages(model, pages)


def cross_validated_quality(replies: DataFrame, folds: int = 5, seed: int = 17) -> dict[str, float]:
    """Accuracy and recall of label 1 on reviewed pages, each scored by a model that
    did not see its label (``folds``-fold)."""
    pages = html_pages(replies).filter(F.col("label").isNotNull())
    pages = pages.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "response_id"), F.lit(folds)))
    parts = []
    for f in range(folds):
        train = with_balanced_weights(pages.filter(F.col("fold") != f))
        model = soft_error_pipeline().fit(train)
        parts.append(score_pages(model, pages.filter(F.col("fold") == f)).join(pages.select("response_id", "label"), "response_id"))
    scored = parts[0]
    for extra in parts[1:]:
        scored = scored.unionByName(extra)
    row = scored.agg(
        F.avg((F.col("is_soft_error") == (F.col("label") == 1)).cast("double")).alias("accuracy"),
        (F.sum(F.when((F.col("label") == 1) & F.col("is_soft_error"), 1).otherwise(0))
         / F.sum(F.when(F.col("label") == 1, 1).otherwise(0))).alias("recall"),
    ).first()
    return {"accuracy": float(row["accuracy"]), "recall": float(row["recall"] or 0.0)}
