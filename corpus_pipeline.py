"""Prepares a corpus for training in five steps, each on all that the one before it kept.

Texts without a recognisable language, all but one of each group of near-duplicates, and texts
with passages of the benchmark go. Secrets are replaced by a mark, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretable.llm import decontamination, language_id, near_duplicates, secret_scan, sentencepiece_codec
from wiretable.llm.working_tables import WorkingTables


def _rows(docs: DataFrame) -> DataFrame:
    """Each row in a column of its own, out of the way of new columns, beside its text."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are NULL, have no letters, or fit no learned language better than others."""
    model = language_id.train_languages(docs, "doc_id", "text", "lang")
    found = language_id.identify_languages(_rows(docs), "text", model)
    return found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5)).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, "doc_id", "text")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which ten words in a row come from a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, "doc_id", "text", items, "item_id", "text")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str, ledger: str | None = None) -> DataFrame:
    """Put a mark in place of each secret and bring `n_chars` up to date.

    With the `ledger` folder of earlier runs, only new contents and rules are scanned.
    """
    found = secret_scan.scan_versions(_rows(docs), "text", ledger or f"{WorkingTables(spark, 'secrets').folder}/ledger")
    found = found.select("row", secret_scan.redact(F.col("text"), F.col("secrets")).alias("redacted"))
    changed = ~F.col("redacted").eqNullSafe(F.col("row.text"))
    new = {"text": F.col("redacted"), "n_chars": F.when(changed, F.length("redacted").cast("long")).otherwise(F.col("row.n_chars"))}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of each text as `piece_ids`, and whether they decode to it."""
    return sentencepiece_codec.encode_texts(docs, "text", "piece_ids", sentencepiece_codec.load_pieces(), "same_text")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret redaction", redact_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Apply all steps to `documents`, each written before the next one reads it.

    `ledger` is the folder in which secret redaction keeps its findings for later runs.
    """
    tables = WorkingTables(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        more = {"ledger": ledger} if stage is redact_secrets else {}
        docs = tables.save(stage(spark, docs, folder, **more))
    return docs
