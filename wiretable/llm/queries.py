"""Ready-to-run jobs of (session, folder of tables) over whole tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretable.llm import (
    collocations,
    decontamination,
    fingerprints,
    html_text,
    language_id,
    language_model,
    near_duplicates,
    packing,
    secret_scan,
    sentencepiece_codec,
    toxicity,
    url_rules,
)
from wiretable.llm.working_tables import WorkingTables

URL_RULES = [
    url_rules.UrlRule("block", "net", "/"),
    url_rules.UrlRule("allow", "example.net", "/en/"),
    url_rules.UrlRule("block", "example.com", "/de/"),
    url_rules.UrlRule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held_out(id_column: str, parts: int) -> Column:
    """Whether a row belongs to the part of a table that models never learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == 2, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the allow and block rules."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, "url", URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter is held out from training."""
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out("doc_id", 4))
    model = language_id.train_languages(docs.filter(~F.col("held_out")), "doc_id", "text", "lang")
    found = language_id.identify_languages(docs.select("doc_id", "held_out", "text"), "text", model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter comes from the next document."""
    return fingerprints.compare_with_next(_table(spark, folder, "documents"), "doc_id", "text", _parts(spark))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a chain of low quality, then toxic language."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    chain = toxicity.train_toxicity(docs, labels, "doc_id", "text", ["low_quality", "toxic"])
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), "text", chain)
    return scored.select("doc_id", (F.col("toxic_score") >= 0.5).alias("toxic"), "toxic_score", "low_quality_score")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its least doc_id."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"), "doc_id", "text").select("doc_id", "class_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in windows of ten words of the benchmark's items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), "doc_id", "text", _table(spark, folder, "benchmark"), "item_id", "text")
    n_hit = decontamination.covered(F.col("starts"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind and all spans.

    With the `ledger` folder of earlier runs, only new contents and rules are scanned.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan_versions(docs, "text", ledger or f"{WorkingTables(spark, 'secrets').folder}/ledger")
    base = ("assign", "access", "hex")

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_base = F.filter("secrets", lambda x: x["kind"].isin(*base))
    return found.select("doc_id", *[count(k) for k in base], F.sha2(spans(of_base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document; a seventh is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (~held_out("doc_id", 7)).alias("training"))
    buckets = language_model.text_buckets(docs, "text", _parts(spark))
    model = language_model.train_text_model(docs.filter("training"), "text", buckets)
    found = language_model.score_texts(docs, "doc_id", "text", "training", model, buckets)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    text = html_text.main_text(F.col("html"))
    return _table(spark, folder, "pages").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    # The ids take the place of the text, so no task holds texts that it has encoded and checked.
    texts = _table(spark, folder, "documents").select("doc_id", F.col("text").alias("ids"))
    found = sentencepiece_codec.encode_texts(texts, "ids", "ids", sentencepiece_codec.load_pieces(), "same_text")
    return found.select("doc_id", "ids", F.size(F.coalesce("ids", F.array())).cast("long").alias("n_pieces"), "same_text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens: a row per piece, with a digest of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), "doc_id", "text")
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language, among those that occur 30 times."""
    return collocations.mine_collocations(_table(spark, folder, "documents"), "lang", "text", _parts(spark))
