"""Passages of test sets in training texts, found with a positional inverted index.

The index holds the positions of the rarest terms of the test windows, each with the words around
it, and the length of every document. Whatever a window holds is then looked up at its own offset
from its rarest term: in order it is an exact match, in any order a near one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretable.llm.working_tables import WorkingTables

WINDOW = 10
#: So many test terms are sent to every task; more are joined by a shuffle.
BROADCAST_TERMS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, A to Z in lower case; none for NULL."""
    parts = F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, id_column: str, text: str, size: int) -> DataFrame:
    """Distinct windows of `size` words with the ids of their items; a shorter item is one window."""
    words = items.select(F.col(id_column).cast("string").alias("item"), text_words(F.col(text)).alias("words")).filter(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
    windows = words.select("item", "words", starts.alias("start")).select("item", F.slice("words", F.col("start"), size).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _join_terms(words: DataFrame, terms: DataFrame, small: bool) -> DataFrame:
    return words.join(F.broadcast(terms) if small else terms, "term")


def find_passages(docs: DataFrame, id_column: str, text: str, items: DataFrame, item_id: str, item_text: str, size: int = WINDOW) -> DataFrame:
    """What each document shares with the test items.

    Returns for each row of `docs`: the id column, `text_key` (MD5 of the text), `n_words`, `starts` (first and last word, from
    0, of each occurrence of a window), `items` (ids, as text, of the items these come from) and
    `near_items` (items of which a window's words all stand close together in any order). NULL
    texts have no words; items without words are never found. Repeated rows each get a result.
    """
    tables = WorkingTables(docs.sparkSession, "passages")
    windows = tables.save(item_windows(items, item_id, item_text, size))
    terms = windows.select(F.explode("window").alias("term")).distinct()
    small = terms.count() <= BROADCAST_TERMS
    texts = docs.select(F.col(id_column).alias("id"), F.md5(text).alias("text_key"), text_words(F.col(text)).alias("words"))

    counts = _join_terms(texts.select(F.explode("words").alias("term")), terms, small).groupBy("term").count()
    counts = tables.save(counts)
    in_window = windows.select("window", "items", F.posexplode("window").alias("offset", "term"))
    ranked = in_window.join(counts, "term", "left").groupBy("window", "items").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset")).alias("rarest"))
    # A term that no document has makes its window impossible.
    rarest = ranked.filter("rarest.count > 0").select("rarest.term", F.struct("rarest.offset", "window", "items").alias("wanted"))
    by_term = tables.save(rarest.groupBy("term").agg(F.collect_list("wanted").alias("wanted")))

    # The empty term, after the last word, keeps the document's length.
    keys = by_term.select("term").union(docs.sparkSession.range(1).select(F.lit("").alias("term")))
    placed = texts.select("id", "text_key", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("position", "term"))
    first = F.greatest(F.col("position") - (size - 1), F.lit(0))
    around = F.when(F.col("term") != "", F.slice("words", first + 1, F.col("position") - first + size))
    postings = tables.save(_join_terms(placed, keys, small).select("term", "id", "text_key", "position", first.alias("first"), around.alias("around")))

    def exact(w: Column) -> Column:
        start = F.col("position") - w["offset"]
        return (start >= 0) & (F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size(w["window"])) == w["window"])

    def near(w: Column) -> Column:
        return F.size(F.array_except(w["window"], F.col("around"))) == 0

    close = postings.join(by_term, "term").withColumn("wanted", F.filter("wanted", near)).filter(F.size("wanted") > 0).withColumn("exact", F.filter("wanted", exact))
    spans = F.transform("exact", lambda w: F.struct((F.col("position") - w["offset"]).alias("start"), (F.col("position") - w["offset"] + F.size(w["window"]) - 1).alias("end")))
    ids = {name: F.array_distinct(F.flatten(F.transform(name, lambda w: w["items"]))) for name in ("exact", "wanted")}
    found = close.select("id", "text_key", spans.alias("starts"), ids["exact"].alias("items"), ids["wanted"].alias("near_items"))
    together = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("starts", "items", "near_items")]
    found = found.groupBy("id", "text_key").agg(*together)

    rows = postings.filter("term = ''").select(F.col("id").alias("row_id"), F.col("text_key").alias("row_key"), F.col("position").cast("long").alias("n_words"))
    same = rows["row_id"].eqNullSafe(found["id"]) & (rows["row_key"] == found["text_key"])
    return rows.join(found, same, "left").select(F.col("row_id").alias(id_column), F.col("row_key").alias("text_key"), "n_words", *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("starts", "items", "near_items")])


def drop_contaminated(docs: DataFrame, id_column: str, text: str, items: DataFrame, item_id: str, item_text: str, size: int = WINDOW) -> DataFrame:
    """Keep the rows, with all their columns, in whose text no window of a test item occurs."""
    found = find_passages(docs, id_column, text, items, item_id, item_text, size).filter(F.size("starts") > 0).select(F.col(id_column).alias("_id"), "text_key").distinct()
    return docs.join(found, docs[id_column].eqNullSafe(found["_id"]) & (F.md5(docs[text]) == found["text_key"]), "left_anti")


def covered(spans: Column) -> Column:
    """How many places sorted spans with `start` and `end` cover together."""
    begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last"))

    def add(x: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"] - 1, x["last"]), F.lit(0))
        return F.struct((x["n"] + new).alias("n"), F.greatest(span["end"], x["last"]).alias("last"))

    return F.aggregate(spans, begin, add, lambda x: x["n"])
