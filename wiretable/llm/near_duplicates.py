"""Near-duplicate classes of texts by BagMinHash signatures of word shingles.

Texts are multisets of shingles of five words. Their similarity is the weighted Jaccard index:
shared occurrences by all occurrences. Equal texts are one node of a graph; signatures find
candidate pairs, exact counts decide on links, and a class is a connected component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretable.llm.wordhash import ALPHANUMERIC, hashed_words, mix, seeded, shingles, text_parts
from wiretable.llm.working_tables import WorkingTables

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, two texts agree in at least one band with probability 0.9996.
BANDS, BAND_SIZE = 20, 5


def counted_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of each distinct shingle."""
    rows, found = shingles(*hashed_words(data, offsets, ALPHANUMERIC), SHINGLE)
    _, first, count = np.unique(mix(found + rows.astype(np.uint64) * seeded(10)), return_index=True, return_counts=True)
    return rows[first], found[first], count


def bag_signatures(rows: np.ndarray, items: np.ndarray, weights: np.ndarray, n: int, size: int) -> np.ndarray:
    """BagMinHash: signatures whose share of equal values estimates the weighted Jaccard index.

    Each item has a Poisson process of points over its weight and an endless axis. The weights
    are split into bands [0,1), [1,2), [2,4), [4,8) and so on, each with a process of its own, so
    a heavy item takes few more steps than a light one; a point counts if its weight lies below
    the item's. Every point falls into one register, and the least of each register is the
    signature. A process ends once it is past the largest register of its row. Rows without
    items keep infinite registers.
    """
    steps = 1 + np.ceil(np.log2(weights)).astype(np.int64)
    owner = np.repeat(np.arange(len(items)), steps)
    band = np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)
    low = np.where(band > 0, 2.0 ** (band - 1), 0.0)
    width = np.maximum(low, 1.0)
    row, weight = rows[owner], weights[owner].astype(float)
    seed = mix(items[owner] + band.astype(np.uint64) * seeded(11))
    at = np.zeros(len(owner))
    best = np.full(n * size, np.inf)
    drawn = 0
    while len(row):
        # First one point for each process, later many at once for the few that go on.
        count = 1 if drawn < 4 else 64
        draws = np.arange(drawn, drawn + count, dtype=np.uint64) * seeded(12)
        bits = mix(seed[:, None] + draws)
        points = at[:, None] + np.cumsum(-np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53) / width[:, None], axis=1)
        bits = mix(bits + seeded(13))
        register = ((bits >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        level = low[:, None] + (bits & np.uint64(0xFFFFFFFF)) * 2.0**-32 * width[:, None]
        counts = level < weight[:, None]
        np.minimum.at(best, (row[:, None] * size + register)[counts], points[counts])
        drawn += count
        at = points[:, -1]
        going = at < best.reshape(n, size).max(axis=1)[row]
        row, weight, seed, at, low, width = (x[going] for x in (row, weight, seed, at, low, width))
    return best.reshape(n, size)


def _bands(texts: pa.Array) -> pa.Array:
    """The hashes of each text's signature bands; none for a text without words."""
    found, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    factors = np.array([seeded(20 + k) for k in range(BAND_SIZE)])
    for _, data, offsets in text_parts(texts):
        n = len(offsets) - 1
        signature = bag_signatures(*counted_shingles(data, offsets), n, BANDS * BAND_SIZE)
        full = np.isfinite(signature[:, 0])
        values = signature[full].view(np.uint64).reshape(-1, BANDS, BAND_SIZE)
        found.append(mix((values * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * seeded(30)).ravel())
        lengths.append(full * BANDS)
    ends = np.cumsum(np.concatenate([[0], *lengths])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))


def _occurrences(texts: pa.Array) -> pa.Array:
    """The shingles of each text, the second and later occurrences of one as values of their own."""
    found, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in text_parts(texts):
        rows, items, count = counted_shingles(data, offsets)
        order = np.argsort(rows, kind="stable")
        rows, items, count = rows[order], items[order], count[order]
        owner = np.repeat(np.arange(len(items)), count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        found.append(mix(items[owner] + nth.astype(np.uint64) * seeded(14)))
        lengths.append(np.bincount(rows[owner], minlength=len(offsets) - 1))
    ends = np.cumsum(np.concatenate([[0], *lengths])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text."""
    return F.unhex(F.md5(text))


def _similarities(pairs: DataFrame, items: DataFrame, tables: WorkingTables) -> DataFrame:
    """Add the number of shared occurrences and the exact similarity to pairs (a, b)."""
    left = items.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    right = items.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    found = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("items_a", "items_b")))
    return tables.save(found.select("a", "b", "shared", (F.col("shared") / (F.size("items_a") + F.size("items_b") - F.col("shared"))).alias("similarity")))


def connected_components(edges: DataFrame, tables: WorkingTables) -> DataFrame:
    """Label each node of the edges (a, b) with the least node that it is connected to."""
    both = tables.save(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = tables.save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select("node", F.least("node", "label").alias("label")))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # The label of one's label is never larger, so long chains shrink by half each time.
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = tables.save(step.join(jump, "label").select("node", "old", F.least("label", "further").alias("label")))
        if labels.filter("label != old").isEmpty():
            return labels.select("node", "label")


def _shared_bands(banded: DataFrame) -> DataFrame:
    """Add the number of texts of each band; bands of a single text go."""
    return banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band")


def _with_centres(banded: DataFrame) -> DataFrame:
    """Add the centre of each band: of its texts, the one that has most company in all its bands.

    The more texts a text resembles, the more of its bands are crowded.
    """
    company = banded.groupBy("node").agg(F.sum("n").alias("company"))
    centres = banded.join(company, "node").groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("centre"))
    return banded.drop("n").join(centres, "band")


def near_duplicate_nodes(texts: DataFrame, nodes: DataFrame, holders: DataFrame, tables: WorkingTables, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of distinct texts: (node, label) for each text that is linked to another one.

    `texts` has `id` and `text`, `nodes` the key of each text as `node` and its `bands`, and
    `holders` one `id` for each node, whose row's text stands for all copies. In each band, all
    texts are compared with its centre, which joins most classes. Then only texts of different
    classes that share a band are left to compare. Two texts share at most what the centre has of
    both, and outside of it no more than either has that some other text has too. Pairs for which
    this is too little for a link are skipped.
    """
    banded = tables.save(_shared_bands(nodes.select("node", F.explode("bands").alias("band")).distinct()).drop("n"))

    @F.arrow_udf("array<long>")
    def items(texts: pa.Array) -> pa.Array:
        return _occurrences(texts)

    held = holders.join(banded.select("node").distinct(), "node")
    keyed = texts.filter("text is not null").withColumn("node", text_key(F.col("text")))
    held_texts = keyed.join(held, (keyed["node"] == held["node"]) & keyed["id"].eqNullSafe(held["id"]), "left_semi")
    items_of = tables.save(held_texts.dropDuplicates(["id", "node"]).select("node", items("text").alias("items"), F.monotonically_increasing_id().alias("number")))

    # What no other candidate has can't be shared, so texts with much of it have no links.
    by_item = items_of.select("number", F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"), F.min("number").alias("number"))
    alone = by_item.filter("n = 1").groupBy("number").agg(F.count("*").alias("alone"))
    linkable = items_of.join(alone, "number", "left").select("node", F.size("items").alias("size"), F.coalesce("alone", F.lit(0)).alias("alone"))
    linkable = linkable.filter(F.col("alone") <= (1 - similarity) * F.col("size") + 1e-9)
    banded = tables.save(_with_centres(_shared_bands(banded.join(linkable, "node"))))

    to_centre = _similarities(banded.filter("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), items_of, tables)
    links = to_centre.filter(F.col("similarity") >= similarity).select("a", "b")
    labels = connected_components(links, tables)

    inside = to_centre.select(F.col("a").alias("centre"), F.col("b").alias("node"), "shared")
    outside = (F.col("size") - F.col("alone") - F.col("shared")).alias("outside")
    placed = banded.join(inside, ["centre", "node"]).join(labels, "node", "left")
    placed = tables.save(placed.select("band", "node", "size", "shared", outside, F.coalesce("label", "node").alias("label")))
    # Whatever two classes a band holds, at least one of them isn't the band's largest.
    by_class = placed.groupBy("band", "label").agg(F.count("*").alias("n"))
    largest = by_class.groupBy("band").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("classes")).filter("classes > 1")
    mixed = placed.join(largest, "band")
    a, b = mixed.filter("label != largest").alias("a"), mixed.alias("b")
    most = F.least("a.shared", "b.shared") + F.least("a.outside", "b.outside")
    enough = most * (1 + similarity) + 1e-6 >= similarity * (F.col("a.size") + F.col("b.size"))
    left = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.label") != F.col("b.label")) & enough)
    pairs = left.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    more = _similarities(pairs, items_of, tables).filter(F.col("similarity") >= similarity).select("a", "b")
    if more.isEmpty():
        return labels
    return connected_components(links.union(more), tables)


def near_duplicate_classes(df: DataFrame, id_column: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of each row: the id column, `text_key`, `class_key` and `class_id`.

    `class_key` is the least text key of the class and its own; `class_id`, for display, is the
    least id of all rows in the class, which other classes can have too if ids repeat or are NULL. Rows with equal texts share a class,
    also if the texts have no words; other texts without words are alone. Rows with NULL text
    are classes of their own with their own id. NULL ids are ignored in the minimum. One row
    comes back for each row of `df`, repeated ones included.
    """
    tables = WorkingTables(df.sparkSession, "near-duplicates")

    @F.arrow_udf("array<long>")
    def bands(texts: pa.Array) -> pa.Array:
        return _bands(texts)

    signed = tables.save(df.select(F.col(id_column).alias("id"), text_key(F.col(text)).alias("node"), bands(F.col(text)).alias("bands")))
    nodes = signed.filter("node is not null").select("node", "bands")
    holders = tables.save(signed.filter("node is not null").groupBy("node").agg(F.min("id").alias("id")))
    labels = near_duplicate_nodes(df.select(F.col(id_column).alias("id"), F.col(text).alias("text")), nodes, holders, tables, similarity)
    least = tables.save(holders.join(labels, "node", "left").select("node", "id", F.coalesce("label", "node").alias("label")))
    of_class = least.groupBy("label").agg(F.min("id").alias("class_id"))
    found = signed.join(least.join(of_class, "label").select("node", "label", "class_id"), "node", "left")
    return found.select(F.col("id").alias(id_column), F.col("node").alias("text_key"), F.col("label").alias("class_key"), F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"))


def drop_near_duplicates(df: DataFrame, id_column: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one row of each near-duplicate class, with all its columns.

    The row with the least id stays; of several with that id, the one whose text has the least
    key, and of repeated rows one. Rows with NULL text stay.
    """
    classes = near_duplicate_classes(df, id_column, text, similarity).filter("text_key is not null")
    kept = classes.groupBy("class_key").agg(F.min(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), "text_key")).alias("kept")).select("kept.id", "kept.text_key")
    key = text_key(F.col(text))
    texts = df.filter(F.col(text).isNotNull())
    rows = texts.join(kept, texts[id_column].eqNullSafe(kept["id"]) & (key == kept["text_key"]), "left_semi")
    names = [F.col(f"`{c}`") for c in df.columns]
    one_each = rows.withColumn("_key", key).dropDuplicates([id_column, "_key"]).select(*names)
    return df.filter(F.col(text).isNull()).unionByName(one_each)
