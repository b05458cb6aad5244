"""Language identification by known words first, then by ever shorter character n-grams.

A word the model knows scores its log frequency in each language. A word it has never seen is
scored by its 4-grams; if the model knows none of them, by its 3-grams, and so on to single
characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretable.llm.wordhash import LETTERS, LOWER, SpanHasher, find_words, lookup, text_parts

LONGEST = 4
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """`hashes[k]` is sorted; row i of `scores[k]` has the log frequency of its entry by language.

    k is 0 for words and else the length of an n-gram.
    """

    languages: list[str]
    hashes: list[np.ndarray]
    scores: list[np.ndarray]


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and end of each run of `size` characters inside the given words."""
    firsts = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
    low, high = np.searchsorted(firsts, starts), np.searchsorted(firsts, ends)
    count = np.maximum(high - low - size + 1, 0)
    owner = np.repeat(np.arange(len(starts)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + low[owner]
    last = np.append(firsts, len(data))
    return owner, firsts[at], last[at + size]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for row, data, offsets in text_parts(batch.column(0)):
            data = LOWER[data]
            rows, starts, ends = find_words(data, offsets, LETTERS)
            hasher = SpanHasher(data)
            for language in set(languages[row : row + len(offsets) - 1]):
                own = (languages[row : row + len(offsets) - 1] == language)[rows]
                for k in range(LONGEST + 1):
                    s, e = (starts[own], ends[own]) if k == 0 else _grams(data, starts[own], ends[own], k)[1:]
                    hashes, counts = np.unique(hasher(s, e), return_counts=True)
                    yield pa.record_batch(
                        [pa.array([language] * len(hashes), pa.string()), pa.array(np.full(len(hashes), k, np.int32)), pa.array(hashes.view(np.int64)), pa.array(counts)],
                        ["language", "kind", "feature", "n"],
                    )


def train_languages(df: DataFrame, id_column: str, text: str, language: str, rows_per_language: int = 4000) -> LanguageModel:
    """Learn from labelled rows.

    At most about `rows_per_language` rows of each language are read, picked by a hash of the
    id, so the model's size doesn't depend on the table's. All their words and n-grams are kept.
    Rows without text or language teach nothing.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(language).alias("language")).filter("text is not null and language is not null")
    sizes = {x["language"]: x["count"] for x in rows.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel([], [np.zeros(0, np.uint64)] * (LONGEST + 1), [np.zeros((0, 0))] * (LONGEST + 1))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    picked = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < shares[F.col("language")] * (1 << 30))
    counted = picked.select("text", "language").mapInArrow(_count_features, "language string, kind int, feature long, n long")
    by_feature = counted.groupBy("kind", "feature", "language").agg(F.sum("n").alias("n")).groupBy("kind", "feature").agg(F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("by_language"))
    languages = sorted(sizes)
    counts = F.array(*[F.coalesce(F.try_element_at("by_language", F.lit(x)), F.lit(0)).cast("float") for x in languages])
    hashes, scores = [], []
    by_feature = by_feature.select("kind", "feature", counts.alias("counts")).persist()
    for k in range(LONGEST + 1):
        rows = by_feature.filter(F.col("kind") == k).select("feature", "counts").toArrow()
        found = rows["feature"].to_numpy().view(np.uint64)
        table = np.array(rows["counts"].combine_chunks().flatten()).reshape(-1, len(languages))
        order = np.argsort(found)
        hashes.append(found[order])
        scores.append(np.log((table[order] + 0.1) / (table.sum(axis=0) + 0.1 * len(table) + 1)).astype(np.float32))
    by_feature.unpersist()
    return LanguageModel(languages, hashes, scores)


def score_texts(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Number of words, and for each text and language the sum of its words' scores."""
    n = len(offsets) - 1
    data = LOWER[data]
    rows, starts, ends = find_words(data, offsets, LETTERS)
    hasher = SpanHasher(data)
    total = np.zeros((n, len(model.languages)))
    found = lookup(model.hashes[0], hasher(starts, ends))

    def add(rows: np.ndarray, scores: np.ndarray, weights: np.ndarray | float = 1.0) -> None:
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(rows, scores[:, k] * weights, n)

    add(rows[found >= 0], model.scores[0][found[found >= 0]])
    open_words = np.flatnonzero(found < 0)
    for size in range(LONGEST, 0, -1):
        owner, s, e = _grams(data, starts[open_words], ends[open_words], size)
        at = lookup(model.hashes[size], hasher(s, e))
        owner, at = owner[at >= 0], at[at >= 0]
        known = np.bincount(owner, minlength=len(open_words))
        add(rows[open_words[owner]], model.scores[size][at], 1 / known[owner])
        open_words = open_words[known == 0]
    return np.bincount(rows, minlength=n), total


def identify_languages(df: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Append `lang_pred` and `score` to each row, replacing columns of these names.

    `score` is the share of the likelihood that the best language has, from 0 to 1. Texts that
    are NULL or have no letters get `und` and 0. Of equally likely languages the first by name
    is taken.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        model = LanguageModel(*shared.value)
        names = np.array([*model.languages, UNKNOWN], object)
        best, score = [np.zeros(0, int)], [np.zeros(0)]
        for _, data, offsets in text_parts(texts):
            words, total = score_texts(data, offsets, model)
            known = (words > 0) & bool(model.languages)
            if not model.languages:
                total = np.zeros((len(words), 1))
            share = np.exp(total - total.max(axis=1, keepdims=True))
            best.append(np.where(known, total.argmax(axis=1), len(names) - 1))
            score.append(np.where(known, 1 / share.sum(axis=1), 0.0))
        return pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))], ["lang_pred", "score"])

    has_letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = df.withColumn("_language", identify(F.when(has_letters, F.col(text))))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
