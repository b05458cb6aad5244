"""Toxicity scores from a chain of linear classifiers over word features.

Each label of the chain has its own logistic model. It reads the words of a text and the
probabilities that the models before it gave. In training these come from models that haven't
seen the row (out-of-fold), so a later model learns to trust them as far as they deserve.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretable.llm.wordhash import ALPHANUMERIC, hashed_words, text_parts

BUCKETS = 1 << 18


class WordRows(NamedTuple):
    """Texts as sorted distinct word buckets: `buckets[k]` belongs to text `rows[k]`."""

    rows: np.ndarray
    buckets: np.ndarray
    count: int


class LinearModel(NamedTuple):
    words: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probability(self, x: WordRows, earlier: np.ndarray) -> np.ndarray:
        margin = np.bincount(x.rows, self.words[x.buckets], x.count) + earlier @ self.earlier + self.intercept
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


class ToxicityChain(NamedTuple):
    labels: list[str]
    models: list[LinearModel]

    def probabilities(self, x: WordRows) -> np.ndarray:
        found = np.zeros((x.count, len(self.labels)))
        for k, model in enumerate(self.models):
            found[:, k] = model.probability(x, found[:, :k])
        return found


def word_rows(data: np.ndarray, offsets: np.ndarray) -> WordRows:
    rows, words = hashed_words(data, offsets, ALPHANUMERIC)
    keys = np.unique(rows * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64))
    return WordRows(keys // BUCKETS, keys % BUCKETS, len(offsets) - 1)


def fit_linear(x: WordRows, earlier: np.ndarray, y: np.ndarray, use: np.ndarray, steps: int = 100, l2: float = 1e-4, prior: float = 10.0) -> LinearModel:
    """Logistic regression, by gradient steps with momentum, on the rows where `use` is 1.

    Each word enters with its log ratio between the two kinds of rows, as naive Bayes would weigh
    it. The ratio is drawn to zero by `prior` imagined rows, so rare words can't explain single
    rows; words in fewer than three rows are left out.
    """
    n = max(use.sum(), 1.0)
    rate = min(max((use * y).sum() / n, 1e-6), 1 - 1e-6)
    yes, no = (np.bincount(x.buckets, (use * part)[x.rows], BUCKETS) for part in (y, 1 - y))
    ratio = np.log((yes + prior * rate) / rate) - np.log((no + prior * (1 - rate)) / (1 - rate))
    ratio[yes + no < 3] = 0
    weights, speed, by_earlier, intercept = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(earlier.shape[1]), 0.0
    for _ in range(steps):
        gap = (LinearModel(weights * ratio, by_earlier, intercept).probability(x, earlier) - y) * use / n
        speed = 0.9 * speed + np.bincount(x.buckets, gap[x.rows], BUCKETS) * ratio + l2 * weights
        weights = weights - speed
        by_earlier = by_earlier - 2 * (gap @ earlier)
        intercept -= 2 * gap.sum()
    return LinearModel(weights * ratio, by_earlier, intercept)


def fit_chain(x: WordRows, labels: Sequence[str], y: np.ndarray, folds: int = 3) -> ToxicityChain:
    """`y` has a column for each label; NaN where a row has none."""
    earlier = np.zeros((x.count, 0))
    fold = np.arange(x.count) % folds
    models = []
    for k in range(len(labels)):
        known = ~np.isnan(y[:, k])
        target = np.nan_to_num(y[:, k])
        models.append(fit_linear(x, earlier, target, known * 1.0))
        if k + 1 < len(labels):
            unseen = np.zeros(x.count)
            for part in range(folds):
                model = fit_linear(x, earlier, target, known * (fold != part) * 1.0)
                unseen = np.where(fold == part, model.probability(x, earlier), unseen)
            earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(list(labels), models)


def train_toxicity(texts: DataFrame, labelled: DataFrame, id_column: str, text: str, labels: Sequence[str], max_rows: int = 12_000) -> ToxicityChain:
    """Learn the chain from labels (0, 1 or NULL) that lie in a table of their own.

    About `max_rows` labelled rows at most are read, picked by a hash of the id; the picked ids
    are few enough to be sent to every task, and their words to the driver. Of several rows with
    labels for one id the highest label counts. Rows without id or text teach nothing.
    """
    marks = labelled.filter(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(*[F.max(c).cast("double").alias(f"label{k}") for k, c in enumerate(labels)])
    total = marks.count()
    picked = marks.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < min(1.0, max_rows / max(total, 1)) * (1 << 30))
    rows = texts.select(F.col(id_column).alias("id"), F.col(text).alias("text")).filter("text is not null").join(F.broadcast(picked), "id").drop("id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_parts(batch.column(0)):
                x = word_rows(data, offsets)
                of_row = np.searchsorted(x.rows, np.arange(x.count + 1))
                buckets = [x.buckets[a:b].astype(np.int32).tobytes() for a, b in zip(of_row[:-1], of_row[1:], strict=True)]
                yield pa.record_batch([pa.array(buckets, pa.binary()), *(batch.column(k + 1).slice(row, x.count) for k in range(len(labels)))], ["words", *(f"label{k}" for k in range(len(labels)))])

    found = rows.mapInArrow(read, "words binary, " + ", ".join(f"label{k} double" for k in range(len(labels)))).toArrow()
    buckets = [np.frombuffer(x, np.int32) for x in found["words"].to_pylist()]
    x = WordRows(np.repeat(np.arange(len(buckets)), [len(b) for b in buckets]), np.concatenate([np.zeros(0, np.int64), *buckets]).astype(np.int64), len(buckets))
    y = np.column_stack([np.array(found[f"label{k}"].to_pylist(), float) for k in range(len(labels))])
    return fit_chain(x, labels, y)


def score_toxicity(df: DataFrame, text: str, chain: ToxicityChain) -> DataFrame:
    """Append `<label>_score`, a probability, for each label of the chain, replacing such columns.

    NULL counts as an empty text, which gets what the models give a text without words.
    """
    shared = df.sparkSession.sparkContext.broadcast((chain.labels, [tuple(m) for m in chain.models]))
    names = [f"{c}_score" for c in chain.labels]

    @F.arrow_udf(", ".join(f"`{c}` double" for c in names))
    def score(texts: pa.Array) -> pa.Array:
        labels, models = shared.value
        chain = ToxicityChain(labels, [LinearModel(*m) for m in models])
        found = [chain.probabilities(word_rows(data, offsets)) for _, data, offsets in text_parts(texts)]
        columns = np.concatenate([np.zeros((0, len(names))), *found]).T
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    scored = df.withColumn("_toxicity", score(F.col(text)))
    return scored.withColumns({c: F.col("_toxicity")[c] for c in names}).drop("_toxicity")
