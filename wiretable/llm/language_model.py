"""Text probabilities from a bigram model smoothed by deleted interpolation.

The probability of a word after another mixes the bigram's, the word's and a uniform share. The
mixture depends on how often the first word occurs, and is learned by expectation-maximisation
on counts from which the predicted occurrence itself is left out.

Every word has bigrams of its own, and all counts cover the whole training text. The most
frequent words and bigrams are tables of fixed size that every task has; they save shuffling and
don't change scores. Occurrences that they lack are dealt out: bigrams of two frequent words by
the bigram, others by their rare word, so one task knows all counts of a rare word. Of a bigram of
two rare words, the task of the first one counts the bigram and the task of the second one that
word. As frequent keys are never dealt out, no key is a large part of that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wiretable.llm.wordhash import NOT_SPACE, hashed_words, lookup, mix, seeded, text_parts
from wiretable.llm.working_tables import WorkingTables

WORDS, BIGRAMS = 1 << 17, 1 << 18
#: Stands for the end of a text, which is counted as a word and comes before the next first word.
END = seeded(40)
PART = 4 << 20
#: A task counts the words of about so many bytes of text.
TASK_BYTES = 16 << 20
#: What is dealt out, and its columns: bigrams of two frequent words, rare words with the frequent
#: one before them, frequent words after a rare one, both words of rare bigrams, their second words.
FREQUENT, RARE, AFTER_RARE, BOTH_RARE, SECOND = 1, 2, 3, 4, 5
COLUMNS = {FREQUENT: 2, RARE: 3, AFTER_RARE: 3, BOTH_RARE: 3, SECOND: 2}


class TextModel(NamedTuple):
    """`words` and `bigrams` are sorted; a bigram is the places of its words in `words`."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    vocabulary: int
    bigrams: np.ndarray
    bigram_counts: np.ndarray
    weights: np.ndarray

    def log_word(self, counts: np.ndarray) -> np.ndarray:
        """Log10 of the add-one probability of words with these counts."""
        return np.log10((counts + 1) / (self.tokens + self.vocabulary + 1))

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the first and the second word of bigrams of frequent words."""
        size = np.uint64(len(self.words))
        return self.counts[(keys // size).astype(np.int64)], self.counts[(keys % size).astype(np.int64)]

    def shares(self, first: np.ndarray, both: np.ndarray, second: np.ndarray, left_out: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From the counts of bigrams and their words: frequency group of the first word; the second one's share after it, and of all words."""
        group = np.log2(first + 1).astype(np.int64)
        return group, np.maximum(both - left_out, 0) / np.maximum(first - left_out, 1), np.maximum(second - left_out, 0) / max(self.tokens - left_out, 1)

    def log_bigram(self, first: np.ndarray, both: np.ndarray, second: np.ndarray) -> np.ndarray:
        group, after, alone = self.shares(first, both, second)
        weights = self.weights[group]
        return np.log10(weights[:, 0] * after + weights[:, 1] * alone + weights[:, 2] / (self.vocabulary + 1))


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word and, after a row's last word, of its end."""
    rows, words = hashed_words(data, offsets, NOT_SPACE)
    n = len(offsets) - 1
    tokens, owners = np.full(len(words) + n, END), np.zeros(len(words) + n, np.int64)
    tokens[np.arange(len(words)) + rows] = words
    owners[np.arange(len(words)) + rows] = rows
    owners[np.cumsum(np.bincount(rows, minlength=n)) + np.arange(n)] = np.arange(n)
    return owners, tokens


class Bigrams(NamedTuple):
    """Each token and the one before it, as hashes and as places in the table of words; rare words have place -1."""

    first: np.ndarray
    second: np.ndarray
    first_place: np.ndarray
    second_place: np.ndarray

    @classmethod
    def of(cls, model: TextModel, tokens: np.ndarray) -> Bigrams:
        """The first token follows an end."""
        places = lookup(model.words, np.concatenate([[END], tokens]))
        return cls(np.concatenate([[END], tokens[:-1]]), tokens, places[:-1], places[1:])

    def frequent(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where both words are frequent, and the keys of these bigrams."""
        at = np.flatnonzero((self.first_place >= 0) & (self.second_place >= 0))
        return at, self.first_place[at].astype(np.uint64) * np.uint64(size) + self.second_place[at].astype(np.uint64)

    def both_rare(self) -> np.ndarray:
        return np.flatnonzero((self.first_place < 0) & (self.second_place < 0))

    def with_rare(self, size: int, values: np.ndarray, of_rare: np.ndarray) -> list[tuple[int, tuple[np.ndarray, ...]]]:
        """What is dealt out for bigrams with a rare word; `of_rare` are the values of those with two."""
        rare, after, both = np.flatnonzero(self.second_place < 0), np.flatnonzero((self.first_place < 0) & (self.second_place >= 0)), self.both_rare()
        before = np.where(self.first_place < 0, size, self.first_place)
        return [
            (RARE, (self.second[rare], before[rare], values[rare])),
            (AFTER_RARE, (self.first[after], self.second_place[after], values[after])),
            (BOTH_RARE, (self.first[both], self.second[both], of_rare)),
        ]


def sum_by_key(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place of each distinct key, in ascending order, their sums, and which of these each key has."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], np.add.reduceat(n[order].astype(np.int64), np.flatnonzero(new)), which


def pair_keys(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    return mix(words + mix(others + seeded(41)))


def joined(parts: list[list[np.ndarray]], columns: int) -> list[np.ndarray]:
    return [np.concatenate([np.zeros(0, np.uint64), *(p[k] for p in parts)]) for k in range(columns)]


def pack(*columns: np.ndarray) -> bytes:
    """64-bit columns, the first sorted and kept as differences, compressed byte by byte."""
    first = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    planes = [np.ascontiguousarray(c.astype(np.uint64).view(np.uint8).reshape(-1, 8).T) for c in (first, *columns[1:])]
    return zstandard.ZstdCompressor(level=1).compress(np.concatenate(planes).tobytes())


def unpack(packed: bytes, columns: int) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(columns, 8, -1)
    found = [np.ascontiguousarray(p.T).view(np.uint64).ravel() for p in planes]
    return [np.cumsum(found[0], dtype=np.uint64), *found[1:]]


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys that fall into each bucket, in ascending order of the key."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((keys, bucket))
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for k in range(buckets):
        if ends[k] < ends[k + 1]:
            yield k, order[ends[k] : ends[k + 1]]


def text_buckets(df: DataFrame, text: str, least: int) -> int:
    """How many tasks share the counting of these texts: `least`, and more for more than 16 MB of text each."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0]
    return max(least, -(-(size or 0) // TASK_BYTES))


def _count_words(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_parts(batch.column(0), PART):
                words, n = np.unique(text_tokens(data, offsets)[1], return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _table(rows: pa.Table, key: str) -> tuple[np.ndarray, np.ndarray]:
    keys = rows[key].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["n"].to_numpy()[order]


def learn_weights(group: np.ndarray, after: np.ndarray, alone: np.ndarray, uniform: float, occurrences: np.ndarray, steps: int = 60) -> np.ndarray:
    """Expectation-maximisation of the three mixture weights of each frequency group."""
    weights = np.full((64, 3), 1 / 3)
    parts = np.column_stack([after, alone, np.full(len(after), uniform)])
    for _ in range(steps):
        owed = weights[group] * parts
        owed *= (occurrences / np.maximum(owed.sum(axis=1), 1e-300))[:, None]
        # One occurrence spread evenly keeps every weight above zero, also where nothing was seen.
        sums = np.column_stack([np.bincount(group, owed[:, k], 64) for k in range(3)]) + 1 / 3
        weights = sums / sums.sum(axis=1, keepdims=True)
    # Nothing was seen after a new word, so it has the other two shares of the rarest words.
    weights[0] = [0, *(weights[1, 1:] / weights[1, 1:].sum())]
    return weights


def alike(model: TextModel, first: np.ndarray, both: np.ndarray, second: np.ndarray) -> pa.Table:
    """Sum up distinct bigrams that are alike: by group and the logarithms of both shares."""
    group, after, alone = model.shares(first, both, second, left_out=1)
    near = [np.where(x > 0, np.round(4 * np.log2(np.maximum(x, 1e-30))), -999).astype(np.int64) for x in (after, alone)]
    _, at, place = np.unique((group * 1000 - near[0]) * 1000 - near[1], return_index=True, return_inverse=True)
    sums = [np.bincount(place, w, len(at)).astype(float) for w in (both, both * after, both * alone)]
    return pa.table([pa.array(x) for x in (group[at], near[0][at], near[1][at], *sums)], names=["group", "near_after", "near_alone", "occurrences", "after", "alone"])


def train_text_model(df: DataFrame, text: str, buckets: int, words: int = WORDS, bigrams: int = BIGRAMS) -> TextModel:
    """Count words and bigrams of all texts and learn the mixture. NULL counts as an empty text.

    `buckets` tasks count the bigrams; each holds its share of the distinct ones of every 4 MB of
    text, so their number must grow with the texts: `text_buckets` gives it. `words` and `bigrams` bound the tables that travel to all tasks.
    """
    texts = df.select(F.col(text).alias("text"))
    counted = WorkingTables(df.sparkSession, "word-counts").save(_count_words(texts))
    tokens, vocabulary = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end of texts is always in the table, as every text begins after one.
    first = F.col("word") != int(END.view(np.int64))
    known, counts = _table(counted.orderBy(first, F.desc("n"), "word").limit(words).toArrow(), "word")
    if not len(known):
        known, counts = np.array([END]), np.array([0])
    model = TextModel(known, counts, tokens, vocabulary, np.zeros(0, np.uint64), np.zeros(0), np.full((64, 3), 1 / 3))
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TextModel(*shared.value)
        for batch in batches:
            for _, data, offsets in text_parts(batch.column(0), PART):
                found = Bigrams.of(model, text_tokens(data, offsets)[1])
                ones = np.ones(len(found.first), np.int64)
                dealt = [(FREQUENT, np.unique(found.frequent(len(model.words))[1], return_counts=True)), *found.with_rare(len(model.words), ones, ones[: len(found.both_rare())])]
                sent = [(k, kind, pack(*(c[at] for c in columns))) for kind, columns in dealt for k, at in by_bucket(columns[0], buckets)]
                yield pa.record_batch([pa.array([x[0] for x in sent], pa.int32()), pa.array([x[1] for x in sent], pa.int32()), pa.array([x[2] for x in sent], pa.binary())], ["bucket", "kind", "packed"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TextModel(*shared.value)
        held: dict[int, list] = {kind: [] for kind in COLUMNS}
        for batch in batches:
            for kind, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                held[kind].append(unpack(packed, COLUMNS[kind]))
        keys, n = joined(held.pop(FREQUENT), 2)
        at, n, _ = sum_by_key(keys, n)
        keys = keys[at]
        tables = [alike(model, model.split(keys)[0], n, model.split(keys)[1])]
        top = np.argsort(-n, kind="stable")[:bigrams]
        top = top[n[top] > 1]
        tables.append(pa.table([pa.array(keys[top].view(np.int64)), pa.array(n[top])], names=["bigram", "n"]))

        words, before, n = joined(held.pop(RARE), 3)
        at, totals, which = sum_by_key(words, n)
        rare, own = words[at], totals[which]
        after_frequent = before < len(model.words)
        words, before, n, own = (x[after_frequent] for x in (words, before, n, own))
        at, both, _ = sum_by_key(pair_keys(words, before), n)
        tables.append(alike(model, model.counts[before[at].astype(np.int64)], both, own[at]))
        words, after, n = joined(held.pop(AFTER_RARE), 3)
        at, both, _ = sum_by_key(pair_keys(words, after), n)
        tables.append(alike(model, totals[np.searchsorted(rare, words[at])], both, model.counts[after[at].astype(np.int64)]))
        # The count of the second word is joined later.
        words, after, n = joined(held.pop(BOTH_RARE), 3)
        at, both, _ = sum_by_key(pair_keys(words, after), n)
        tables.append(pa.table([pa.array(after[at].view(np.int64)), pa.array(totals[np.searchsorted(rare, words[at])]), pa.array(both)], names=["word", "first", "n"]))
        yield from pa.concat_tables(tables, promote_options="default").select(["group", "near_after", "near_alone", "occurrences", "after", "alone", "bigram", "n", "word", "first"]).to_batches()

    def join_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from alike(TextModel(*shared.value), *(batch.column(k).to_numpy() for k in range(3))).to_batches()

    kind = "group long, near_after long, near_alone long, occurrences double, after double, alone double"
    dealt = texts.mapInArrow(deal, "bucket int, kind int, packed binary").repartitionById(buckets, "bucket")
    found = WorkingTables(df.sparkSession, "bigram-counts").save(dealt.mapInArrow(count, f"{kind}, bigram long, n long, word long, first long"))
    top = _table(found.filter("bigram is not null").orderBy(F.desc("n"), "bigram").limit(bigrams).select("bigram", "n").toArrow(), "bigram")
    both_rare = found.filter("word is not null").select("word", "first", F.col("n").alias("both")).join(counted.select("word", F.col("n").alias("second")), "word")
    kinds = found.filter("group is not null").select("group", "near_after", "near_alone", "occurrences", "after", "alone")
    kinds = kinds.union(both_rare.select("first", "both", "second").mapInArrow(join_alike, kind))
    kinds = kinds.groupBy("group", "near_after", "near_alone").agg(*[F.sum(c).alias(c) for c in ("occurrences", "after", "alone")]).toArrow()
    group, occurrences, after, alone = (kinds[c].to_numpy() for c in ("group", "occurrences", "after", "alone"))
    weights = learn_weights(group, after / np.maximum(occurrences, 1), alone / np.maximum(occurrences, 1), 1 / (vocabulary + 1), occurrences)
    return model._replace(bigrams=top[0], bigram_counts=top[1], weights=weights)


def score_texts(df: DataFrame, id_column: str, text: str, training: str, model: TextModel, buckets: int) -> DataFrame:
    """Score every row: id column, `training`, `n_tokens`, `n_known`, `base_score` and `score`.

    `df` must hold the rows that the model was trained on, marked by the boolean column
    `training`, as the counts of rarer words and bigrams are taken from there again. Scores are
    log10 probabilities of the whole text with its end: by single words with one added to each
    count, and by the model. NULL counts as an empty text. Each row, also a repeated one, gets its
    own result.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))
    id_type = df.schema[id_column].dataType.simpleString()
    ids_type = pa.list_(to_arrow_type(df.schema[id_column].dataType))
    sums = ["n_tokens", "n_known", "base_score", "score"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TextModel(*shared.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, data, offsets in text_parts(batch.column(1), PART):
                n = len(offsets) - 1
                train = np.array(batch.column(2).slice(row, n).fill_null(False))
                rows, tokens = text_tokens(data, offsets)
                pairs = Bigrams.of(model, tokens)
                known = pairs.second_place >= 0
                counts = model.counts[pairs.second_place[known]]
                places, keys = pairs.frequent(len(model.words))
                at = lookup(model.bigrams, keys)
                own = at >= 0
                first, second = model.split(keys[own])
                local = [np.bincount(rows, minlength=n).astype(float), np.bincount(rows[known], counts > 0, n), np.bincount(rows[known], model.log_word(counts), n)]
                local.append(np.bincount(rows[places[own]], model.log_bigram(first, model.bigram_counts[at[own]], second), n))
                owner = (rows * 2 + train[rows]).astype(np.uint64)
                # Bigrams of two rare words are put together again by their number in the block.
                both = pairs.both_rare()
                number = np.arange(len(both)) * 2 + train[rows[both]]
                dealt = [(FREQUENT, (keys[~own], owner[places[~own]])), *pairs.with_rare(len(model.words), owner, number), (SECOND, (tokens[both], number))]
                sent = [(k, kind, pack(*(c[places] for c in columns))) for kind, columns in dealt for k, places in by_bucket(columns[0], buckets)]
                ids = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column(0).slice(row, n))
                ids = pa.concat_arrays([ids, pa.nulls(len(sent), ids.type)])
                packed = [np.concatenate([*local, train, rows[both]]).tobytes(), *(x[2] for x in sent)]
                yield pa.record_batch([pa.array([block % buckets, *(x[0] for x in sent)], pa.int32()), pa.array([0, *(x[1] for x in sent)], pa.int32()), pa.array(np.full(len(packed), block)), ids, pa.array(packed, pa.binary())], ["bucket", "kind", "block", "ids", "packed"])
                block += 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TextModel(*shared.value)
        held: dict[int, list] = {kind: [] for kind in COLUMNS}
        for batch in batches:
            kinds = batch.column(1).to_numpy()
            yield batch.filter(pa.array(kinds == 0)).select(["kind", "block", "ids", "packed"])
            for place in np.flatnonzero(kinds):
                kind = int(kinds[place])
                held[kind].append((batch.column(2)[place].as_py(), unpack(batch.column(4)[place].as_py(), COLUMNS[kind])))
        rare, totals = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        # Rare words come before all that needs their counts.
        for kind in (FREQUENT, RARE, AFTER_RARE, BOTH_RARE, SECOND):
            parts = held.pop(kind)
            if not parts:
                continue
            keys, *others, owners = joined([p for _, p in parts], COLUMNS[kind])
            train = owners & np.uint64(1)
            if kind == RARE:
                at, totals, which = sum_by_key(keys, train)
                rare, own = keys[at], totals[which]
            elif kind != FREQUENT:
                own = totals[np.searchsorted(rare, keys)]
            if kind != SECOND:
                _, sums, which = sum_by_key(pair_keys(keys, others[0]) if others else keys, train)
                both = sums[which]
            if kind == FREQUENT:
                first, second = model.split(keys)
                values = [np.zeros(len(keys)), np.zeros(len(keys)), model.log_bigram(first, both, second)]
            elif kind == RARE:
                frequent = others[0] < len(model.words)
                scores = np.zeros(len(keys))
                scores[frequent] = model.log_bigram(model.counts[others[0][frequent].astype(np.int64)], both[frequent], own[frequent])
                values = [own > 0, model.log_word(own), scores]
            elif kind == AFTER_RARE:
                values = [np.zeros(len(keys)), np.zeros(len(keys)), model.log_bigram(own, both, model.counts[others[0].astype(np.int64)])]
            else:
                values = [own, both] if kind == BOTH_RARE else [own]
            at, blocks, packed = 0, [], []
            for block, (own_keys, *_, owner) in parts:
                rows, values_of = owner >> np.uint64(1), [v[at : at + len(own_keys)] for v in values]
                if kind in (BOTH_RARE, SECOND):
                    packed.append(np.concatenate([rows, *values_of]).astype(np.uint32).tobytes())
                else:
                    rows, place = np.unique(rows, return_inverse=True)
                    packed.append(np.concatenate([np.bincount(place, v) for v in values_of]).astype(float).tobytes() + rows.astype(np.uint32).tobytes())
                blocks.append(block)
                at += len(own_keys)
            yield pa.record_batch([pa.array([kind] * len(blocks), pa.int32()), pa.array(blocks, pa.int64()), pa.nulls(len(blocks), ids_type), pa.array(packed, pa.binary())], ["kind", "block", "ids", "packed"])

    def gather(table: pa.Table) -> pa.Table:
        """Add up what the tasks found for the rows of one block."""
        model = TextModel(*shared.value)
        kinds, packed, ids = table["kind"].to_pylist(), table["packed"].to_pylist(), table["ids"].combine_chunks()
        head = kinds.index(0)
        n = len(ids[head].values)
        values = np.frombuffer(packed[head])
        found, rows_of = values[: 5 * n].reshape(5, n).copy(), values[5 * n :].astype(np.int64)
        first, both, second = np.zeros((3, len(rows_of)), np.int64)
        for kind, x in zip(kinds, packed, strict=True):
            if kind == BOTH_RARE:
                number, *counts = np.frombuffer(x, np.uint32).reshape(3, -1)
                first[number], both[number] = counts
            elif kind == SECOND:
                number, counts = np.frombuffer(x, np.uint32).reshape(2, -1)
                second[number] = counts
            elif kind:
                # Three 64-bit sums and a 32-bit number for each row.
                size = len(x) // 28
                found[1:4, np.frombuffer(x, np.uint32, size, 24 * size)] += np.frombuffer(x, float, 3 * size).reshape(3, -1)
        found[3] += np.bincount(rows_of, model.log_bigram(first, both, second), n)
        columns = [pa.array(found[0].astype(np.int64)), pa.array(np.round(found[1]).astype(np.int64)), pa.array(found[2]), pa.array(found[3])]
        return pa.table([ids[head].values, pa.array(found[4] > 0), *columns], names=[id_column, "training", *sums])

    rows = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(training).alias("training"))
    dealt = rows.mapInArrow(deal, f"bucket int, kind int, block long, ids array<{id_type}>, packed binary").repartitionById(buckets, "bucket")
    found = dealt.mapInArrow(count, f"kind int, block long, ids array<{id_type}>, packed binary")
    return found.groupBy("block").applyInArrow(gather, f"`{id_column}` {id_type}, training boolean, n_tokens long, n_known long, base_score double, score double")
