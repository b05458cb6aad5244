"""SentencePiece encoding and decoding of text columns with a given piece file.

A word's segmentation is the best path through the lattice of its pieces. The lattice is a table:
the substrings of every word are joined to the pieces, and what matches are the lattice's edges.
A fold over the edges then finds the best paths of many words at once. Sorted words share the edges
of the first characters that they have in common with the word before.

Each task lists the words that are new to it before the texts that have them. Words and texts take
the same way through the joins, which keep their order, so no text or word is shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: No piece goes on after a line break or from a word into the space behind it.
WORD = f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
MERGES = 2
#: So many words beyond the frequent ones does a task keep in memory.
HELD_WORDS = 300_000
#: So many edges of lattices are folded at once.
HELD_EDGES = 100_000
#: The words of so many texts are listed at once.
LISTED_TEXTS = 1_000
#: So many words are sorted at once, to share edges; words have at most so many first characters in common.
SORTED_WORDS = 20_000
COMMON_START = 16
#: Words are cut into parts of so many characters while their substrings are taken.
PART = 1_000
#: Words share the paths through so many first characters; a task keeps so many of these.
SHARED_START = 5
HELD_STARTS = 50_000


class Pieces(NamedTuple):
    """`scores` has the ids and log-scores of pieces that stand for text; `bytes_of` all pieces.

    `lengths` has the lengths of the pieces that end with three given characters.
    """

    scores: dict[str, tuple[int, float]]
    byte_ids: list[int]
    bytes_of: list[bytes]
    longest: int
    unknown_score: float
    lengths: dict[str, tuple[int, ...]]


def load_pieces(model_file: str | None = None) -> Pieces:
    """Read a model file with byte fallback; by default `piece_bpe_32k.model` in TOKENIZER_DIR.

    A unigram model's scores are used as they are. A merge-order model has none, only ranks: its
    pieces cost about the same each, earlier ones a little less, which gives the fewest pieces.
    Its own greedy merging may cut a word elsewhere; both cuts decode to the same text.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece_model_pb2.ModelProto()
    with open(file, "rb") as f:
        model.ParseFromString(f.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    by_rank = model.trainer_spec.model_type == MERGES
    scores, bytes_of, byte_ids = {}, [], []
    for k, p in enumerate(model.pieces):
        if p.type == kinds.BYTE:
            byte_ids.append(k)
            bytes_of.append(bytes([int(p.piece[3:5], 16)]))
        elif p.type in (kinds.NORMAL, kinds.USER_DEFINED):
            scores[p.piece] = (k, -10 - k / 10_000 if by_rank else p.score)
            bytes_of.append(p.piece.replace(SPACE, " ").encode())
        else:
            bytes_of.append(b"")
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte fallback, so it can't decode every text")
    if any(len(x) > 1 and re.fullmatch(WORD, x) is None for x in scores):
        raise ValueError("the model has pieces that go over the ends of words")
    lengths = defaultdict(set)
    for piece in scores:
        if len(piece) > 2:
            lengths[piece[-3:]].add(len(piece))
    lengths = {end: tuple(sorted(found)) for end, found in lengths.items()}
    return Pieces(scores, byte_ids, bytes_of, max(map(len, scores)), min(s for _, s in scores.values()) - 10, lengths)


def text_words(text: Column) -> Column:
    """A text's words with their leading spaces, which the pieces write as a sign of their own."""
    return F.regexp_extract_all(F.concat(F.lit(SPACE), F.translate(text, " ", SPACE)), F.lit(WORD), F.lit(0))


def _unknown(code: Column | int) -> Column | int:
    """The id of a character without a piece, until its bytes take its place."""
    return -1 - code


def _sorted_words(words: Iterable[str]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Sorted words, and how many first characters each shares with the word before it; never all of its own."""
    words = sorted(words)
    for k in range(0, len(words), SORTED_WORDS):
        part = words[k : k + SORTED_WORDS]
        chars = np.fromiter(map(len, part), np.int32, len(part))
        starts = np.array(part, f"U{COMMON_START}").view(np.uint32).reshape(len(part), COMMON_START)
        differ = np.pad(starts[1:] != starts[:-1], ((0, 0), (0, 1)), constant_values=True).argmax(1)
        shared = np.append(0, np.minimum(differ, np.minimum(chars[:-1], chars[1:] - 1))).astype(np.int32)
        yield pa.array(part, pa.string()), pa.array(shared)


def word_edges(words: DataFrame, pieces: Pieces) -> DataFrame:
    """The lattices of words: a row for each piece in a word, by its end and length.

    Pieces that end within the first `shared` characters are left out: the word before has them.
    Puts the piece's `id` in the place of `shared`. Every other character has an edge of its own.
    `word` stays in the first row of its word only; rows without a word pass as they are. The order
    of rows is kept.
    """
    spark = words.sparkSession
    # These are the pieces of one file, so they fit into every task.
    table = F.broadcast(spark.createDataFrame([(p, k) for p, (k, _) in pieces.scores.items()], "piece string, id int"))
    tails = F.broadcast(spark.createDataFrame([(t, [1, 2, *n]) for t, n in pieces.lengths.items()], "tail string, lengths array<int>"))
    others = [F.col(c) for c in words.columns if c not in ("word", "shared")]
    # Long words are cut, as finding a place in a string takes longer the further on it is. Each part repeats the characters before it.
    before = F.least("cut", F.lit(pieces.longest - 1))
    known = F.when(F.col("cut") == 0, F.col("shared")).otherwise(before).alias("known")
    cuts = words.select(*others, "word", "shared", F.explode_outer(F.sequence(F.lit(0), F.length("word") - 1, F.lit(PART))).alias("cut"))
    cuts = cuts.select(*others, F.when(F.col("cut") == 0, F.col("word")).alias("word"), known, F.when(F.length("word") <= PART, F.col("word")).otherwise(F.col("word").substr(F.col("cut") - before + 1, before + PART)).alias("part"))
    ends = cuts.select(*others, "word", "part", "known", F.explode_outer(F.sequence(F.col("known") + 1, F.length("part"))).alias("end"))
    ends = ends.withColumn("tail", F.when(F.col("end") > 2, F.col("part").substr(F.col("end") - 2, F.lit(3)))).join(tails, "tail", "left")
    lengths = F.when(F.col("end").isNotNull(), F.coalesce("lengths", F.array(F.lit(1), F.lit(2))))
    spans = ends.select(*others, "word", "part", "known", "end", F.explode_outer(lengths).alias("length")).filter("end is null or length <= end")
    joined = spans.withColumn("piece", F.col("part").substr(F.col("end") - F.col("length") + 1, F.col("length"))).join(table, "piece", "left").filter("end is null or length = 1 or id is not null")
    first = F.when((F.col("end") == F.col("known") + 1) & (F.col("length") == 1), F.col("word")).alias("word")
    return joined.select(*others, first, F.coalesce("id", _unknown(F.ascii("piece"))).alias("id"))


def _sizes_and_scores(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and log-scores by id; the last place, which ids below 0 take, is for characters without a piece."""
    sizes, scores = np.ones(len(pieces.bytes_of) + 1, np.int32), np.full(len(pieces.bytes_of) + 1, float(pieces.unknown_score))
    for piece, (k, score) in pieces.scores.items():
        sizes[k], scores[k] = len(piece), score
    return sizes, scores


def _best_paths(chars: np.ndarray, own: np.ndarray, ids: np.ndarray, length: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids on the best paths of words, and where each word's ids end.

    Words have `chars` characters. The edges are those that end at the last `own` ones of each word; the
    word before has the others. Of equal paths the one with the shorter last piece is taken.
    """
    # An edge of length 1 is the first one that ends at its place.
    groups = np.flatnonzero(length == 1)
    sizes = np.diff(groups, append=len(length))
    stops = np.cumsum(chars)
    depth = np.arange(stops[-1]) - np.repeat(stops - chars, chars)
    new = depth >= np.repeat(chars - own, chars)
    # Places are numbered from 1: first those after the first characters of all words, then those after the
    # second. A shared place gets the number of the last new one before it, which is the same place.
    order = np.argsort(depth.astype(np.min_scalar_type(int(chars.max()))), kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.cumsum(new[order])
    char = order[new[order]]
    group = (np.cumsum(new) - 1)[char]
    sizes, begin = sizes[group], groups[group]
    first = np.cumsum(sizes) - sizes
    edges = np.arange(len(length)) + np.repeat(begin - first, sizes)
    length, ids, score = length[edges], ids[edges], score[edges]
    # Place 0 is the start of all words.
    source = np.where(length > np.repeat(depth[char], sizes), 0, place[np.repeat(char, sizes) - length])
    best, back = np.zeros(len(groups) + 1), np.zeros(len(groups) + 1, np.int64)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(depth[char]))])
    ends = np.append(first, len(length))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        low, high = ends[a], ends[b]
        paths = score[low:high] + best[source[low:high]]
        top = np.maximum.reduceat(paths, first[a:b] - low)
        best[a + 1 : b + 1] = top
        equal = np.flatnonzero(paths == np.repeat(top, sizes[a:b])) + low
        back[a + 1 : b + 1] = equal[np.searchsorted(equal, first[a:b])]
    # Walk back from the ends of all words together.
    at, left, steps = place[stops - 1], np.arange(len(chars)), []
    while len(left):
        edge = back[at]
        steps.append((left, ids[edge]))
        at = source[edge]
        at, left = at[at > 0], left[at > 0]
    stops = np.cumsum(np.bincount(np.concatenate([x for x, _ in steps]), minlength=len(chars)))
    found = np.empty(stops[-1], np.int32)
    for k, (words, step) in enumerate(steps, 1):
        found[stops[words] - k] = step
    return found, stops


class _Lattices:
    """Collects edges as they come and finds the best paths of words whose edges are complete."""

    def __init__(self, sizes: np.ndarray, scores: np.ndarray) -> None:
        self.sizes, self.scores = sizes, scores
        self.held: list[pa.Table] = []
        self.rows, self.enough = 0, HELD_EDGES

    def add(self, edges: pa.RecordBatch) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        self.held.append(pa.Table.from_batches([edges.select(["word", "id"])]))
        self.rows += len(edges)
        if self.rows >= self.enough:
            yield from self.paths(complete=False)
            self.enough = max(HELD_EDGES, 2 * self.rows)

    def all_paths(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        for batch in batches:
            yield from self.add(batch)
        yield from self.paths()

    def paths(self, complete: bool = True) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Words, their ids and where each word's ids end.

        Unless the last word is `complete`, it is kept back with those that it may share edges with.
        """
        if not self.rows:
            return
        edges = pa.concat_tables(self.held)
        ids, words = edges["id"].to_numpy(), edges["word"].drop_null()
        known = np.maximum(ids, -1)
        length, chars = self.sizes[known], pc.utf8_length(words).to_numpy()
        starts = np.flatnonzero(edges["word"].is_valid().to_numpy())
        own = np.add.reduceat(length == 1, starts, dtype=np.int64)
        count, end = len(starts), len(edges)
        if not complete:
            # Words before one that shares nothing are needed no more.
            count = int(np.flatnonzero(own[:-1] == chars[:-1]).max(initial=0))
            end = int(starts[count])
        self.held, self.rows = [edges.slice(end)], len(edges) - end
        if count:
            yield words.slice(0, count).to_pylist(), *_best_paths(chars[:count], own[:count], ids[:end], length[:end], self.scores[known[:end]])


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Best paths of words through their lattices: (word) to (word, ids)."""
    tables = _sizes_and_scores(pieces)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _Lattices(*tables)
        for found, ids, stops in lattices.all_paths(batches):
            yield pa.record_batch([pa.array(found, pa.string()), pa.ListArray.from_arrays(pa.array(np.append(0, stops).astype(np.int32)), pa.array(ids))], ["word", "ids"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _sorted_words(batch.column(0).to_pylist()):
                yield pa.record_batch([*part], ["word", "shared"])

    listed = words.select("word").filter("word != ''").mapInArrow(share, "word string, shared int")
    return word_edges(listed, pieces).mapInArrow(fold, "word string, ids array<int>")


def _extend(word: str, best: list[float], back: list[tuple[int, int]], pieces: Pieces) -> None:
    """Carry the best paths, known for the first `len(back)` characters, on to the end of the word."""
    scores, lengths = pieces.scores, pieces.lengths
    for end in range(len(back) + 1, len(word) + 1):
        char = word[end - 1]
        k, score = scores.get(char) or (_unknown(ord(char)), pieces.unknown_score)
        top, length = best[-1] + score, 1
        longer = lengths.get(word[end - 3 : end], ()) if end > 2 else ()
        for n in (2, *longer) if end > 1 else ():
            if n > end:
                break
            piece = scores.get(word[end - n : end])
            if piece and piece[1] + best[end - n] > top:
                top, length, k = piece[1] + best[end - n], n, piece[0]
        best.append(top)
        back.append((length, k))


def encode_word(word: str, pieces: Pieces, begun: dict[str, tuple] | None = None) -> list[int]:
    """The best path of a single word without Spark, by the same rule as `encode_words`.

    `begun` keeps the paths through the first characters, which many words share.
    """
    start = word[:SHARED_START]
    known = begun.get(start) if begun is not None else None
    best, back = map(list, known or ([0.0], []))
    if known is None and begun is not None:
        _extend(start, best, back, pieces)
        if len(begun) >= HELD_STARTS:
            begun.clear()
        begun[start] = tuple(best), tuple(back)
    _extend(word, best, back, pieces)
    ids, at = [], len(word)
    while at:
        length, k = back[at - 1]
        ids.append(k)
        at -= length
    return ids[::-1]


def _final_ids(ids: list[int], byte_ids: list[int]) -> bytes:
    """Ids as 32-bit integers, characters without a piece as the ids of their bytes."""
    if min(ids, default=0) < 0:
        ids = [x for k in ids for x in ([k] if k >= 0 else [byte_ids[b] for b in chr(-1 - k).encode()])]
    return array("i", ids).tobytes()


def _final_words(paths: Iterable[tuple[list[str], np.ndarray, np.ndarray]], byte_ids: list[int]) -> Iterator[tuple[str, bytes]]:
    for words, ids, stops in paths:
        data, unknown = ids.tobytes(), set(np.searchsorted(stops, np.flatnonzero(ids < 0), "right").tolist())
        begin = 0
        for k, (word, end) in enumerate(zip(words, stops.tolist(), strict=True)):
            yield word, _final_ids(ids[begin:end].tolist(), byte_ids) if k in unknown else data[4 * begin : 4 * end]
            begin = end


def frequent_words(df: DataFrame, text: str, pieces: Pieces, rows: int = 20_000, size: int = 300_000) -> dict[str, bytes]:
    """The ids of words that are frequent in a sample of about `rows` texts, `size` at most.

    The sample decides only how many words are encoded once for all, not what comes out.
    """
    texts = df.select(F.col(text).alias("text"))
    share = min(1.0, rows / max(texts.count(), 1))
    words = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).select(F.explode(text_words(F.col("text"))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).filter(F.length("word") <= 64)
    # A given number of partitions keeps so small a table from landing in one task.
    parts = df.sparkSession.sparkContext.defaultParallelism
    found = encode_words(top.select("word").repartition(parts, "word"), pieces).toArrow()
    return {w: _final_ids(k, pieces.byte_ids) for w, k in zip(found["word"].to_pylist(), found["ids"].to_pylist(), strict=True)}


def encode_texts(df: DataFrame, text: str, ids: str, pieces: Pieces, same_text: str | None = None) -> DataFrame:
    """Append the piece ids of each text as an array, without marks for its start and end.

    NULL stays NULL; an empty text has no ids. A column named like `ids` is replaced. With `same_text`,
    a column of that name says whether the ids decode to the text, from the same pass over it.
    """
    tables = df.sparkSession.sparkContext.broadcast((frequent_words(df, text, pieces), pieces.byte_ids, pieces.bytes_of, *_sizes_and_scores(pieces)))
    split = re.compile(WORD)

    def words_of(text: str | None) -> list[str]:
        """The words of a text, and perhaps empty strings between them."""
        if not text:
            return []
        if text[0] == " " or "  " in text or SPACE in text:
            return split.findall(SPACE + text.replace(" ", SPACE))
        # Where spaces stand alone, each begins a word. Cutting at them is faster than a search.
        return (SPACE + text.replace(" ", f" {SPACE}").replace("\n", " \n ")).split(" ")

    added = [ids, *([same_text] if same_text else [])]
    kept = [c for c in df.columns if c not in added]
    schema = df.select(*[F.col(f"`{c}`") for c in kept]).schema.add(ids, T.ArrayType(T.IntegerType()))
    if same_text:
        schema = schema.add(same_text, T.BooleanType())
    # Each row is one column, which is NULL in the rows of words.
    rows = df.select(F.struct(F.col(text).alias("_text"), *[F.col(f"`{c}`").alias(f"_{k}") for k, c in enumerate(kept)]).alias("row"))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, names = tables.value[0], listed_type.names
        known: set[str] = set()
        for rows in (b.column(0).slice(k, LISTED_TEXTS) for b in batches for k in range(0, len(b), LISTED_TEXTS)):
            if len(known) > HELD_WORDS:
                known = set()
            new = set()
            for text in rows.field(0):
                new.update(words_of(text.as_py()))
            new = new.difference(known).difference(frequent)
            new.discard("")
            known.update(new)
            for words, shared in _sorted_words(new):
                yield pa.record_batch([pa.nulls(len(words), rows.type), words, shared], names)
            yield pa.record_batch([rows, pa.nulls(len(rows), pa.string()), pa.nulls(len(rows), pa.int32())], names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, byte_ids, bytes_of, *of_ids = tables.value
        bytes_of, known, lattices, texts_before = np.array(bytes_of, object), {"": b"", **frequent}, _Lattices(*of_ids), False
        for batch in batches:
            is_text = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(is_text[1:] != is_text[:-1]) + 1).tolist(), len(is_text)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                part = batch.slice(a, b - a)
                if a == b:
                    continue
                if not is_text[a]:
                    # The words were listed by the same count, so both forget them at the same place.
                    if texts_before and len(known) > len(frequent) + 1 + HELD_WORDS:
                        known = {"": b"", **frequent}
                    texts_before = False
                    known.update(_final_words(lattices.add(part), byte_ids))
                    continue
                texts_before = True
                known.update(_final_words(lattices.paths(), byte_ids))
                texts, *columns = part.column(0).flatten()
                found, same = [], []
                for text in texts:
                    found.append(b"".join(map(known.__getitem__, words_of(text.as_py()))))
                    if same_text:
                        same.append(b"".join(bytes_of[np.frombuffer(found[-1], np.int32)])[1:] == (text.as_py() or "").encode())
                ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                encoded = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)), mask=texts.is_null())
                yield pa.record_batch([*columns, encoded, *([pa.array(same, pa.bool_())] if same_text else [])], [*kept, *added])

    listed_type = T.StructType().add("row", rows.schema["row"].dataType).add("word", T.StringType()).add("shared", T.IntegerType())
    return word_edges(rows.mapInArrow(list_words, listed_type), pieces).mapInArrow(join, schema)


def decode_ids(ids: Column, spark: SparkSession, pieces: Pieces) -> Column:
    """The text of an array of piece ids; the space that encoding puts before a text goes."""
    shared = spark.sparkContext.broadcast(np.array(pieces.bytes_of, object))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        texts = [b"".join(shared.value[np.array(x.values)]).decode("utf-8", "replace") if x.is_valid and len(x) else None if not x.is_valid else "" for x in lists]
        return pa.array([x[1:] if x and x[0] == " " else x for x in texts], pa.string())

    return decode(ids)
