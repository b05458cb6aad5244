"""Packs documents into token sequences of a fixed capacity by harmonic classes.

A class holds pieces of one k-th of the capacity, k of which fill a sequence. Documents are cut so
that each piece has exactly the length of its class: whole sequences first, then a half, a quarter
and so on, as the binary digits of the rest say. A sequence of any class is then full, without
padding. Tasks pack what they read on their own, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from wiretable.llm.wordhash import ALPHANUMERIC, NOT_SPACE, SpanHasher, byte_class, lookup, text_parts

#: So many tokens does a task hold before it packs them.
HELD_TOKENS = 2 << 20
#: So many different words does a Python worker keep encoded.
HELD_WORDS = 1_000_000
STOPS = byte_class(b".,;:!?", False)
ASCII_ALPHANUMERIC = ALPHANUMERIC & (np.arange(256) < 128)


def find_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word, a stop behind it apart: no token goes over these ends."""
    inside = np.append(NOT_SPACE[data], False)
    begins = inside.copy()
    begins[1:-1] &= ~inside[:-2] | (STOPS[data[1:]] & ASCII_ALPHANUMERIC[data[:-1]])
    begins[offsets] = inside[offsets]
    ends = inside[:-1] & (begins[1:] | ~inside[1:])
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


class WordEncoder:
    """Encodes texts word by word and keeps the ids of the words it has met.

    `hashes` is sorted; the ids of its k-th word begin at `begins[k]` in `ids`.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer = tokenizer
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begins, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.array([self.end_id], np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begins, self.sizes = (np.insert(a, at, b) for a, b in ((self.hashes, hashes), (self.begins, begins), (self.sizes, sizes)))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First row, ids and number of ids of each text, a part of the column at a time."""
        for row, data, offsets in text_parts(column):
            starts, ends = find_units(data, offsets)
            hashes, first, which = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
            if len(self.hashes) > HELD_WORDS:
                self.forget()
            new = lookup(self.hashes, hashes) < 0
            if new.any():
                held = data.tobytes()
                self.learn(hashes[new], [held[starts[k] : ends[k]].decode() for k in first[new]])
            # The end of each text is a word of its own, for which `ids` has the first place.
            text_ends = np.searchsorted(starts, offsets[1:])
            known = np.searchsorted(self.hashes, hashes)
            sizes = np.insert(self.sizes[known][which], text_ends, 1)
            before = np.cumsum(sizes) - sizes
            source = np.repeat(np.insert(self.begins[known][which], text_ends, 0) - before, sizes)
            source += np.arange(len(source))
            yield row, self.ids[source], np.diff(before[text_ends + np.arange(len(text_ends))] + 1, prepend=0)


def cut_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of all pieces, longest first."""
    whole = lengths // capacity
    docs = np.repeat(np.arange(len(lengths)), whole)
    found = [(docs, (np.arange(len(docs)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity, np.full(len(docs), capacity))]
    size = capacity // 2
    while size:
        docs = np.flatnonzero(lengths & size)
        found.append((docs, lengths[docs] & -(2 * size), np.full(len(docs), size)))
        size //= 2
    docs, starts, sizes = (np.concatenate(x) for x in zip(*found))
    return docs, starts, sizes


def fill_sequences(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces given longest first.

    As all sizes are powers of two, no piece goes over the end of a sequence. What is left for the
    last sequence is shared out over shorter ones whose lengths are powers of two as well.
    """
    places = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    ends = [total & -size for size in (capacity >> k for k in range(1, capacity.bit_length())) if total & size]
    starts = np.append(np.arange(0, total - total % capacity + 1, capacity), ends).astype(np.int64)
    sequences = np.searchsorted(starts, places, "right") - 1
    return sequences, places - starts[sequences]


def pack_documents(df: DataFrame, doc_id: str, text: str, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces and give each a place in a sequence.

    A document's ids are those of its text, then `end_id`; NULL and empty texts have the end only.
    Returns a row per piece: `doc_id`, `start` (ids of the document before it), `ids` (32-bit
    little-endian integers), `doc_tokens`, `sequence_id` and `offset` therein. Rows that share an
    id are documents of their own, whatever their texts. An empty table has no pieces. Sequences
    have `capacity` ids, which must be a power of two, or a smaller power of two where a task's ids
    run out. The tokenizer is `word_bpe_49k.json` in TOKENIZER_DIR by default; it must drop white
    space, as words are encoded one by one.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast({"settings": f.read()})
    texts = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType([texts.schema["doc_id"], *T._parse_datatype_string("start long, ids binary, doc_tokens long, sequence_id long, offset long")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps the broadcast value, and so the encoded words, for its next tasks.
        encoder = shared.value.get("encoder") or shared.value.setdefault("encoder", WordEncoder(Tokenizer.from_str(shared.value["settings"]), end_id))
        # Each task numbers its sequences in a range of its own.
        sequence = TaskContext.get().partitionId() << 33
        names, tokens, lengths = [], [], []

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            ids, counts = np.concatenate(tokens), np.concatenate(lengths)
            docs, starts, sizes = cut_pieces(counts, capacity)
            places, offsets = fill_sequences(sizes, capacity)
            begins = (np.cumsum(counts) - counts)[docs] + starts
            held = ids.tobytes()
            pieces = [held[4 * a : 4 * b] for a, b in zip(begins.tolist(), (begins + sizes).tolist(), strict=True)]
            columns = [pa.concat_arrays(names).take(pa.array(docs)), starts, pa.array(pieces, pa.binary()), counts[docs], sequence + places, offsets]
            sequence += int(places[-1]) + 1
            for held_ in (names, tokens, lengths):
                held_.clear()
            return pa.record_batch([pa.array(c) for c in columns], schema.names)

        for batch in batches:
            for row, ids, counts in encoder.encode(batch.column(1)):
                names.append(batch.column(0).slice(row, len(counts)))
                tokens.append(ids)
                lengths.append(counts)
                if sum(map(len, tokens)) >= HELD_TOKENS:
                    yield flush()
        if names:
            yield flush()

    return texts.mapInArrow(pack, schema)
