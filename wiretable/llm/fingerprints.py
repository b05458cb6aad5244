"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

The number of kept hashes grows with the text, so two sketches can be merged by uniting them,
and how much of a short text a long one contains can be estimated from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretable.llm.wordhash import SpanHasher, mix, text_parts

#: Characters in a shingle, and the share of all shingles that is kept.
SHINGLE = 12
FRACTION = 1 / 16


def sketch_part(data: np.ndarray, offsets: np.ndarray, shingle: int, fraction: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of each distinct kept hash, sorted by both.

    A text shorter than a shingle is one shingle. Of a text of which no hash is low enough, the
    lowest is kept, so that only empty texts have an empty sketch.
    """
    n = len(offsets) - 1
    firsts = np.flatnonzero((data & 0xC0) != 0x80)
    bounds = np.searchsorted(firsts, offsets)
    count = np.where(np.diff(bounds) > 0, np.maximum(np.diff(bounds) - shingle + 1, 1), 0)
    rows = np.repeat(np.arange(n), count)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count) + bounds[rows]
    last = np.append(firsts, len(data))
    hashes = SpanHasher(data)(firsts[at], last[np.minimum(at + shingle, bounds[rows + 1])])
    keep = hashes < np.uint64(int(fraction * 2**64))
    none = np.flatnonzero((np.bincount(rows[keep], minlength=n) == 0) & (count > 0))
    if len(none):
        of = np.isin(rows, none)
        lowest = np.full(n, 2**64 - 1, np.uint64)
        np.minimum.at(lowest, rows[of], hashes[of])
        keep |= of & (hashes == lowest[rows])
    rows, hashes = rows[keep], hashes[keep]
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _sketches(texts: pa.Array, shingle: int, fraction: float) -> list[np.ndarray]:
    found: list[np.ndarray] = []
    for _, data, offsets in text_parts(texts):
        rows, hashes = sketch_part(data, offsets, shingle, fraction)
        found += np.split(hashes, np.searchsorted(rows, np.arange(1, len(offsets) - 1)))
    return found


def fingerprint(text: Column, shingle: int = SHINGLE, fraction: float = FRACTION) -> Column:
    """The kept hashes of a text in ascending order, 16 hexadecimal digits each.

    NULL counts as empty, and the fingerprint of an empty text is empty.
    """

    @F.arrow_udf("string")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([x.astype(">u8").tobytes().hex() for x in _sketches(texts, shingle, fraction)], pa.string())

    return sketch(text)


def _hashes(fingerprint: Column) -> Column:
    return F.filter(F.regexp_extract_all(fingerprint, F.lit("[0-9a-f]{16}"), F.lit(0)), lambda x: x != "")


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 0 for an empty text."""
    return F.when(F.length(part) > 0, F.size(F.array_intersect(_hashes(part), _hashes(whole))) * 16.0 / F.length(part)).otherwise(0.0)


def merge_fingerprints(a: Column, b: Column) -> Column:
    """Fingerprint of two texts together."""
    return F.array_join(F.array_sort(F.array_union(_hashes(a), _hashes(b))), "")


class _Neighbour(NamedTuple):
    """A document and the start of the one that follows it."""

    doc_id: int | None
    text: str
    edited: str
    following: str


def _likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller text's kept hashes that the larger has."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def compare_with_next(df: DataFrame, id_column: str, text: str, parts: int, shingle: int = SHINGLE, fraction: float = FRACTION) -> DataFrame:
    """Fingerprint each text, the next document's, and a mixture of both.

    In the mixture, the last quarter of a text's characters is replaced by as many from the start
    of the next document's text, in ascending order of the integer id; the first follows the
    last. Documents without id come last, and those of one id are ordered by a digest of the text. NULL texts
    are empty. Returns one row per input row.

    The texts are dealt out by ranges of the id, compressed, in one shuffle. A range also gets
    the first document of the next one, so no task sees more than its own range.
    """
    last = 2**63 - 1
    ids = df.select(F.coalesce(F.col(id_column).cast("long"), F.lit(last)).alias("place"), F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    first = ids.agg(F.min("place")).first()[0]
    cuts = ids.select(F.percentile_approx("place", F.array(*[F.lit(k / parts) for k in range(1, parts)]), 10_000)).first()[0] if parts > 1 else []
    bounds = np.unique(np.array([x for x in cuts or [] if x != first], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            place = batch.column(0).to_numpy()
            own = np.searchsorted(bounds, place, "right")
            # The first of a range also ends the range before it; the very first ends the last.
            ends = np.flatnonzero(np.isin(place, bounds) | (place == first))
            before = np.where(place[ends] == first, len(bounds), own[ends] - 1)
            rows = np.concatenate([np.arange(len(place)), ends])
            packed = pa.array([pack.compress(x.as_buffer()) if x.is_valid else b"" for x in batch.column(2).cast(pa.binary())], pa.binary())
            yield pa.record_batch(
                [pa.array(np.concatenate([own, before]).astype(np.int32)), pa.array(np.arange(len(rows)) >= len(place)), *batch.select([0, 1]).take(pa.array(rows)).columns, packed.take(pa.array(rows))],
                ["part", "beyond", "place", "doc_id", "packed"],
            )

    def rows_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for part, beyond, doc_id, packed in zip(*(batch.column(c).to_pylist() for c in ("part", "beyond", "doc_id", "packed")), strict=True):
                yield part, beyond, doc_id, unpack.decompress(packed).decode()

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[_Neighbour]:
        for _, rows in groupby(rows_in_order(batches), key=lambda x: x[0]):
            held = None
            for _, beyond, doc_id, text in rows:
                if held:
                    replaced = len(held[1]) // 4
                    yield _Neighbour(*held, held[1][: len(held[1]) - replaced] + text[:replaced], text)
                held = None if beyond else (doc_id, text)
                if beyond:
                    break

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(block: list[_Neighbour]) -> pa.RecordBatch:
            own, edited, following = (_sketches(pa.array([getattr(x, name) for x in block], pa.large_string()), shingle, fraction) for name in ("text", "edited", "following"))
            words = [[h.astype(">u8").tobytes().hex() for h in side] for side in (own, edited)]
            return pa.record_batch(
                [
                    pa.array([x.doc_id for x in block], pa.int64()),
                    pa.array([len(x.text) for x in block], pa.int64()),
                    pa.array([hashlib.sha256(x.edited.encode()).hexdigest() for x in block]),
                    *(pa.array(x, pa.string()) for x in words),
                    pa.array([_likeness(a, b) for a, b in zip(own, edited, strict=True)], pa.float64()),
                    pa.array([_likeness(a, b) for a, b in zip(own, following, strict=True)], pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

        block, size = [], 0
        for x in neighbours(batches):
            block.append(x)
            size += len(x.text)
            if size > 1 << 20:
                yield result(block)
                block, size = [], 0
        if block:
            yield result(block)

    dealt = ids.mapInArrow(deal, "part int, beyond boolean, place long, doc_id long, packed binary")
    ordered = dealt.repartitionById(parts, "part").sortWithinPartitions("part", "beyond", "place", F.md5("packed"))
    return ordered.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
