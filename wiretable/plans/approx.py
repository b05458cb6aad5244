"""Sampling, heavy hitters and near-duplicate detection over large reply tables.

These are built so that a host or URL carrying a large share of all rows never ends up
in one task: sampling and top-k use two-phase selection over salted groups, and totals
use map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiretable.functions.urls import host_of
from wiretable.plans.content_reports import stored, text_pages
from wiretable.plans.reply_reports import status_col


def sample_per_group(df: DataFrame, group: str, k: int, seed: int, id_col: str, salts: int = 64) -> DataFrame:
    """Uniform sample without replacement of ``min(k, n)`` rows per group.

    Every row gets a pseudo-random priority from ``seed`` and its id; a group's sample is
    its ``k`` lowest priorities. Phase one keeps the ``k`` lowest per (group, salt), so a
    huge group is spread over ``salts`` tasks; phase two picks the ``k`` lowest among at
    most ``salts * k`` survivors per group. The same seed gives the same rows.
    """
    prio = F.xxhash64(F.lit(seed), F.col(id_col))
    ranked = df.withColumn("__prio", prio).withColumn("__salt", F.pmod(F.col("__prio"), F.lit(salts)))
    w1 = Window.partitionBy(group, "__salt").orderBy("__prio", id_col)
    survivors = ranked.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k)
    w2 = Window.partitionBy(group).orderBy("__prio", id_col)
    chosen = survivors.withColumn("__r", F.row_number().over(w2)).filter(F.col("__r") <= k)
    return chosen.drop("__prio", "__salt", "__r")


def sample_replies_by_host(replies: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    rows = replies.filter(F.col("url").isNotNull()).select(
        host_of("url").alias("host"), "response_id", status_col().alias("status")
    )
    return sample_per_group(rows, "host", k, seed, "response_id").select("host", "response_id", "status")


def heavy_hitter_hosts_by_bytes(replies: DataFrame, k: int = 10) -> DataFrame:
    """Top hosts by body bytes: per-host sums are combined map-side, so one pass over
    the replies ships only one partial sum per host and task; the top-k runs on the
    per-host totals."""
    rows = replies.filter(F.col("url").isNotNull() & F.col("response.body").isNotNull())
    # Exact copies of a reply count once; they are found by its size, without its body.
    sizes = rows.select("response_id", host_of("url").alias("host"), F.length("response.body").alias("size")).distinct()
    totals = sizes.groupBy("host").agg(F.sum("size").cast("bigint").alias("approx_bytes"))
    return totals.orderBy(F.col("approx_bytes").desc(), F.col("host").asc_nulls_last()).limit(k)


def approx_top_urls(replies: DataFrame, k: int = 20) -> DataFrame:
    """Most called URLs: counts per URL are combined map-side and the top ``k`` is taken
    per partition before the final merge, so nothing but ``k`` rows per task reaches
    the last step."""
    counts = replies.filter(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("approx_calls"))
    return counts.orderBy(F.col("approx_calls").desc(), F.col("url").asc()).limit(k)


# MinHash and LSH parameters: 16 bands of 4 rows find pairs of similarity 0.9 with
# probability above 0.9999999 and rarely pair pages below 0.5.
_NUM_HASHES = 64
_BANDS = 16
_ROWS = _NUM_HASHES // _BANDS
_SIGNATURE_SEED = 20_260_301


#: Shingles are hashed and passed on in blocks of about so many, however many pages a task has.
_SHINGLES_AT_ONCE = 1 << 16


def _shingle_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text of three words or more: distinct 64-bit hashes of its 3-word shingles and their MinHash signature.

    Words are the lower-cased text split on every character that is not a letter or
    digit. The 64 MinHash values are min over shingles of the multiply-shift hash
    ((a_i * h + b_i) mod 2^64) >> 32, with fixed random odd a_i, computed for many
    shingles of a page at once with numpy's wrapping uint64 arithmetic.
    """
    import regex
    import xxhash

    splitter = regex.compile(r"[^\p{L}\p{N}]+")
    rng = np.random.default_rng(_SIGNATURE_SEED)
    a = (rng.integers(0, 2**63, _NUM_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
    b = rng.integers(0, 2**63, _NUM_HASHES, dtype=np.uint64)[:, None]

    def signature(hashes: np.ndarray) -> np.ndarray:
        blocks = np.split(hashes.view(np.uint64), range(_SHINGLES_AT_ONCE, len(hashes), _SHINGLES_AT_ONCE))
        with np.errstate(over="ignore"):
            return np.min([((a * h + b) >> np.uint64(32)).min(axis=1) for h in blocks], axis=0).astype(np.int64)

    def lists(arrays: list[np.ndarray]) -> pa.ListArray:
        ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))

    def to_batch(ids: list, shingles: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids, pa.int64()), lists(shingles), lists([signature(x) for x in shingles])], ["response_id", "shingles", "sig"])

    for batch in batches:
        ids, shingles, size = [], [], 0
        for response_id, text in zip(batch.column("response_id"), batch.column("text")):
            words = [w for w in splitter.split((text.as_py() or "").lower()) if w]
            if len(words) < 3:
                continue
            found = {xxhash.xxh64_intdigest(" ".join(words[k:k + 3])) - (1 << 63) for k in range(len(words) - 2)}
            ids.append(response_id.as_py())
            shingles.append(np.sort(np.fromiter(found, np.int64, len(found))))
            size += len(found)
            if size >= _SHINGLES_AT_ONCE:
                yield to_batch(ids, shingles)
                ids, shingles, size = [], [], 0
        if ids:
            yield to_batch(ids, shingles)


def page_shingles(pages: DataFrame) -> DataFrame:
    """Per page with at least three words: shingle hashes and MinHash signature."""
    return pages.select("response_id", "text").mapInArrow(_shingle_signatures, "response_id bigint, shingles array<bigint>, sig array<bigint>")


def near_duplicate_pages(
    replies: DataFrame, threshold: float = 0.9, floor: float = 0.7, work_dir: str | None = None
) -> DataFrame:
    """Pairs of HTML pages whose word-shingle sets have Jaccard similarity >= ``threshold``.

    MinHash signatures are banded (LSH): pages sharing any band become candidate pairs,
    which are then scored exactly on their shingle sets and kept when at least
    ``threshold``. Pairs never compare all pages with each other. With ``work_dir`` the
    signatures are written there once and reused by every step.
    """
    pages = text_pages(replies, html_only=True).select("response_id", "text")
    sh = page_shingles(pages)
    if work_dir is not None:
        sh = stored(sh, work_dir)
    bands = sh.select(
        "response_id",
        F.posexplode(
            F.array(*[F.xxhash64(F.slice(F.col("sig"), b * _ROWS + 1, _ROWS)) for b in range(_BANDS)])
        ).alias("band", "bucket"),
    )
    a = bands.alias("a")
    b = bands.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
               & (F.col("a.response_id") < F.col("b.response_id")))
        .select(F.col("a.response_id").alias("response_id_a"), F.col("b.response_id").alias("response_id_b"))
        .distinct()
    )
    sa = sh.select(F.col("response_id").alias("response_id_a"), F.col("shingles").alias("sa"))
    sb = sh.select(F.col("response_id").alias("response_id_b"), F.col("shingles").alias("sb"))
    scored = cand.join(sa, "response_id_a").join(sb, "response_id_b").select(
        "response_id_a",
        "response_id_b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"),
    )
    keep = max(threshold, floor)
    return scored.filter(F.col("similarity") >= keep)
