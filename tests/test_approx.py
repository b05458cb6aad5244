"""Approximate, sampled and learned results against their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tests import brute
from wiretable.plans import runs
from wiretable.plans.soft_errors import cross_validated_quality
from wiretable.sources.tables import distinct_replies, read_table


def _host(url):
    if url is None or "://" not in url:
        return None
    return regex.match(r"[^/?#:]*", url.split("://", 1)[1]).group(0).lower()


def test_sample_sizes_and_seed(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = runs.sample_replies_by_host(spark, base).collect()
    again = runs.sample_replies_by_host(spark, base).collect()
    assert sorted(r.response_id for r in got) == sorted(r.response_id for r in again)
    sizes = Counter(_host(r["url"]) for r in brute.distinct_replies(base) if r["url"] is not None)
    picked = Counter(r.host for r in got)
    assert picked == {h: min(20, n) for h, n in sizes.items()}
    other = runs.sample_replies_by_host(spark, base, seed=8).collect()
    assert {r.response_id for r in other} != {r.response_id for r in got}


def test_approx_distinct_within_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = defaultdict(set)
    for r in brute.rows(base, "replies"):
        if r["url"] is not None:
            exact[_host(r["url"])].add(r["url"])
    got = {r.host: r.approx_urls for r in runs.approx_distinct_urls_by_host(spark, base).collect()}
    assert set(got) == set(exact)
    for h, urls in exact.items():
        n = len(urls)
        assert abs(got[h] - n) <= (2 if n < 100 else 0.05 * n)


def test_latency_quantiles_within_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    ends = {}
    for t, key in (("positional_requests", "request_id"), ("named_requests", "request_id"), ("deliveries", "delivery_id")):
        for r in brute.rows(base, t):
            ends[r[key]] = r["endpoint_id"]
    values = defaultdict(list)
    for r in brute.distinct_replies(base):
        e = ends.get(r["request_id"])
        if r["elapsed_ms"] is not None and e is not None:
            values[e].append(r["elapsed_ms"])
    for row in runs.latency_quantiles_by_endpoint(spark, base).collect():
        vals = values[row.endpoint_id]
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n


def test_heavy_hitters_and_top_urls(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    totals, calls = Counter(), Counter()
    for r in brute.distinct_replies(base):
        if r["url"] is not None:
            calls[r["url"]] += 1
            if r["response"] is not None and r["response"]["body"] is not None:
                totals[_host(r["url"])] += len(r["response"]["body"])
    got = {r.host: r.approx_bytes for r in runs.heavy_hitter_hosts_by_bytes(spark, base).collect()}
    tenth = sorted(totals.values(), reverse=True)[9]
    assert len(got) == 10
    for h, v in got.items():
        assert abs(v - totals[h]) <= 0.01 * totals[h]
    assert all(h in got for h, t in totals.items() if t >= 1.02 * tenth)
    top = {r.url: r.approx_calls for r in runs.approx_top_urls(spark, base).collect()}
    kth = sorted(calls.values(), reverse=True)[19]
    margin = 0.001 * sum(calls.values()) + 1
    assert all(abs(top[u] - calls[u]) <= margin for u in top)
    assert all(u in top for u, c in calls.items() if c > kth + margin)


def _shingles(text):
    words = [w for w in regex.split(r"[^\p{L}\p{N}]+", text.lower()) if w]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_find_close_pairs(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    pages = {}
    for r in brute.distinct_replies(base):
        resp = r["response"]
        if resp is None or resp["status"] != 200 or resp["body"] is None or resp["content_type"] is None:
            continue
        if resp["content_type"].split(";")[0].strip().lower() != "text/html":
            continue
        text, unknown = brute.decode(resp["body"], brute.charset_of(resp["content_type"]))
        if not unknown and _shingles(text):
            pages[r["response_id"]] = _shingles(text)
    ids = sorted(pages)
    must = set()
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            sim = len(pages[a] & pages[b]) / len(pages[a] | pages[b])
            if sim >= 0.9:
                must.add((a, b))
    got = {(r.response_id_a, r.response_id_b): r.similarity for r in runs.near_duplicate_pages(spark, base).collect()}
    assert must <= set(got)
    assert all(s >= 0.7 for s in got.values())


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_soft_error_quality(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    replies = distinct_replies(read_table(spark, base, "replies"), "response", "soft_error")
    q = cross_validated_quality(replies)
    assert q["accuracy"] >= 0.95 and q["recall"] >= 0.8, q
    scored = runs.soft_error_classifier(spark, base).collect()
    assert all(0.0 <= r.p_soft_error <= 1.0 for r in scored)


def test_signatures_are_passed_on_in_small_batches():
    from wiretable.plans.approx import _SHINGLES_AT_ONCE, _shingle_signatures

    # Made-up texts of 1,000 words each, and one that alone has more shingles than a batch holds.
    texts = [" ".join(f"w{k}x{n}" for n in range(1000)) for k in range(300)] + [" ".join(map(str, range(150_000)))]
    pages = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["response_id", "text"])
    found = list(_shingle_signatures(iter([pages])))
    assert sum(b.num_rows for b in found) == len(texts) and len(found) >= 5
    assert all(b.num_rows == 1 or len(b.column("shingles").flatten()) < _SHINGLES_AT_ONCE + 150_000 for b in found)


def test_weighted_pages_stay_in_their_tasks(spark):
    from wiretable.plans.soft_errors import with_balanced_weights

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        weighted = with_balanced_weights(spark.range(0, 800, 1, 8).selectExpr("id", "cast(id % 4 = 0 as double) label"))
        assert weighted.select(F.spark_partition_id()).distinct().count() == 8
        assert {tuple(r) for r in weighted.select("label", "weight").distinct().collect()} == {(0.0, 800 / 1200), (1.0, 2.0)}
    finally:
        spark.conf.set(limit, before)
