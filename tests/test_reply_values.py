"""Decoded values, retries and plans of calls equal row-by-row rules over whole small tables."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest

from tests import brute
from wiretable.plans import runs

SCALES = pytest.mark.parametrize("scale", ["odd", "sf0.01"])
SERIES = {"k": int, "region": str, "count": int, "rate": float, "tags": list}


def _series(body: bytes | None):
    """Whether a body is a series object, and its fields."""
    if not body:
        return True, (None,) * 5
    try:
        value = json.loads(body.decode("utf-8"))
    except ValueError:
        return False, (None,) * 5
    if value is None:
        return True, (None,) * 5
    fits = isinstance(value, dict)
    for name, kind in SERIES.items() if fits else ():
        x = value.get(name)
        kinds = (int, float) if kind is float else kind
        fits &= x is None or isinstance(x, kinds) and not isinstance(x, bool)
        if kind is int and isinstance(x, int):
            fits &= abs(x) < 2 ** (31 if name == "k" else 63)
        if kind is list and isinstance(x, list):
            fits &= all(t is None or isinstance(t, str) for t in x)
    return fits, tuple(value.get(n) for n in SERIES) if fits else (None,) * 5


def _first_replies(base, attempt=1):
    found = {}
    for r in brute.distinct_replies(base):
        if r["attempt"] == attempt and r["response_id"] >= found.get(r["request_id"], r)["response_id"]:
            found[r["request_id"]] = r
    return found


def _urls(base):
    """Request id, endpoint, submission time and URL of all GET requests."""
    for q in brute.rows(base, "positional_requests"):
        yield q, brute.expand_positional(q["url"], q["args"])
    for q in brute.rows(base, "named_requests"):
        yield q, brute.expand_named(q["url"], q["params"])


@SCALES
def test_typed_series(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    kinds = {e["endpoint_id"]: e["body_kind"] for e in brute.rows(base, "endpoints")}
    replies, want = _first_replies(base), {}
    for q, url in _urls(base):
        if kinds.get(q["endpoint_id"]) != "json":
            continue
        response = (replies.get(q["request_id"]) or {}).get("response") or {}
        status, result, values = response.get("status"), None, (None,) * 5
        if url is None:
            result = "error", "request"
        elif status is None:
            result = "error", "transport"
        elif status == 200:
            fits, values = _series(response["body"])
            result = ("ok", None) if fits else ("error", "decode")
        else:
            result = ("error", "server") if status >= 500 else ("client_error", None) if status >= 400 else ("non_200", None)
        want[q["request_id"]] = (*result, *values)
    got = {r[0]: tuple(r[1:]) for r in runs.fetch_series_typed(spark, base).collect()}
    assert got == want


@SCALES
def test_bodies_that_are_no_series_are_reported(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    kinds = {e["endpoint_id"]: e["body_kind"] for e in brute.rows(base, "endpoints")}
    of = {q["request_id"]: kinds.get(q["endpoint_id"]) for q, _ in _urls(base)}
    stored = [r for r in brute.distinct_replies(base) if r["response"] and r["response"]["status"] == 200 and of.get(r["request_id"]) == "json"]
    want = {r["response_id"]: _series(r["response"]["body"]) for r in stored}
    typed = {r.response_id: (r.ok, (r.k, r.region, r["count"], r.rate, r.tags)) for r in runs.decode_reply_typed(spark, base).collect() if r.body_kind == "json"}
    assert typed == {k: want[k] for k in typed} and {k for k, r in want.items() if not r[0]} <= set(typed)
    reported = {r.response_id: r.reason for r in runs.decode_error_report(spark, base).collect() if r.body_kind == "json"}
    assert reported == {k: "bad_json" for k, (fits, _) in want.items() if not fits}


@SCALES
def test_retries_end_with_the_last_round(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    rounds, want = [_first_replies(base, k) for k in (1, 2, 3)], {}
    for q in brute.rows(base, "positional_requests"):
        want[q["request_id"]] = 0, None
        for k, replies in enumerate(rounds, 1) if brute.expand_positional(q["url"], q["args"]) else ():
            status = ((replies.get(q["request_id"]) or {}).get("response") or {}).get("status")
            want[q["request_id"]] = k, status
            if status is not None and status < 500 and status != 429:
                break
    assert {r.request_id: (r.rounds, r.status) for r in runs.retry_transient(spark, base).collect()} == want


@SCALES
def test_call_plan_and_summary_by_host(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    by_url, by_host = defaultdict(list), defaultdict(int)
    for q, url in _urls(base):
        if url is not None:
            by_url[url].append(q["request_id"])
    for q in brute.rows(base, "positional_requests"):
        url = brute.expand_positional(q["url"], q["args"])
        by_host[url and re.match(r"[^/?#:]*", url.split("://", 1)[1])[0].lower()] += 1
    plan = {r.url_sent: (r.n_requests, r.lead_request_id) for r in runs.distinct_call_plan(spark, base).collect()}
    assert plan == {url: (len(ids), min(ids)) for url, ids in by_url.items()}
    assert {r.host: r.n_requests for r in runs.host_fetch_summary(spark, base).collect()} == by_host


@SCALES
def test_cap_per_host_changes_no_rows(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    assert sorted(runs.rate_limited_fetch(spark, base).collect(), key=str) == sorted(runs.fetch_positional(spark, base).collect(), key=str)


def test_a_rerun_into_the_same_folder_replaces_its_files(spark, data_dir, tmp_path):
    for _ in range(2):
        written = runs.save_binary_bodies(spark, f"{data_dir}/sf0.001", str(tmp_path)).count()
        assert len(list((tmp_path / "files").rglob("*.png"))) == written > 0


def test_exported_pages_are_the_decoded_ones(spark, data_dir, tmp_path):
    base = f"{data_dir}/odd"
    want = {}
    for r in brute.distinct_replies(base):
        response = r["response"] or {}
        media = (response.get("content_type") or "").split(";")[0].strip().lower()
        if response.get("status") == 200 and response["body"] is not None and r["url"] and media == "text/html":
            want[r["response_id"]] = brute.decode(response["body"], brute.charset_of(response["content_type"]))[0]
    for _ in range(2):
        rows = runs.export_decoded_pages(spark, base, str(tmp_path / "pages")).collect()
        assert len(rows) == len({r.response_id for r in rows})
        assert {r.response_id: r.text for r in rows if r.response_id in want} == {k: v for k, v in want.items() if v is not None}
