"""Reports over requests, deliveries and their replies, compared with the same rules in plain Python."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean, pstdev

import pytest

from tests import brute
from wiretable.plans import runs
from wiretable.sources.tables import read_table


@pytest.fixture(params=["odd", "sf0.001"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def requests_of(base: str) -> dict[int, int | None]:
    """Endpoint by request."""
    found = {r["request_id"]: r["endpoint_id"] for t in ("positional_requests", "named_requests") for r in brute.rows(base, t)}
    return found | {r["delivery_id"]: r["endpoint_id"] for r in brute.rows(base, "deliveries")}


def status(reply: dict) -> int | None:
    return (reply["response"] or {}).get("status")


def test_delivery_payload_totals(spark, base):
    acknowledged = {r["request_id"] for r in brute.rows(base, "replies") if status(r) == 200}
    groups = defaultdict(list)
    for d in brute.rows(base, "deliveries"):
        if d["payload"] is not None and d["delivery_id"] in acknowledged:
            currency = d["payload"]["currency"]
            groups[currency if currency is None else currency.strip().upper()].append(d["payload"])
    found = {r.currency: r for r in runs.delivery_payload_totals(spark, base).collect()}
    assert set(found) == set(groups)
    for currency, payloads in groups.items():
        amounts = [p["amount"] for p in payloads if p["amount"] is not None]
        lines = [x for p in payloads for x in p["lines"] or []]
        row = found[currency]
        assert (row.n_deliveries, row.n_lines) == (len(payloads), len(lines))
        assert (row.total_qty or 0) == sum((x or {}).get("qty") or 0 for x in lines)
        assert row.total_amount is None if not amounts else math.isclose(row.total_amount, math.fsum(amounts), rel_tol=1e-9, abs_tol=1e-6)


def test_elapsed_outliers(spark, base):
    endpoints, by_endpoint = requests_of(base), defaultdict(list)
    for r in brute.distinct_replies(base):
        if r["elapsed_ms"] is not None and endpoints.get(r["request_id"]) is not None:
            by_endpoint[endpoints[r["request_id"]]].append((r["elapsed_ms"], r["response_id"]))
    want = {}
    for calls in by_endpoint.values():
        mean, spread = fmean(ms for ms, _ in calls), pstdev(ms for ms, _ in calls)
        want |= {k: (ms - mean) / spread for ms, k in calls if spread and ms > mean + 3 * spread}
    found = {r.response_id: r.z for r in runs.elapsed_outliers(spark, base).collect()}
    assert found == pytest.approx(want)


def test_endpoint_health_rolling(spark, base):
    endpoints, calls = requests_of(base), defaultdict(Counter)
    for r in brute.distinct_replies(base):
        if endpoints.get(r["request_id"]) is not None:
            calls[endpoints[r["request_id"]], r["started_at"].date()].update(n=1, ok=status(r) == 200)
    found = runs.endpoint_health_rolling(spark, base).collect()
    assert {(r.endpoint_id, r.day) for r in found} == set(calls) and len(found) == len(calls)
    for r in found:
        week = [calls.get((r.endpoint_id, r.day - timedelta(days=k)), Counter()) for k in range(7)]
        n, ok = sum(x["n"] for x in week), sum(x["ok"] for x in week)
        assert (r.n_7d, r.n_ok_7d) == (n, ok) and math.isclose(r.ok_rate_7d, ok / n)


def test_fields_and_tags_of_series(spark, base):
    endpoints = requests_of(base)
    series = {e["endpoint_id"] for e in brute.rows(base, "endpoints") if e["body_kind"] == "json"}
    want = defaultdict(list)
    for r in brute.distinct_replies(base):
        endpoint = endpoints.get(r["request_id"])
        if endpoint in series and status(r) == 200:
            try:
                value = json.loads((r["response"]["body"] or b"").decode())
            except ValueError:
                continue
            for field in set(value if isinstance(value, dict) else ()) - {"k", "region", "count", "rate", "tags"}:
                want[endpoint, field].append(r["started_at"].replace(tzinfo=None))
    found = runs.schema_drift_fields(spark, base).selectExpr("endpoint_id", "field", "n", "cast(first_seen as timestamp_ntz)").collect()
    assert sorted(map(tuple, found)) == sorted((*k, len(at), min(at)) for k, at in want.items())
    tags = [(t, r.response_id) for r in runs.decode_reply_typed(spark, base).filter("body_kind = 'json' and ok").collect() for t in r.tags or [] if t is not None]
    replies = Counter(t for t, _ in set(tags))
    assert {tuple(r) for r in runs.json_tag_counts(spark, base).collect()} == {(t, n, replies[t]) for t, n in Counter(t for t, _ in tags).items()}


def test_variables_that_do_not_fit(spark, base):
    known = {e["endpoint_id"] for e in brute.rows(base, "endpoints")}
    counts, invalid = defaultdict(Counter), set()
    for source, table in (("positional", "positional_requests"), ("named", "named_requests")):
        for r in brute.rows(base, table):
            names = brute.PLACEHOLDER.findall(r["url"] or "")
            if source == "positional":
                more = len(r["args"] or []) - len(names)
                lacks, url = more < 0, brute.expand_positional(r["url"], r["args"])
                misfits = {"n_too_few": more < 0, "n_spare": more > 0}
            else:
                given = set(dict(r["params"] or []))
                lacks, url = bool(set(names) - given), brute.expand_named(r["url"], r["params"])
                misfits = {"n_missing": lacks, "n_unused": bool(given - set(names))}
            counts[r["endpoint_id"]].update(n_requests=1, **(misfits if r["url"] is not None else {}))
            unknown = r["endpoint_id"] is not None and r["endpoint_id"] not in known
            reason = "null_url" if r["url"] is None else "unknown_endpoint" if unknown else "missing_variable" if lacks else "bad_url" if url is None else None
            if reason:
                invalid.add((r["request_id"], source, reason))
    found = runs.validate_requests(spark, base).select("request_id", "source", "reason").collect()
    assert {tuple(r) for r in found} == invalid and len(found) == len(invalid)
    columns = ["n_requests", "n_too_few", "n_spare", "n_missing", "n_unused"]
    report = {r.endpoint_id: [r[c] for c in columns] for r in runs.placeholder_mismatch_report(spark, base).collect()}
    assert report == {k: [n[c] for c in columns] for k, n in counts.items()}


def test_headers_without_agent_or_secrets(spark, base):
    headers = [tuple(r) for r in runs.request_headers(spark, base).select("request_id", "name", "value").collect()]
    secret = {"authorization", "proxy-authorization", "cookie", "x-api-key"}
    masked = runs.redact_request_headers(spark, base).select("request_id", "name", "value").collect()
    assert Counter(map(tuple, masked)) == Counter((k, name, "***" if name in secret else value) for k, name, value in headers)
    named = {k for k, name, _ in headers if name == "user-agent"}
    want = {(r["request_id"], r["endpoint_id"], r["agent_id"]) for r in brute.rows(base, "positional_requests") if r["request_id"] not in named}
    assert {tuple(r) for r in runs.missing_user_agent_requests(spark, base).collect()} == want


def test_only_stale_urls_are_fetched_again(spark, base):
    fresh = {s["url"] for s in brute.rows(base, "fetch_state") if s["last_fetched_at"].replace(tzinfo=None) >= datetime(2026, 5, 1)}
    columns = ["request_id", "url_sent", "status", "outcome", "error_kind", "value"]
    due = [tuple(r) for r in runs.fetch_positional(spark, base).select(*columns).collect() if r.url_sent is not None and r.url_sent not in fresh]
    assert Counter(tuple(r) for r in runs.refetch_stale(spark, base).select(*columns).collect()) == Counter(due)
