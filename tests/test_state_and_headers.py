"""Header merging, fetch-state merging and redirect chains against row-by-row rules."""

from __future__ import annotations

import pytest

from datetime import datetime, timezone

from tests import brute


def _naive(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v
from wiretable.plans import runs


def _sent_headers(req, agent, endpoint):
    def clean(values):
        return [v.strip() for v in (values or []) if v is not None and v.strip()]

    sources = []
    own = {}
    for name, values in sorted(req["headers"] or [], key=lambda kv: kv[0]):
        own.setdefault(name.lower(), []).extend(clean(values))
    sources.append(own)
    prof = {}
    if agent:
        if clean([agent["user_agent"]]):
            prof["user-agent"] = clean([agent["user_agent"]])
        if clean([agent["accept_language"]]):
            prof["accept-language"] = clean([agent["accept_language"]])
    sources.append(prof)
    defaults = {}
    for name, values in sorted((endpoint or {}).get("default_headers") or [], key=lambda kv: kv[0]):
        defaults.setdefault(name.lower(), []).extend(clean(values))
    sources.append(defaults)
    out = {}
    for src in sources:
        for name, values in src.items():
            if values and name not in out:
                out[name] = ", ".join(values)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_request_headers_match_rule(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    agents = {a["agent_id"]: a for a in brute.rows(base, "agents")}
    ends = {e["endpoint_id"]: e for e in brute.rows(base, "endpoints")}
    want = set()
    for q in brute.rows(base, "positional_requests"):
        for name, value in _sent_headers(q, agents.get(q["agent_id"]), ends.get(q["endpoint_id"])).items():
            want.add((q["request_id"], name, value))
    got = {(r.request_id, r.name, r.value) for r in runs.request_headers(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_merge_fetch_state_matches_rule(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    state = {s["url"]: dict(s) for s in brute.rows(base, "fetch_state")}
    per_url = {}
    for r in brute.distinct_replies(base):
        if r["url"] is None or r["response"] is None:
            continue
        per_url.setdefault(r["url"], []).append(r)
    for url, reps in per_url.items():
        newest = max(reps, key=lambda r: (r["started_at"], r["response_id"]))
        old = state.get(url, {"url": url, "endpoint_id": None, "last_status": None, "etag": None,
                              "body_md5": None, "last_fetched_at": None, "fetch_count": 0})
        new = dict(old)
        if old["last_fetched_at"] is None or newest["started_at"] > old["last_fetched_at"]:
            resp = newest["response"]
            new["last_status"] = resp["status"]
            new["etag"] = brute.first_value(newest["reply_headers"], "etag") or old["etag"]
            if resp["status"] == 200 and resp["body"] is not None:
                new["body_md5"] = brute.md5(resp["body"])
            new["last_fetched_at"] = newest["started_at"]
        new["fetch_count"] = (old["fetch_count"] or 0) + len(reps)
        state[url] = new
    cols = ["url", "endpoint_id", "last_status", "etag", "body_md5", "last_fetched_at", "fetch_count"]
    want = {tuple(_naive(s[c]) for c in cols) for s in state.values()}
    got = {tuple(_naive(r[c]) for c in cols) for r in runs.merge_fetch_state(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_resolve_redirects_matches_rule(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    reps = brute.distinct_replies(base)
    newest = {}
    for r in reps:
        if r["url"] is None:
            continue
        cur = newest.get(r["url"])
        if cur is None or (r["started_at"], r["response_id"]) > (cur["started_at"], cur["response_id"]):
            newest[r["url"]] = r

    def status(r):
        return r["response"]["status"] if r["response"] else None

    want = set()
    for r in reps:
        loc = brute.first_value(r["reply_headers"], "location")
        if status(r) not in (301, 302) or loc is None:
            continue
        visited, target, hops, result = [r["url"]], loc, 0, None
        while hops < 10:
            hops += 1
            if target in visited:
                result = ("loop", hops, target, None)
                break
            nxt = newest.get(target)
            if nxt is None:
                result = ("dangling", hops, target, None)
                break
            nloc = brute.first_value(nxt["reply_headers"], "location")
            if status(nxt) in (301, 302) and nloc is not None:
                visited.append(target)
                target = nloc
                continue
            result = ("resolved", hops, target, status(nxt))
            break
        if result is None:
            result = ("too_long", 10, visited[-1], None)
        want.add((r["response_id"],) + result)
    got = {tuple(x) for x in runs.resolve_redirects(spark, base).collect()}
    assert got == want
