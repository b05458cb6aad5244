"""Typed decoding of stored replies against a strict row-by-row JSON check."""

from __future__ import annotations

import json

import pytest

from tests import brute
from wiretable.plans import runs

INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)


def _reject(_):
    raise ValueError("not JSON")


def _is_int(v, lo_hi):
    return isinstance(v, int) and not isinstance(v, bool) and lo_hi[0] <= v <= lo_hi[1]


def _check(value, kind):
    if value is None:
        return True
    if kind == "json":
        if not isinstance(value, dict):
            return False
        checks = {
            "k": lambda v: _is_int(v, INT_RANGE),
            "region": lambda v: isinstance(v, str),
            "count": lambda v: _is_int(v, LONG_RANGE),
            "rate": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
            "tags": lambda v: isinstance(v, list) and all(x is None or isinstance(x, str) for x in v),
        }
        return all(value.get(f) is None or ok(value[f]) for f, ok in checks.items())
    if kind == "map":
        return isinstance(value, dict) and all(v is None or _is_int(v, INT_RANGE) for v in value.values())
    return isinstance(value, list) and all(v is None or _is_int(v, INT_RANGE) for v in value)


def strict_ok(body: bytes, kind: str) -> bool:
    if not body:
        return True
    try:
        value = json.loads(body.decode("utf-8"), parse_constant=_reject)
    except (ValueError, UnicodeDecodeError):
        return False
    return _check(value, kind)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decode_reply_typed_ok_flags(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    ends = {e["endpoint_id"]: e["body_kind"] for e in brute.rows(base, "endpoints")}
    kind_of = {}
    for t in ("positional_requests", "named_requests"):
        for q in brute.rows(base, t):
            if q["endpoint_id"] in ends:
                kind_of[q["request_id"]] = ends[q["endpoint_id"]]
    want = {}
    for r in brute.distinct_replies(base):
        kind = kind_of.get(r["request_id"])
        resp = r["response"]
        if kind in ("json", "map", "ints") and resp is not None and resp["status"] == 200:
            want[r["response_id"]] = (kind, strict_ok(resp["body"] or b"", kind))
    got = {r.response_id: (r.body_kind, r.ok) for r in runs.decode_reply_typed(spark, base).collect()}
    assert got == want
