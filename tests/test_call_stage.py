"""What the call stage sends at once, what it passes on when, and what the jobs make of it.

All replies are made up for the tests; no socket is opened.
"""

from __future__ import annotations

import json
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wiretable.operators import fetch
from wiretable.operators.fetch import request_struct, send_requests
from wiretable.plans import fetch_jobs as J
from wiretable.sources.replay import RecordedResponse
from wiretable.sources.tables import new_run_dir


class MadeUpServer:
    """Answers each path in its own way, and notes the start and end of each call."""

    def __init__(self, log: str | None = None):
        self.log, self.cookies = log, None

    def request(self, method, url, headers=None, data=None, timeout=None, allow_redirects=True):
        begin = time.time()
        if "slow" in url:
            time.sleep(0.1)
        if self.log:
            with open(self.log, "a") as f:
                f.write(json.dumps([url, begin, time.time(), headers, timeout]) + "\n")
        status, kind, body = {
            "text": (200, "text/plain; charset=iso-8859-1", b"caf\xe9"),
            "json": (200, "application/json", b'{"k": 7, "more": true}'),
            "list": (200, "application/json", b"[1, 2]"),
            "bad": (200, "application/json", b"{"),
            "gone": (404, "text/plain", b"gone"),
            "moved": (204, None, b""),
            "down": (503, None, b"down"),
        }.get(url.rsplit("/", 1)[-1], (200, "text/plain", b"fine"))
        return RecordedResponse({"status": status, "content_type": kind, "body": body})

    def close(self):
        pass


def _logging(log):
    return lambda: MadeUpServer(log)


def _calls(log):
    with open(log) as f:
        return [json.loads(line) for line in f]


def test_slow_host_is_capped_and_holds_nobody_back(spark, tmp_path):
    log = str(tmp_path / "calls")
    slow = [(k, "https://slow.example/a") for k in range(60)]
    fast = [(100 + k, f"https://h{k % 20}.example/a") for k in range(60)]
    df = spark.createDataFrame([x for pair in zip(slow, fast) for x in pair], "id long, url string")
    got = send_requests(df, request_struct(F.lit("GET"), F.col("url")), keys=["id"], session_factory=_logging(log), num_partitions=4, max_per_host=2)
    assert sorted(r.id for r in got.select("id").collect()) == sorted(k for k, _ in slow + fast)
    calls = _calls(log)
    spans = [(b, e) for url, b, e, *_ in calls if "slow" in url]
    assert max(sum(b <= at < e for b, e in spans) for at, _ in spans) <= 2
    last_fast = max(e for url, _, e, *_ in calls if "slow" not in url)
    assert last_fast < max(e for _, e in spans) - 1


def test_side_by_side_keeps_order_in_a_group_and_reports_a_failed_session():
    calls = [(f"g{k % 3}", 1, k) for k in range(2000)]
    got = list(fetch._side_by_side(iter(calls), lambda session, k: k, object))
    assert sorted(got) == list(range(2000))
    assert all([k for k in got if k % 3 == g] == list(range(g, 2000, 3)) for g in range(3))

    def no_session():
        raise OSError("no client")

    with pytest.raises(OSError):
        list(fetch._side_by_side(iter(calls), lambda session, k: k, no_session))


def test_more_waiting_calls_than_are_made_at_once_hold_no_other_host_back(monkeypatch):
    monkeypatch.setattr(fetch, "CALLS_AT_ONCE", 4)
    calls = [("slow", 1, k) for k in range(40)] + [("fast", 1, 100 + k) for k in range(40)]

    def call(session, k):
        time.sleep(0.02 if k < 100 else 0)
        return k

    got = list(fetch._side_by_side(iter(calls), call, object))
    assert sorted(got) == sorted(k for *_, k in calls)
    assert got.index(139) < got.index(10)
    # Without memory for waiting calls, one is made after the other.
    monkeypatch.setattr(fetch, "WAITING_BYTES", 1)
    assert list(fetch._side_by_side(iter(calls), call, object)) == [k for *_, k in calls]
    # A reader that stops early gets away without making all calls.
    monkeypatch.setattr(fetch, "WAITING_BYTES", 1000)
    made = []
    results = fetch._side_by_side(iter(calls), lambda session, k: made.append(k) or call(session, k), object)
    next(results)
    results.close()
    assert len(made) < len(calls)


WANT = {
    "string": {"text": "café", "json": '{"k": 7, "more": true}', "list": "[1, 2]", "bad": "{"},
    "binary": {"text": b"caf\xe9", "json": b'{"k": 7, "more": true}', "list": b"[1, 2]", "bad": b"{"},
    "struct<k:int>": {"json": (7,)},
    "array<int>": {"list": [1, 2]},
}
FAILED = {"gone": ("client_error", None), "moved": ("non_200", None), "down": ("error", "server")}


@pytest.mark.parametrize("response_type", WANT)
@pytest.mark.parametrize("form", ["get_positional", "get_named", "post_positional", "post_named"])
def test_each_form_of_call_decodes_the_declared_type(spark, form, response_type):
    names = ["text", "json", "list", "bad", *FAILED]
    positional = form.endswith("positional")
    variables = [([n], None) if positional else (None, {"path": n}) for n in names]
    rows = [(k, "https://h.example/{path}", *v, None, "made-up text", None, None) for k, v in enumerate(variables)]
    schema = (
        "id long, url string, args array<string>, params map<string,string>, headers map<string,array<string>>, "
        "body_text string, payload struct<ref:string>, body_bytes binary"
    )
    df = spark.createDataFrame(rows, schema)
    out = new_run_dir(spark, "test_forms")
    if form.startswith("get"):
        job = J.fetch_positional if positional else J.fetch_named
        got = job(df.withColumnRenamed("id", "request_id"), None, out, session_factory=MadeUpServer, response_type=response_type)
    else:
        df = df.withColumnRenamed("id", "delivery_id")
        got = J.post_deliveries(df, None, out, positional, session_factory=MadeUpServer, response_type=response_type)
    found = {r.url_sent.rsplit("/", 1)[-1]: (r.outcome, r.error_kind, r.value) for r in got.collect()}
    values = WANT[response_type]
    want = {n: ("ok", None, values[n]) if n in values else (*FAILED.get(n, ("error", "decode")), None) for n in names}
    assert found == want


def test_replies_are_passed_on_before_their_input_batch_ends(spark, monkeypatch):
    monkeypatch.setattr(fetch, "REPLY_BYTES", 10)
    df = spark.createDataFrame([(k, f"https://h.example/{k}") for k in range(9)], "id long, url string")
    taken = {}
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, run, schema: taken.setdefault("run", run))
    send_requests(df, request_struct(F.lit("GET"), F.col("url")), keys=["id"], session_factory=MadeUpServer)
    request = [{"method": "GET", "url": f"https://h.example/{k}", "headers": None, "body": None} for k in range(9)]
    batch = pa.record_batch({"id": list(range(9)), "__request": request, "__timeout": [30.0] * 9})
    assert [b.num_rows for b in taken["run"](iter([batch]))] == [3, 3, 3]
