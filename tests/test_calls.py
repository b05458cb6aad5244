"""The call stage and the whole call jobs, run against replayed stored replies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute
from wiretable.functions import outcomes as oc
from wiretable.operators.fetch import request_struct, send_requests
from wiretable.plans import fetch_jobs as J
from wiretable.plans import runs
from wiretable.plans.exports import save_binary_bodies
from wiretable.sources.replay import ReplaySession
from wiretable.sources.tables import new_run_dir, read_table

STATUSES = [200, 201, 204, 301, 302, 304, 400, 404, 409, 410, 429, 500, 503, None]


def test_outcome_classes(spark):
    df = spark.createDataFrame([(s, None) for s in STATUSES], "status int, kind string")
    got = [(r.o, r.k) for r in df.select(oc.outcome(F.col("status")).alias("o"), oc.error_kind(F.col("status"), F.col("kind")).alias("k")).collect()]
    assert got == [
        ("ok", None), ("non_200", None), ("non_200", None), ("non_200", None), ("non_200", None), ("non_200", None),
        ("client_error", None), ("client_error", None), ("client_error", None), ("client_error", None),
        ("client_error", None), ("error", "server"), ("error", "server"), ("error", "transport"),
    ]


class CountingSession(ReplaySession):
    """Replays, and records every call in a file so tests can count calls across workers."""

    log_path = None

    def request(self, method, url, headers=None, data=None, timeout=None, allow_redirects=True):
        with open(self.log_path, "a") as log:
            log.write(f"{method} {url} {sorted(headers or {})}\n")
        return super().request(method, url, headers, data, timeout, allow_redirects)


def _counting_factory(path):
    def make():
        s = CountingSession()
        s.log_path = path
        return s

    return make


def test_one_row_per_input_and_no_row_fails(spark, tmp_path):
    rec = "struct<status:int,content_type:string,body:binary,reply_headers:map<string,array<string>>>"
    df = spark.createDataFrame(
        [(1, "https://h.example/a", (200, "text/plain", b"hello", None)),
         (2, None, None),
         (3, "https://h.example/c", None),
         (4, "https://h.example/d", (503, None, b"unavailable", None))],
        f"id long, url string, rec {rec}",
    )
    headers = F.create_map(F.lit("User-Agent"), F.array(F.lit("test-agent")))
    log = str(tmp_path / "calls.log")
    out = send_requests(
        df, request_struct(F.lit("GET"), F.col("url"), headers), keys=["id"],
        session_factory=_counting_factory(log), recorded=F.col("rec"), num_partitions=2,
    ).collect()
    out = sorted(out, key=lambda r: r.id)
    assert [r.id for r in out] == [1, 2, 3, 4]
    assert out[0].response.status == 200 and out[0].response.body == b"hello"
    assert out[1].error.kind == "request" and out[1].response is None
    assert out[2].error.kind == "transport"
    assert out[3].response.status == 503
    sent = open(log).read().splitlines()
    assert len(sent) == 3
    assert all("'user-agent'" in line for line in sent)


def test_post_job_sends_once_and_rereads(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    log = str(tmp_path / "posts.log")
    out = J.post_deliveries(
        read_table(spark, base, "deliveries"), read_table(spark, base, "replies"),
        new_run_dir(spark, "test_post"), True, session_factory=_counting_factory(log),
    )
    first = out.count()
    sent_after_first = len(open(log).read().splitlines())
    out.collect()
    out.groupBy("outcome").count().collect()
    assert out.count() == first
    assert len(open(log).read().splitlines()) == sent_after_first


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_fetch_positional_matches_rules(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    got = {r.request_id: (r.url_sent, r.status, r.outcome, r.error_kind, r.value) for r in runs.fetch_positional(spark, base).collect()}
    first = {}
    for r in brute.distinct_replies(base):
        if r["attempt"] == 1:
            prev = first.get(r["request_id"])
            if prev is None or r["response_id"] > prev["response_id"]:
                first[r["request_id"]] = r
    want = {}
    for q in brute.rows(base, "positional_requests"):
        url = brute.expand_positional(q["url"], q["args"])
        if url is None:
            want[q["request_id"]] = (None, None, "error", "request", None)
            continue
        rep = first.get(q["request_id"])
        resp = rep["response"] if rep else None
        status = resp["status"] if resp else None
        if status is None:
            want[q["request_id"]] = (url, None, "error", "transport", None)
        elif status == 200:
            text, unknown = brute.decode(resp["body"] or b"", brute.charset_of(resp["content_type"]))
            if unknown:
                want[q["request_id"]] = (url, 200, "error", "decode", None)
            else:
                want[q["request_id"]] = (url, 200, "ok", None, text if resp["body"] else None)
        elif 400 <= status <= 499:
            want[q["request_id"]] = (url, status, "client_error", None, None)
        elif status >= 500:
            want[q["request_id"]] = (url, status, "error", "server", None)
        else:
            want[q["request_id"]] = (url, status, "non_200", None, None)
    assert got == want


def test_bodies_are_written_to_a_folder_named_by_a_uri(spark, tmp_path):
    body = b"made-up image"
    row = (7, "https://h.example/i.png", (200, "image/png", body))
    df = spark.createDataFrame([row], "response_id long, url string, response struct<status:int,content_type:string,body:binary>")
    for _ in range(2):
        got = save_binary_bodies(df, f"file:{tmp_path}/bodies").collect()
        assert [(x.response_id, x.n_bytes) for x in got] == [(7, len(body))]
    assert [x.read_bytes() for x in tmp_path.rglob("*.png")] == [body]
