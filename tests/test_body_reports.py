"""Reports over reply bodies, compared with the same rules in plain Python."""

from __future__ import annotations

import codecs
import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute
from wiretable.plans import content_reports, runs


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def stored_replies(folder: str) -> list[dict]:
    """All replies, exact copies dropped."""
    return list({r["response_id"]: r for r in pq.read_table(f"{folder}/replies.parquet").to_pylist()}.values())


def bodies(folder: str, ok_only: bool = True) -> list[dict]:
    found = [r for r in stored_replies(folder) if r["response"] and r["response"]["body"] is not None]
    return [r for r in found if r["response"]["status"] == 200 or not ok_only]


def test_charset_mix(spark, folder):
    want = defaultdict(lambda: [0, 0, 0])
    for r in bodies(folder):
        found = re.search(r"(?i);\s*charset\s*=\s*([^;]*)", r["response"]["content_type"] or "")
        name = re.sub(r'[\s"]', "", found[1]).lower() if found else ""
        counts = want[name or "none"]
        counts[0] += 1
        try:
            codecs.lookup(name or "utf-8")
        except LookupError:
            counts[1] += 1
        if name in ("", "utf-8", "utf8"):
            try:
                r["response"]["body"].decode()
            except UnicodeDecodeError:
                counts[2] += 1
    found = runs.charset_mix(spark, folder).collect()
    assert {r.charset: [r.n, r.n_unknown, r.n_invalid] for r in found} == dict(want) and len(found) == len(want)


def test_body_bytes_by_content_type(spark, folder):
    want = defaultdict(list)
    for r in bodies(folder, ok_only=False):
        kind = r["response"]["content_type"]
        want[kind if kind is None else kind.split(";")[0].strip(" ").lower()].append(len(r["response"]["body"]))
    found = runs.body_bytes_by_content_type(spark, folder).collect()
    assert {r.media_type: (r.n_bodies, r.n_empty, r.total_bytes, r.max_bytes) for r in found} == {
        k: (len(v), v.count(0), sum(v), max(v)) for k, v in want.items()
    }


def test_duplicate_bodies(spark, folder):
    want = defaultdict(list)
    for r in bodies(folder):
        if r["url"] is not None and r["response"]["body"]:
            want[hashlib.md5(r["response"]["body"]).hexdigest()].append(r["url"])
    found = runs.duplicate_bodies(spark, folder).collect()
    assert {r.body_md5: (r.n_replies, r.n_urls) for r in found} == {k: (len(v), len(set(v))) for k, v in want.items() if len(set(v)) > 1}


def test_changed_content(spark, folder):
    want = defaultdict(list)
    for r in sorted(bodies(folder), key=lambda r: (r["started_at"], r["response_id"])):
        if r["url"] is not None:
            want[r["url"]].append(r["response"]["body"])
    found = runs.changed_content(spark, folder).collect()
    assert {r.url: (r.n_fetches, r.n_changes) for r in found} == {
        u: (len(b), sum(x != y for x, y in zip(b, b[1:]))) for u, b in want.items() if len(b) > 1
    }


def test_content_history(spark, folder):
    fetches = defaultdict(list)
    for r in sorted(bodies(folder), key=lambda r: (r["started_at"], r["response_id"])):
        kind = r["response"]["content_type"] or ""
        text = brute.decode(r["response"]["body"], brute.charset_of(kind))[0]
        if r["method"] == "GET" and r["url"] is not None and kind.strip().lower().startswith("text/") and text is not None:
            fetches[r["url"]].append((r["started_at"], text))
    want = []
    for url, shown in fetches.items():
        versions = []
        for at, text in shown:
            if not versions or versions[-1][2] != text:
                versions.append([at, 0, text])
            versions[-1][1] += 1
        ends = [v[0] for v in versions[1:]] + [None]
        want += [(url, k + 1, at.replace(tzinfo=None), end and end.replace(tzinfo=None), n, text) for k, ((at, n, text), end) in enumerate(zip(versions, ends))]
    found = runs.content_history(spark, folder).selectExpr("url", "version", "cast(valid_from as timestamp_ntz)", "cast(valid_to as timestamp_ntz)", "n_fetches", "text").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_history_links_hours(spark, tmp_path):
    # Made-up fetches of one URL, some an hour apart and some at the same time.
    shown = [(0, "a"), (0, "a"), (3500, "b"), (3700, "b"), (7300, "b"), (7300, "a"), (20000, "a"), (20001, "b")]
    rows = [(k, "GET", "https://made.example/", at, text) for k, (at, text) in enumerate(shown)]
    replies = spark.createDataFrame(rows, "response_id long, method string, url string, at long, text string").selectExpr(
        "response_id", "method", "url", "timestamp_seconds(at) as started_at",
        "named_struct('status', 200, 'content_type', 'text/plain', 'body', cast(text as binary)) as response",
    )
    found = content_reports.content_history(replies.union(replies), str(tmp_path / "history"))
    found = found.selectExpr("version", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "n_fetches", "text").orderBy("version").collect()
    assert list(map(tuple, found)) == [(1, 0, 3500, 2, "a"), (2, 3500, 7300, 3, "b"), (3, 7300, 20001, 2, "a"), (4, 20001, None, 1, "b")]


def test_failure_log_covers_all_failures(spark, folder):
    found = {r.response_id: r for r in runs.failure_log(spark, folder).collect()}
    failed = [r for r in stored_replies(folder) if not r["response"] or r["response"]["status"] != 200]
    assert set(found) == {r["response_id"] for r in failed}
    for r in failed:
        row, status = found[r["response_id"]], (r["response"] or {}).get("status")
        assert row.status == status and row.message == (r["error"] or {}).get("message")
        body = r["response"]["body"] if status and 400 <= status < 500 else None
        assert row.response_text == (None if body is None else body.decode("utf-8", "replace"))
