"""URL expansion: the rule table, and whole tables against the row-by-row rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute
from wiretable.functions.urls import expand_named, expand_positional, host_of, percent_encode
from wiretable.plans import runs

HOST = "https://h.example"

POSITIONAL = [
    ("/x", [""], "/x"),
    ("/{a}/{b}", ["1", "2"], "/1/2"),
    ("/{a}/{a}", ["1", "2"], "/1/2"),
    ("/{a}/{b}", ["1"], None),
    ("/{a}/{b}", ["{b}", "2"], "/%7Bb%7D/2"),
    ("/x?q={a}", [None], "/x?q="),
    ("/x?q={a}", ["a b+c/d&e=f*~é%"], "/x?q=a%20b%2Bc%2Fd%26e%3Df%2A~%C3%A9%25"),
    ("/{a}/x", [".."], None),
    ("/x?q={a}", [".."], "/x?q=.."),
]

NAMED = [
    ("/{b}/{a}", {"a": "1", "b": "2"}, "/2/1"),
    ("/{a}/{a}", {"a": "1"}, "/1/1"),
    ("/x", {"a": "1"}, "/x"),
    ("/{a}", {"b": "1"}, None),
    ("/{a}", {"a": "数据"}, "/%E6%95%B0%E6%8D%AE"),
    ("/{A}", {"a": "1"}, None),
    ("/{a}", {"a": None}, "/"),
]


def test_positional_rule_table(spark):
    df = spark.createDataFrame([(HOST + t, a) for t, a, _ in POSITIONAL], "url string, args array<string>")
    got = [r[0] for r in df.select(expand_positional("url", "args")).collect()]
    assert got == [None if e is None else HOST + e for _, _, e in POSITIONAL]


def test_named_rule_table(spark):
    df = spark.createDataFrame([(HOST + t, p) for t, p, _ in NAMED], "url string, params map<string,string>")
    got = [r[0] for r in df.select(expand_named("url", "params")).collect()]
    assert got == [None if e is None else HOST + e for _, _, e in NAMED]


def test_invalid_urls_are_null(spark):
    df = spark.createDataFrame(
        [(None, ["1"]), ("h.example/x", []), ("https:/h.example/x", []), ("https://h/./x", [])],
        "url string, args array<string>",
    )
    assert [r[0] for r in df.select(expand_positional("url", "args")).collect()] == [None] * 4


def test_percent_encoding_matches_rfc3986(spark):
    values = ["a b", "~*'()!", "é数据", "a+b", "-._~", "%41", "\t\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(percent_encode("v")).collect()] == [brute.encode(v) for v in values]


def test_host_extraction(spark):
    df = spark.createDataFrame([("HTTPS://A.Example:8080/x",), ("nope",), (None,), ("https://b.example?q",)], "u string")
    assert [r[0] for r in df.select(host_of("u")).collect()] == ["a.example", None, None, "b.example"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_positional_table_matches_rule(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    got = {r.request_id: r.url_sent for r in runs.expand_positional_urls(spark, base).collect()}
    want = {r["request_id"]: brute.expand_positional(r["url"], r["args"]) for r in brute.rows(base, "positional_requests")}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_named_table_matches_rule(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    got = {r.request_id: (r.url_sent, r.missing_names) for r in runs.expand_named_urls(spark, base).collect()}
    want = {}
    for r in brute.rows(base, "named_requests"):
        params = dict(r["params"] or [])
        names = brute.PLACEHOLDER.findall(r["url"] or "")
        missing = 0 if r["url"] is None else len({n for n in names if n not in params})
        want[r["request_id"]] = (brute.expand_named(r["url"], r["params"]), missing)
    assert got == want


def test_no_placeholder_url_ignores_args(spark):
    df = spark.createDataFrame([("https://h.example/static", ["", "x", None])], "url string, args array<string>")
    assert df.select(expand_positional("url", "args")).first()[0] == "https://h.example/static"
    assert df.select(F.lit(1)).count() == 1
