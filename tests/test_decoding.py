"""Text and typed decoding: the rule tables, and whole tables against Python's codecs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute
from wiretable.functions.text import decode_body
from wiretable.functions.typed import decode_json
from wiretable.plans import runs

TEXT_CASES = [
    (bytes.fromhex("E695B0E68DAE"), None, "数据", False),
    (bytes.fromhex("CAFDBEDD"), "GBK", "数据", False),
    (bytes.fromhex("636166E9"), "ISO-8859-1", "café", False),
    (bytes.fromhex("61FF62"), None, "a�b", False),
    (bytes.fromhex("61"), "no-such-charset", None, True),
    (b"", "utf-8", "", False),
]


def test_text_rule_table(spark):
    df = spark.createDataFrame([(b, c) for b, c, _, _ in TEXT_CASES], "body binary, cs string")
    got = [(r.d.text, r.d.unknown) for r in df.select(decode_body(F.col("body"), F.col("cs")).alias("d")).collect()]
    assert got == [(t, u) for _, _, t, u in TEXT_CASES]


TYPED_CASES = [
    ('{"k":69}', "struct<k:int>", True, {"k": 69}),
    ('{"k":1,"z":2}', "struct<k:int>", True, {"k": 1}),
    ("{}", "struct<k:int>", True, {"k": None}),
    ("null", "struct<k:int>", True, None),
    ("", "struct<k:int>", True, None),
    ("{bad", "struct<k:int>", False, None),
    ('{"k":"x"}', "struct<k:int>", False, None),
    ('{"k":"7"}', "struct<k:int>", False, None),
    ('{"k":2147483648}', "struct<k:int>", False, None),
    ('{"k":1}}', "struct<k:int>", False, None),
    ('{"k":1} x', "struct<k:int>", False, None),
    ("[1,2]", "array<int>", True, [1, 2]),
    ('[{"k":"x"}]', "array<struct<k:int>>", False, None),
    ('{"a":1}', "map<string,int>", True, {"a": 1}),
    ('{"a":"1"}', "map<string,int>", False, None),
    ("7", "int", True, 7),
    ('1,"z":2', "int", False, None),
    ('{"tags":["a",null]}', "struct<tags:array<string>>", True, {"tags": ["a", None]}),
    ('{"tags":"a"}', "struct<tags:array<string>>", False, None),
    ('{"region":5}', "struct<region:string>", False, None),
    ('{"rate":1}', "struct<rate:double>", True, {"rate": 1.0}),
]


@pytest.mark.parametrize("text,ddl,ok,value", TYPED_CASES)
def test_typed_rule_table(spark, text, ddl, ok, value):
    df = spark.createDataFrame([(text.encode(),)], "body binary")
    row = df.select(decode_json(F.col("body"), ddl).alias("d")).first().d
    assert row.ok == ok
    got = row.value.asDict(recursive=True) if hasattr(row.value, "asDict") else row.value
    assert got == value


def test_invalid_utf8_json_fails(spark):
    df = spark.createDataFrame([(b'{"k":"\xff"}',)], "body binary")
    assert df.select(decode_json(F.col("body"), "struct<k:string>").alias("d")).first().d.ok is False


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decode_reply_text_matches_python(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    got = {r.response_id: (r.charset, r.text, r.decode_error) for r in runs.decode_reply_text(spark, base).collect()}
    want = {}
    for r in brute.distinct_replies(base):
        resp = r["response"]
        if resp is None or resp["body"] is None:
            continue
        cs = brute.charset_of(resp["content_type"])
        text, unknown = brute.decode(resp["body"], cs)
        want[r["response_id"]] = (cs or "UTF-8", text, unknown)
    assert got == want
