"""Operators on tables of responses: classify outcomes, decode bodies, list failures.

They keep the caller's columns and append ``status``, ``outcome``, ``error_kind`` and
``value``; none of them drops a row except ``failure_log``, which keeps exactly the
rows that are not ``ok``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiretable.functions import outcomes as oc
from wiretable.functions.text import charset_param, decode_body, utf8_text
from wiretable.functions.typed import decode_json


def classify_responses(df: DataFrame, response: str = "response", error: str = "error") -> DataFrame:
    """Append ``status``, ``outcome`` and ``error_kind`` from a response and error struct.

    A row whose call was never made or got no reply keeps its stored error kind
    (``request`` or ``transport``); 5xx is ``server``.
    """
    status = F.col(response)["status"]
    stored_kind = F.col(error)["kind"] if error in df.columns else None
    return df.withColumns(
        {"status": status, "outcome": oc.outcome(status), "error_kind": oc.error_kind(status, stored_kind)}
    )


def decode_text_value(df: DataFrame, response: str = "response") -> DataFrame:
    """Decode the body of ``ok`` rows to ``value`` (string) by the declared charset.

    A charset the platform does not know turns the row into ``error``/``decode``. An
    empty body gives a NULL ``value``.
    """
    body = F.col(response)["body"]
    ok = F.col("outcome") == oc.OK
    decoded = decode_body(F.when(ok, body), charset_param(F.col(response)["content_type"]))
    bad = ok & F.col("__decoded.unknown")
    return (
        df.withColumn("__decoded", decoded)
        .withColumns(
            {
                "outcome": F.when(bad, F.lit(oc.ERROR)).otherwise(F.col("outcome")),
                "error_kind": F.when(bad, F.lit(oc.DECODE)).otherwise(F.col("error_kind")),
                "value": F.when(ok & ~bad & (F.length(body) > 0), F.col("__decoded.text")),
            }
        )
        .drop("__decoded")
    )


def decode_typed_value(df: DataFrame, response_type: T.DataType | str, response: str = "response") -> DataFrame:
    """Decode the JSON body of ``ok`` rows into ``value`` of ``response_type``.

    ``string`` decodes text and ``binary`` keeps the bytes; anything else is strict
    JSON, and a body that does not conform turns the row into ``error``/``decode``.
    """
    if isinstance(response_type, str):
        response_type = T._parse_datatype_string(response_type)
    if isinstance(response_type, T.StringType):
        return decode_text_value(df, response)
    body = F.col(response)["body"]
    ok = F.col("outcome") == oc.OK
    if isinstance(response_type, T.BinaryType):
        return df.withColumn("value", F.when(ok & (F.length(body) > 0), body))
    decoded = decode_json(F.when(ok, body), response_type)
    bad = ok & ~F.col("__decoded.ok")
    return (
        df.withColumn("__decoded", decoded)
        .withColumns(
            {
                "outcome": F.when(bad, F.lit(oc.ERROR)).otherwise(F.col("outcome")),
                "error_kind": F.when(bad, F.lit(oc.DECODE)).otherwise(F.col("error_kind")),
                "value": F.when(ok & ~bad, F.col("__decoded.value")),
            }
        )
        .drop("__decoded")
    )


def decode_declared_types(df: DataFrame, declared: str, types: dict[str, str], response: str = "response") -> DataFrame:
    """Decode the body of each ``ok`` row to the type that its own column ``declared`` names.

    ``types`` has a result column for each type (``string``, ``binary`` or a JSON type as DDL);
    all but the row's own are NULL. A body that isn't of its type, or whose type isn't listed,
    turns the row into ``error``/``decode``. An empty body is fine and gives NULL.
    """
    body = F.col(response)["body"]
    ok = F.col("outcome") == oc.OK
    values, fits = {}, F.lit(False)
    for name, ddl in types.items():
        own = ok & (F.col(declared) == ddl)
        part = f"__{name}"
        if ddl == "binary":
            df = df.withColumn(part, F.struct(F.lit(True).alias("ok"), F.when(own & (F.length(body) > 0), body).alias("value")))
        elif ddl == "string":
            text = decode_body(F.when(own, body), charset_param(F.col(response)["content_type"]))
            df = df.withColumn(part, text)
            df = df.withColumn(part, F.struct((~F.col(part)["unknown"]).alias("ok"), F.when(F.length(body) > 0, F.col(part)["text"]).alias("value")))
        else:
            df = df.withColumn(part, decode_json(F.when(own, body), ddl))
        values[name] = F.when(own & F.col(part)["ok"], F.col(part)["value"])
        fits = F.when(F.col(declared) == ddl, F.col(part)["ok"]).otherwise(fits)
    df = df.withColumns(values).withColumn("__bad", ok & ~fits).drop(*[f"__{name}" for name in types])
    return df.withColumns(
        {
            "outcome": F.when(F.col("__bad"), F.lit(oc.ERROR)).otherwise(F.col("outcome")),
            "error_kind": F.when(F.col("__bad"), F.lit(oc.DECODE)).otherwise(F.col("error_kind")),
        }
    ).drop("__bad")


def failure_log(df: DataFrame, keys: list[str], response: str = "response", error: str = "error") -> DataFrame:
    """Dead-letter rows: every row that is not ``ok``, with what explains the failure.

    ``response_text`` is the body of client errors as UTF-8 text; ``message`` is the
    stored error message. Request headers are never copied into it.
    """
    body = F.col(response)["body"]
    message = F.col(error)["message"] if error in df.columns else F.lit(None).cast("string")
    return df.filter(F.col("outcome") != oc.OK).select(
        *keys,
        "outcome",
        "status",
        "error_kind",
        F.when(F.col("outcome") == oc.CLIENT_ERROR, utf8_text(body)).alias("response_text"),
        message.alias("message"),
    )
