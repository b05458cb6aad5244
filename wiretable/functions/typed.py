"""Strict decoding of JSON bodies into a declared Spark type, on the JVM.

``from_json`` is lenient: it turns bad syntax into a row of NULLs, writes numbers into
string fields and accepts trailing text. Replies need a strict answer (is the body JSON
of the declared type or not?), so bodies are parsed into VARIANT values and each value's
JSON type is checked against the declared type before it is cast.

Rules: unknown object fields are ignored and missing ones are NULL; a JSON ``null`` is
NULL anywhere; an empty body or the literal ``null`` is fine and decodes to NULL. Bad
syntax, trailing text, invalid UTF-8, a different shape, a value of another JSON type
(a string is never coerced to a number) or an integer out of range fails the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field_path(name: str) -> str:
    return '$["' + name.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def conforms(v: Column, dtype: T.DataType) -> Column:
    """True when variant ``v`` (not SQL NULL) holds JSON of type ``dtype`` or JSON null."""
    kind = _kind(v)
    if isinstance(dtype, T.StructType):
        check = kind.startswith("OBJECT")
        for field in dtype.fields:
            sub = F.try_variant_get(v, _field_path(field.name), "variant")
            check = check & (sub.isNull() | conforms(sub, field.dataType))
    elif isinstance(dtype, T.MapType):
        values = F.map_values(F.try_variant_get(v, "$", "map<string,variant>"))
        check = kind.startswith("OBJECT") & F.forall(values, lambda x: x.isNull() | conforms(x, dtype.valueType))
    elif isinstance(dtype, T.ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        check = kind.startswith("ARRAY") & F.forall(items, lambda x: x.isNull() | conforms(x, dtype.elementType))
    elif isinstance(dtype, _INT_TYPES):
        check = (kind == "BIGINT") & F.try_variant_get(v, "$", dtype.simpleString()).isNotNull()
    elif isinstance(dtype, _FRACTIONAL_TYPES):
        check = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        check = check & F.try_variant_get(v, "$", dtype.simpleString()).isNotNull()
    elif isinstance(dtype, T.StringType):
        check = kind == "STRING"
    elif isinstance(dtype, T.BooleanType):
        check = kind == "BOOLEAN"
    else:
        raise ValueError(f"no JSON decoding for type {dtype.simpleString()}")
    return (kind == "VOID") | F.coalesce(check, F.lit(False))


def decode_json(body: Column, dtype: T.DataType | str) -> Column:
    """Decode a binary JSON body into ``dtype``.

    Returns ``struct<ok boolean, value dtype>``; ``value`` is NULL unless ``ok``.
    """
    if isinstance(dtype, str):
        dtype = T._parse_datatype_string(dtype)
    text = body.cast("string")
    # Parsing "[" + body + "]" makes trailing text a syntax error and lets an array
    # of length one prove the body held exactly one JSON value.
    parsed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    empty = body.isNull() | (F.length(body) == 0)

    def checked(items: Column) -> Column:
        value = F.try_element_at(items, F.lit(1))
        fits = F.is_valid_utf8(text) & (F.size(items) == 1) & conforms(value, dtype)
        return F.struct(F.coalesce(empty | fits, F.lit(False)).alias("ok"), value.alias("value"))

    def decoded(x: Column) -> Column:
        value = F.when(x["ok"] & ~empty, F.try_variant_get(x["value"], "$", dtype.simpleString()))
        return F.struct(x["ok"].alias("ok"), value.alias("value"))

    return bound(bound(parsed, checked), decoded)


def top_level_keys(body: Column) -> Column:
    """Keys of a body that is one syntactically valid JSON object; NULL otherwise."""
    text = body.cast("string")
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    value = F.try_element_at(items, F.lit(1))
    is_object = F.is_valid_utf8(text) & (F.size(items) == 1) & _kind(value).startswith("OBJECT")
    return F.when(is_object, F.map_keys(F.try_variant_get(value, "$", "map<string,variant>")))
