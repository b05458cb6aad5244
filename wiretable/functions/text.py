"""Decoding reply bodies to text.

UTF-8 (the default when a reply declares no charset) and ISO-8859-1 are decoded on the
JVM. Other charsets, such as GBK, which Spark's ``decode`` refuses, go through one
Arrow-batched Python function; only rows that need it are handed to it, every other row
passes it NULL so the Python side does no work for them.
"""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CHARSET = "UTF-8"

# Lower-cased charset names decoded on the JVM.
_UTF8_NAMES = ("utf-8", "utf8")
_LATIN1_NAMES = ("iso-8859-1", "iso8859-1", "latin1", "latin-1", "l1", "iso_8859-1")


def charset_param(content_type: Column) -> Column:
    """The charset parameter of a content type, blanks and double quotes removed.

    The parameter name matches case-insensitively; the value keeps its case. NULL when
    there is no such parameter or the content type is NULL.
    """
    raw = F.regexp_extract(content_type, r"(?i);\s*charset\s*=\s*([^;]*)", 1)
    cleaned = F.regexp_replace(raw, r'[\s"]', "")
    return F.when(cleaned != "", cleaned)


def media_type(content_type: Column) -> Column:
    """Content type up to the first ';', trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(F.substring_index(content_type, ";", 1)))


def is_utf8_name(charset: Column) -> Column:
    return F.lower(charset).isin(*_UTF8_NAMES)


def _python_charset(name: str | None) -> str | None:
    """The Python codec for a charset name, or None when it is not a text encoding."""
    if name is None:
        return None
    try:
        info = codecs.lookup(name)
    except LookupError:
        return None
    if not getattr(info, "_is_text_encoding", True):
        return None
    return info.name


_PY_DECODED = T.StructType([T.StructField("text", T.StringType()), T.StructField("unknown", T.BooleanType())])


@F.pandas_udf(_PY_DECODED)
def _decode_other(body: pd.Series, charset: pd.Series) -> pd.DataFrame:
    texts: list[str | None] = []
    unknown: list[bool | None] = []
    for raw, name in zip(body, charset):
        if name is None or raw is None:
            texts.append(None)
            unknown.append(None)
            continue
        codec = _python_charset(name)
        if codec is None:
            texts.append(None)
            unknown.append(True)
        else:
            texts.append(bytes(raw).decode(codec, "replace"))
            unknown.append(False)
    return pd.DataFrame({"text": texts, "unknown": unknown})


def decode_body(body: Column, charset: Column) -> Column:
    """Decode ``body`` with ``charset`` (NULL means UTF-8).

    Returns ``struct<text string, unknown boolean>``: each maximal invalid byte sequence
    becomes one U+FFFD; ``unknown`` is true, and ``text`` NULL, when the platform does
    not know the charset. A NULL body gives NULL text and ``unknown`` false.
    """
    cs = F.lower(F.coalesce(charset, F.lit(DEFAULT_CHARSET)))
    on_jvm_utf8 = cs.isin(*_UTF8_NAMES)
    on_jvm_latin1 = cs.isin(*_LATIN1_NAMES)
    needs_python = ~on_jvm_utf8 & ~on_jvm_latin1 & body.isNotNull()
    other = _decode_other(F.when(needs_python, body), F.when(needs_python, cs))
    text = (
        F.when(on_jvm_utf8, F.make_valid_utf8(body.cast("string")))
        .when(on_jvm_latin1, F.decode(body, "ISO-8859-1"))
        .otherwise(other["text"])
    )
    unknown = F.when(needs_python, F.coalesce(other["unknown"], F.lit(False))).otherwise(F.lit(False))
    return F.struct(text.alias("text"), unknown.alias("unknown"))


def utf8_text(body: Column) -> Column:
    """Body as UTF-8 text, invalid sequences replaced; stays on the JVM."""
    return F.make_valid_utf8(body.cast("string"))


def is_valid_utf8(body: Column) -> Column:
    return F.is_valid_utf8(body.cast("string"))


def charset_known(charset_lower: Column) -> Column:
    """True when ``decode_body`` knows the (lower-cased) charset name."""
    cs = F.coalesce(charset_lower, F.lit("utf-8"))
    jvm = cs.isin(*_UTF8_NAMES) | cs.isin(*_LATIN1_NAMES)
    return jvm | _charset_known_py(F.when(~jvm, cs))


@F.pandas_udf(T.BooleanType())
def _charset_known_py(names: pd.Series) -> pd.Series:
    return names.map(lambda n: None if n is None else _python_charset(n) is not None)
