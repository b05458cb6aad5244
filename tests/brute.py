"""Plain-Python statements of the rules, run row by row on small tables to give expected answers."""

from __future__ import annotations

import codecs
import hashlib
import re
import urllib.parse

import pyarrow.parquet as pq

PLACEHOLDER = re.compile(r"\{([^{}/]+)\}")


def rows(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def encode(value: str) -> str:
    return urllib.parse.quote(value, safe="-._~")


def sendable(url: str) -> bool:
    if "://" not in url:
        return False
    rest = url.split("://", 1)[1]
    path = re.match(r"[^/?#]*([^?#]*)", rest).group(1)
    return not any(seg in (".", "..") for seg in path.split("/"))


def expand_positional(url, args):
    if url is None:
        return None
    pieces = PLACEHOLDER.split(url)
    literals, names = pieces[0::2], pieces[1::2]
    args = list(args or [])
    if len(args) < len(names):
        return None
    out = literals[0] + "".join(encode(a if a is not None else "") + lit for a, lit in zip(args, literals[1:]))
    return out if sendable(out) else None


def expand_named(url, params):
    if url is None:
        return None
    params = dict(params or [])
    pieces = PLACEHOLDER.split(url)
    literals, names = pieces[0::2], pieces[1::2]
    if any(n not in params for n in names):
        return None
    out = literals[0] + "".join(encode(params[n] if params[n] is not None else "") + lit for n, lit in zip(names, literals[1:]))
    return out if sendable(out) else None


def charset_of(content_type):
    if content_type is None:
        return None
    m = re.search(r";\s*charset\s*=\s*([^;]*)", content_type, re.IGNORECASE)
    if not m:
        return None
    value = re.sub(r'[\s"]', "", m.group(1))
    return value or None


def decode(body: bytes, charset):
    name = (charset or "UTF-8").lower()
    try:
        info = codecs.lookup(name)
    except LookupError:
        return None, True
    return body.decode(info.name, "replace"), False


def md5(b: bytes) -> str:
    return hashlib.md5(b).hexdigest()


def distinct_replies(base: str) -> list[dict]:
    seen = {}
    for r in rows(base, "replies"):
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def first_value(headers, name):
    for key, values in sorted(headers or [], key=lambda kv: kv[0]):
        if key.lower() == name and values:
            return values[0]
    return None
