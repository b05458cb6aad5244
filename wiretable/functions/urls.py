"""Column expressions for URL templates: filling placeholders, escaping and checking URLs.

Everything here is a JVM-side expression, so it stays inside whole-stage codegen and
never leaves the executor JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A placeholder is `{name}` where name holds no brace and no slash.
PLACEHOLDER = r"\{([^{}/]+)\}"
_PLACEHOLDER_SPLIT = r"\{[^{}/]+\}"

# A path segment that is exactly "." or "..": HTTP clients collapse these, so the
# URL that would reach the server differs from the one we built.
_DOT_SEGMENT = r"(^|/)\.\.?(/|$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_encode(value: Column | str) -> Column:
    """Percent-encode a string as UTF-8, leaving only A-Z a-z 0-9 - . _ ~ unescaped.

    Spark's ``url_encode`` is HTML-form encoding; three fix-ups turn it into the
    RFC 3986 unreserved set: a space comes out as ``+`` (a literal plus is already
    ``%2B``), ``*`` is left alone and ``~`` is escaped.
    """
    enc = F.url_encode(_col(value))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def template_parts(url: Column | str) -> Column:
    """Literal text between placeholders: n placeholders give n + 1 parts."""
    return F.split(_col(url), _PLACEHOLDER_SPLIT, -1)


def placeholder_names(url: Column | str) -> Column:
    """Names of the placeholders in template order, repeats kept."""
    return F.regexp_extract_all(_col(url), F.lit(PLACEHOLDER), 1)


def placeholder_count(url: Column | str) -> Column:
    return F.size(template_parts(url)) - 1


def _fill(parts: Column, values: Column, n: Column) -> Column:
    """parts[0] + values[0] + parts[1] + ... in one pass; inserted text is never rescanned."""
    pieces = F.zip_with(F.slice(values, 1, n), F.slice(parts, 2, n), lambda v, p: F.concat(v, p))
    return F.concat(F.element_at(parts, 1), F.array_join(pieces, ""))


def is_sendable(url: Column | str) -> Column:
    """True when the URL has a scheme separator and no '.' or '..' path segment."""
    u = _col(url)
    path = F.regexp_extract(u, r"^.*?://[^/?#]*([^?#]*)", 1)
    return u.contains("://") & ~path.rlike(_DOT_SEGMENT)


def expand_positional(url: Column | str, args: Column | str) -> Column:
    """Fill placeholders by position: the i-th occurrence takes args[i].

    NULL elements become empty strings, spare values are ignored; the result is NULL
    when the URL is NULL, values run out or the result is not a sendable URL.
    """
    u = _col(url)
    parts = template_parts(u)
    n = F.size(parts) - 1
    values = F.transform(
        F.coalesce(_col(args), F.array().cast("array<string>")),
        lambda x: percent_encode(F.coalesce(x, F.lit(""))),
    )
    filled = _fill(parts, values, n)
    return F.when(u.isNotNull() & (F.size(values) >= n) & is_sendable(filled), filled)


def missing_names(url: Column | str, params: Column | str) -> Column:
    """Distinct placeholder names of the template that the map does not hold."""
    p = F.coalesce(_col(params), F.create_map().cast("map<string,string>"))
    return F.array_distinct(F.filter(placeholder_names(url), lambda nm: ~F.map_contains_key(p, nm)))


def expand_named(url: Column | str, params: Column | str) -> Column:
    """Fill placeholders by name from a map; unused names are ignored, never appended.

    NULL values become empty strings; the result is NULL when the URL is NULL, a used
    name is absent from the map (a NULL map has no names) or the result is not sendable.
    """
    u = _col(url)
    p = F.coalesce(_col(params), F.create_map().cast("map<string,string>"))
    parts = template_parts(u)
    n = F.size(parts) - 1
    names = placeholder_names(u)
    values = F.transform(names, lambda nm: percent_encode(F.coalesce(F.try_element_at(p, nm), F.lit(""))))
    filled = _fill(parts, values, n)
    complete = F.forall(names, lambda nm: F.map_contains_key(p, nm))
    return F.when(u.isNotNull() & complete & is_sendable(filled), filled)


def host_of(url: Column | str) -> Column:
    """Lower-cased host: text after the first '://' up to '/', '?', '#' or ':'.

    NULL when the URL is NULL or has no '://'.
    """
    u = _col(url)
    return F.when(u.contains("://"), F.lower(F.regexp_extract(u, r"://([^/?#:]*)", 1)))


def authority_of(url: Column | str) -> Column:
    """Host with any port, case kept: text after '://' up to '/', '?' or '#'."""
    u = _col(url)
    return F.when(u.contains("://"), F.regexp_extract(u, r"://([^/?#]*)", 1))
