"""Column expressions for request headers.

Headers are ``map<string,array<string>>`` keyed by the name as typed. What is sent is
merged from several sources by precedence: for each lower-cased name, the
highest-precedence source that has a value supplies all of them. Everything is computed
within the row, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiretable.functions.typed import bound

_ENTRY = "struct<src:int,name:string,lname:string,vals:array<string>>"


def _clean(values: Column) -> Column:
    """Values trimmed of blanks, empty ones dropped."""
    trimmed = F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.trim(v))
    return F.filter(trimmed, lambda v: v.isNotNull() & (v != ""))


def map_entries(headers: Column, src: int) -> Column:
    """Entries of a header map tagged with their source rank (lower wins)."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,array<string>>")))
    return F.transform(
        entries,
        lambda e: F.struct(
            F.lit(src).alias("src"),
            e["key"].alias("name"),
            F.lower(e["key"]).alias("lname"),
            _clean(e["value"]).alias("vals"),
        ),
    ).cast(f"array<{_ENTRY}>")


def single_entry(name: str, value: Column, src: int) -> Column:
    """A one-entry list for a header given as a plain string column."""
    return F.array(
        F.struct(
            F.lit(src).alias("src"),
            F.lit(name).alias("name"),
            F.lit(name.lower()).alias("lname"),
            _clean(F.array(value)).alias("vals"),
        )
    ).cast(f"array<{_ENTRY}>")


def merge_headers(*sources: Column) -> Column:
    """Merge tagged entry lists into ``array<struct<name, value>>`` as sent.

    Names are lower-cased; values within one source are ordered by the original name
    (byte order), each list keeping its order; the highest-precedence source with any
    value for a name supplies all of them; values are joined with ', '.
    """

    def merged(entries: Column) -> Column:
        def one(name: Column) -> Column:
            same = F.filter(entries, lambda e: e["lname"] == name)
            # Entries are sorted by source first, so the best source leads.
            chosen = F.filter(same, lambda e: e["src"] == same[0]["src"])
            values = F.flatten(F.transform(chosen, lambda e: e["vals"]))
            return F.struct(name.alias("name"), F.array_join(values, ", ").alias("value"))

        return F.transform(F.array_distinct(F.transform(entries, lambda e: e["lname"])), one)

    return bound(F.array_sort(F.filter(F.concat(*sources), lambda e: F.size(e["vals"]) > 0)), merged)


def header_value(merged: Column, name: str) -> Column:
    """Value of one lower-cased header name in a merged list, NULL if absent."""
    hit = F.filter(merged, lambda e: e["name"] == name.lower())
    return F.try_element_at(hit, F.lit(1))["value"]


def first_header_value(headers: Column, name: str) -> Column:
    """First value of a header in a raw map, the name matched case-insensitively.

    Names are visited in byte order, so the answer does not depend on map order.
    """
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,array<string>>"))))
    hits = F.filter(entries, lambda e: (F.lower(e["key"]) == name.lower()) & (F.size(e["value"]) > 0))
    return F.try_element_at(F.try_element_at(hits, F.lit(1))["value"], F.lit(1))
