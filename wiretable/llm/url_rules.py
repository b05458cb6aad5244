"""Allow and block rules for URLs, kept in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    """`verdict` is allow or block. `path` is a prefix of the URL's path and starts with a slash."""

    verdict: str
    host: str
    path: str = "/"


class UrlTrie:
    """Finds the longest rule that fits a host and a path.

    Each host label, from the last to the first, and then each path segment is one step down. A
    rule whose path ends inside a segment keeps that rest in its node and fits by prefix.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self.hosts: dict = {}
        for rule in rules:
            node = self.hosts
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            *segments, rest = rule.path.split("/")
            node = node.setdefault("/", {})
            for segment in segments:
                node = node.setdefault(("segment", segment), {})
            # Of two rules for the same place the later one counts.
            node.setdefault("rests", {})[rest] = (rule.host + rule.path, rule.verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        found = None
        node = self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            # A rule for a longer host is longer than any for a shorter one.
            found = self._in_path(node.get("/"), path) or found
        return found

    @staticmethod
    def _in_path(node: dict | None, path: str) -> tuple[str, str] | None:
        found, at = None, 0
        while node is not None:
            fitting = [rest for rest in node.get("rests", ()) if path.startswith(rest, at)]
            if fitting:
                found = node["rests"][max(fitting, key=len)]
            end = path.find("/", at)
            if end < 0:
                break
            node, at = node.get(("segment", path[at:end])), end + 1
        return found


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next slash, `?` or `#`, A to Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, url: str, rules: Iterable[UrlRule], default: str = "allow") -> DataFrame:
    """Append host, path, rule and verdict to each row.

    The rule with the longest host, and of those the longest path, decides; without one, `rule`
    is NULL and the verdict is `default`. NULL and malformed URLs have an empty host and path and
    get the default. Columns named like the new ones are replaced. The trie travels with the
    task; it is as large as the list of rules, which the caller already holds in memory.
    """
    trie = UrlTrie(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.find(host, path) or (None, default) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    parts = df.withColumn("_found", F.struct(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")))
    parts = parts.withColumns({"host": F.col("_found.host"), "path": F.col("_found.path")})
    judged = parts.withColumn("_found", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found")
