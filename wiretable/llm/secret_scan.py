"""Secrets in all versions of texts, found once for each distinct content and rule version.

A ledger remembers which contents (blobs, named by their SHA-256) each version of a rule has
scanned and what it found. A run scans only pairs that the ledger lacks, and joins the findings
back to every place where the content occurs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SecretRule(NamedTuple):
    """A pattern and the least length of one of its groups; group 0 is the whole match.

    Matches don't overlap and are taken from the left; too short ones are dropped afterwards.
    A changed rule needs a new version, or contents that are already in the ledger keep the
    findings of the old one.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1


_BREAK, _SPACE, _BASE64 = r"(?:[\r\n]|\\[nr])", r"(?:\s|\\[nr])", "[A-Za-z0-9+/=]"
#: A key up to its END line; without one, its header fields and all base64 that follows. Line
#: breaks can be escaped. The last line of base64 can be short if nothing else stands in it.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_SPACE}++[A-Za-z-]++:\x20[^\r\n\\]*+)*+(?:{_SPACE}++{_BASE64}{{20,}}+)*+(?:{_SPACE}*?{_BREAK}{_SPACE}*+{_BASE64}++(?=[ \t]*+(?:{_BREAK}|\z)))?+)"
)
RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6, 2),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY, version=2),
)
SPANS = "array<struct<start:int,end:int>>"


def match_spans(text: Column, rule: SecretRule) -> Column:
    """Start and end, in characters, of each match of a rule that is long enough."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    # What stands between the matches gives their places.
    gaps = F.split(text, rule.pattern, -1)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(x: Column, part: Column) -> Column:
        start = x["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(x["spans"], span)).otherwise(x["spans"]).alias("spans"))

    parts = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"), values.alias("value"))
    found = F.aggregate(parts, begin, add, lambda x: x["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each (blob, text, todo) with the rules whose places in `rules` are in `todo`.

    Returns the ledger's rows: blob, kind, version and spans.
    """
    each = [F.when(F.array_contains("todo", k), F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), match_spans(F.col("text"), r).alias("spans"))) for k, r in enumerate(rules)]
    results = blobs.select("blob", F.explode(F.array_compact(F.array(*each))).alias("found"))
    return results.select("blob", "found.kind", "found.version", "found.spans")


def scan_versions(versions: DataFrame, text: str, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Append `secrets` to each row: kind, start and end of each finding, by start and then rule.

    `versions` holds every version of every text to be searched, and `ledger` is the folder of
    the ledger, which this run extends; a missing one begins empty. Ends are exclusive. NULL
    counts as an empty text. A run that breaks off leaves no rows in the ledger.
    """
    spark = versions.sparkSession
    schema = f"blob binary, kind string, version int, spans {SPANS}"
    # An empty write makes a missing folder readable and changes nothing in an old one.
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    known = spark.read.schema(schema).parquet(ledger)

    current = spark.createDataFrame([(r.kind, r.version, k) for k, r in enumerate(rules)], "kind string, version int, rule int")
    blob = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    blobs = versions.select(blob.alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    done = known.join(F.broadcast(current), ["kind", "version"]).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    todo = F.array_except(F.sequence(F.lit(0), F.lit(len(rules) - 1)), F.coalesce("done", F.array().cast("array<int>")))
    unseen = blobs.join(done, "blob", "left").select("blob", "text", todo.alias("todo")).filter(F.size("todo") > 0)
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger)

    found = spark.read.schema(schema).parquet(ledger).filter(F.size("spans") > 0).join(F.broadcast(current), ["kind", "version"])
    secret = F.explode("spans").alias("span")
    found = found.select("blob", "kind", "rule", secret).distinct().groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("span.start", "rule", "span.end", "kind"))).alias("secrets"))
    secrets = F.transform(F.coalesce("_found.secrets", F.array().cast(found.schema["secrets"].dataType)), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    kept = versions.select(*[F.col(f"`{c}`") for c in versions.columns if c != "secrets"], blob.alias("_blob"))
    return kept.join(found.select(F.col("blob").alias("_blob"), F.struct("secrets").alias("_found")), "_blob", "left").withColumn("secrets", secrets).drop("_blob", "_found")


def redact(text: Column, secrets: Column) -> Column:
    """The text with a mark in place of each secret; overlapping ones get one mark."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(x: Column, secret: Column) -> Column:
        before = F.substring(text, x["at"] + 1, secret["start"] - x["at"])
        longer = F.when(secret["start"] >= x["at"], F.concat(x["text"], before, F.lit("[secret]"))).otherwise(x["text"])
        return F.struct(F.greatest(x["at"], secret["end"]).alias("at"), longer.alias("text"))

    redacted = F.aggregate(secrets, begin, add, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)
