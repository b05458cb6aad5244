"""Reports and jobs over stored reply bodies: decoding, charsets, duplicates, changes,
typed JSON, redirects, exports and the per-URL fetch state.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiretable.functions.headers import first_header_value
from wiretable.functions.text import charset_known, charset_param, decode_body, is_valid_utf8, media_type
from wiretable.functions.typed import decode_json, top_level_keys
from wiretable.functions.urls import host_of
from wiretable.plans.reply_reports import status_col, utc_day

# Declared types of the JSON body kinds.
SERIES_TYPE = "struct<k:int,region:string,count:bigint,rate:double,tags:array<string>>"
COUNTS_TYPE = "map<string,int>"
INTS_TYPE = "array<int>"
SERIES_FIELDS = ("k", "region", "count", "rate", "tags")


def body_col() -> Column:
    return F.col("response.body")


def decode_reply_text(replies: DataFrame) -> DataFrame:
    rows = replies.filter(body_col().isNotNull())
    cs = charset_param(F.col("response.content_type"))
    decoded = decode_body(body_col(), cs)
    return rows.select(
        "response_id",
        F.coalesce(cs, F.lit("UTF-8")).alias("charset"),
        decoded["text"].alias("text"),
        decoded["unknown"].alias("decode_error"),
    )


# The next reports first reduce each body to what they need of it, then drop exact copies of a
# reply, so no body is shuffled.


def charset_mix(replies: DataFrame) -> DataFrame:
    rows = replies.filter((status_col() == 200) & body_col().isNotNull())
    cs = F.lower(charset_param(F.col("response.content_type")))
    utf8 = cs.isNull() | cs.isin("utf-8", "utf8")
    return (
        rows.select(
            "response_id",
            F.coalesce(cs, F.lit("none")).alias("charset"),
            (~charset_known(cs)).alias("unknown"),
            (utf8 & ~is_valid_utf8(body_col())).alias("invalid"),
        )
        .distinct()
        .groupBy("charset")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("unknown"), 1)).alias("n_unknown"),
            F.count(F.when(F.col("invalid"), 1)).alias("n_invalid"),
        )
    )


def body_bytes_by_content_type(replies: DataFrame) -> DataFrame:
    rows = replies.filter(body_col().isNotNull()).select(
        "response_id", media_type(F.col("response.content_type")).alias("media_type"), F.length(body_col()).alias("size")
    )
    return rows.distinct().groupBy("media_type").agg(
        F.count(F.lit(1)).alias("n_bodies"),
        F.count(F.when(F.col("size") == 0, 1)).alias("n_empty"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.max("size").cast("bigint").alias("max_bytes"),
    )


def replies_with_kind(replies: DataFrame, requests: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Replies joined to their request's endpoint: adds endpoint_id, body_kind, response_type."""
    ends = endpoints.select("endpoint_id", "body_kind", "response_type")
    ids = requests.filter(F.col("endpoint_id").isNotNull()).select("request_id", "endpoint_id")
    return replies.join(ids, "request_id").join(ends, "endpoint_id")


def decode_reply_typed(replies: DataFrame, requests: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Decode 200 JSON replies into the type their endpoint declares.

    One decoder per body kind; each row is decoded only by its own kind's decoder.
    """
    rows = replies_with_kind(replies.filter(status_col() == 200), requests, endpoints).filter(
        F.col("body_kind").isin("json", "map", "ints")
    )
    kind = F.col("body_kind")
    series = decode_json(F.when(kind == "json", body_col()), SERIES_TYPE)
    counts = decode_json(F.when(kind == "map", body_col()), COUNTS_TYPE)
    ints = decode_json(F.when(kind == "ints", body_col()), INTS_TYPE)
    # Each body is decoded here, once; the flag and the values are taken from the result.
    out = rows.select("response_id", "body_kind", series.alias("series"), counts.alias("map"), ints.alias("array"))
    return out.select(
        "response_id", "body_kind",
        F.when(kind == "json", F.col("series.ok")).when(kind == "map", F.col("map.ok")).otherwise(F.col("array.ok")).alias("ok"),
        *[F.col("series.value")[f].alias(f) for f in SERIES_FIELDS],
        F.col("map.value").alias("counts"), F.col("array.value").alias("ints"),
    )


def json_tag_counts(typed: DataFrame) -> DataFrame:
    rows = typed.filter((F.col("body_kind") == "json") & F.col("ok") & F.col("tags").isNotNull())
    tags = rows.select("response_id", F.explode("tags").alias("tag")).filter(F.col("tag").isNotNull())
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("response_id").alias("n_replies")
    )


def schema_drift_fields(replies: DataFrame, requests: DataFrame, endpoints: DataFrame) -> DataFrame:
    rows = replies_with_kind(replies.filter(status_col() == 200), requests, endpoints).filter(
        F.col("body_kind") == "json"
    )
    keys = rows.select("endpoint_id", "started_at", F.explode(top_level_keys(body_col())).alias("field"))
    extra = keys.filter(~F.col("field").isin(*SERIES_FIELDS))
    return extra.groupBy("endpoint_id", "field").agg(F.count(F.lit(1)).alias("n"), F.min("started_at").alias("first_seen"))


def decode_error_report(replies: DataFrame, requests: DataFrame, endpoints: DataFrame) -> DataFrame:
    rows = replies_with_kind(
        replies.filter((status_col() == 200) & (F.length(body_col()) > 0)), requests, endpoints
    )
    kind = F.col("body_kind")
    cs = F.lower(charset_param(F.col("response.content_type")))
    utf8 = cs.isNull() | cs.isin("utf-8", "utf8")
    textual = kind.isin("html", "text")
    text_reason = (
        F.when(textual & ~charset_known(F.when(textual, cs)), F.lit("bad_charset"))
        .when(textual & utf8 & ~is_valid_utf8(body_col()), F.lit("invalid_bytes"))
    )
    json_kinds = ("json", "map", "ints", "receipt")
    json_ok = F.lit(True)
    # One strict decoder for each type that the registry declares; a row is checked only by its own type's.
    declared = endpoints.filter(F.col("body_kind").isin(*json_kinds) & ~F.col("response_type").isin("string", "binary"))
    for ddl in sorted(r["response_type"] for r in declared.select("response_type").distinct().collect()):
        own = F.col("response_type") == ddl
        json_ok = F.when(own, decode_json(F.when(own, body_col()), ddl)["ok"]).otherwise(json_ok)
    reason = F.when(kind.isin(*json_kinds), F.when(~json_ok, F.lit("bad_json"))).otherwise(text_reason)
    # Exploding keeps rows with a reason; a filter would work out every reason twice.
    found = F.explode(F.array_compact(F.array(reason)))
    return rows.select("response_id", "request_id", "body_kind", found.alias("reason"))


def duplicate_bodies(replies: DataFrame) -> DataFrame:
    rows = replies.filter((status_col() == 200) & F.col("url").isNotNull() & (F.length(body_col()) > 0))
    return (
        rows.select("response_id", "url", "started_at", F.md5(body_col()).alias("body_md5"))
        .distinct()
        .groupBy("body_md5")
        .agg(
            F.count(F.lit(1)).alias("n_replies"),
            F.count_distinct("url").alias("n_urls"),
            F.min("started_at").alias("first_seen"),
        )
        .filter(F.col("n_urls") >= 2)
    )


def _versions(fetches: DataFrame) -> DataFrame:
    """Number the contents that each URL showed: `url`, `version` and what its replies have in common.

    `fetches` has `url`, `started_at`, `response_id` and `digest`. Successive fetches with equal digests
    are one version. Each hour of a URL is sorted on its own and the hours are then linked by their first
    and last digests, so a URL with a large share of all fetches is spread over many tasks.
    """
    hourly = fetches.withColumn("hour", F.date_trunc("hour", "started_at"))
    in_order = Window.partitionBy("url", "hour").orderBy("started_at", "response_id")
    new = F.coalesce(F.col("digest") != F.lag("digest").over(in_order), F.lit(True))
    runs = hourly.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(in_order))
    place = F.struct("started_at", "response_id")
    runs = runs.groupBy("url", "hour", "run").agg(
        F.min(place).alias("first"), F.max("started_at").alias("last_fetch"), F.count(F.lit(1)).alias("n_fetches"), F.first("digest").alias("digest")
    )
    hours = runs.groupBy("url", "hour").agg(F.min_by("digest", "run").alias("opening"), F.max_by("digest", "run").alias("closing"), F.max("run").alias("n_runs"))
    by_hour = Window.partitionBy("url").orderBy("hour")
    # An hour that opens with what the last one closed with goes on with its version.
    goes_on = F.coalesce(F.col("opening") == F.lag("closing").over(by_hour), F.lit(False)).cast("int")
    hours = hours.withColumn("goes_on", goes_on)
    through = F.sum(F.col("n_runs") - F.col("goes_on")).over(by_hour)
    hours = hours.select("url", "hour", (through - F.col("n_runs")).alias("before"))
    return runs.join(hours, ["url", "hour"]).groupBy("url", (F.col("before") + F.col("run")).cast("int").alias("version")).agg(
        F.min("first").alias("first"), F.max("last_fetch").alias("last_fetch"), F.sum("n_fetches").alias("n_fetches")
    )


def changed_content(replies: DataFrame) -> DataFrame:
    """Per URL fetched ok more than once: how often the body changed between fetches.

    Bodies are compared by MD5 digest, so only 32 hex characters per row are shuffled.
    """
    rows = replies.filter((status_col() == 200) & F.col("url").isNotNull() & body_col().isNotNull()).select(
        "url", "started_at", "response_id", F.md5(body_col()).alias("digest")
    ).distinct()
    return (
        _versions(rows)
        .groupBy("url")
        .agg(
            F.sum("n_fetches").alias("n_fetches"),
            (F.count(F.lit(1)) - 1).alias("n_changes"),
            F.min("first.started_at").alias("first_fetch"),
            F.max("last_fetch").alias("last_fetch"),
            F.max(F.when(F.col("version") > 1, F.col("first.started_at"))).alias("last_changed"),
        )
        .filter(F.col("n_fetches") >= 2)
    )


def content_history(replies: DataFrame, table_path: str) -> DataFrame:
    """Write which text each URL showed from when until when, one row per URL and version.

    Takes the successful text replies to GET. A version begins with the first reply that has its text
    and ends when the next one begins; the last one has no end. Texts are compared after decoding, so a
    change of charset alone makes no new version.
    """
    pages = text_pages(replies.filter((F.col("method") == "GET") & F.col("url").isNotNull()))
    digest = F.sha2("text", 256)
    versions = _versions(pages.select("url", "started_at", "response_id", digest.alias("digest")).distinct())
    starts = versions.select("url", (F.col("version") - 1).alias("version"), F.col("first.started_at").alias("valid_to"))
    # Only each version's first reply gives its text; copies of a reply are alike.
    texts = pages.select("response_id", "text").join(versions.select(F.col("first.response_id").alias("response_id")), "response_id", "left_semi").dropDuplicates(["response_id"])
    history = versions.withColumn("response_id", F.col("first.response_id")).join(texts, "response_id").join(starts, ["url", "version"], "left")
    history.select("url", "version", F.col("first.started_at").alias("valid_from"), "valid_to", "n_fetches", "text").write.mode("overwrite").parquet(table_path)
    return replies.sparkSession.read.parquet(table_path)


def latest_reply_per_url(replies: DataFrame) -> DataFrame:
    """For each URL text, its newest stored reply (latest started_at, then larger id)."""
    newest = F.max_by(
        F.struct("response_id", "started_at", status_col().alias("status"), "reply_headers"),
        F.struct("started_at", "response_id"),
    )
    return replies.filter(F.col("url").isNotNull()).groupBy("url").agg(newest.alias("r")).select(
        "url",
        F.col("r.status").alias("status"),
        first_header_value(F.col("r.reply_headers"), "location").alias("location"),
    )


def resolve_redirects(replies: DataFrame, max_hops: int = 10, work_dir: str | None = None) -> DataFrame:
    """Follow 301/302 replies through Location to the final stored reply.

    Only URLs that some Location names can ever be reached, so the newest reply per URL
    is looked up for those alone: the lookup is bounded by the redirect replies, not by
    all URLs. Each hop joins the still-moving chains with that lookup; chains carry
    their visited URLs (at most ``max_hops`` + 1) to detect loops. With ``work_dir`` the
    lookup and each hop are written there once, so no hop recomputes earlier ones, and
    the loop stops as soon as no chain is still moving.
    """
    location = first_header_value(F.col("reply_headers"), "location")
    starts = replies.filter(status_col().isin(301, 302) & location.isNotNull()).select(
        "response_id", "url", location.alias("target")
    )
    targets = starts.select(F.col("target").alias("url")).distinct()
    by_url = (
        latest_reply_per_url(replies.join(targets, "url", "left_semi"))
        .select(F.col("url").alias("target"), "status", "location", F.lit(True).alias("hit"))
    )
    moving = starts.select("response_id", F.array(F.col("url")).alias("visited"), "target")
    if work_dir is not None:
        by_url = stored(by_url, os.path.join(work_dir, "lookup"))
        moving = stored(moving, os.path.join(work_dir, "hop=0"))
    done: list[DataFrame] = []
    for hop in range(1, max_hops + 1):
        state = (
            F.when(F.array_contains(F.col("visited"), F.col("target")), F.lit("loop"))
            .when(F.col("hit").isNull(), F.lit("dangling"))
            .when(F.col("status").isin(301, 302) & F.col("location").isNotNull(), F.lit(None).cast("string"))
            .otherwise(F.lit("resolved"))
        )
        step = moving.join(by_url, "target", "left").withColumn("state", state)
        if work_dir is not None:
            step = stored(step, os.path.join(work_dir, f"hop={hop}"))
        done.append(
            step.filter(F.col("state").isNotNull()).select(
                "response_id", "state", F.lit(hop).alias("hops"), F.col("target").alias("final_url"),
                F.when(F.col("state") == "resolved", F.col("status")).alias("final_status"),
            )
        )
        moving = step.filter(F.col("state").isNull()).select(
            "response_id", F.concat("visited", F.array("target")).alias("visited"), F.col("location").alias("target")
        )
        if work_dir is not None and moving.isEmpty():
            break
    result = moving.select(
        "response_id", F.lit("too_long").alias("state"), F.lit(max_hops).alias("hops"),
        F.element_at("visited", -1).alias("final_url"), F.lit(None).cast("int").alias("final_status"),
    )
    for part in done:
        result = result.unionByName(part)
    return result.select(
        "response_id", "state", F.col("hops").cast("int").alias("hops"), "final_url",
        F.col("final_status").cast("int").alias("final_status"),
    )


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def newest_replies(replies: DataFrame) -> DataFrame:
    """What each URL's replies change in its state: ``url``, the newest one ``n``, their number ``n_new``.

    Exact copies of a reply count once. The newest has the latest started_at, then the larger id.
    """
    rows = replies.filter(F.col("url").isNotNull() & F.col("response").isNotNull()).select(
        "url",
        F.col("started_at").alias("at"),
        status_col().alias("status"),
        first_header_value(F.col("reply_headers"), "etag").alias("etag"),
        F.when((status_col() == 200) & body_col().isNotNull(), F.md5(body_col())).alias("md5"),
        F.col("response_id").alias("rid"),
    )
    newest = F.max_by(F.struct("at", "status", "etag", "md5", "rid"), F.struct("at", "rid"))
    return rows.distinct().groupBy("url").agg(newest.alias("n"), F.count(F.lit(1)).alias("n_new"))


def combine_updates(updates: DataFrame) -> DataFrame:
    """Fold several updates per URL, as ``newest_replies`` returns them, into one."""
    return updates.groupBy("url").agg(F.max_by("n", F.struct("n.at", "n.rid")).alias("n"), F.sum("n_new").alias("n_new"))


def merge_fetch_state(fetch_state: DataFrame, replies: DataFrame) -> DataFrame:
    """Upsert the newest reply per URL into the state table, one row per URL.

    The newest reply updates status, ETag, body digest and fetch time when it is newer
    than the state; ``fetch_count`` adds the number of replies.
    """
    return apply_state_updates(fetch_state, newest_replies(replies))


def apply_state_updates(fetch_state: DataFrame, per_url: DataFrame) -> DataFrame:
    """Merge one update per URL into the state. An ETag or digest that the newest reply lacks stays."""
    j = fetch_state.alias("s").join(per_url.alias("u"), "url", "full_outer")
    newer = F.col("u.n").isNotNull() & (F.col("s.last_fetched_at").isNull() | (F.col("u.n.at") > F.col("s.last_fetched_at")))
    return j.select(
        "url",
        F.col("s.endpoint_id").alias("endpoint_id"),
        F.when(newer, F.col("u.n.status")).otherwise(F.col("s.last_status")).alias("last_status"),
        F.when(newer, F.coalesce(F.col("u.n.etag"), F.col("s.etag"))).otherwise(F.col("s.etag")).alias("etag"),
        F.when(newer, F.coalesce(F.col("u.n.md5"), F.col("s.body_md5"))).otherwise(F.col("s.body_md5")).alias("body_md5"),
        F.when(newer, F.col("u.n.at")).otherwise(F.col("s.last_fetched_at")).alias("last_fetched_at"),
        (F.coalesce(F.col("s.fetch_count"), F.lit(0)) + F.coalesce(F.col("u.n_new"), F.lit(0))).cast("int").alias("fetch_count"),
    )


def text_pages(replies: DataFrame, html_only: bool = False) -> DataFrame:
    """200 replies with a text media type whose charset is known, decoded to ``text``."""
    mt = media_type(F.col("response.content_type"))
    wanted = (mt == "text/html") if html_only else mt.startswith("text/")
    rows = replies.filter((status_col() == 200) & body_col().isNotNull() & wanted)
    decoded = decode_body(body_col(), charset_param(F.col("response.content_type")))
    return rows.withColumn("__d", decoded).filter(~F.col("__d.unknown")).withColumn("text", F.col("__d.text")).drop("__d")


def export_decoded_pages(replies: DataFrame, table_path: str | None = None) -> DataFrame:
    """Decoded text of successful text replies, as a table partitioned by host and day.

    With ``table_path`` the rows are written there, replacing only the (host, day)
    partitions present in this input, so a rerun leaves the same table.
    """
    pages = text_pages(replies.filter(F.col("url").isNotNull())).select(
        "response_id", host_of("url").alias("host"), utc_day("started_at").alias("day"), "url", "text"
    )
    if table_path is None:
        return pages
    (
        # Gathers each host and day but splits the large ones over several tasks.
        pages.hint("rebalance", "host", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("host", "day")
        .parquet(table_path)
    )
    stored = pages.sparkSession.read.parquet(table_path)
    return stored.select("response_id", "host", F.col("day").cast("date").alias("day"), "url", "text")

