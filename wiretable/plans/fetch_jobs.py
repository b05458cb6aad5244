"""Whole call jobs: build requests, call, store what came back, classify and decode.

Each job writes its reply table (and a failure table of the rows that are not ``ok``)
under a fresh run folder and returns a DataFrame read back from it, so later actions on
the result never call again. POST jobs write their receipts before returning, which is
what makes each delivery go out at most once per run.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiretable.functions import outcomes as oc
from wiretable.functions.headers import first_header_value
from wiretable.functions.urls import expand_named, expand_positional, host_of
from wiretable.operators.fetch import default_session_factory, request_struct, send_requests
from wiretable.operators.responses import classify_responses, decode_typed_value, failure_log
from wiretable.sources.replay import ReplaySession, recorded_replies

RESULT_COLUMNS = ["url_sent", "status", "outcome", "error_kind", "value"]


def positional_calls(requests_df: DataFrame) -> DataFrame:
    """GET calls of positional requests: ``request_id``, ``url_sent``, ``headers``."""
    return requests_df.select(
        "request_id", expand_positional("url", "args").alias("url_sent"), "headers"
    )


def named_calls(requests_df: DataFrame) -> DataFrame:
    """GET calls of named requests: ``request_id``, ``url_sent``, ``headers``."""
    return requests_df.select("request_id", expand_named("url", "params").alias("url_sent"), "headers")


def with_replay(calls: DataFrame, replies: DataFrame, key: str, attempt: int | Column = 1) -> DataFrame:
    """Attach to each call the stored reply it will be answered with on replay."""
    return calls.join(recorded_replies(replies, attempt, key=key), key, "left")


def call_and_store(
    calls: DataFrame,
    request: Column,
    *,
    key: str,
    out_dir: str,
    session_factory: Callable[[], object] | None,
    replay: bool,
    num_partitions: int | None = None,
    max_per_host: int | None = None,
    timeout: float = 30.0,
    response_type: T.DataType | str = "string",
) -> DataFrame:
    """Call, write the reply table and the failure table, return the classified replies.

    The reply table keeps the raw response (status, content type, body) next to the
    outcome and ``value``, the body decoded as ``response_type``: text, ``binary`` as it
    came, or JSON of any other type. Request headers are never stored.
    """
    spark = calls.sparkSession
    factory = session_factory or (ReplaySession if replay else default_session_factory)
    if not replay and num_partitions is None and max_per_host is None:
        # Real calls wait on the network: spread them over every core of the cluster.
        num_partitions = spark.sparkContext.defaultParallelism
    fetched = send_requests(
        calls,
        request,
        keys=[key, "url_sent"],
        session_factory=factory,
        recorded=F.col("recorded") if replay else None,
        num_partitions=num_partitions,
        max_per_host=max_per_host,
        timeout=timeout,
        follow_redirects=False if replay else None,
    )
    classified = decode_typed_value(classify_responses(fetched), response_type)
    reply_path = os.path.join(out_dir, "replies")
    classified.write.mode("errorifexists").parquet(reply_path)
    stored = spark.read.parquet(reply_path)
    failure_log(stored, [key, "url_sent"]).write.mode("errorifexists").parquet(os.path.join(out_dir, "failures"))
    return stored.select(key, *RESULT_COLUMNS)


def fetch_get(
    calls: DataFrame,
    replies: DataFrame | None,
    out_dir: str,
    *,
    session_factory: Callable[[], object] | None = None,
    num_partitions: int | None = None,
    max_per_host: int | None = None,
    attempt: int = 1,
    timeout: float = 30.0,
    response_type: T.DataType | str = "string",
) -> DataFrame:
    """GET every call (``request_id``, ``url_sent``, ``headers``); one row per call.

    ``value`` is the body decoded as ``response_type``. ``timeout`` is how many seconds a
    server may take to connect and to answer. With ``replies`` given the calls are answered
    from the stored replies of ``attempt`` instead of the network.
    """
    replay = replies is not None
    if replay:
        calls = with_replay(calls, replies, "request_id", attempt)
    request = request_struct(F.lit("GET"), F.col("url_sent"), F.col("headers"))
    return call_and_store(
        calls, request, key="request_id", out_dir=out_dir, session_factory=session_factory,
        replay=replay, num_partitions=num_partitions, max_per_host=max_per_host, timeout=timeout,
        response_type=response_type,
    )


def fetch_positional(positional_requests: DataFrame, replies: DataFrame | None, out_dir: str, **kw) -> DataFrame:
    """GET job over positional requests: one row per request."""
    return fetch_get(positional_calls(positional_requests), replies, out_dir, **kw)


def fetch_named(named_requests: DataFrame, replies: DataFrame | None, out_dir: str, **kw) -> DataFrame:
    """GET job over named requests: one row per request."""
    return fetch_get(named_calls(named_requests), replies, out_dir, **kw)


# Default content type of each body source when the caller's headers set none.
DEFAULT_CONTENT_TYPES = {
    "payload": "application/json",
    "bytes": "application/octet-stream",
    "text": "text/plain; charset=UTF-8",
}


def body_columns(deliveries: DataFrame) -> DataFrame:
    """Append ``body_source``, ``body`` (bytes sent) and ``content_type`` to deliveries.

    The body is the payload as JSON if set, else the raw bytes, else the text as UTF-8,
    else nothing; the caller's own content-type header wins over the default.
    """
    source = (
        F.when(F.col("payload").isNotNull(), F.lit("payload"))
        .when(F.col("body_bytes").isNotNull(), F.lit("bytes"))
        .when(F.col("body_text").isNotNull(), F.lit("text"))
        .otherwise(F.lit("none"))
    )
    body = (
        F.when(F.col("payload").isNotNull(), F.encode(F.to_json("payload"), "UTF-8"))
        .when(F.col("body_bytes").isNotNull(), F.col("body_bytes"))
        .when(F.col("body_text").isNotNull(), F.encode("body_text", "UTF-8"))
        .otherwise(F.lit(b"").cast("binary"))
    )
    default_ct = F.create_map(*[x for k, v in DEFAULT_CONTENT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    callers = F.trim(first_header_value(F.col("headers"), "content-type"))
    return deliveries.withColumns(
        {"body_source": source, "body": body}
    ).withColumn("content_type", F.coalesce(callers, F.try_element_at(default_ct, F.col("body_source"))))


def post_calls(deliveries: DataFrame, positional: bool) -> DataFrame:
    """POST calls of deliveries with positional (``args`` set) or named URL variables."""
    chosen = deliveries.filter(F.col("args").isNotNull() if positional else F.col("args").isNull())
    url_sent = expand_positional("url", "args") if positional else expand_named("url", "params")
    with_body = body_columns(chosen)
    content_type = F.when(
        F.col("content_type").isNotNull(),
        F.create_map(F.lit("content-type"), F.array(F.col("content_type"))),
    ).otherwise(F.create_map().cast("map<string,array<string>>"))
    own = F.map_filter(
        F.coalesce(F.col("headers"), F.create_map().cast("map<string,array<string>>")),
        lambda k, v: F.lower(k) != "content-type",
    )
    return with_body.select(
        "delivery_id",
        url_sent.alias("url_sent"),
        F.map_concat(own, content_type).alias("headers"),
        "body",
    )


def post_deliveries(
    deliveries: DataFrame,
    replies: DataFrame | None,
    out_dir: str,
    positional: bool,
    *,
    session_factory: Callable[[], object] | None = None,
    num_partitions: int | None = None,
    max_per_host: int | None = None,
    timeout: float = 30.0,
    response_type: T.DataType | str = "string",
) -> DataFrame:
    """POST job: send each delivery's body once, store receipts, return classified replies.

    Receipts are written under ``out_dir`` (which must be new) before this returns; the
    result is read back from them, so actions on it never send again.
    """
    calls = post_calls(deliveries, positional)
    replay = replies is not None
    if replay:
        calls = with_replay(calls, replies, "delivery_id")
    request = request_struct(F.lit("POST"), F.col("url_sent"), F.col("headers"), F.col("body"))
    return call_and_store(
        calls, request, key="delivery_id", out_dir=out_dir, session_factory=session_factory,
        replay=replay, num_partitions=num_partitions, max_per_host=max_per_host, timeout=timeout,
        response_type=response_type,
    )


def host_fetch_summary(fetched: DataFrame) -> DataFrame:
    """Per host of ``url_sent``: requests, ok replies and characters of text returned."""
    ok = F.col("outcome") == oc.OK
    return fetched.groupBy(host_of("url_sent").alias("host")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(ok, 1)).alias("n_ok"),
        F.coalesce(F.sum(F.when(ok, F.coalesce(F.char_length("value"), F.lit(0)))), F.lit(0)).cast("bigint").alias("ok_chars"),
    )


def due_for_refetch(calls: DataFrame, fetch_state: DataFrame, cutoff: Column) -> DataFrame:
    """Calls whose URL the state table lacks or last fetched before ``cutoff``.

    The state table has one row per URL, so the left join keeps one row per call.
    """
    state = fetch_state.select(F.col("url").alias("url_sent"), "last_fetched_at")
    return (
        calls.filter(F.col("url_sent").isNotNull())
        .join(state, "url_sent", "left")
        .filter(F.col("last_fetched_at").isNull() | (F.col("last_fetched_at") < cutoff))
        .drop("last_fetched_at")
    )


def retry_transient(
    calls: DataFrame,
    replies: DataFrame | None,
    out_dir: str,
    *,
    max_rounds: int = 3,
    session_factory: Callable[[], object] | None = None,
) -> DataFrame:
    """GET, then call again only transient failures, for up to ``max_rounds`` rounds.

    Transient: no reply, a server error or 429. Each round writes its own reply table;
    the result has one row per call with ``rounds`` (0 when no call could be built) and
    the status, outcome, error kind and value of its last round.
    """
    spark = calls.sparkSession
    rounds: list[DataFrame] = []
    pending = calls.filter(F.col("url_sent").isNotNull())
    for r in range(1, max_rounds + 1):
        got = fetch_get(
            pending, replies, os.path.join(out_dir, f"round={r}"), session_factory=session_factory, attempt=r
        ).withColumn("rounds", F.lit(r))
        rounds.append(got)
        transient = got.filter(oc.is_transient(F.col("status"), F.col("error_kind"))).select("request_id")
        pending = calls.join(transient, "request_id", "left_semi")
    cols = ["request_id", "rounds", "status", "outcome", "error_kind", "value"]
    union = rounds[0].select(*cols)
    for extra in rounds[1:]:
        union = union.unionByName(extra.select(*cols))
    last = union.groupBy("request_id").agg(F.max_by(F.struct(*cols[1:]), "rounds").alias("last")).select(
        "request_id", "last.*"
    )
    never = calls.filter(F.col("url_sent").isNull()).select(
        "request_id",
        F.lit(0).alias("rounds"),
        F.lit(None).cast("int").alias("status"),
        F.lit(oc.ERROR).alias("outcome"),
        F.lit(oc.REQUEST).alias("error_kind"),
        F.lit(None).cast("string").alias("value"),
    )
    result_path = os.path.join(out_dir, "final")
    last.unionByName(never).write.parquet(result_path)
    return spark.read.parquet(result_path)


def fetch_series_typed(
    positional_requests: DataFrame,
    named_requests: DataFrame,
    endpoints: DataFrame,
    replies: DataFrame | None,
    out_dir: str,
    *,
    session_factory: Callable[[], object] | None = None,
) -> DataFrame:
    """GET the JSON series endpoints and decode each ok body into the declared struct.

    Requests of both kinds whose endpoint has body kind ``json`` are called; a body
    that is not JSON of the declared type turns the row into ``error``/``decode``.
    """
    from wiretable.plans.content_reports import SERIES_FIELDS, SERIES_TYPE

    series = endpoints.filter(F.col("body_kind") == "json").select("endpoint_id")
    calls = positional_calls(positional_requests.join(series, "endpoint_id", "left_semi")).unionByName(
        named_calls(named_requests.join(series, "endpoint_id", "left_semi"))
    )
    got = fetch_get(calls, replies, out_dir, session_factory=session_factory, response_type=SERIES_TYPE)
    return got.select("request_id", "outcome", "error_kind", *[F.col("value")[f].alias(f) for f in SERIES_FIELDS])


def conditional_refetch(
    fetch_state: DataFrame,
    out_dir: str,
    *,
    session_factory: Callable[[], object],
    recorded: Column | None = None,
) -> DataFrame:
    """Re-fetch the URLs of the state table, sending ``If-None-Match`` with the stored ETag.

    A 304 means unchanged: the row keeps its stored digest and no body is kept. Any
    other 200 carries a new body, whose digest and ETag replace the stored ones.
    ``recorded`` (a column over ``fetch_state``) replays stored replies instead.
    """
    from wiretable.functions.headers import first_header_value
    from wiretable.functions.urls import is_sendable

    headers = F.when(
        F.col("etag").isNotNull(), F.create_map(F.lit("If-None-Match"), F.array(F.col("etag")))
    ).otherwise(F.create_map().cast("map<string,array<string>>"))
    calls = fetch_state.select(
        F.col("url").alias("request_url"),
        F.when(is_sendable(F.col("url")), F.col("url")).alias("url_sent"),
        headers.alias("headers"),
        "etag",
        "body_md5",
        *([recorded.alias("recorded")] if recorded is not None else []),
    )
    fetched = send_requests(
        calls,
        request_struct(F.lit("GET"), F.col("url_sent"), F.col("headers")),
        keys=["request_url", "etag", "body_md5"],
        session_factory=session_factory,
        recorded=F.col("recorded") if recorded is not None else None,
    )
    status = F.col("response.status")
    unchanged = status == 304
    fresh = status == 200
    result = classify_responses(fetched).select(
        F.col("request_url").alias("url"),
        "status",
        "outcome",
        "error_kind",
        unchanged.alias("unchanged"),
        F.when(fresh, F.coalesce(first_header_value(F.col("reply_headers"), "etag"), F.col("etag")))
        .otherwise(F.col("etag")).alias("etag"),
        F.when(fresh, F.md5(F.col("response.body"))).otherwise(F.col("body_md5")).alias("body_md5"),
        F.when(fresh, F.col("response.body")).alias("body"),
    )
    path = os.path.join(out_dir, "refetched")
    result.write.parquet(path)
    return fetch_state.sparkSession.read.parquet(path)
