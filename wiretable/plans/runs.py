"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads ``<base>/<table>.parquet`` and returns a DataFrame. Jobs that call
endpoints replay the stored ``replies`` table instead of the network (the reply of the
same request id and attempt answers each call), which makes reruns deterministic;
pass a ``session_factory`` to the underlying plans to call real servers. Jobs that
write tables put them in a fresh folder under the session's ``spark.checkpoint.dir``;
those with an ``out_dir`` write there if it is given, and a rerun replaces its own files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretable.plans import content_reports as C
from wiretable.plans import fetch_jobs as J
from wiretable.plans import reply_reports as R
from wiretable.plans import request_plans as P
from wiretable.sources.tables import all_requests, distinct_replies, new_run_dir, read_table
from wiretable.sources.versions import read_current, replace_table

REFETCH_CUTOFF = datetime(2026, 5, 1, tzinfo=timezone.utc)
STALE_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _replies(spark: SparkSession, base: str, *cols: str, where=None) -> DataFrame:
    """Replies with exact copies dropped. Copies are identical, so a filter given as
    ``where`` is applied before the dedupe, where it reaches the Parquet scan."""
    replies = _t(spark, base, "replies")
    if where is not None:
        replies = replies.filter(where)
    return distinct_replies(replies, *cols)


def _reply_heads(spark: SparkSession, base: str, *cols: str, where=None) -> DataFrame:
    """As `_replies`, but `response` has only the status and content type, so no body is
    read or shuffled. The columns may hold no maps."""
    replies = _t(spark, base, "replies")
    if where is not None:
        replies = replies.filter(where)
    head = F.struct("response.status", "response.content_type")
    heads = replies.withColumn("response", F.when(F.col("response").isNotNull(), head))
    return heads.select("response_id", *cols).distinct()


def _ok():
    return F.col("response.status") == 200


def _requests(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return all_requests(_t(spark, base, "positional_requests"), _t(spark, base, "named_requests"),
                        _t(spark, base, "deliveries"), *cols)


# ---- reply reports ------------------------------------------------------------------


def classify_replies(spark: SparkSession, base: str) -> DataFrame:
    return R.classify_replies(_reply_heads(spark, base, "request_id", "response", "error"))


def failure_log(spark: SparkSession, base: str) -> DataFrame:
    from wiretable.operators.responses import failure_log as dead_letters

    # Only the texts of client errors are in the log, so no other bodies are shuffled.
    body = F.when(F.col("response.status").between(400, 499), F.col("response.body")).alias("body")
    short = F.when(F.col("response").isNotNull(), F.struct("response.status", "response.content_type", body))
    replies = _t(spark, base, "replies").withColumn("response", short)
    classified = R.with_outcome(distinct_replies(replies, "request_id", "response", "error"))
    log = dead_letters(classified, ["response_id", "request_id"])
    path = new_run_dir(spark, "failure_log")
    log.write.parquet(path)
    return spark.read.parquet(path).select(
        "response_id", "request_id", "outcome", "status", "error_kind", "response_text", "message"
    )


def dedupe_replies(spark: SparkSession, base: str) -> DataFrame:
    path = new_run_dir(spark, "dedupe_replies")
    R.dedupe_replies(_replies(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def outcome_counts_by_host(spark: SparkSession, base: str) -> DataFrame:
    return R.outcome_counts_by_host(_reply_heads(spark, base, "url", "response", "error"))


def status_counts_by_day(spark: SparkSession, base: str) -> DataFrame:
    return R.status_counts_by_day(_reply_heads(spark, base, "started_at", "response"))


def latency_quantiles_by_endpoint(spark: SparkSession, base: str) -> DataFrame:
    return R.latency_quantiles_by_endpoint(
        _replies(spark, base, "request_id", "elapsed_ms"), _requests(spark, base, "endpoint_id")
    )


def hourly_error_rate(spark: SparkSession, base: str) -> DataFrame:
    return R.hourly_error_rate(_reply_heads(spark, base, "started_at", "response", "error"))


def top_failing_endpoints(spark: SparkSession, base: str) -> DataFrame:
    return R.top_failing_endpoints(
        _reply_heads(spark, base, "request_id", "response", "error"),
        _requests(spark, base, "endpoint_id"),
        _t(spark, base, "endpoints"),
    )


def distinct_urls_by_host(spark: SparkSession, base: str) -> DataFrame:
    return R.distinct_urls_by_host(_t(spark, base, "replies").select("response_id", "url"))


def approx_distinct_urls_by_host(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_distinct_urls_by_host(_t(spark, base, "replies").select("url"))


def requests_without_reply(spark: SparkSession, base: str) -> DataFrame:
    return R.requests_without_reply(
        _requests(spark, base, "endpoint_id", "submitted_at"), _t(spark, base, "replies")
    )


def orphan_replies(spark: SparkSession, base: str) -> DataFrame:
    return R.orphan_replies(_replies(spark, base, "request_id", "started_at"), _requests(spark, base))


def latest_reply_per_request(spark: SparkSession, base: str) -> DataFrame:
    return R.latest_reply_per_request(
        _reply_heads(spark, base, "request_id", "attempt", "started_at", "response", "error")
    )


def first_success_per_request(spark: SparkSession, base: str) -> DataFrame:
    return R.first_success_per_request(
        _reply_heads(spark, base, "request_id", "attempt", "started_at", "response", where=_ok())
    )


def attempts_until_success(spark: SparkSession, base: str) -> DataFrame:
    return R.attempts_until_success(_reply_heads(spark, base, "request_id", "response"))


def late_replies(spark: SparkSession, base: str, max_lag_seconds: int = 3600) -> DataFrame:
    return R.late_replies(_replies(spark, base, "request_id", "started_at", "stored_at"), max_lag_seconds)


def reconcile_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return R.reconcile_deliveries(
        _t(spark, base, "deliveries"),
        _reply_heads(spark, base, "request_id", "attempt", "started_at", "response"),
    )


def error_message_groups(spark: SparkSession, base: str) -> DataFrame:
    return R.error_message_groups(_replies(spark, base, "error", "started_at"))


def elapsed_outliers(spark: SparkSession, base: str) -> DataFrame:
    return R.elapsed_outliers(
        _replies(spark, base, "request_id", "elapsed_ms"), _requests(spark, base, "endpoint_id")
    )


def endpoint_health_rolling(spark: SparkSession, base: str) -> DataFrame:
    return R.endpoint_health_rolling(
        _reply_heads(spark, base, "request_id", "started_at", "response"), _requests(spark, base, "endpoint_id")
    )


def host_daily_availability(spark: SparkSession, base: str) -> DataFrame:
    return R.host_daily_availability(_reply_heads(spark, base, "url", "started_at", "response"))


def latency_histogram_by_host(spark: SparkSession, base: str) -> DataFrame:
    return R.latency_histogram_by_host(_replies(spark, base, "url", "elapsed_ms"))


def request_load_by_host(spark: SparkSession, base: str) -> DataFrame:
    rows = (
        _t(spark, base, "positional_requests").select("url", F.lit("GET").alias("method"))
        .unionByName(_t(spark, base, "named_requests").select("url", F.lit("GET").alias("method")))
        .unionByName(_t(spark, base, "deliveries").select("url", F.lit("POST").alias("method")))
    )
    return R.request_load_by_host(rows)


def agent_usage(spark: SparkSession, base: str) -> DataFrame:
    return R.agent_usage(_requests(spark, base, "agent_id"), _t(spark, base, "agents"))


def delivery_payload_totals(spark: SparkSession, base: str) -> DataFrame:
    return R.delivery_payload_totals(_t(spark, base, "deliveries"), _t(spark, base, "replies"))


def stale_state_report(spark: SparkSession, base: str, cutoff: datetime = STALE_CUTOFF) -> DataFrame:
    return R.stale_state_report(_t(spark, base, "fetch_state"), _t(spark, base, "replies"), F.lit(cutoff))


# ---- bodies and content -------------------------------------------------------------


def decode_reply_text(spark: SparkSession, base: str) -> DataFrame:
    return C.decode_reply_text(_replies(spark, base, "response"))


def charset_mix(spark: SparkSession, base: str) -> DataFrame:
    return C.charset_mix(_t(spark, base, "replies"))


def body_bytes_by_content_type(spark: SparkSession, base: str) -> DataFrame:
    return C.body_bytes_by_content_type(_t(spark, base, "replies"))


def _get_requests(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "positional_requests").select("request_id", "endpoint_id").unionByName(
        _t(spark, base, "named_requests").select("request_id", "endpoint_id")
    )


def decode_reply_typed(spark: SparkSession, base: str) -> DataFrame:
    return C.decode_reply_typed(
        _replies(spark, base, "request_id", "response", where=_ok()), _get_requests(spark, base),
        _t(spark, base, "endpoints"),
    )


def json_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    return C.json_tag_counts(decode_reply_typed(spark, base))


def schema_drift_fields(spark: SparkSession, base: str) -> DataFrame:
    return C.schema_drift_fields(
        _replies(spark, base, "request_id", "response", "started_at", where=_ok()), _get_requests(spark, base),
        _t(spark, base, "endpoints"),
    )


def decode_error_report(spark: SparkSession, base: str) -> DataFrame:
    return C.decode_error_report(
        _replies(spark, base, "request_id", "response", where=_ok()), _requests(spark, base, "endpoint_id"),
        _t(spark, base, "endpoints"),
    )


def duplicate_bodies(spark: SparkSession, base: str) -> DataFrame:
    return C.duplicate_bodies(_t(spark, base, "replies"))


def changed_content(spark: SparkSession, base: str) -> DataFrame:
    return C.changed_content(_t(spark, base, "replies"))


def content_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return C.content_history(_t(spark, base, "replies"), out_dir or new_run_dir(spark, "content_history"))


def resolve_redirects(spark: SparkSession, base: str) -> DataFrame:
    heads = _t(spark, base, "replies").withColumn("response", F.struct("response.status"))
    replies = distinct_replies(heads, "url", "response", "reply_headers", "started_at")
    return C.resolve_redirects(replies, work_dir=new_run_dir(spark, "resolve_redirects"))


def merge_fetch_state(spark: SparkSession, base: str, state_table: str | None = None) -> DataFrame:
    """Merge the newest replies into the fetch state and put the result in its place.

    ``state_table`` is the folder that keeps the state between runs; the first run starts from
    the table ``fetch_state``. A failed run leaves the state as it was.
    """
    table = state_table or new_run_dir(spark, "merge_fetch_state")
    state = read_current(spark, table)
    merged = C.merge_fetch_state(_t(spark, base, "fetch_state") if state is None else state, _t(spark, base, "replies"))
    return replace_table(merged, table)


def export_decoded_pages(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    path = out_dir or new_run_dir(spark, "export_decoded_pages")
    return C.export_decoded_pages(_replies(spark, base, "url", "response", "started_at", where=_ok()), path)


# ---- request planning ---------------------------------------------------------------


def expand_positional_urls(spark: SparkSession, base: str) -> DataFrame:
    return P.expand_positional_urls(_t(spark, base, "positional_requests"))


def expand_named_urls(spark: SparkSession, base: str) -> DataFrame:
    return P.expand_named_urls(_t(spark, base, "named_requests"))


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    return P.validate_requests(
        _t(spark, base, "positional_requests"), _t(spark, base, "named_requests"), _t(spark, base, "endpoints"),
        out_dir=new_run_dir(spark, "validate_requests"),
    )


def placeholder_mismatch_report(spark: SparkSession, base: str) -> DataFrame:
    return P.placeholder_mismatch_report(_t(spark, base, "positional_requests"), _t(spark, base, "named_requests"))


def distinct_call_plan(spark: SparkSession, base: str) -> DataFrame:
    return P.distinct_call_plan(_t(spark, base, "positional_requests"), _t(spark, base, "named_requests"))


def request_headers(spark: SparkSession, base: str) -> DataFrame:
    return P.request_headers(_t(spark, base, "positional_requests"), _t(spark, base, "agents"), _t(spark, base, "endpoints"))


def redact_request_headers(spark: SparkSession, base: str) -> DataFrame:
    return P.redact_request_headers(
        _t(spark, base, "positional_requests"), _t(spark, base, "agents"), _t(spark, base, "endpoints")
    )


def missing_user_agent_requests(spark: SparkSession, base: str) -> DataFrame:
    return P.missing_user_agent_requests(
        _t(spark, base, "positional_requests"), _t(spark, base, "agents"), _t(spark, base, "endpoints")
    )


def request_bodies(spark: SparkSession, base: str) -> DataFrame:
    return P.request_bodies(_t(spark, base, "deliveries"))


# ---- call jobs (replaying stored replies) ---------------------------------------------


def fetch_positional(spark: SparkSession, base: str) -> DataFrame:
    return J.fetch_positional(
        _t(spark, base, "positional_requests"), _t(spark, base, "replies"), new_run_dir(spark, "fetch_positional")
    )


def fetch_named(spark: SparkSession, base: str) -> DataFrame:
    return J.fetch_named(_t(spark, base, "named_requests"), _t(spark, base, "replies"), new_run_dir(spark, "fetch_named"))


def post_positional(spark: SparkSession, base: str) -> DataFrame:
    return J.post_deliveries(
        _t(spark, base, "deliveries"), _t(spark, base, "replies"), new_run_dir(spark, "post_positional"), True
    )


def post_named(spark: SparkSession, base: str) -> DataFrame:
    return J.post_deliveries(
        _t(spark, base, "deliveries"), _t(spark, base, "replies"), new_run_dir(spark, "post_named"), False
    )


def host_fetch_summary(spark: SparkSession, base: str) -> DataFrame:
    return J.host_fetch_summary(fetch_positional(spark, base))


def refetch_stale(spark: SparkSession, base: str, cutoff: datetime = REFETCH_CUTOFF) -> DataFrame:
    calls = J.due_for_refetch(
        J.positional_calls(_t(spark, base, "positional_requests")), _t(spark, base, "fetch_state"), F.lit(cutoff)
    )
    return J.fetch_get(calls, _t(spark, base, "replies"), new_run_dir(spark, "refetch_stale"))


def retry_transient(spark: SparkSession, base: str) -> DataFrame:
    return J.retry_transient(
        J.positional_calls(_t(spark, base, "positional_requests")), _t(spark, base, "replies"),
        new_run_dir(spark, "retry_transient"),
    )


def rate_limited_fetch(spark: SparkSession, base: str, max_per_host: int = 4) -> DataFrame:
    return J.fetch_positional(
        _t(spark, base, "positional_requests"), _t(spark, base, "replies"), new_run_dir(spark, "rate_limited_fetch"),
        max_per_host=max_per_host,
    )


def fetch_series_typed(spark: SparkSession, base: str) -> DataFrame:
    return J.fetch_series_typed(
        _t(spark, base, "positional_requests"), _t(spark, base, "named_requests"), _t(spark, base, "endpoints"),
        _t(spark, base, "replies"), new_run_dir(spark, "fetch_series_typed"),
    )


# ---- sampling, heavy hitters, similarity, learning -----------------------------------


def sample_replies_by_host(spark: SparkSession, base: str, k: int = 20, seed: int = 7) -> DataFrame:
    from wiretable.plans.approx import sample_replies_by_host as sample

    return sample(_reply_heads(spark, base, "url", "response"), k, seed)


def heavy_hitter_hosts_by_bytes(spark: SparkSession, base: str) -> DataFrame:
    from wiretable.plans.approx import heavy_hitter_hosts_by_bytes as heavy

    return heavy(_t(spark, base, "replies"))


def approx_top_urls(spark: SparkSession, base: str) -> DataFrame:
    from wiretable.plans.approx import approx_top_urls as top

    return top(_replies(spark, base, "url"))


def near_duplicate_pages(spark: SparkSession, base: str) -> DataFrame:
    from wiretable.plans.approx import near_duplicate_pages as near

    return near(_replies(spark, base, "response", where=_ok()), work_dir=new_run_dir(spark, "near_duplicate_pages"))


def soft_error_classifier(spark: SparkSession, base: str) -> DataFrame:
    from wiretable.plans.soft_errors import soft_error_classifier as classify

    return classify(_replies(spark, base, "response", "soft_error", where=_ok()), new_run_dir(spark, "soft_error_classifier"))


def save_binary_bodies(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    from wiretable.plans.exports import save_binary_bodies as save

    return save(_replies(spark, base, "response", where=_ok()), out_dir or new_run_dir(spark, "save_binary_bodies"))
