"""Reports over stored replies: outcomes, statuses, timing, hosts and retries.

All of them read the reply table with exact copies counted once and are plain Spark
aggregations, joins and windows, so Catalyst prunes the columns they do not use and
pushes their filters into the Parquet scan. Grouping by host, whose hottest value can
carry a large share of rows, relies on map-side partial aggregation, so no task ever
holds a whole host's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretable.functions import outcomes as oc
from wiretable.functions.urls import host_of

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def status_col() -> Column:
    return F.col("response.status")


def with_outcome(replies: DataFrame) -> DataFrame:
    """Append ``status``, ``outcome`` and ``error_kind`` to reply rows."""
    status = status_col()
    return replies.withColumns(
        {"status": status, "outcome": oc.outcome(status), "error_kind": oc.error_kind(status, F.col("error.kind"))}
    )


def classify_replies(replies: DataFrame) -> DataFrame:
    return with_outcome(replies).select("response_id", "request_id", "status", "outcome", "error_kind")


def dedupe_replies(replies: DataFrame) -> DataFrame:
    return replies.select(
        "response_id", "request_id", "attempt", "method", "url",
        status_col().alias("status"), "started_at", "stored_at",
    )


def outcome_counts_by_host(replies: DataFrame) -> DataFrame:
    counts = with_outcome(replies).groupBy(host_of("url").alias("host"), "outcome").agg(F.count(F.lit(1)).alias("n"))
    per_host = Window.partitionBy("host")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_host))


def status_counts_by_day(replies: DataFrame) -> DataFrame:
    return replies.groupBy(utc_day("started_at").alias("day"), status_col().alias("status")).agg(
        F.count(F.lit(1)).alias("n")
    )


def hourly_error_rate(replies: DataFrame) -> DataFrame:
    r = with_outcome(replies)
    return (
        r.groupBy(utc_hour("started_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("outcome") == oc.ERROR, 1)).alias("n_error"),
            F.count(F.when(F.col("outcome") == oc.CLIENT_ERROR, 1)).alias("n_client_error"),
        )
        .withColumn("error_rate", F.col("n_error") / F.col("n"))
    )


def with_endpoint(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Inner-join replies to their request's ``endpoint_id``; unknown or NULL ones drop."""
    ids = requests.filter(F.col("endpoint_id").isNotNull()).select("request_id", "endpoint_id")
    return replies.join(ids, "request_id", "inner")


def latency_quantiles_by_endpoint(replies: DataFrame, requests: DataFrame) -> DataFrame:
    timed = with_endpoint(replies.filter(F.col("elapsed_ms").isNotNull()), requests)
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], 10000)
    return timed.groupBy("endpoint_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "endpoint_id",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def top_failing_endpoints(replies: DataFrame, requests: DataFrame, endpoints: DataFrame, k: int = 10) -> DataFrame:
    r = with_outcome(with_endpoint(replies, requests))
    per = r.groupBy("endpoint_id").agg(
        F.count(F.when(F.col("outcome") != oc.OK, 1)).alias("n_failed"), F.count(F.lit(1)).alias("n_total")
    )
    ranked = per.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_failed").desc(), F.col("endpoint_id").asc()))
    ).filter(F.col("rank") <= k)
    return ranked.join(endpoints.select("endpoint_id", "host"), "endpoint_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "endpoint_id", "host", "n_failed", "n_total"
    )


def distinct_urls_by_host(replies: DataFrame) -> DataFrame:
    return (
        replies.filter(F.col("url").isNotNull())
        .groupBy(host_of("url").alias("host"))
        .agg(F.count_distinct("url").alias("n_urls"), F.count_distinct("response_id").alias("n_replies"))
    )


def approx_distinct_urls_by_host(replies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per host: one pass, fixed memory per host, mergeable partials."""
    return (
        replies.filter(F.col("url").isNotNull())
        .groupBy(host_of("url").alias("host"))
        .agg(F.approx_count_distinct("url", rsd).alias("approx_urls"))
    )


def requests_without_reply(requests: DataFrame, replies: DataFrame) -> DataFrame:
    answered = replies.select("request_id")
    return requests.join(answered, "request_id", "left_anti").select("request_id", "source", "endpoint_id", "submitted_at")


def orphan_replies(replies: DataFrame, requests: DataFrame) -> DataFrame:
    return replies.join(requests.select("request_id"), "request_id", "left_anti").select(
        "response_id", "request_id", "started_at"
    )


def latest_reply_per_request(replies: DataFrame) -> DataFrame:
    r = with_outcome(replies)
    last = F.max(F.struct("attempt", "started_at", "response_id", "status", "outcome"))
    return r.groupBy("request_id").agg(last.alias("last"), F.count(F.lit(1)).alias("n_attempts")).select(
        "request_id", "last.response_id", "last.attempt", "last.status", "last.outcome", "n_attempts"
    )


def first_success_per_request(replies: DataFrame) -> DataFrame:
    ok = replies.filter(status_col() == 200)
    first = F.min(F.struct("attempt", "started_at", "response_id"))
    return ok.groupBy("request_id").agg(first.alias("f")).select(
        "request_id", "f.response_id", "f.attempt", "f.started_at"
    )


def attempts_until_success(replies: DataFrame) -> DataFrame:
    per = replies.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.coalesce(F.max(status_col() == 200), F.lit(False)).alias("succeeded")
    )
    return per.groupBy("n_attempts", "succeeded").agg(F.count(F.lit(1)).alias("n_requests"))


def late_replies(replies: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    lag_micros = F.unix_micros("stored_at") - F.unix_micros("started_at")
    return replies.filter(lag_micros > F.lit(max_lag_seconds * 1_000_000)).select(
        "response_id", "request_id", "started_at", "stored_at",
        F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def reconcile_deliveries(deliveries: DataFrame, replies: DataFrame) -> DataFrame:
    status = status_col()
    per = replies.groupBy(F.col("request_id").alias("delivery_id")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(status == 200).alias("any_ok"),
        F.max((status >= 201) & (status <= 299)).alias("any_2xx"),
        F.max(F.struct("attempt", "started_at", "response_id", status.alias("status"))).alias("last"),
    )
    joined = deliveries.select("delivery_id").join(per, "delivery_id", "left")
    state = (
        F.when(F.col("n_attempts").isNull(), F.lit("unsent"))
        .when(F.coalesce(F.col("any_ok"), F.lit(False)), F.lit("ok"))
        .when(F.coalesce(F.col("any_2xx"), F.lit(False)), F.lit("accepted_non_200"))
        .otherwise(F.lit("failed"))
    )
    return joined.select(
        "delivery_id",
        state.alias("state"),
        F.coalesce(F.col("n_attempts"), F.lit(0)).cast("bigint").alias("n_attempts"),
        F.col("last.status").alias("last_status"),
    )


def error_message_groups(replies: DataFrame) -> DataFrame:
    pattern = F.regexp_replace(F.trim(F.lower(F.col("error.message"))), r"[0-9]+", "#")
    return (
        replies.filter(F.col("error").isNotNull())
        .groupBy(F.col("error.kind").alias("kind"), pattern.alias("pattern"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"))
    )


def elapsed_outliers(replies: DataFrame, requests: DataFrame, z: float = 3.0) -> DataFrame:
    """Calls slower than mean + z standard deviations of their endpoint.

    Statistics are aggregated per endpoint first (map-side partials), then joined back,
    so a busy endpoint is never gathered into one task as a window would.
    """
    timed = with_endpoint(replies.filter(F.col("elapsed_ms").isNotNull()), requests)
    stats = timed.groupBy("endpoint_id").agg(
        F.avg("elapsed_ms").alias("mean"), F.stddev_pop("elapsed_ms").alias("sd")
    )
    return (
        timed.join(stats, "endpoint_id")
        .filter((F.col("sd") > 0) & (F.col("elapsed_ms") > F.col("mean") + F.lit(z) * F.col("sd")))
        .select("response_id", "endpoint_id", "elapsed_ms", ((F.col("elapsed_ms") - F.col("mean")) / F.col("sd")).alias("z"))
    )


def endpoint_health_rolling(replies: DataFrame, requests: DataFrame, days: int = 7) -> DataFrame:
    daily = (
        with_endpoint(replies, requests)
        .groupBy("endpoint_id", utc_day("started_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(status_col() == 200, 1)).alias("n_ok"))
        .withColumn("dn", F.unix_date("day"))
    )
    w = Window.partitionBy("endpoint_id").orderBy("dn").rangeBetween(-(days - 1), 0)
    return daily.select(
        "endpoint_id",
        "day",
        F.sum("n").over(w).alias("n_7d"),
        F.sum("n_ok").over(w).alias("n_ok_7d"),
    ).withColumn("ok_rate_7d", F.col("n_ok_7d") / F.col("n_7d"))


def host_daily_availability(replies: DataFrame) -> DataFrame:
    status = status_col()
    return (
        replies.filter(F.col("url").isNotNull())
        .groupBy(host_of("url").alias("host"), utc_day("started_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(status.isNotNull(), 1)).alias("n_answered"),
            F.count(F.when(status == 200, 1)).alias("n_ok"),
        )
        .withColumn("answered_rate", F.col("n_answered") / F.col("n"))
        .withColumn("ok_rate", F.col("n_ok") / F.col("n"))
    )


def power_of_two_floor(x: Column) -> Column:
    """Largest power of two not above ``x`` (1 for 0 and 1), exact for any int."""
    guess = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(x, F.lit(1))))).cast("bigint")
    fixed = F.when(guess * 2 <= x, guess * 2).when(guess > x, F.floor(guess / 2)).otherwise(guess)
    return F.when(x <= 1, F.lit(1).cast("bigint")).otherwise(fixed)


def latency_histogram_by_host(replies: DataFrame) -> DataFrame:
    rows = replies.filter(F.col("url").isNotNull() & F.col("elapsed_ms").isNotNull())
    return rows.groupBy(
        host_of("url").alias("host"), power_of_two_floor(F.col("elapsed_ms")).cast("int").alias("bucket_ms")
    ).agg(F.count(F.lit(1)).alias("n"))


def request_load_by_host(requests: DataFrame) -> DataFrame:
    """``requests`` holds ``url`` and ``method`` of every planned call."""
    per = requests.groupBy(host_of("url").alias("host")).agg(
        F.count(F.when(F.col("method") == "GET", 1)).alias("n_get"),
        F.count(F.when(F.col("method") == "POST", 1)).alias("n_post"),
    )
    total = requests.agg(F.count(F.when(F.col("method").isin("GET", "POST"), 1))).scalar()
    return per.withColumn("n_total", F.col("n_get") + F.col("n_post")).withColumn("share", F.col("n_total") / total)


def agent_usage(requests: DataFrame, agents: DataFrame) -> DataFrame:
    counts = requests.groupBy("agent_id").agg(F.count(F.lit(1)).alias("n_requests"))
    return counts.join(agents.select("agent_id", F.trim("user_agent").alias("user_agent")), "agent_id", "left").select(
        "agent_id", "user_agent", "n_requests"
    )


def delivery_payload_totals(deliveries: DataFrame, replies: DataFrame) -> DataFrame:
    acked = replies.filter(status_col() == 200).select(F.col("request_id").alias("delivery_id"))
    paid = deliveries.filter(F.col("payload").isNotNull()).join(acked, "delivery_id", "left_semi")
    qty = F.aggregate(
        F.coalesce(F.col("payload.lines"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, line: acc + F.coalesce(line["qty"].cast("bigint"), F.lit(0).cast("bigint")),
    )
    return paid.groupBy(F.upper(F.trim("payload.currency")).alias("currency")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.sum("payload.amount").alias("total_amount"),
        F.sum(F.greatest(F.size("payload.lines"), F.lit(0))).cast("bigint").alias("n_lines"),
        F.sum(qty).cast("bigint").alias("total_qty"),
    )


def stale_state_report(fetch_state: DataFrame, replies: DataFrame, cutoff: Column) -> DataFrame:
    refreshed = replies.filter(F.col("url").isNotNull() & (F.col("started_at") >= cutoff)).select("url").distinct()
    stale = fetch_state.filter(F.col("last_fetched_at") < cutoff).join(refreshed, "url", "left_anti")
    days = F.floor((F.unix_micros(cutoff) - F.unix_micros("last_fetched_at")) / F.lit(_MICROS_PER_DAY))
    return stale.select("url", "last_fetched_at", "last_status", days.cast("int").alias("days_stale"))


# Reference SQL (DuckDB, tables as views under their names) stating what each report
# returns; the tests compare the Spark plans with them.
_DISTINCT_REPLIES = "(SELECT DISTINCT ON (response_id) * FROM replies)"
_HOST = "CASE WHEN url LIKE '%://%' THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END"
_OUTCOME = """CASE WHEN response.status IS NULL THEN 'error' WHEN response.status = 200 THEN 'ok'
 WHEN response.status BETWEEN 400 AND 499 THEN 'client_error' WHEN response.status >= 500 THEN 'error'
 ELSE 'non_200' END"""
_ERROR_KIND = """CASE WHEN response.status IS NULL THEN coalesce(error.kind, 'transport')
 WHEN response.status >= 500 THEN 'server' END"""

CLASSIFY_REPLIES_SQL = f"""
SELECT response_id, request_id, response.status AS status, {_OUTCOME} AS outcome, {_ERROR_KIND} AS error_kind
FROM {_DISTINCT_REPLIES} r"""

OUTCOME_COUNTS_BY_HOST_SQL = f"""
WITH c AS (SELECT {_HOST} AS host, {_OUTCOME} AS outcome, count(*) AS n FROM {_DISTINCT_REPLIES} r GROUP BY ALL)
SELECT host, outcome, n, n / sum(n) OVER (PARTITION BY host) AS share FROM c"""

STATUS_COUNTS_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, response.status AS status, count(*) AS n
FROM {_DISTINCT_REPLIES} r GROUP BY ALL"""

HOURLY_ERROR_RATE_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', started_at))) AS hour, count(*) AS n,
       count(*) FILTER (WHERE {_OUTCOME} = 'error') AS n_error,
       count(*) FILTER (WHERE {_OUTCOME} = 'client_error') AS n_client_error,
       count(*) FILTER (WHERE {_OUTCOME} = 'error') / count(*) AS error_rate
FROM {_DISTINCT_REPLIES} r GROUP BY 1"""

_REQUEST_ENDPOINTS = """(SELECT request_id, endpoint_id FROM positional_requests
  UNION ALL SELECT request_id, endpoint_id FROM named_requests
  UNION ALL SELECT delivery_id, endpoint_id FROM deliveries)"""

TOP_FAILING_ENDPOINTS_SQL = f"""
WITH per AS (
  SELECT q.endpoint_id, count(*) FILTER (WHERE {_OUTCOME} <> 'ok') AS n_failed, count(*) AS n_total
  FROM {_DISTINCT_REPLIES} r JOIN {_REQUEST_ENDPOINTS} q USING (request_id)
  WHERE q.endpoint_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_failed DESC, endpoint_id) AS rank FROM per)
SELECT CAST(rank AS INT) AS rank, ranked.endpoint_id, e.host, n_failed, n_total
FROM ranked LEFT JOIN endpoints e USING (endpoint_id) WHERE rank <= 10"""

DISTINCT_URLS_BY_HOST_SQL = f"""
SELECT {_HOST} AS host, count(DISTINCT url) AS n_urls, count(DISTINCT response_id) AS n_replies
FROM replies WHERE url IS NOT NULL GROUP BY 1"""

REQUESTS_WITHOUT_REPLY_SQL = """
WITH q AS (SELECT request_id, 'positional' AS source, endpoint_id, submitted_at FROM positional_requests
  UNION ALL SELECT request_id, 'named', endpoint_id, submitted_at FROM named_requests
  UNION ALL SELECT delivery_id, 'delivery', endpoint_id, submitted_at FROM deliveries)
SELECT * FROM q WHERE request_id NOT IN (SELECT request_id FROM replies)"""

ORPHAN_REPLIES_SQL = f"""
SELECT response_id, request_id, started_at FROM {_DISTINCT_REPLIES} r
WHERE request_id NOT IN (SELECT request_id FROM {_REQUEST_ENDPOINTS})"""

LATEST_REPLY_PER_REQUEST_SQL = f"""
SELECT request_id, arg_max(response_id, (attempt, started_at, response_id)) AS response_id,
       max(attempt) AS attempt, arg_max_null(response.status, (attempt, started_at, response_id)) AS status,
       arg_max_null({_OUTCOME}, (attempt, started_at, response_id)) AS outcome, count(*) AS n_attempts
FROM {_DISTINCT_REPLIES} r GROUP BY 1"""

FIRST_SUCCESS_PER_REQUEST_SQL = f"""
SELECT request_id, arg_min(response_id, (attempt, started_at, response_id)) AS response_id,
       min(attempt) AS attempt, arg_min(started_at, (attempt, started_at, response_id)) AS started_at
FROM {_DISTINCT_REPLIES} r WHERE response.status = 200 GROUP BY 1"""

ATTEMPTS_UNTIL_SUCCESS_SQL = f"""
WITH per AS (SELECT request_id, count(*) AS n_attempts, coalesce(bool_or(response.status = 200), false) AS succeeded
             FROM {_DISTINCT_REPLIES} r GROUP BY 1)
SELECT n_attempts, succeeded, count(*) AS n_requests FROM per GROUP BY ALL"""

LATE_REPLIES_SQL = f"""
SELECT response_id, request_id, started_at, stored_at,
       CAST(floor((epoch_us(stored_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM {_DISTINCT_REPLIES} r WHERE epoch_us(stored_at) - epoch_us(started_at) > 3600000000"""

RECONCILE_DELIVERIES_SQL = f"""
WITH per AS (
  SELECT request_id AS delivery_id, count(*) AS n_attempts, bool_or(response.status = 200) AS any_ok,
         bool_or(response.status BETWEEN 201 AND 299) AS any_2xx,
         arg_max_null(response.status, (attempt, started_at, response_id)) AS last_status
  FROM {_DISTINCT_REPLIES} r GROUP BY 1)
SELECT d.delivery_id,
       CASE WHEN per.n_attempts IS NULL THEN 'unsent' WHEN any_ok THEN 'ok'
            WHEN any_2xx THEN 'accepted_non_200' ELSE 'failed' END AS state,
       coalesce(per.n_attempts, 0) AS n_attempts, per.last_status
FROM deliveries d LEFT JOIN per USING (delivery_id)"""

ERROR_MESSAGE_GROUPS_SQL = f"""
SELECT error.kind AS kind, regexp_replace(trim(lower(error.message)), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS n, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM {_DISTINCT_REPLIES} r WHERE error IS NOT NULL GROUP BY ALL"""

HOST_DAILY_AVAILABILITY_SQL = f"""
SELECT {_HOST} AS host, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS n,
       count(response.status) AS n_answered, count(*) FILTER (WHERE response.status = 200) AS n_ok,
       count(response.status) / count(*) AS answered_rate,
       count(*) FILTER (WHERE response.status = 200) / count(*) AS ok_rate
FROM {_DISTINCT_REPLIES} r WHERE url IS NOT NULL GROUP BY ALL"""

LATENCY_HISTOGRAM_BY_HOST_SQL = f"""
SELECT {_HOST} AS host,
       CAST(CASE WHEN elapsed_ms <= 1 THEN 1 ELSE pow(2, floor(log2(elapsed_ms))) END AS INT) AS bucket_ms,
       count(*) AS n
FROM {_DISTINCT_REPLIES} r WHERE url IS NOT NULL AND elapsed_ms IS NOT NULL GROUP BY ALL"""

REQUEST_LOAD_BY_HOST_SQL = f"""
WITH q AS (SELECT url, 'GET' AS method FROM positional_requests UNION ALL SELECT url, 'GET' FROM named_requests
           UNION ALL SELECT url, 'POST' FROM deliveries),
per AS (SELECT {_HOST} AS host, count(*) FILTER (WHERE method = 'GET') AS n_get,
               count(*) FILTER (WHERE method = 'POST') AS n_post FROM q GROUP BY 1)
SELECT host, n_get, n_post, n_get + n_post AS n_total, (n_get + n_post) / sum(n_get + n_post) OVER () AS share FROM per"""

AGENT_USAGE_SQL = """
WITH q AS (SELECT agent_id FROM positional_requests UNION ALL SELECT agent_id FROM named_requests
           UNION ALL SELECT agent_id FROM deliveries)
SELECT q.agent_id, trim(a.user_agent) AS user_agent, count(*) AS n_requests
FROM q LEFT JOIN agents a USING (agent_id) GROUP BY ALL"""

STALE_STATE_REPORT_SQL = """
SELECT url, last_fetched_at, last_status,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(last_fetched_at)) / 86400000000) AS INT) AS days_stale
FROM fetch_state s
WHERE last_fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM replies r WHERE r.url = s.url AND r.started_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00')"""
