"""Reading the request and reply tables with their declared schemas."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_HEADERS = "map<string,array<string>>"

# Declared schemas of the tables the jobs read; streaming reads need them up front.
SCHEMAS = {
    "endpoints": (
        "endpoint_id bigint, host string, method string, url_template string, var_mode string, "
        f"response_type string, body_kind string, default_headers {_HEADERS}, timeout_ms int, active boolean"
    ),
    "agents": "agent_id bigint, user_agent string, accept_language string, is_browser boolean, note string",
    "positional_requests": (
        f"request_id bigint, endpoint_id bigint, url string, args array<string>, headers {_HEADERS}, "
        "agent_id bigint, submitted_at timestamp"
    ),
    "named_requests": (
        f"request_id bigint, endpoint_id bigint, url string, params map<string,string>, headers {_HEADERS}, "
        "agent_id bigint, submitted_at timestamp"
    ),
    "deliveries": (
        "delivery_id bigint, endpoint_id bigint, url string, args array<string>, params map<string,string>, "
        f"headers {_HEADERS}, agent_id bigint, body_text string, "
        "payload struct<ref:string,amount:double,currency:string,lines:array<struct<sku:string,qty:int>>,note:string>, "
        "body_bytes binary, idempotency_key string, submitted_at timestamp"
    ),
    "replies": (
        "response_id bigint, request_id bigint, attempt int, method string, url string, "
        "response struct<status:int,content_type:string,body:binary>, error struct<kind:string,message:string>, "
        f"reply_headers {_HEADERS}, started_at timestamp, elapsed_ms int, stored_at timestamp, soft_error tinyint"
    ),
    "fetch_state": (
        "url string, endpoint_id bigint, last_status int, etag string, body_md5 string, "
        "last_fetched_at timestamp, fetch_count int"
    ),
    "pages": "page_id bigint, url string, html string",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``, with the declared schema when there is one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def distinct_replies(replies: DataFrame, *columns: str) -> DataFrame:
    """One row per ``response_id``: rows stored twice are exact copies.

    Pass the columns a query needs so only those are shuffled.
    """
    if columns:
        keep = list(dict.fromkeys(("response_id",) + columns))
        replies = replies.select(*keep)
    return replies.dropDuplicates(["response_id"])


def all_requests(positional: DataFrame, named: DataFrame, deliveries: DataFrame, *columns: str) -> DataFrame:
    """The three request tables as one: ``request_id``, ``source`` and the given columns."""
    cols = list(columns)
    return (
        positional.select("request_id", F.lit("positional").alias("source"), *cols)
        .unionByName(named.select("request_id", F.lit("named").alias("source"), *cols))
        .unionByName(deliveries.select(F.col("delivery_id").alias("request_id"), F.lit("delivery").alias("source"), *cols))
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without one (a test
    or a laptop run) gets a fresh temporary folder; a cluster must name a folder every
    executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wiretable-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work root for one run of ``job``."""
    return os.path.join(work_root(spark), "wiretable", job, uuid.uuid4().hex)
