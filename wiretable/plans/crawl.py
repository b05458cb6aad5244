"""Crawling a table of pages by id and summarising what came back per host."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretable.functions import outcomes as oc
from wiretable.functions.urls import authority_of
from wiretable.operators.fetch import request_struct, send_requests
from wiretable.operators.responses import classify_responses, decode_text_value

DEFAULT_USER_AGENT = "wiretable/1.0"


def page_calls(pages: DataFrame, user_agent: str = DEFAULT_USER_AGENT, carry: tuple[str, ...] = ()) -> DataFrame:
    """One GET per page: ``https://{host}/pages/{page_id}`` with a User-Agent header.

    The host (with any port, case kept) comes from the page's stored URL; pages are
    identified by id, so equal URLs still make separate calls.
    """
    host = authority_of("url")
    url_sent = F.when(host.isNotNull(), F.concat(F.lit("https://"), host, F.lit("/pages/"), F.col("page_id").cast("string")))
    headers = F.create_map(F.lit("User-Agent"), F.array(F.lit(user_agent)))
    return pages.select("page_id", host.alias("host"), url_sent.alias("url_sent"), headers.alias("headers"), *carry)


def crawl_pages_by_host(
    pages: DataFrame,
    out_dir: str,
    *,
    session_factory: Callable[[], object],
    recorded: Column | None = None,
    user_agent: str = DEFAULT_USER_AGENT,
    num_partitions: int | None = None,
) -> DataFrame:
    """GET every page, store the replies, and count per host requests, ok replies and
    characters of text returned.

    Calls go out round-robin over ``num_partitions`` tasks, one session per task; the
    reply table is written under ``out_dir`` before the summary is computed from it.
    ``recorded`` (a column over ``pages``) replays stored replies instead of calling.
    """
    if recorded is not None:
        pages = pages.withColumn("recorded", recorded)
    calls = page_calls(pages, user_agent, carry=("recorded",) if recorded is not None else ())
    fetched = send_requests(
        calls,
        request_struct(F.lit("GET"), F.col("url_sent"), F.col("headers")),
        keys=["page_id", "host"],
        session_factory=session_factory,
        recorded=F.col("recorded") if recorded is not None else None,
        num_partitions=num_partitions,
        follow_redirects=False if recorded is not None else None,
    )
    replies = decode_text_value(classify_responses(fetched))
    path = os.path.join(out_dir, "replies")
    replies.write.parquet(path)
    stored = pages.sparkSession.read.parquet(path)
    ok = F.col("outcome") == oc.OK
    return stored.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(ok, 1)).alias("n_ok"),
        F.coalesce(F.sum(F.when(ok, F.coalesce(F.char_length("value"), F.lit(0)))), F.lit(0)).cast("bigint").alias("ok_chars"),
    )
