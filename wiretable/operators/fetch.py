"""The call stage: send one HTTP request per row from executors.

Rows cross into Python once, as Arrow batches through ``mapInArrow``; each task opens its
client sessions, makes its calls and closes the sessions when its partition is done. Replies
are passed on as soon as they fill a batch of their own, so a task never holds many bodies. A
bad row never fails the task: every exception becomes an ``error`` struct on that row,
so the stage returns exactly one row per input row.

Catalyst cannot see through this stage, so callers filter and project before it: only
the key columns and the request struct travel into Python.
"""

from __future__ import annotations

import queue
import threading
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wiretable.functions import outcomes as oc
from wiretable.functions.urls import host_of

REQUEST_TYPE = T.StructType(
    [
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("headers", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("body", T.BinaryType()),
    ]
)
RESPONSE_TYPE = T.StructType(
    [
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)
ERROR_TYPE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("message", T.StringType())])
HEADERS_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))

# What a recorded reply looks like when a job is replayed instead of sent.
RECORDED_TYPE = T.StructType(
    [
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("reply_headers", HEADERS_TYPE),
    ]
)

FETCH_FIELDS = [
    T.StructField("response", RESPONSE_TYPE),
    T.StructField("reply_headers", HEADERS_TYPE),
    T.StructField("error", ERROR_TYPE),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
]

_RECORDED = "__recorded"
_REQUEST = "__request"
_TIMEOUT = "__timeout"
_GROUP = "__group"
_PARTITION = "__partition"

#: Replies are passed on when they hold so many bytes, or are so many.
REPLY_BYTES = 32 << 20
REPLY_ROWS = 10_000
#: With a cap per host, a task makes so many calls at once, unread results included.
CALLS_AT_ONCE = 512
#: Requests that wait for their host may take so many bytes of a task before it reads no more of them.
WAITING_BYTES = 64 << 20


def request_struct(method: Column, url: Column, headers: Column | None = None, body: Column | None = None) -> Column:
    """Bundle the parts of a call into the request struct the call stage reads."""
    return F.struct(
        method.cast("string").alias("method"),
        url.cast("string").alias("url"),
        (headers if headers is not None else F.lit(None)).cast(HEADERS_TYPE).alias("headers"),
        (body if body is not None else F.lit(None)).cast("binary").alias("body"),
    )


def _wire_headers(headers: dict | list | None) -> dict[str, str]:
    """Header names lower-cased; values of one name (any case) joined with ', '."""
    merged: dict[str, list[str]] = {}
    if not headers:
        return {}
    items = headers.items() if isinstance(headers, dict) else headers
    for name, values in sorted(items, key=lambda kv: kv[0]):
        if name is None:
            continue
        kept = [v.strip() for v in (values or []) if v is not None and v.strip() != ""]
        if kept:
            merged.setdefault(name.lower(), []).extend(kept)
    return {k: ", ".join(v) for k, v in merged.items()}


def _call(session, request: dict | None, recorded, staged: bool, timeout: float, follow_redirects: bool | None):
    """One exchange; returns (response, reply_headers, error, started_at, elapsed_ms)."""
    started = datetime.now(timezone.utc)
    if request is None or request.get("url") is None:
        return None, None, {"kind": oc.REQUEST, "message": "no URL could be built"}, started, None
    method = (request.get("method") or "GET").upper()
    follow = (method == "GET") if follow_redirects is None else follow_redirects
    t0 = time.monotonic()
    try:
        import requests

        if staged:
            session.stage(recorded)
        body = request.get("body")
        resp = session.request(
            method,
            request["url"],
            headers=_wire_headers(request.get("headers")),
            data=body if method != "GET" else None,
            timeout=timeout,
            allow_redirects=follow,
        )
        elapsed = int((time.monotonic() - t0) * 1000)
        reply_headers = [(k, [v]) for k, v in resp.headers.items()]
        response = {
            "status": int(resp.status_code),
            "content_type": resp.headers.get("content-type"),
            "body": bytes(resp.content or b""),
        }
        return response, reply_headers, None, started, elapsed
    except Exception as exc:
        kind = oc.TRANSPORT
        try:
            import requests

            if isinstance(exc, (requests.exceptions.InvalidURL, requests.exceptions.MissingSchema,
                                requests.exceptions.InvalidSchema, requests.exceptions.InvalidHeader)):
                kind = oc.REQUEST
        except ImportError:
            pass
        return None, None, {"kind": kind, "message": f"{type(exc).__name__}: {exc}"}, started, None
    finally:
        cookies = getattr(session, "cookies", None)
        if cookies is not None:
            cookies.clear()


def _arrow_type(field: T.StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)


def _side_by_side(calls: Iterator[tuple], call: Callable, new_session: Callable) -> Iterator[tuple]:
    """Make the calls of one group in turn and those of different groups at once.

    ``calls`` are triples of group, size in bytes and row. Results come in the order in which
    calls end. Rows of a slow group wait in memory while those of other groups are read and
    called; only ``WAITING_BYTES`` of waiting rows stop the reading.
    """
    waiting: dict[str, deque] = {}
    idle: list = []
    done: queue.SimpleQueue = queue.SimpleQueue()
    lock = threading.Lock()
    room = threading.Semaphore(CALLS_AT_ONCE)

    def run_group(group: str) -> None:
        try:
            with lock:
                session = idle.pop() if idle else None
            session = session or new_session()
            while True:
                room.acquire()
                with lock:
                    if not waiting[group]:
                        del waiting[group]
                        idle.append(session)
                        room.release()
                        return
                    size, row = waiting[group].popleft()
                done.put((size, call(session, row)))
        except Exception as exc:
            done.put((0, exc))

    def next_result() -> tuple[int, tuple]:
        size, result = done.get()
        room.release()
        if isinstance(result, Exception):
            raise result
        return size, result

    with ThreadPoolExecutor(max_workers=CALLS_AT_ONCE) as pool:
        try:
            ahead = held = 0
            for group, size, row in calls:
                while ahead and (held + size > WAITING_BYTES or not done.empty()):
                    ended, result = next_result()
                    ahead, held = ahead - 1, held - ended
                    yield result
                with lock:
                    starts = group not in waiting
                    waiting.setdefault(group, deque()).append((size, row))
                if starts:
                    pool.submit(run_group, group)
                ahead, held = ahead + 1, held + size
            for _ in range(ahead):
                yield next_result()[1]
        finally:
            # After a failure or an early end, threads find nothing more to call and room to stop.
            with lock:
                for rows in waiting.values():
                    rows.clear()
            room.release(CALLS_AT_ONCE)


def _deal_groups(calls: DataFrame, n: int) -> DataFrame:
    """Keep each group in one partition, and large groups out of the partitions of others.

    A group with more than an ``n``-th of all calls gets a partition of its own; there are
    fewer than ``n`` of these. They come last, so they don't take the cores of the others.
    """
    least = calls.count() / n
    large = [r[0] for r in calls.groupBy(_GROUP).count().filter(F.col("count") > least).select(_GROUP).collect()]
    own = calls.sparkSession.createDataFrame([(g, n + k) for k, g in enumerate(large)], f"{_GROUP} string, {_PARTITION} int")
    shared = F.pmod(F.hash(_GROUP), F.lit(n))
    dealt = calls.join(F.broadcast(own), _GROUP, "left").withColumn(_PARTITION, F.coalesce(_PARTITION, shared))
    return dealt.repartitionById(n + len(large), F.col(_PARTITION)).drop(_PARTITION)


def send_requests(
    df: DataFrame,
    request: Column,
    *,
    keys: list[str],
    session_factory: Callable[[], object],
    recorded: Column | None = None,
    num_partitions: int | None = None,
    max_per_host: int | None = None,
    timeout: float | Column = 30.0,
    follow_redirects: bool | None = None,
) -> DataFrame:
    """Make one call per row of ``df`` and return ``keys`` plus the fetch columns.

    ``session_factory`` builds one client per task (a ``requests.Session`` or any object
    with ``request``/``close``); it must be picklable. ``recorded`` replays stored replies
    instead of sending: its value per row is handed to the session's ``stage`` before the
    call. ``num_partitions`` spreads the calls round-robin, which also caps concurrent
    calls at that number. ``max_per_host`` caps calls in flight to any one host across the
    cluster: each host's rows land in at most that many groups, each group is called in
    sequence by one thread, and groups of other hosts run on their own threads. Groups with
    many calls get tasks of their own, for which the calls are counted first. ``timeout`` is
    in seconds, for all calls or as a column for each.

    The result is lazy: every action on it calls again, and so does a sort, whose
    sampling pass is an action of its own. Write it out (as the call jobs do) before
    using it more than once.
    """
    wait = timeout if isinstance(timeout, Column) else F.lit(timeout)
    cols = [F.col(k) for k in keys] + [request.alias(_REQUEST), wait.cast("double").alias(_TIMEOUT)]
    staged = recorded is not None
    if staged:
        cols.append(recorded.cast(RECORDED_TYPE).alias(_RECORDED))
    if max_per_host is not None:
        salt = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(max_per_host))
        cols.append(F.concat_ws("\u0000", F.coalesce(host_of(request["url"]), F.lit("")), salt.cast("string")).alias(_GROUP))
    calls = df.select(*cols)
    if max_per_host is not None:
        n = num_partitions or calls.sparkSession.sparkContext.defaultParallelism
        calls = _deal_groups(calls, n)
    elif num_partitions is not None:
        calls = calls.repartition(num_partitions)

    key_fields = [calls.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + FETCH_FIELDS)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f)) for f in out_schema.fields])
    threaded = max_per_host is not None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            columns = [batch.column(c) for c in (*keys, _REQUEST, _TIMEOUT, *([_RECORDED] if staged else []))]
            size = batch.nbytes // max(batch.num_rows, 1)
            for i in range(batch.num_rows):
                row = [c[i].as_py() for c in columns]
                yield batch.column(_GROUP)[i].as_py() if threaded else None, size, row

    def call(session, row: list) -> tuple:
        request_, wait, rec = row[len(keys)], row[len(keys) + 1], row[-1] if staged else None
        return (*row[: len(keys)], *_call(session, request_, rec, staged, wait, follow_redirects))

    def to_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, type=f.type) for values, f in zip(zip(*results), arrow_schema)], schema=arrow_schema
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sessions: list = []

        def new_session():
            s = session_factory()
            sessions.append(s)
            return s

        try:
            if threaded:
                results = _side_by_side(rows(batches), call, new_session)
            else:
                main = new_session()
                results = (call(main, row) for *_, row in rows(batches))
            held, size = [], 0
            for result in results:
                held.append(result)
                response = result[len(keys)]
                size += len(response["body"]) if response else 0
                if size >= REPLY_BYTES or len(held) >= REPLY_ROWS:
                    yield to_batch(held)
                    held, size = [], 0
            if held:
                yield to_batch(held)
        finally:
            for s in sessions:
                try:
                    s.close()
                except Exception:
                    pass

    return calls.mapInArrow(run, out_schema)


def default_session_factory():
    """A plain ``requests.Session``; redirects, TLS and pooling as requests does them."""
    import requests

    return requests.Session()
