"""Replaying stored replies instead of calling the network.

A replay answers each call with a reply recorded earlier (for example the ``replies``
table of a previous run), so a job can be rerun deterministically, backfilled or tested
without touching the servers. The recorded reply travels on the row itself, joined by a
key before the call stage, so the replay scales like any join and never gathers replies
on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretable.operators.fetch import RECORDED_TYPE


class RecordedResponse:
    """The parts of a ``requests.Response`` the call stage reads."""

    def __init__(self, recorded: dict):
        headers: dict[str, str] = {}
        for name, values in (recorded.get("reply_headers") or []):
            if name is not None and values:
                headers[name.lower()] = ", ".join(v for v in values if v is not None)
        if recorded.get("content_type") is not None:
            headers["content-type"] = recorded["content_type"]
        self.status_code = recorded["status"]
        self.headers = headers
        self.content = recorded.get("body") or b""


class ReplaySession:
    """A client session that answers from the reply staged for each call.

    A call with no recorded reply (or one whose status is NULL) fails as a connection
    error, as a silent server would. ``sent`` keeps what each call carried (method, url,
    headers, body size) so callers can audit the wire format.
    """

    def __init__(self, keep_sent: bool = False):
        self._pending = None
        self.cookies = None
        self.keep_sent = keep_sent
        self.sent: list[tuple] = []

    def stage(self, recorded: dict | None) -> None:
        self._pending = recorded

    def request(self, method, url, headers=None, data=None, timeout=None, allow_redirects=True):
        recorded, self._pending = self._pending, None
        if self.keep_sent:
            self.sent.append((method, url, dict(headers or {}), None if data is None else len(data)))
        if recorded is None or recorded.get("status") is None:
            raise ConnectionError("no reply recorded for this call")
        return RecordedResponse(recorded)

    def close(self) -> None:
        self._pending = None


def recorded_replies(replies: DataFrame, attempt: Column | int = 1, key: str = "request_id") -> DataFrame:
    """One recorded reply per request: the stored reply of the given attempt.

    Copies of a stored reply are identical, so the reply with the largest
    ``response_id`` stands for the attempt. A NULL response stays NULL (no reply).
    """
    attempt_col = attempt if isinstance(attempt, Column) else F.lit(attempt)
    rec = F.when(
        F.col("response").isNotNull(),
        F.struct(
            F.col("response.status").alias("status"),
            F.col("response.content_type").alias("content_type"),
            F.col("response.body").alias("body"),
            F.col("reply_headers").alias("reply_headers"),
        ),
    ).cast(RECORDED_TYPE)
    return (
        replies.filter(F.col("attempt") == attempt_col)
        .groupBy(F.col("request_id").alias(key))
        .agg(F.max_by(rec, F.col("response_id")).alias("recorded"))
    )
