"""Outcome classes of an HTTP exchange.

Success means exactly status 200, not any 2xx: a 201 or 204 is ``non_200`` even though
the server acted. 400-499 is ``client_error``; 500 and above is ``error`` of kind
``server``; a missing reply is ``error`` with the stored kind or ``transport``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
NON_200 = "non_200"
CLIENT_ERROR = "client_error"
ERROR = "error"

# Error kinds, in order of precedence: a request that could not be built is never sent;
# a reply that never arrived has no status; only a 200 can fail to decode.
REQUEST = "request"
TRANSPORT = "transport"
SERVER = "server"
DECODE = "decode"


def outcome(status: Column) -> Column:
    return (
        F.when(status.isNull(), F.lit(ERROR))
        .when(status == 200, F.lit(OK))
        .when((status >= 400) & (status <= 499), F.lit(CLIENT_ERROR))
        .when(status >= 500, F.lit(ERROR))
        .otherwise(F.lit(NON_200))
    )


def error_kind(status: Column, stored_kind: Column | None = None) -> Column:
    """Kind of an ``error`` outcome; NULL for every other outcome."""
    missing = F.lit(TRANSPORT) if stored_kind is None else F.coalesce(stored_kind, F.lit(TRANSPORT))
    return F.when(status.isNull(), missing).when(status >= 500, F.lit(SERVER))


def is_transient(status: Column, kind: Column) -> Column:
    """Worth retrying: no reply, a server error or 429 Too Many Requests."""
    return kind.isin(TRANSPORT, SERVER) | (F.coalesce(status, F.lit(0)) == 429)
