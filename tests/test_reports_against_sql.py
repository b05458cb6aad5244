"""Each reply report equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import duck, same_rows
from wiretable.plans import reply_reports as R
from wiretable.plans import runs

CASES = {
    "classify_replies": R.CLASSIFY_REPLIES_SQL,
    "outcome_counts_by_host": R.OUTCOME_COUNTS_BY_HOST_SQL,
    "status_counts_by_day": R.STATUS_COUNTS_BY_DAY_SQL,
    "hourly_error_rate": R.HOURLY_ERROR_RATE_SQL,
    "top_failing_endpoints": R.TOP_FAILING_ENDPOINTS_SQL,
    "distinct_urls_by_host": R.DISTINCT_URLS_BY_HOST_SQL,
    "requests_without_reply": R.REQUESTS_WITHOUT_REPLY_SQL,
    "orphan_replies": R.ORPHAN_REPLIES_SQL,
    "latest_reply_per_request": R.LATEST_REPLY_PER_REQUEST_SQL,
    "first_success_per_request": R.FIRST_SUCCESS_PER_REQUEST_SQL,
    "attempts_until_success": R.ATTEMPTS_UNTIL_SUCCESS_SQL,
    "late_replies": R.LATE_REPLIES_SQL,
    "reconcile_deliveries": R.RECONCILE_DELIVERIES_SQL,
    "error_message_groups": R.ERROR_MESSAGE_GROUPS_SQL,
    "host_daily_availability": R.HOST_DAILY_AVAILABILITY_SQL,
    "latency_histogram_by_host": R.LATENCY_HISTOGRAM_BY_HOST_SQL,
    "request_load_by_host": R.REQUEST_LOAD_BY_HOST_SQL,
    "agent_usage": R.AGENT_USAGE_SQL,
    "stale_state_report": R.STALE_STATE_REPORT_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    got = getattr(runs, name)(spark, base)
    cols, expected = duck(base, CASES[name])
    assert [c for c in got.columns] == cols, (got.columns, cols)
    ok, diff = same_rows(got.collect(), expected, cols)
    assert ok, diff
