"""The fetch state as a table that each merge replaces as a whole."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from wiretable.plans import runs
from wiretable.sources.versions import current_version, read_current, replace_table


def test_next_merge_starts_from_the_last_result(spark, data_dir):
    folder, table = f"{data_dir}/odd", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    first = {r.url: r for r in runs.merge_fetch_state(spark, folder, table).collect()}
    second = {r.url: r for r in runs.merge_fetch_state(spark, folder, table).collect()}
    assert current_version(spark, table)[0] == 2
    old = {r.url: r.fetch_count for r in spark.read.parquet(f"{folder}/fetch_state.parquet").collect()}
    assert set(first) == set(second)
    for url, row in second.items():
        # The same replies again add to the counts and change nothing else.
        assert row.fetch_count - first[url].fetch_count == first[url].fetch_count - old.get(url, 0)
        assert (row.etag, row.body_md5, row.last_fetched_at) == (first[url].etag, first[url].body_md5, first[url].last_fetched_at)


def test_failed_write_leaves_the_old_version(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/numbers"
    assert read_current(spark, table) is None
    replace_table(spark.range(5), table)
    with pytest.raises(Exception, match="made up to fail"):
        replace_table(spark.range(9).select(F.raise_error(F.lit("made up to fail")).cast("long").alias("id")), table)
    assert read_current(spark, table).count() == 5
    replace_table(read_current(spark, table).filter("id > 2"), table)
    assert sorted(r.id for r in read_current(spark, table).collect()) == [3, 4]
