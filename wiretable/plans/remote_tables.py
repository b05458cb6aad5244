"""Jobs that bring tables and remote services together: lookups, ranges, changed rows and jobs run there.

As in `live_calls`, each job works in rounds of calls whose replies are written before the next round, and
takes the same `session_factory`, `answers` and `num_partitions`.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretable.functions import outcomes as oc
from wiretable.operators.responses import classify_responses, decode_typed_value, failure_log
from wiretable.plans.live_calls import call_round, save, store_results
from wiretable.sources.versions import read_current, replace_table

#: Microseconds since 1970 at which the years 1 and 10000 begin.
YEAR_1, YEAR_10000 = -62_135_596_800_000_000, 253_402_300_800_000_000
RUNNING, DONE, REFUSED, LOST = "running", "done", "refused", "lost"


def _blocks(size: int) -> tuple[Column, Column]:
    """Partition and block of at most `size` rows, from a column `n` of increasing ids."""
    return F.shiftright("n", 33).alias("part"), F.floor(F.col("n").bitwiseAND((1 << 33) - 1) / size).alias("block")


def look_up(rows: DataFrame, key: str, url: str, record_type: str, record_key: str, out_dir: str, *, max_ids: int = 100, **how) -> DataFrame:
    """Add the record that an API has for each row's `key`, asking once for each value.

    A call asks for at most `max_ids` ids and gets a JSON array of `record_type`, from which unknown ids
    are missing. Returns `rows` with the record's other fields and `known`: whether there is a record,
    NULL if `key` is NULL or the call failed. Failed calls are in the failure table.
    """
    ids = rows.select(F.col(key).alias("id")).filter("id is not null").distinct()
    ids = save(ids.withColumn("n", F.monotonically_increasing_id()), f"{out_dir}/ids")
    calls = ids.groupBy(*_blocks(max_ids)).agg(F.array_sort(F.collect_list("id")).alias("ids"))
    calls = calls.withColumn("url_called", F.concat(F.lit(f"{url}?ids="), F.array_join(F.col("ids").cast("array<string>"), ",")))
    got = classify_responses(call_round(calls, ["part", "block", "ids"], f"{out_dir}/calls", **how))
    got = store_results(decode_typed_value(got, f"array<{record_type}>"), ["part", "block"], out_dir)
    found = got.filter(F.col("outcome") == oc.OK).select(F.explode("ids").alias("id"), "value")
    record = F.filter("value", lambda r: r[record_key] == F.col("id"))
    found = found.select(F.col("id").alias(key), F.try_element_at(record, F.lit(1)).alias("record"))
    fields = [f.name for f in found.schema["record"].dataType if f.name != record_key]
    found = found.select(key, F.col("record").isNotNull().alias("known"), *[F.col("record")[f].alias(f) for f in fields])
    return save(rows.join(found, key, "left"), f"{out_dir}/rows")


def load_by_ranges(spark: SparkSession, url: str, item_type: str, out_dir: str, *, start: int = YEAR_1, end: int = YEAR_10000, parts: int = 8, **how) -> DataFrame:
    """Load all items between two times from an API that refuses ranges holding too many.

    Times are microseconds since 1970. A range refused with a 4xx status is asked for again in `parts`
    parts, down to single microseconds. Those refused alone, and ranges whose calls failed otherwise, are
    in the failure table. Returns a row per item, repeats kept.
    """
    due, n = spark.range(1).select(F.lit(start).cast("long").alias("start"), F.lit(end).cast("long").alias("end")), 0
    too_full = (F.col("outcome") == oc.CLIENT_ERROR) & (F.col("end") - F.col("start") > 1)
    while n == 0 or not due.isEmpty():
        n += 1
        bounds = [F.lit("?from="), F.col("start").cast("string"), F.lit("&to="), F.col("end").cast("string")]
        got = call_round(due.withColumn("url_called", F.concat(F.lit(url), *bounds)), ["start", "end"], f"{out_dir}/calls/round={n}", **how)
        cuts = F.array_distinct(F.array(*[F.col("start") + F.expr(f"(end - start) * {k} div {parts}") for k in range(parts)], F.col("end")))
        due = classify_responses(got).filter(too_full).select(cuts.alias("cuts"))
        due = due.select(F.explode(F.arrays_zip(F.slice("cuts", 1, F.size("cuts") - 1).alias("start"), F.slice("cuts", 2, F.size("cuts")).alias("end"))).alias("part")).select("part.*")
    replies = classify_responses(spark.read.schema(got.schema).parquet(f"{out_dir}/calls")).filter(~too_full)
    stored = store_results(decode_typed_value(replies, f"array<{item_type}>"), ["start", "end"], out_dir)
    return save(stored.filter(F.col("outcome") == oc.OK).select(F.explode("value").alias("item")).select("item.*"), f"{out_dir}/items")


def run_remote_jobs(items: DataFrame, key: str, url: str, result_type: str, out_dir: str, *, pause: float = 5.0, **how) -> DataFrame:
    """Have a service process each row's `body`, wait until its job has ended, and collect the result.

    `POST <url>/<key>` starts a job and names its URL as `job`. That URL is asked every `pause` seconds
    for the `state`; once this is `done` it names the URL of the `result`, which is fetched in the same
    round, so no job waits for slower ones. Job URLs are stored in `out_dir` before waiting: called again
    with the same folder, this goes on with the jobs started before and submits nothing.

    Returns `key`, `state`, `polls` and the result's fields. `state` is `refused` if no job was started
    and `lost` if the service no longer knows a job; a poll without a usable answer is repeated. All that
    aren't done are in the failure table, as are results that couldn't be fetched.
    """
    spark, run = items.sparkSession, f"{out_dir}/{uuid.uuid4().hex}"
    jobs = read_current(spark, f"{out_dir}/jobs")
    if jobs is None:
        calls = items.select(key, "body", F.lit("POST").alias("method"), F.concat(F.lit(f"{url}/"), F.col(key).cast("string")).alias("url_called"))
        started = decode_typed_value(classify_responses(call_round(calls, [key], f"{run}/submitted", **how)), "struct<job:string>")
        jobs = replace_table(started.select(key, F.col("value.job").alias("job")), f"{out_dir}/jobs")
    due, polls = jobs.filter("job is not null").select(key, F.col("job").alias("url_called"), F.lit(0).alias("polls")), 0
    while polls == 0 or not due.isEmpty():
        time.sleep(pause if polls else 0)
        got = decode_typed_value(classify_responses(call_round(due, [key, "url_called", "polls"], f"{run}/polls/{polls}", **how)), "struct<state:string,result:string>")
        polls += 1
        state = F.when(F.col("outcome") == oc.CLIENT_ERROR, LOST).otherwise(F.coalesce("value.state", F.lit(RUNNING)))
        seen = got.select(key, "url_called", F.lit(polls).alias("polls"), state.alias("state"), F.col("value.result").alias("result"))
        due = seen.filter(F.col("state") == RUNNING).select(key, "url_called", "polls")
        finished = seen.filter(F.col("state") == DONE).select(key, F.col("result").alias("url_called"))
        results = decode_typed_value(classify_responses(call_round(finished, [key], f"{run}/results/{polls}", **how)), result_type)
        ended = seen.filter(F.col("state") != RUNNING).select(key, "state", "polls")
        ended = ended.join(results.select(key, "status", "error_kind", "value"), key, "left")
        ended.write.parquet(f"{run}/ended/round={polls}")
    refused = jobs.filter("job is null").select(key, F.lit(REFUSED).alias("state"), F.lit(0).alias("polls"))
    stored = spark.read.schema(ended.schema).parquet(f"{run}/ended").unionByName(refused, allowMissingColumns=True)
    stored = save(stored, f"{run}/rows")
    stored.filter((F.col("state") != DONE) | F.col("value").isNull()).drop("value").write.parquet(f"{run}/failures")
    return stored.select(key, "state", "polls", "value.*")


def sync_table(rows: DataFrame, key: str, url: str, out_dir: str, *, page_rows: int = 1000, **how) -> DataFrame:
    """Bring a service's copy of a table up to date, sending only the rows that it lacks or holds otherwise.

    `GET <url>?after=K` gives the records with the smallest keys above K, `page_rows` at a time, and `POST
    <url>/<key>` stores one. `key` is a unique whole number. The copy is read from many keys at once, one
    for every `page_rows` rows. Returns `key`, `action` (`insert`, `update` or `none`), and `status` and
    `outcome` of the POST. If a part of the copy can't be read, its rows aren't sent: their `action` is
    NULL and their `outcome` an error. Failed calls are in the failure tables of both steps.
    """
    spark = rows.sparkSession
    sorted_rows = rows.repartitionByRange(key).sortWithinPartitions(key).withColumn("n", F.monotonically_increasing_id())
    own = save(sorted_rows.select(*_blocks(page_rows), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), f"{out_dir}/rows")
    place = ["part", "block"]
    blocks = own.groupBy(*place).agg(F.min(F.col("row")[key]).alias("low"), F.max(F.col("row")[key]).alias("high"))
    due, n = blocks.withColumn("after", F.col("low") - 1), 0
    while n == 0 or not due.isEmpty():
        n += 1
        calls = due.withColumn("url_called", F.concat(F.lit(f"{url}?after="), F.col("after").cast("string")))
        got = classify_responses(call_round(calls, [*place, "low", "high", "after"], f"{out_dir}/pages/round={n}", **how))
        pages = save(decode_typed_value(got, f"array<{own.schema['row'].dataType.simpleString()}>"), f"{out_dir}/copy/round={n}")
        last = F.array_max(F.transform("value", lambda r: r[key]))
        due = pages.select(*place, "low", "high", last.alias("last"), "after").filter("last > after and last < high")
        due = due.select(*place, "low", "high", F.col("last").alias("after"))
    pages = spark.read.schema(pages.schema).parquet(f"{out_dir}/copy")
    failure_log(pages, [*place, "after"]).write.parquet(f"{out_dir}/unread")
    unread = pages.filter(F.col("outcome") != oc.OK).select(*place, F.lit(True).alias("unread")).distinct()
    # A page may reach into the next block, which reads these records itself.
    copy = pages.select("low", "high", F.explode("value").alias("held")).filter(F.col("held")[key].between(F.col("low"), F.col("high")))
    copy = copy.select(F.col("held")[key].alias(key), "held")
    compared = own.join(unread, place, "left").withColumn(key, F.col("row")[key]).join(copy, key, "left")
    same = F.lit(True)
    for c in rows.columns:
        same = same & F.col("row")[c].eqNullSafe(F.col("held")[c])
    action = F.when(F.col("unread"), None).when(F.col("held").isNull(), "insert").when(~same, "update").otherwise("none")
    compared = save(compared.select(key, action.alias("action"), "row"), f"{out_dir}/compared")
    changed = compared.filter(F.col("action") != "none").select(
        key,
        F.lit("POST").alias("method"),
        F.concat(F.lit(f"{url}/"), F.col(key).cast("string")).alias("url_called"),
        F.create_map(F.lit("content-type"), F.array(F.lit("application/json"))).alias("headers"),
        F.encode(F.to_json("row", {"ignoreNullFields": "false"}), "UTF-8").alias("body"),
    )
    sent = store_results(classify_responses(call_round(changed, [key], f"{out_dir}/calls", **how)), [key], out_dir)
    outcome = F.when(F.col("action").isNull(), oc.ERROR).otherwise(F.col("outcome"))
    return save(compared.join(sent, key, "left").select(key, "action", "status", outcome.alias("outcome")), f"{out_dir}/results")
