"""Tables that are replaced as a whole, with every version kept apart.

A new version is written to a folder of its own. Only when it is complete does a row in the table's
log name it as the current one. A job that fails leaves readers the version before, and a reader that
has begun keeps the files it reads. One writer at a time may replace a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "version long, folder string"


def current_version(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Number and folder of the current version; None if the table was never written."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{table}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    found = log.agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
    return (found["version"], found["folder"]) if found else None


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version; None if the table was never written."""
    found = current_version(spark, table)
    return spark.read.parquet(f"{table}/{found[1]}") if found else None


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Write `df`, which may read the current version, and make it the current one."""
    spark = df.sparkSession
    last = current_version(spark, table)
    folder = f"data-{uuid.uuid4().hex}"
    df.write.parquet(f"{table}/{folder}")
    entry = spark.range(1).select(F.lit(last[0] + 1 if last else 1).cast("long").alias("version"), F.lit(folder).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(f"{table}/log")
    return spark.read.schema(df.schema).parquet(f"{table}/{folder}")
