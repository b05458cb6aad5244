"""Tables that a job writes on its way, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkingTables:
    """Writes intermediate results below `spark.checkpoint.dir` and reads them back.

    Each job has a folder of its own. What follows reads the written files, so a lost executor
    costs only its running tasks. The files stay until the checkpoint folder is cleaned.
    """

    def __init__(self, spark: SparkSession, name: str):
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self.written = 0

    def save(self, df: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
