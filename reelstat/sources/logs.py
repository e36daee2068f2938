"""Append-only logs (counter readings, crawl run log) stored as Parquet folders, one for each date.

All rows of an append share one time, and it is part of their IDs. So an append only has to look at
the rows stored for that time to find out which of its own are new: it reads one date. It stages
the new rows in a folder of its own and then appends them. A rerun or a restart after a stop finds
its IDs stored and appends nothing, so the log never holds a row twice. A log may go on from a table
that exists already, which stays where it is and is only read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.casts import timestamp_literal

DATE = "log_date"  # the folders' partition column


@dataclass(frozen=True)
class Log:
    """Where a log lies and what its rows are: ``key`` identifies a row, ``time`` is when it was made."""

    path: str
    schema: str
    key: str
    time: str
    base: str | None = None  # Parquet table with the log's earlier rows

    def _parts(self, spark: SparkSession) -> list[DataFrame]:
        parts = [spark.read.parquet(self.base)] if self.base else []
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            parts.append(spark.read.schema(f"{self.schema}, {DATE} date").parquet(self.path))
        return parts

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of the log."""
        rows = spark.createDataFrame([], self.schema)
        for part in self._parts(spark):
            rows = rows.unionByName(part.select(*rows.columns))
        return rows

    def stored_keys(self, spark: SparkSession, at: dt.datetime) -> DataFrame:
        """Keys of the rows made at ``at``; of the log's folders, only that date's is read."""
        keys = spark.createDataFrame([], self.schema).select(self.key)
        for part in self._parts(spark):
            dated = part.where(F.col(DATE) == F.lit(at.date())) if DATE in part.columns else part
            keys = keys.unionByName(dated.where(F.col(self.time) == timestamp_literal(at)).select(self.key))
        return keys

    def append(self, rows: DataFrame, at: dt.datetime, staging_root: str) -> DataFrame:
        """Append those of ``rows``, all made at ``at``, whose key is not stored yet; return them."""
        spark = rows.sparkSession
        staging = f"{staging_root.rstrip('/')}/append-{uuid.uuid4().hex}"
        rows.join(self.stored_keys(spark, at), self.key, "left_anti").write.mode("errorifexists").parquet(staging)
        staged = spark.read.parquet(staging)
        staged.withColumn(DATE, F.lit(at.date())).write.mode("append").partitionBy(DATE).parquet(self.path)
        return staged
