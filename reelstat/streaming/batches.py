"""Exactly-once micro-batch output and stream sources over stored tables.

Every micro-batch writes its output to ``<root>/batch=<id>``. A folder counts once its
write has committed (Spark leaves ``_SUCCESS``); a batch re-executed after a restart finds
its committed folder and writes nothing, and an abandoned attempt is never read. With the
stream's checkpoint recording which batches ran, the union of committed batch folders holds
each input row's contribution exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstat.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    fs, p = _fs(spark, root)
    out: dict[int, str] = {}
    if not fs.exists(p):
        return out
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        head, _, _ = name.partition("-")
        if name.startswith("batch=") and head[6:].isdigit() and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.setdefault(int(head[6:]), f"{root.rstrip('/')}/{name}")
    return out


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output unless that batch already committed its output."""
    spark = df.sparkSession
    if batch_id in _committed(spark, root):
        return
    # A fresh folder per attempt: an abandoned attempt of this batch is left as it is.
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex}")


def last_batch(spark: SparkSession, root: str) -> int:
    """The highest committed batch ID under ``root``, or -1."""
    return max(_committed(spark, root), default=-1)


def read_batches(spark: SparkSession, root: str, schema: str, after: int = -1) -> DataFrame:
    """The union of the committed batch outputs with IDs above ``after`` (empty with ``schema``)."""
    paths = [p for b, p in sorted(_committed(spark, root).items()) if b > after]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def stream_source(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet dataset: a folder of files, or a single file."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # The file source watches folders; a one-character glob names just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def table_stream(spark: SparkSession, root: str, name: str, schema: str, max_files: int | None = None):
    return stream_source(spark, table_path(root, name), schema, max_files)


def run_to_end(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop; resumable from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
