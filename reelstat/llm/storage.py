"""Tables and files that operators write between their steps, in the folder all executors share.

Tasks write files through ``pyarrow.fs``, so the shared folder may be a mounted disk or an
object store. A task names its files afresh at each attempt and returns the names; only names
that reach the stored manifest count, so files of lost attempts are never read.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from reelstat.sources.workspace import run_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: cuts its lineage, and gives Spark its measured size for joins."""
    path = f"{run_dir(spark, name)}/{name}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def task_each(files: DataFrame) -> DataFrame:
    """A stored table of files with a partition for each row, which adaptive execution leaves apart."""
    return files.repartition(max(1, files.count()))


def file_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files that tasks write."""
    folder = run_dir(spark, name)
    store, path = opened(folder)
    store.create_dir(path)
    return folder


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the path within it."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if "://" not in folder else folder)
    return fs.LocalFileSystem(), folder
