"""Tables stored as numbered versions, for replacing a table while others read it.

A Parquet folder cannot be overwritten while a job is reading it, and an overwrite that
dies half way leaves a broken table. Here every write goes to a new folder
``<root>/v=<n>``; the write is committed when Spark's output committer leaves its
``_SUCCESS`` marker, and readers always open the highest committed version. A failed or
interrupted write is never read, and rerunning it simply commits another version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _listing(spark: SparkSession, root: str, committed: bool) -> list[tuple[int, str, str]]:
    # (number, run marker, folder name) of the version folders under root.
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        number, _, marker = name[len(_PREFIX):].partition("_")
        if status.isDirectory() and name.startswith(_PREFIX) and number.isdigit():
            if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append((int(number), marker, name))
    return sorted(out)


def _versions(spark: SparkSession, root: str, committed: bool) -> list[int]:
    return [n for n, _, _ in _listing(spark, root, committed)]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return _versions(spark, root, committed=True)


def current_path(spark: SparkSession, root: str) -> str | None:
    listing = _listing(spark, root, committed=True)
    return f"{root.rstrip('/')}/{listing[-1][2]}" if listing else None


def current_marker(spark: SparkSession, root: str) -> str | None:
    """The run marker of the latest committed version ('' when it has none), None without versions."""
    listing = _listing(spark, root, committed=True)
    return listing[-1][1] if listing else None


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The latest committed version, or an empty frame of ``schema`` (None without one)."""
    path = current_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema) if schema else None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def next_version_path(spark: SparkSession, root: str, marker: str = "") -> str:
    """Folder for the next version, numbered past every folder, committed or not, so an
    abandoned attempt is left untouched."""
    versions = _versions(spark, root, committed=False)
    suffix = f"_{marker}" if marker else ""
    return f"{root.rstrip('/')}/{_PREFIX}{(versions[-1] + 1 if versions else 1):06d}{suffix}"


def commit_once(df: DataFrame, root: str, marker: str, partition_by: list[str] | None = None) -> str:
    """Commit ``df`` as a version tagged ``marker`` unless the latest version has this tag.

    Used by jobs that must be restartable: a restart of the same run reuses its committed
    output instead of writing it again. If another run has committed since, ``df`` becomes the
    latest version, so the returned folder is always the one that readers open.
    """
    spark = df.sparkSession
    return committed_by(spark, root, marker) or _write(df, next_version_path(spark, root, marker), partition_by)


def committed_by(spark: SparkSession, root: str, marker: str) -> str | None:
    """The latest committed version if it is tagged ``marker``."""
    return current_path(spark, root) if current_marker(spark, root) == marker else None


def commit(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version and return its path; readers switch once it is committed."""
    return _write(df, next_version_path(df.sparkSession, root), partition_by)


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> str:
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(path)
    return path
