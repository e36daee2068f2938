"""File and catalog jobs: CSV extracts and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.sources import seeds
from reelstat.sources.tables import read_extract, table_path
from reelstat.sources.workspace import run_dir


def write_seed(spark: SparkSession, root: str) -> DataFrame:
    """Write the video statistics extract as quoted CSV and read the written files back."""
    folder = f"{run_dir(spark, 'seeds')}/video_stats"
    seeds.write_seed(read_extract(spark, root, "video_stats"), folder)
    return seeds.read_seed(spark, folder, "video_stats")


def publish(spark: SparkSession, root: str, namespace: str = "published", kind: str = "table") -> DataFrame:
    """Publish the raw playlists as ``playlists_raw``, stored or as a view of the extract, and read it back by name."""
    if kind == "view":
        return seeds.publish(seeds.parquet_query(table_path(root, "playlists")), "playlists_raw", namespace, kind)
    return seeds.publish(read_extract(spark, root, "playlists"), "playlists_raw", namespace, kind, run_dir(spark, "publish"))
