"""Incremental jobs over a crawl folder: each reads its table as a stream into a fresh
output folder under the session's shared folder and returns the maintained result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.sources.tables import read_extract
from reelstat.sources.workspace import run_dir
from reelstat.streaming import jobs


def comments_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the comment extract into an empty current comment table."""
    store = f"{run_dir(spark, 'comments')}/current"
    return jobs.upsert_comments(store, read_extract(spark, root, "video_comments"))


def comments_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The current comment table maintained from the comment extract as a stream."""
    return jobs.stream_current_comments(spark, root, run_dir(spark, "comments_stream"))


def comment_timeline_stream(spark: SparkSession, root: str) -> DataFrame:
    """The daily comment timeline maintained from the comment extract as a stream."""
    return jobs.stream_comment_timeline(spark, root, run_dir(spark, "timeline_stream"))


def video_history_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest counters per video maintained from the reading log as a stream."""
    return jobs.stream_latest_readings(spark, root, run_dir(spark, "history_stream"))


def crawl_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Crawl outcome totals maintained from the run log as a stream."""
    return jobs.stream_crawl_status(spark, root, run_dir(spark, "crawl_stream"))


def pages_stream_extract_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments extracted from API pages as they land."""
    return jobs.stream_extract_comments(spark, root, run_dir(spark, "pages_stream"))
