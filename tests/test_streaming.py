"""Streaming jobs give the batch results whatever the batching, and survive a restart."""

import tempfile

from compare import assert_same, duckdb_over

from reelstat.plans import ingest_sql as isql
from reelstat.streaming import jobs


def _landing(spark, root, name, files):
    """The table split into several files, so the stream sees several micro-batches."""
    folder = tempfile.mkdtemp(prefix="landing-")
    spark.read.parquet(f"{root}/{name}.parquet").repartition(files).write.mode("append") \
        .parquet(f"{folder}/{name}.parquet")
    return folder


def test_comment_table_in_many_batches_equals_batch_upsert(spark, odd):
    landing = _landing(spark, odd, "video_comments", 5)
    out = tempfile.mkdtemp(prefix="stream-")
    got = jobs.stream_current_comments(spark, landing, out, max_files=1)
    assert_same(got, duckdb_over(odd), isql.COMMENTS_UPSERT_SQL)
    # A restart over the same checkpoint finds nothing new and changes nothing.
    again = jobs.stream_current_comments(spark, landing, out, max_files=1)
    assert_same(again, duckdb_over(odd), isql.COMMENTS_UPSERT_SQL)


def test_timeline_in_many_batches_equals_batch_timeline(spark, odd):
    landing = _landing(spark, odd, "video_comments", 4)
    out = tempfile.mkdtemp(prefix="stream-")
    jobs.stream_comment_timeline(spark, landing, out, max_files=1)
    got = jobs.stream_comment_timeline(spark, landing, out, max_files=1)
    assert_same(got, duckdb_over(odd), isql.COMMENT_TIMELINE_STREAM_SQL)


def test_latest_readings_and_crawl_status_in_many_batches(spark, odd):
    history = _landing(spark, odd, "video_history", 4)
    got = jobs.stream_latest_readings(spark, history, tempfile.mkdtemp(prefix="stream-"), max_files=1)
    assert_same(got, duckdb_over(odd), isql.VIDEO_HISTORY_STREAM_LATEST_SQL)
    log = _landing(spark, odd, "crawl_metadata", 3)
    got = jobs.stream_crawl_status(spark, log, tempfile.mkdtemp(prefix="stream-"), max_files=1)
    assert_same(got, duckdb_over(odd), isql.CRAWL_STATUS_STREAM_SQL)


def test_comment_streams_apply_late_rows_after_a_restart(spark, odd):
    from pyspark.sql import functions as F

    landing = tempfile.mkdtemp(prefix="landing-")
    comments = spark.read.parquet(f"{odd}/video_comments.parquet")
    early = F.coalesce(F.col("published_at"), F.lit("")) < "2025-06"
    table_out, timeline_out = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-")
    comments.where(early).write.mode("append").parquet(f"{landing}/video_comments.parquet")
    jobs.stream_current_comments(spark, landing, table_out)
    jobs.stream_comment_timeline(spark, landing, timeline_out)
    # The rest arrives later, older rows included; both jobs resume from their checkpoints.
    comments.where(~early).write.mode("append").parquet(f"{landing}/video_comments.parquet")
    con = duckdb_over(odd)
    assert_same(jobs.stream_current_comments(spark, landing, table_out), con, isql.COMMENTS_UPSERT_SQL)
    assert_same(jobs.stream_comment_timeline(spark, landing, timeline_out), con, isql.COMMENT_TIMELINE_STREAM_SQL)


def test_files_that_land_while_a_job_runs_count_in_all_columns_or_none(spark, odd, monkeypatch):
    landing = _landing(spark, odd, "crawl_metadata", 2)
    run, late = jobs.run_to_end, spark.createDataFrame([("late", "videos", "late", None, 1, "LATE", None, None)], jobs.CRAWL_LOG_SCHEMA)

    def run_then_land(*args):
        run(*args)
        late.write.mode("append").parquet(f"{landing}/crawl_metadata.parquet")

    monkeypatch.setattr(jobs, "run_to_end", run_then_land)
    out = tempfile.mkdtemp(prefix="stream-")
    assert_same(jobs.stream_crawl_status(spark, landing, out), duckdb_over(odd), isql.CRAWL_STATUS_STREAM_SQL)
    assert [(r.runs, r.entities) for r in jobs.stream_crawl_status(spark, landing, out).where("status = 'LATE'").collect()] == [(1, 1)]
