"""History jobs: type-2 snapshots, the counter-reading log and the crawl run log.

Jobs that store state take the folder to keep it in; the ``(spark, root)`` forms start a
fresh store under the session's shared folder, seeded with the stored tables of ``root``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.casts import lenient_timestamp
from reelstat.operators import audience, crawl, growth, history, upkeep
from reelstat.plans.layers import DEFAULT_AS_OF, Layers
from reelstat.sources import logs, versioned
from reelstat.sources.tables import CRAWL_LOG_SCHEMA, VIDEO_HISTORY_SCHEMA, read_table, table_path
from reelstat.sources.version_history import VersionHistory
from reelstat.sources.workspace import run_dir

# The as-of moment of the point-in-time view and the window of the trending report.
SNAPSHOT_AS_OF = dt.datetime(2025, 12, 15)
TRENDING_WINDOW = (dt.datetime(2025, 12, 25), dt.datetime(2026, 1, 1))


def video_versions(path: str) -> VersionHistory:
    """The type-2 table of videos at ``path``."""
    return VersionHistory(path, "video_id", history.VIDEO_TRACKED)


def playlist_versions(path: str) -> VersionHistory:
    """The type-2 table of playlists at ``path``."""
    return VersionHistory(path, "playlist_id", history.PLAYLIST_TRACKED)


def snapshot_videos(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge today's distinct videos into the stored video history."""
    versions = video_versions(f"{run_dir(spark, 'snapshot_videos')}/snp_video")
    versions.start_from(spark, table_path(root, "snp_video"))
    versions.merge(Layers(spark, root, as_of).distinct_videos, as_of)
    return versions.read(spark)


def snapshot_by_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 comment history: a version whenever a comment's update time advances."""
    typed = Layers(spark, root).bronze_comments.select(
        "comment_id", "comment_text", "like_count", "reply_count",
        lenient_timestamp("updated_at").alias("updated_at"))
    empty = spark.createDataFrame([], "comment_id string, comment_text string, like_count bigint, "
                                      "reply_count bigint, updated_at timestamp_ntz, scd_id string, "
                                      "valid_from timestamp_ntz, valid_to timestamp_ntz")
    return history.snapshot_by_timestamp(empty, typed, "comment_id", "updated_at",
                                         ["like_count", "reply_count", "comment_text"],
                                         ["like_count", "reply_count"])


def snapshot_current(spark: SparkSession, root: str) -> DataFrame:
    """The open version of every video in the stored history."""
    cols = ["video_id", "video_title", "video_desc", "video_published_at", "view_count", "like_count",
            "comment_count", "duration_seconds", "scd_id", "valid_from"]
    return history.current_versions(read_table(spark, root, "snp_video"), cols)


def snapshot_as_of(spark: SparkSession, root: str, t: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Every video as the stored history knew it at ``t``."""
    cols = ["video_id", "video_title", "view_count", "like_count", "comment_count", "duration_seconds",
            "scd_id", "valid_from", "valid_to"]
    return history.versions_as_of(read_table(spark, root, "snp_video"), t, cols)


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """What moved between consecutive stored versions of each video."""
    return history.version_changes(read_table(spark, root, "snp_video"))


def snapshot_replay(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 counter history rebuilt from the reading log."""
    return history.replay_counter_history(read_table(spark, root, "video_history"))


def video_history_log(path: str, base: str | None = None) -> logs.Log:
    """The counter-reading log at ``path``, which may go on from the table ``base``."""
    return logs.Log(path, VIDEO_HISTORY_SCHEMA, "history_id", "snapshot_at", base)


def crawl_run_log(path: str, base: str | None = None) -> logs.Log:
    """The crawl run log at ``path``, which may go on from the table ``base``."""
    return logs.Log(path, CRAWL_LOG_SCHEMA, "crawl_id", "last_crawl_at", base)


def video_history_append(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append one reading per video to the stored reading log; return what was appended."""
    work = run_dir(spark, "video_history")
    log = video_history_log(f"{work}/video_history", table_path(root, "video_history"))
    return log.append(history.history_readings(Layers(spark, root).bronze_video_stats, as_of), as_of, work)


def crawl_log(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run-log rows of today's crawl, appended to the stored run log."""
    lay = Layers(spark, root, as_of)
    membership = audience.channel_membership(lay.raw("playlist_items"), lay.raw("playlists"))
    with_stats = membership.join(lay.raw("video_stats").select("video_id").distinct(), "video_id", "left_semi") \
        .withColumn("stats_rows", F.lit(1))
    rows = history.crawl_log_rows(lay.raw("channels"), with_stats, lay.raw("video_comments"), as_of)
    work = run_dir(spark, "crawl_log")
    crawl_run_log(f"{work}/crawl_metadata", table_path(root, "crawl_metadata")).append(rows, as_of, work)
    return rows


def last_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Latest crawl time per entity type and entity."""
    return history.last_crawl(read_table(spark, root, "crawl_metadata"))


def stale_entities(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Entities without a successful crawl in the last two days."""
    return history.stale_entities(read_table(spark, root, "crawl_metadata"), as_of)


def crawl_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily crawl outcomes per entity type."""
    return history.crawl_health(read_table(spark, root, "crawl_metadata"))


def video_daily_growth(spark: SparkSession, root: str) -> DataFrame:
    """Daily counter growth of every video."""
    return growth.video_daily_growth(read_table(spark, root, "video_history"))


def trending_videos(spark: SparkSession, root: str) -> DataFrame:
    """The 20 videos that gained most views over the last week of readings."""
    start, end = TRENDING_WINDOW
    return growth.trending_videos(read_table(spark, root, "video_history"), start, end)


def channel_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Daily views and view growth per channel."""
    lay = Layers(spark, root)
    membership = audience.channel_membership(lay.raw("playlist_items"), lay.raw("playlists"))
    return growth.channel_daily_views(growth.video_daily_growth(lay.table("video_history")), membership)


def video_engagement_decay(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily view and comment gain by content type and age of the video."""
    lay = Layers(spark, root)
    return growth.engagement_decay(growth.video_daily_growth(lay.table("video_history")), lay.distinct_videos)


def playlist_growth(spark: SparkSession, root: str) -> DataFrame:
    """Entries added per playlist and day, and each playlist's size to date."""
    return growth.playlist_growth(Layers(spark, root).bronze_playlist_items)


def view_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a video's views jumped or fell far outside its usual gain."""
    return growth.view_anomalies(video_daily_growth(spark, root))


def title_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Views per day before and after every title change."""
    return growth.title_change_impact(read_table(spark, root, "snp_video"), read_table(spark, root, "video_history"))


def first_week_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Views after seven days, ranked among the channel's latest ten videos."""
    lay = Layers(spark, root)
    membership = audience.channel_membership(lay.raw("playlist_items"), lay.raw("playlists"))
    return growth.first_week_ranking(lay.table("video_history"), lay.bronze_video_stats, membership)


def removed_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos that are private or deleted now, as they were last seen."""
    lay = Layers(spark, root)
    return history.removed_videos(lay.table("snp_video"), lay.raw("video_stats"), lay.raw("playlist_items"))


def crawl_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every outage of the crawler, with its retries, recovery and how much else was down."""
    return crawl.crawl_outages(read_table(spark, root, "crawl_attempts"))


def snapshot_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored video history; readers switch to the repaired one when it is complete."""
    repaired = upkeep.repaired_versions(read_table(spark, root, "snp_video"))
    return spark.read.parquet(versioned.commit(repaired, f"{run_dir(spark, 'snapshot_repair')}/snp_video"))


def compact_video_history(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Thin out the stored counter log; readers switch to the smaller one when it is complete."""
    compacted = upkeep.compacted_readings(read_table(spark, root, "video_history"), as_of)
    return spark.read.parquet(versioned.commit(compacted, f"{run_dir(spark, 'compact_history')}/video_history"))
