"""Audience, channel and approximate reports over a crawl folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.text import DEFAULT_LEXICON, Lexicon, lexicon
from reelstat.operators import audience, checks, comments, crawl, silver
from reelstat.plans.layers import DEFAULT_AS_OF, Layers
from reelstat.sources import versioned
from reelstat.sources.workspace import run_dir
from reelstat.streaming.jobs import latest_comments, typed_comments

# A project's own sentiment keywords, tried on all comments before they replace the default ones.
PROJECT_LEXICON = lexicon(
    ["đỉnh", "tuyệt", "đẹp", "thích", "amazing", "love", "great", "best", "excellent", "❤", "🔥"],
    ["dở", "tệ", "kém", "chán", "bad", "hate", "terrible", "👎"])


def _membership(lay: Layers) -> DataFrame:
    return audience.channel_membership(lay.raw("playlist_items"), lay.raw("playlists"))


def channel_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Comment volume and sentiment per channel."""
    lay = Layers(spark, root)
    membership = audience.channel_membership(lay.raw("playlist_items"), lay.bronze_playlists)
    return audience.channel_sentiment(lay.silver_comments, membership)


def channel_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Commenters shared by pairs of channels."""
    lay = Layers(spark, root)
    return audience.channel_audience_overlap(lay.raw("video_comments"), _membership(lay))


def channel_commenters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct commenters per channel."""
    lay = Layers(spark, root)
    return audience.channel_commenters_approx(lay.raw("video_comments"), _membership(lay))


def comment_activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Comments per weekday and hour."""
    return audience.comment_activity_heatmap(Layers(spark, root).silver_comments)


def new_vs_returning_commenters(spark: SparkSession, root: str) -> DataFrame:
    """New and returning commenters per day."""
    return audience.new_vs_returning_commenters(Layers(spark, root).silver_comments)


def commenter_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's commenters who comment again within 7 and 30 days."""
    return audience.commenter_retention(Layers(spark, root).silver_comments)


def channel_upload_cadence(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publishing cadence per channel."""
    lay = Layers(spark, root, as_of)
    videos = lay.channel_videos.join(lay.distinct_videos.select("video_id", "video_published_at"), "video_id")
    return audience.channel_upload_cadence(videos, as_of)


def live_stream_summary(spark: SparkSession, root: str) -> DataFrame:
    """Length and start delay of live-streamed videos."""
    return audience.live_stream_summary(Layers(spark, root).bronze_video_stats)


def view_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate view percentiles per content type."""
    return audience.view_quantiles_approx(Layers(spark, root).distinct_videos)


def comment_timeline_approx(spark: SparkSession, root: str) -> DataFrame:
    """Daily comment timeline with approximate distinct counts."""
    return audience.comment_timeline_approx(Layers(spark, root).silver_comments)


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Dangling references between the raw extracts, four relations."""
    lay = Layers(spark, root)
    relations = [
        ("playlists.channel_id->channels", lay.raw("playlists"), "channel_id", lay.raw("channels"), "channel_id"),
        ("playlist_items.playlist_id->playlists", lay.raw("playlist_items"), "playlist_id",
         lay.raw("playlists"), "playlist_id"),
        ("playlist_items.video_id->video_stats", lay.raw("playlist_items"), "video_id",
         lay.raw("video_stats"), "video_id"),
        ("video_comments.video_id->video_stats", lay.raw("video_comments"), "video_id",
         lay.raw("video_stats"), "video_id"),
    ]
    parts = []
    for name, child, col, parent, field in relations:
        keyed = child.select(col).where(F.col(col) != "")
        orphans = checks.check_relationship(keyed, col, parent, field)
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"),
                                 F.countDistinct(col).alias("orphan_keys"))
                     .select(F.lit(name).alias("relation"), "orphan_rows", "orphan_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def playlist_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Playlists whose declared item count disagrees with the entries found."""
    lay = Layers(spark, root)
    found = lay.raw("playlist_items").groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("entries_found"), F.countDistinct("video_id").alias("distinct_videos"))
    joined = lay.bronze_playlists.join(found, "playlist_id", "left").select(
        "playlist_id", F.col("item_count").alias("item_count_declared"),
        F.coalesce("entries_found", F.lit(0).cast("bigint")).alias("entries_found"),
        F.coalesce("distinct_videos", F.lit(0).cast("bigint")).alias("distinct_videos"))
    return joined.where(F.col("item_count_declared").isNull()
                        | (F.col("item_count_declared") != F.col("entries_found")))


def comment_refetch_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each video's comments were landed twice, exactly or in a changed version."""
    return audience.comment_refetch_report(Layers(spark, root).bronze_comments)


def _current_comments(lay: Layers) -> DataFrame:
    return latest_comments(typed_comments(lay.raw("video_comments")))


def copied_comments(spark: SparkSession, root: str) -> DataFrame:
    """The same text posted under several videos."""
    return comments.copied_comments(_current_comments(Layers(spark, root)))


def video_highlights(spark: SparkSession, root: str) -> DataFrame:
    """The moments of each video that viewers point at."""
    lay = Layers(spark, root)
    return comments.video_highlights(_current_comments(lay), lay.bronze_video_stats)


def comment_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """On which days to fetch the comments that are still missing."""
    lay = Layers(spark, root)
    return crawl.comment_backfill_plan(lay.bronze_video_stats, _current_comments(lay))


def relabel_comments(spark: SparkSession, root: str, keywords: Lexicon = PROJECT_LEXICON) -> DataFrame:
    """Write the enriched comments with labels by other keywords; return how many changed their label."""
    labelled = silver.silver_comments(Layers(spark, root).bronze_comments, keywords, replaced=DEFAULT_LEXICON)
    stored = versioned.commit(labelled, f"{run_dir(spark, 'relabel')}/silver_comments")
    return comments.label_changes(spark.read.parquet(stored))
