"""Jobs over a crawl folder: typed, enriched and reporting tables.

Each function takes a session and the folder holding the raw tables and returns the
result as a DataFrame, ready to be written or shown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import marts
from reelstat.plans.layers import DEFAULT_AS_OF, Layers


def bronze_channels(spark: SparkSession, root: str) -> DataFrame:
    """Typed channels."""
    return Layers(spark, root).bronze_channels


def bronze_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Typed playlists."""
    return Layers(spark, root).bronze_playlists


def bronze_playlist_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed playlist entries."""
    return Layers(spark, root).bronze_playlist_items


def bronze_video_stats(spark: SparkSession, root: str) -> DataFrame:
    """Typed video statistics with durations in seconds."""
    return Layers(spark, root).bronze_video_stats


def bronze_comments(spark: SparkSession, root: str) -> DataFrame:
    """Typed comments."""
    return Layers(spark, root).bronze_comments


def silver_channels(spark: SparkSession, root: str) -> DataFrame:
    """Enriched channels (the typed table)."""
    return Layers(spark, root).silver_channels


def silver_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlists with their channel's title."""
    return Layers(spark, root).silver_playlists


def silver_videos(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Playlist entries enriched with statistics, age, type and duration bucket."""
    return Layers(spark, root, as_of).silver_videos


def silver_comments(spark: SparkSession, root: str) -> DataFrame:
    """Filtered comments with sentiment, text features and engagement."""
    return Layers(spark, root).silver_comments


def distinct_videos(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per video of the enriched entries."""
    return Layers(spark, root, as_of).distinct_videos


def channel_overview(spark: SparkSession, root: str) -> DataFrame:
    """Channel KPIs with averages over all distinct videos."""
    lay = Layers(spark, root)
    return marts.channel_overview(lay.silver_channels, lay.distinct_videos)


def channel_overview_per_channel(spark: SparkSession, root: str) -> DataFrame:
    """Channel KPIs with averages over each channel's own videos."""
    lay = Layers(spark, root)
    return marts.channel_overview(lay.silver_channels, lay.distinct_videos, lay.channel_videos)


def video_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Four global rankings of titled videos, NULL measures first."""
    return marts.video_rankings(Layers(spark, root).distinct_videos)


def video_rankings_nulls_last(spark: SparkSession, root: str) -> DataFrame:
    """Four global rankings of titled videos, NULL measures last."""
    return marts.video_rankings(Layers(spark, root).distinct_videos, nulls="last")


def upload_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct videos per weekday and hour of publication."""
    return marts.upload_heatmap(Layers(spark, root).distinct_videos)


def duration_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Videos and mean duration per duration bucket."""
    return marts.duration_distribution(Layers(spark, root).distinct_videos)


def content_mix(spark: SparkSession, root: str) -> DataFrame:
    """Count, views and engagement rates per content type."""
    return marts.content_mix(Layers(spark, root).distinct_videos)


def playlist_performance(spark: SparkSession, root: str) -> DataFrame:
    """Playlist sizes and top video, a video without views winning."""
    lay = Layers(spark, root)
    return marts.playlist_performance(lay.silver_playlists, lay.silver_videos, lay.distinct_videos)


def playlist_performance_nulls_last(spark: SparkSession, root: str) -> DataFrame:
    """Playlist sizes and top video, a video without views never winning."""
    lay = Layers(spark, root)
    return marts.playlist_performance(lay.silver_playlists, lay.silver_videos, lay.distinct_videos,
                                      nulls="last")


def comment_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Comment volume, share and engagement per sentiment."""
    return marts.comment_sentiment(Layers(spark, root).silver_comments)


def comment_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Daily comment volume, reach and sentiment."""
    return marts.comment_timeline(Layers(spark, root).silver_comments)


def top_commented_videos(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Comment metrics per commented video, with the fan-out over playlist entries."""
    lay = Layers(spark, root, as_of)
    return marts.top_commented_videos(lay.bronze_playlist_items, lay.silver_comments, lay.distinct_videos, as_of)


def top_commented_videos_dedup(spark: SparkSession, root: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Comment metrics per commented video, each comment counted once."""
    lay = Layers(spark, root, as_of)
    return marts.top_commented_videos(lay.bronze_playlist_items, lay.silver_comments, lay.distinct_videos, as_of,
                                      dedupe_videos=True)


def top_commenters(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most active commenters with at least two comments."""
    return marts.top_commenters(Layers(spark, root).silver_comments)
