"""Silver: enrich the typed tables.

Joins are plain equi-joins; the planner broadcasts a side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides on the
key, and adaptive execution splits skewed partitions at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.casts import lenient_timestamp, timestamp_literal
from reelstat.functions.duration import duration_bucket, video_type
from reelstat.functions.text import (
    DEFAULT_LEXICON,
    Lexicon,
    collapse_spaces,
    emoji_count,
    mention_count,
    number_count,
    sentiment,
)

VIDEO_COLUMNS = ["video_title", "video_desc", "video_published_at", "view_count", "like_count",
                 "comment_count", "duration_seconds", "video_age_days", "video_type", "duration_bucket"]

SILVER_VIDEO_COLUMNS = [
    "playlist_item_id", "playlist_id", "channel_id", "video_id", "video_title", "video_desc",
    "video_published_at", "view_count", "like_count", "comment_count", "duration_seconds",
    "video_age_days", "video_type", "duration_bucket", "video_added_to_playlist_at",
    "video_position_in_playlist", "video_thumbnail_url",
]


def silver_channels(channels: DataFrame) -> DataFrame:
    """The typed channel table, passed through."""
    return channels


def silver_playlists(playlists: DataFrame, channels: DataFrame) -> DataFrame:
    """Each typed playlist plus the title of its channel (NULL when the channel is unknown)."""
    titles = channels.select("channel_id", F.col("title").alias("channel_title"))
    return playlists.join(titles, "channel_id", "left").select(*playlists.columns, "channel_title")


def silver_videos(items: DataFrame, playlists: DataFrame, stats: DataFrame,
                  as_of: dt.datetime) -> DataFrame:
    """One row per playlist entry with its video's statistics, age, content type and bucket.

    ``items`` is either typed layout: the six-column one takes the channel from the
    playlist, the wide one carries channel and thumbnail on each entry.
    """
    wide = "channel_id" in items.columns
    entries = items.select(
        "playlist_item_id", "playlist_id", "video_id",
        F.col("added_to_playlist_at" if wide else "added_at").alias("video_added_to_playlist_at"),
        F.col("position_in_playlist" if wide else "position").alias("video_position_in_playlist"),
        *( [F.col("channel_id"), F.col("video_thumbnail_url_in_playlist").alias("video_thumbnail_url")]
           if wide else [] ),
    )
    if not wide:
        owners = playlists.select("playlist_id", "channel_id")
        entries = entries.join(owners, "playlist_id", "left").withColumn(
            "video_thumbnail_url", F.lit(None).cast("string"))
    joined = entries.join(_facts(stats), "video_id", "left")
    return joined.select(
        "playlist_item_id", "playlist_id", "channel_id", "video_id",
        *_video_level(as_of),
        "video_added_to_playlist_at",
        F.col("video_position_in_playlist").cast("int" if not wide else "bigint")
        .alias("video_position_in_playlist"),
        "video_thumbnail_url",
    )


def _facts(stats: DataFrame) -> DataFrame:
    return stats.select("video_id", "video_title", "video_desc", "video_published_at", "view_count",
                        "like_count", "comment_count", "duration_seconds", "live_scheduled_start")


def _video_level(as_of: dt.datetime) -> list:
    """The video-level columns, computed after the join to the statistics so that a video
    without statistics gets its type and bucket from the missing duration."""
    as_of_date = F.to_date(timestamp_literal(as_of))
    seconds = F.col("duration_seconds")
    return [
        "video_title", "video_desc", "video_published_at", "view_count", "like_count", "comment_count",
        "duration_seconds",
        F.datediff(as_of_date, F.to_date("video_published_at")).alias("video_age_days"),
        video_type(F.col("live_scheduled_start"), seconds).alias("video_type"),
        duration_bucket(seconds).alias("duration_bucket"),
    ]


def videos_in_playlists(items: DataFrame, stats: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per distinct video of the playlist entries, with its video-level columns.

    Equal to :func:`distinct_videos` of the enriched entries, because statistics are unique
    per video, but cheaper: only the narrow video IDs are deduplicated, and each video
    meets its statistics row once instead of once per entry.
    """
    ids = items.select("video_id").distinct()
    return ids.join(_facts(stats), "video_id", "left").select("video_id", *_video_level(as_of))


def distinct_videos(videos: DataFrame) -> DataFrame:
    """One row per ``video_id`` with the video-level columns of the enriched entries.

    Those columns come from the one statistics row of the video, so they agree on every
    entry and a hash ``distinct`` is exact; the partial aggregate runs before the shuffle.
    """
    return videos.select("video_id", *VIDEO_COLUMNS).distinct()


def silver_comments(comments: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON,
                    replaced: Lexicon | None = None) -> DataFrame:
    """Filter and normalise comments; add keyword sentiment, text features and engagement.

    Every feature reads the original text, so all are computed in one projection. With ``replaced``,
    the keywords used so far, ``old_sentiment`` tells what they made of each comment.
    """
    before = [] if replaced is None else [sentiment("comment_text", replaced).alias("old_sentiment")]
    t = F.col("comment_text")
    kept = comments.where(t.isNotNull() & (t != "") & (t != "nan"))
    length = F.length(t)
    mentions = mention_count(t)
    score = F.when(
        length > 0,
        (F.col("like_count") * 10 + F.col("reply_count") * 5 + mentions * 2).cast("double") / length,
    ).otherwise(F.lit(0.0))
    return kept.select(
        "comment_id", "video_id", "author_name", "author_channel_id",
        collapse_spaces(t).alias("comment_text"),
        sentiment(t, lexicon).alias("sentiment"),
        "like_count",
        lenient_timestamp("published_at").alias("published_at"),
        lenient_timestamp("updated_at").alias("updated_at"),
        "reply_count",
        mentions.alias("mention_count"),
        length.alias("comment_length"),
        emoji_count(t).alias("emoji_count"),
        number_count(t).alias("number_count"),
        score.alias("engagement_score"), *before,
    )
