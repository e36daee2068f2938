"""Bronze: type and rename the raw text extracts.

Each function is one projection: Catalyst prunes the columns a later step does not read
and pushes filters down to the scan, so nothing here is materialised on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.casts import (
    lenient_long,
    lenient_number,
    lenient_timestamp,
    strict_int,
    strict_long,
    strict_timestamp,
)
from reelstat.functions.duration import duration_seconds


def bronze_channels(raw: DataFrame) -> DataFrame:
    """Channels with strict casts; counters exceed 32 bits, so they are ``bigint``."""
    return raw.select(
        F.col("channel_id"),
        F.col("title"),
        F.col("customUrl").alias("customurl"),
        strict_timestamp("publishedAt", "channels.publishedAt").alias("published_at"),
        F.col("country"),
        strict_long("subscriberCount", "channels.subscriberCount").alias("subscriber_count"),
        strict_long("viewCount", "channels.viewCount").alias("view_count"),
        strict_long("videoCount", "channels.videoCount").alias("video_count"),
        F.col("thumbnail_high").alias("channel_thumbnail_url"),
    )


def bronze_playlists(raw: DataFrame) -> DataFrame:
    """Playlists with strict casts; text, multi-line descriptions included, is kept as is."""
    return raw.select(
        F.col("playlist_id"),
        F.col("playlist_title"),
        F.col("playlist_desc"),
        strict_timestamp("published_at", "playlists.published_at").alias("published_at"),
        F.col("channel_id"),
        F.col("thumb_high").alias("playlist_thumbnail_url"),
        strict_long("item_count", "playlists.item_count").alias("item_count"),
    )


def bronze_playlist_items(raw: DataFrame) -> DataFrame:
    """Playlist entries in the crawler's six-column layout, with strict casts."""
    return raw.select(
        F.col("id").alias("playlist_item_id"),
        F.col("playlist_id"),
        F.col("video_id"),
        strict_timestamp("videoPublishedAt", "playlist_items.videoPublishedAt").alias("video_published_at"),
        strict_int("position", "playlist_items.position").alias("position"),
        strict_timestamp("publishedAt", "playlist_items.publishedAt").alias("added_at"),
    )


def bronze_playlist_items_wide(raw: DataFrame) -> DataFrame:
    """Playlist entries in the wide layout that carries title, description, thumbnail and
    channel per entry. Casts are lenient: bad text gives NULL, never an error."""
    return raw.select(
        F.col("playlistItem_id").alias("playlist_item_id"),
        F.col("playlist_id"),
        F.col("video_id"),
        F.col("video_title").alias("video_title_in_playlist"),
        F.col("video_desc").alias("video_desc_in_playlist"),
        lenient_timestamp("added_to_playlist_at").alias("added_to_playlist_at"),
        lenient_timestamp("video_published_at").alias("video_published_at"),
        F.when(F.col("position_in_playlist") != "", F.col("position_in_playlist"))
        .try_cast("bigint").alias("position_in_playlist"),
        F.col("snippet__thumbnails__maxres__url").alias("video_thumbnail_url_in_playlist"),
        F.col("channel_id"),
    )


def bronze_video_stats(raw: DataFrame) -> DataFrame:
    """Video statistics with lenient casts and the ISO-8601 duration reduced to seconds."""
    return raw.select(
        F.col("video_id"),
        F.col("video_title"),
        F.col("video_desc"),
        lenient_timestamp("video_published_at").alias("video_published_at"),
        F.col("duration_iso8601"),
        lenient_number("view_count").alias("view_count"),
        lenient_number("like_count").alias("like_count"),
        lenient_number("comment_count").alias("comment_count"),
        duration_seconds("duration_iso8601").alias("duration_seconds"),
        lenient_timestamp("live_actual_start").alias("live_actual_start"),
        lenient_timestamp("live_actual_end").alias("live_actual_end"),
        lenient_timestamp("live_scheduled_start").alias("live_scheduled_start"),
    )


def bronze_comments(raw: DataFrame) -> DataFrame:
    """Comments copied as text, with the two counters cast; timestamps are parsed in silver."""
    return raw.select(
        "comment_id", "video_id", "author_name", "author_channel_id", "comment_text",
        lenient_long("like_count").alias("like_count"),
        "published_at", "updated_at",
        lenient_long("reply_count").alias("reply_count"),
    )
