"""Raw tables of the crawl: names, column layouts and readers.

A crawl lands five text-only extracts (channels, playlists, playlist items, video
statistics and comments), two typed logs (video counter readings and the run log),
the stored type-2 video history and the raw API response pages. Each table is one
Parquet dataset ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the five text extracts, in file order.
EXTRACT_COLUMNS = {
    "channels": ["channel_id", "title", "customUrl", "publishedAt", "country",
                 "subscriberCount", "viewCount", "videoCount", "thumbnail_high"],
    "playlists": ["playlist_id", "playlist_title", "playlist_desc", "published_at",
                  "channel_id", "thumb_high", "item_count"],
    "playlist_items": ["id", "playlist_id", "video_id", "videoPublishedAt", "position", "publishedAt"],
    "video_stats": ["video_id", "video_title", "video_desc", "video_published_at", "duration_iso8601",
                    "view_count", "like_count", "comment_count", "live_actual_start",
                    "live_actual_end", "live_scheduled_start"],
    "video_comments": ["comment_id", "video_id", "author_name", "author_channel_id", "comment_text",
                       "like_count", "published_at", "updated_at", "reply_count"],
}
EXTRACTS = list(EXTRACT_COLUMNS)

VIDEO_HISTORY_SCHEMA = ("history_id string, video_id string, view_count bigint, like_count bigint, "
                        "comment_count bigint, snapshot_at timestamp_ntz")
CRAWL_LOG_SCHEMA = ("crawl_id string, entity_type string, entity_id string, last_crawl_at timestamp_ntz, "
                    "items_crawled bigint, status string, error_message string, updated_at timestamp_ntz")
API_PAGES_SCHEMA = "request_key string, page_no int, payload string, resource string, fetched_at timestamp_ntz"


def extract_schema(name: str) -> str:
    """DDL schema of a text extract: every column a nullable string."""
    return ", ".join(f"`{c}` string" for c in EXTRACT_COLUMNS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of a crawl folder."""
    return spark.read.parquet(table_path(root, name))


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a text extract, keeping its declared columns in file order."""
    return read_table(spark, root, name).select(*EXTRACT_COLUMNS[name])
