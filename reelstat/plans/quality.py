"""Data checks over a crawl folder, each returning its violations (empty means passed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import checks
from reelstat.plans.layers import Layers
from reelstat.sources.tables import read_table

# Country codes accepted for channels.
ACCEPTED_COUNTRIES = ["VN", "US", "KR", "JP", "TH"]
# Accepted comment lengths, inclusive.
COMMENT_LENGTH_RANGE = (1, 10000)


def check_not_null_comment_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw comments without text."""
    return checks.check_not_null(Layers(spark, root).raw("video_comments"), "comment_text")


def check_unique_comment_id(spark: SparkSession, root: str) -> DataFrame:
    """Comment IDs that occur more than once in the raw comments."""
    return checks.check_unique(Layers(spark, root).raw("video_comments"), "comment_id")


def check_items_have_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlist entries whose playlist is unknown."""
    lay = Layers(spark, root)
    return checks.check_relationship(lay.raw("playlist_items"), "playlist_id", lay.raw("playlists"), "playlist_id")


def check_channel_countries(spark: SparkSession, root: str) -> DataFrame:
    """Channel countries outside the accepted codes."""
    return checks.check_accepted_values(Layers(spark, root).raw("channels"), "country", ACCEPTED_COUNTRIES)


def check_comment_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Enriched comments whose length is outside the accepted range."""
    lo, hi = COMMENT_LENGTH_RANGE
    return checks.check_accepted_range(Layers(spark, root).silver_comments, "comment_length", lo, hi) \
        .select("comment_id", "video_id", "comment_length")


def check_unique_readings(spark: SparkSession, root: str) -> DataFrame:
    """Counter readings repeated for the same video and time."""
    return checks.check_unique_combination(read_table(spark, root, "video_history"), ["video_id", "snapshot_at"])
