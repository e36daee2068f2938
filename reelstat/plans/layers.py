"""The layered tables of one crawl folder, built lazily from its raw extracts.

``Layers(spark, root, as_of)`` exposes bronze, silver and shared gold inputs as
DataFrames. Nothing runs until a result is used, so each report reads only the raw
columns it needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import audience, bronze, silver
from reelstat.sources.tables import read_extract, read_table

# Reporting date of the daily refresh, used when none is given.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)


class Layers:
    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.root = root
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def bronze_channels(self) -> DataFrame:
        return bronze.bronze_channels(self.raw("channels"))

    @cached_property
    def bronze_playlists(self) -> DataFrame:
        return bronze.bronze_playlists(self.raw("playlists"))

    @cached_property
    def bronze_playlist_items(self) -> DataFrame:
        return bronze.bronze_playlist_items(self.raw("playlist_items"))

    @cached_property
    def bronze_video_stats(self) -> DataFrame:
        return bronze.bronze_video_stats(self.raw("video_stats"))

    @cached_property
    def bronze_comments(self) -> DataFrame:
        return bronze.bronze_comments(self.raw("video_comments"))

    @cached_property
    def silver_channels(self) -> DataFrame:
        return silver.silver_channels(self.bronze_channels)

    @cached_property
    def silver_playlists(self) -> DataFrame:
        return silver.silver_playlists(self.bronze_playlists, self.bronze_channels)

    @cached_property
    def silver_videos(self) -> DataFrame:
        return silver.silver_videos(self.bronze_playlist_items, self.bronze_playlists,
                                    self.bronze_video_stats, self.as_of)

    @cached_property
    def silver_comments(self) -> DataFrame:
        return silver.silver_comments(self.bronze_comments)

    @cached_property
    def distinct_videos(self) -> DataFrame:
        return silver.videos_in_playlists(self.bronze_playlist_items, self.bronze_video_stats, self.as_of)

    @cached_property
    def channel_videos(self) -> DataFrame:
        """Distinct ``(video_id, channel_id)``: the channels whose playlists list each video."""
        return audience.channel_membership(self.bronze_playlist_items, self.bronze_playlists)
