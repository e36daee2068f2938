"""Upkeep of stored histories: repairing type-2 versions, thinning out old counter readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.casts import timestamp_literal
from reelstat.operators.history import VIDEO_TRACKED


def repaired_versions(history: DataFrame, key: str = "video_id", tracked: list[str] = VIDEO_TRACKED) -> DataFrame:
    """``history`` with exactly one version of each key at any time since its first.

    Stored repeats and versions that change nothing go. Of versions that start at the same time, the one
    updated last stays. A version ends where the next one begins. Repairing again changes nothing.
    """
    rest = [c for c in history.columns if c not in (key, "valid_from", "valid_to", "updated_at", "scd_id")]
    starts = history.groupBy(key, "valid_from").agg(F.max(F.struct("updated_at", "scd_id", *rest)).alias("_v"))
    in_time = Window.partitionBy(key).orderBy("valid_from")
    state = F.struct(*[F.col(f"_v.{c}") for c in tracked])
    kept = starts.withColumn("_before", F.lag(state).over(in_time)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    ended = kept.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return ended.select(*[F.col(c) if c in (key, "valid_from", "valid_to") else F.col(f"_v.{c}").alias(c)
                          for c in history.columns])


def compacted_readings(history: DataFrame, as_of: dt.datetime, keep_days: int = 7) -> DataFrame:
    """The counter log with old readings thinned out to each video's latest per calendar week.

    Readings of the last ``keep_days`` stay, and so does each video's first one, so its total growth is
    kept. Readings of a video at the same time count once, the one with the largest counters. Compacting
    every day ends in the same rows as compacting once.
    """
    best = F.max(F.struct("view_count", "like_count", "comment_count", "history_id"))
    readings = history.groupBy("video_id", "snapshot_at").agg(best.alias("_r"))
    old = F.col("snapshot_at") < timestamp_literal(as_of - dt.timedelta(days=keep_days))
    week = F.trunc(F.to_date("snapshot_at"), "week")  # begins on Monday
    in_time = Window.partitionBy("video_id").orderBy("snapshot_at")
    marked = readings.select("*", old.alias("_old"), week.alias("_week")).select(
        "*", F.lag("snapshot_at").over(in_time).isNull().alias("_first"),
        (F.lead("_old").over(in_time) & (F.lead("_week").over(in_time) == F.col("_week"))).alias("_followed"))
    kept = marked.where(~F.col("_old") | F.col("_first") | ~F.coalesce("_followed", F.lit(False)))
    return kept.select(*[F.col(c) if c in ("video_id", "snapshot_at") else F.col(f"_r.{c}").alias(c)
                         for c in history.columns])
