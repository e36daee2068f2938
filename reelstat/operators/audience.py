"""Audience and channel analytics over comments, playlist membership and video facts.

A video belongs to every channel owning a playlist that lists it. Comment-side inputs are
aggregated per video (or per video and commenter) before they meet the membership table,
so a very popular video is reduced by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.casts import timestamp_literal
from reelstat.functions.numeric import exact_mean, pct


def channel_membership(items: DataFrame, playlists: DataFrame) -> DataFrame:
    """Distinct ``(video_id, channel_id)``: the channels whose playlists list each video."""
    owners = playlists.where(F.col("channel_id").isNotNull()).select("playlist_id", "channel_id")
    return items.select("playlist_id", "video_id").join(owners, "playlist_id").select(
        "video_id", "channel_id").distinct()


def _commenter() -> Column:
    c = F.col("author_channel_id")
    return F.when(c != "", c)


def channel_sentiment(comments: DataFrame, membership: DataFrame) -> DataFrame:
    """Comment volume, sentiment split and distinct commenters per channel.

    Comments are reduced to one row per video and commenter before the single join to the
    channel membership, so a popular video or a prolific commenter is pre-aggregated.
    """
    per_pair = comments.groupBy("video_id", _commenter().alias("commenter")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("sentiment") == "POSITIVE").alias("positive"),
        F.count_if(F.col("sentiment") == "NEGATIVE").alias("negative"),
        F.count_if(F.col("sentiment") == "NEUTRAL").alias("neutral"))
    per_channel = per_pair.join(membership, "video_id").groupBy("channel_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["comments", "positive", "negative", "neutral"]],
        F.countDistinct("commenter").alias("commenters"))
    return per_channel.select(
        "channel_id", "comments", "positive", "negative", "neutral",
        pct(F.col("positive"), F.col("comments"), 2).alias("positive_rate"), "commenters")


def _channel_audience(comments: DataFrame, membership: DataFrame) -> DataFrame:
    """Distinct ``(channel_id, commenter)``, reduced to distinct ``(video, commenter)`` first."""
    pairs = comments.select("video_id", _commenter().alias("commenter")) \
        .where(F.col("commenter").isNotNull()).distinct()
    return pairs.join(membership, "video_id").select("channel_id", "commenter").distinct()


def channel_audience_overlap(comments: DataFrame, membership: DataFrame) -> DataFrame:
    """Commenters shared by each pair of channels, with both audience sizes.

    Commenters are first grouped by the exact set of channels they reached, so each
    distinct set is expanded into its channel pairs once, weighted by its commenters; the
    expansion is bounded by the number of channels, never by the number of comments. The
    pairs include each channel with itself, whose weight is the channel's audience, so both
    audience sizes come from windows over at most one row per channel pair.
    """
    audience = _channel_audience(comments, membership)
    sets = audience.groupBy("commenter").agg(F.array_sort(F.collect_set("channel_id")).alias("channels"))
    weighted = sets.groupBy("channels").agg(F.count(F.lit(1)).alias("_w"))
    heads = weighted.select("_w", "channels", F.posexplode("channels").alias("_i", "channel_a"))
    flat = heads.select("_w", "channel_a", F.explode(
        F.slice("channels", F.col("_i") + 1, F.size("channels"))).alias("channel_b"))
    pairs = flat.groupBy("channel_a", "channel_b").agg(F.sum("_w").cast("bigint").alias("shared_commenters"))
    own = F.max(F.when(F.col("channel_a") == F.col("channel_b"), F.col("shared_commenters")))
    sized = pairs.select(
        "*",
        own.over(Window.partitionBy("channel_a")).alias("audience_a"),
        own.over(Window.partitionBy("channel_b")).alias("audience_b"))
    return sized.where(F.col("channel_a") < F.col("channel_b")).select(
        "channel_a", "channel_b", "shared_commenters", "audience_a", "audience_b")


def channel_commenters_approx(comments: DataFrame, membership: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact comment count and HyperLogLog-estimated distinct commenters per channel."""
    per_pair = comments.groupBy("video_id", _commenter().alias("commenter")).agg(F.count(F.lit(1)).alias("_c"))
    return per_pair.join(membership, "video_id").groupBy("channel_id").agg(
        F.sum("_c").cast("bigint").alias("comments"),
        F.approx_count_distinct("commenter", rsd).alias("commenters"))


def comment_activity_heatmap(comments: DataFrame) -> DataFrame:
    """Comments, distinct commenters and videos per weekday (0 = Sunday) and hour."""
    timed = comments.where(F.col("published_at").isNotNull())
    return timed.groupBy(
        (F.dayofweek("published_at") - 1).alias("comment_dow"),
        F.hour("published_at").alias("comment_hour"),
    ).agg(F.count(F.lit(1)).alias("comments"),
          F.countDistinct(_commenter()).alias("commenters"),
          F.countDistinct("video_id").alias("videos"))


def new_vs_returning_commenters(comments: DataFrame) -> DataFrame:
    """Per day: distinct commenters, those on their first day, and returning ones."""
    days = comments.where(F.col("published_at").isNotNull()).select(
        _commenter().alias("commenter"), F.to_date("published_at").alias("comment_date")) \
        .where(F.col("commenter").isNotNull()).distinct()
    # One row per commenter and day, so each window partition is bounded by the days covered.
    flagged = days.withColumn("_first", F.min("comment_date").over(Window.partitionBy("commenter")))
    out = flagged.groupBy("comment_date").agg(
        F.count(F.lit(1)).alias("commenters"),
        F.count_if(F.col("comment_date") == F.col("_first")).cast("bigint").alias("new_commenters"))
    return out.select("comment_date", "commenters", "new_commenters",
                      (F.col("commenters") - F.col("new_commenters")).alias("returning_commenters"))


def commenter_retention(comments: DataFrame, horizons: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per day: that day's distinct commenters and how many of them comment again within
    each horizon (days after that day), with the share in percent.

    ``complete_<h>d`` is false for days whose horizon reaches past the newest comment day,
    where a return may not have happened yet rather than not at all.
    """
    days = comments.where(F.col("published_at").isNotNull()).select(
        _commenter().alias("commenter"), F.to_date("published_at").alias("comment_date")) \
        .where(F.col("commenter").isNotNull()).distinct()
    # One row per commenter and day: the window per commenter is bounded by the days covered,
    # however many comments a single commenter writes.
    gap = F.date_diff(F.lead("comment_date").over(Window.partitionBy("commenter").orderBy("comment_date")),
                      F.col("comment_date"))
    flagged = days.withColumn("_gap", gap)
    per = flagged.groupBy("comment_date").agg(
        F.count(F.lit(1)).alias("commenters"),
        *[F.count_if(F.col("_gap") <= h).cast("bigint").alias(f"returned_{h}d") for h in horizons])
    # The newest comment day is one scalar subquery, projected once and read per horizon.
    per = per.select("*", days.select(F.max("comment_date")).scalar().alias("_newest"))
    cols = ["comment_date", "commenters"]
    for h in horizons:
        cols += [f"returned_{h}d",
                 pct(F.col(f"returned_{h}d"), F.col("commenters"), 2).alias(f"retention_{h}d"),
                 (F.date_add("comment_date", h) <= F.col("_newest")).alias(f"complete_{h}d")]
    return per.select(*cols)


def channel_upload_cadence(videos: DataFrame, as_of: dt.datetime, recent_days: int = 90) -> DataFrame:
    """Per channel: videos published by ``as_of``, first and last upload, mean gap, recent uploads."""
    run_at = timestamp_literal(as_of)
    published = videos.where(F.col("channel_id").isNotNull() & F.col("video_published_at").isNotNull()
                             & (F.col("video_published_at") <= run_at)) \
        .select("channel_id", "video_id", "video_published_at").distinct()
    recent = run_at - F.expr(f"INTERVAL {recent_days} DAYS")
    per = published.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.min("video_published_at").alias("first_upload"),
        F.max("video_published_at").alias("last_upload"),
        F.count_if(F.col("video_published_at") >= recent).cast("bigint").alias("uploads_last_90d"))
    span = F.timestamp_diff("MICROSECOND", F.col("first_upload"), F.col("last_upload"))
    gap = F.when(F.col("videos") > 1, span / F.lit(1e6) / F.lit(86400.0) / (F.col("videos") - 1))
    return per.select("channel_id", "videos", "first_upload", "last_upload",
                      gap.alias("avg_gap_days"), "uploads_last_90d")


def live_stream_summary(stats: DataFrame) -> DataFrame:
    """Length in minutes and start delay in seconds of every video streamed live."""
    def micros(start: str, end: str) -> Column:
        # Differences of zone-less timestamps, independent of the session time zone.
        return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))

    live = stats.where(F.col("live_actual_start").isNotNull() & F.col("live_actual_end").isNotNull())
    delay = micros("live_scheduled_start", "live_actual_start")
    return live.select(
        "video_id", "video_title", "live_actual_start", "live_actual_end", "view_count",
        (micros("live_actual_start", "live_actual_end") / F.lit(60e6)).alias("live_minutes"),
        F.when(delay >= 0, F.floor(delay / F.lit(1e6))).otherwise(F.ceil(delay / F.lit(1e6)))
        .cast("bigint").alias("start_delay_sec"),
    )


def view_quantiles_approx(videos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per content type: video count and approximate 50th, 90th and 99th view percentiles."""
    known = videos.where(F.col("view_count").isNotNull())
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy)
    return known.groupBy("video_type").agg(F.count(F.lit(1)).alias("videos"), q.alias("_q")).select(
        "video_type", "videos", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def comment_timeline_approx(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The daily comment timeline with HyperLogLog estimates for its two distinct counts."""
    daily = comments.where(F.col("published_at").isNotNull()).groupBy(
        F.to_date("published_at").cast("timestamp_ntz").alias("comment_date")
    ).agg(
        F.count(F.lit(1)).alias("daily_comments"),
        F.approx_count_distinct("author_name", rsd).alias("unique_commenters"),
        F.approx_count_distinct("video_id", rsd).alias("videos_with_comments"),
        F.avg("like_count").alias("avg_likes"),
        F.sum("like_count").alias("total_likes"),
        F.avg("reply_count").alias("avg_replies"),
        F.count_if(F.col("sentiment") == "POSITIVE").cast("bigint").alias("positive_count"),
        F.count_if(F.col("sentiment") == "NEGATIVE").cast("bigint").alias("negative_count"),
        F.count_if(F.col("sentiment") == "NEUTRAL").cast("bigint").alias("neutral_count"),
        F.avg("comment_length").alias("avg_comment_length"),
        F.avg("emoji_count").alias("avg_emojis"),
        exact_mean(F.col("engagement_score")).alias("avg_engagement_score"),
    )
    return daily.select(
        "comment_date", "daily_comments", "unique_commenters", "videos_with_comments",
        "avg_likes", "total_likes", "avg_replies", "positive_count", "negative_count",
        "neutral_count", pct(F.col("positive_count"), F.col("daily_comments"), 2).alias("positive_rate"),
        "avg_comment_length", "avg_emojis", "avg_engagement_score",
    ).orderBy(F.desc("comment_date"))


def comment_refetch_report(comments: DataFrame) -> DataFrame:
    """Per video: comment rows landed, distinct comments, exact repeat rows, and comments
    fetched again in a changed version (another like count, reply count or update time)."""
    versions = comments.groupBy("video_id", "comment_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct(F.struct("like_count", "reply_count", "updated_at")).alias("_versions"))
    exact = comments.groupBy(*comments.columns).agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("video_id").agg(F.sum(F.col("_n") - 1).cast("bigint").alias("exact_repeats"))
    per = versions.groupBy("video_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("_versions") > 1).cast("bigint").alias("refetched_changed"))
    return per.join(exact, "video_id", "left").select(
        "video_id", "rows", "comments", F.coalesce("exact_repeats", F.lit(0).cast("bigint")).alias("exact_repeats"),
        "refetched_changed")
