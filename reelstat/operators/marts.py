"""Gold: the ten reporting tables.

``videos`` is the enriched per-entry table (:func:`silver_videos`) and ``comments`` the
enriched comment table (:func:`silver_comments`). Every report aggregates before it joins,
so a join sees at most one row per video, playlist or channel on its aggregated side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.casts import timestamp_literal
from reelstat.functions.duration import DURATION_BUCKETS
from reelstat.functions.numeric import exact_mean, pct, ratio
from reelstat.operators.ranking import global_ranks


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _video_averages() -> list[tuple[str, Column]]:
    return [
        ("avg_video_length_sec", F.avg("duration_seconds")),
        ("avg_like_per_view", exact_mean(ratio(F.col("like_count"), F.col("view_count")))),
        ("avg_comment_per_view", exact_mean(ratio(F.col("comment_count"), F.col("view_count")))),
    ]


def _channel_fields(channels: DataFrame) -> DataFrame:
    return channels.select(
        "channel_id",
        F.col("title").alias("channel_title"),
        F.col("customurl").alias("channel_custom_url"),
        F.col("published_at").alias("channel_published_at"),
        "country", "subscriber_count",
        F.col("view_count").alias("channel_view_count"),
        F.col("video_count").alias("channel_video_count"),
        "channel_thumbnail_url",
    )


def channel_overview(channels: DataFrame, distinct: DataFrame, membership: DataFrame | None = None) -> DataFrame:
    """Channel KPIs plus three averages over distinct videos (means of per-video ratios).

    ``distinct`` has one row per video. Without ``membership`` every channel carries the
    averages over all videos, computed once as a scalar subquery. With ``membership``
    (distinct ``(video_id, channel_id)`` pairs) each channel averages over its own videos.
    """
    base = _channel_fields(channels)
    if membership is None:
        # One scalar subquery for all three averages, projected once and then unpacked, so
        # the distinct videos are aggregated a single time.
        overall = distinct.select(F.struct(*[agg.alias(name) for name, agg in _video_averages()])).scalar()
        return base.select("*", overall.alias("_overall")).select(
            *base.columns, *[F.col("_overall").getField(name).alias(name) for name, _ in _video_averages()])
    pairs = membership.join(distinct, "video_id")
    per = pairs.groupBy("channel_id").agg(*[agg.alias(name) for name, agg in _video_averages()])
    return base.join(per, "channel_id", "left")


def video_rankings(distinct: DataFrame, nulls: str = "first", fill_counts: bool = True) -> DataFrame:
    """Rank every titled video by views, like rate, comment rate and recency.

    Ranks are computed from the original counters (NULL sorts ``nulls``), ties broken by
    ``video_id``; counters are output with NULL as 0 when ``fill_counts``. All ranks come from
    one distributed sort, so no step holds all videos in one task.
    """
    rows = distinct.where(F.col("video_title").isNotNull()).select(
        "video_id", "video_title", "video_desc",
        F.to_date("video_published_at").alias("published_date"),
        "video_published_at", "duration_seconds", "view_count", "like_count", "comment_count",
        ratio(F.col("like_count"), F.col("view_count")).alias("like_per_view"),
        ratio(F.col("comment_count"), F.col("view_count")).alias("comment_per_view"),
    )
    measures = {"rn_by_views": "view_count", "rn_by_like_rate": "like_per_view",
                "rn_by_comment_rate": "comment_per_view", "rn_newest": "video_published_at"}
    ranks = global_ranks(rows, "video_id", {name: F.col(c) for name, c in measures.items()}, nulls == "first")
    ranked = rows.join(ranks, "video_id")

    def counter(c: str) -> Column:
        return (F.coalesce(F.col(c), F.lit(0).cast("bigint")) if fill_counts else F.col(c)).alias(c)

    return ranked.select(
        "video_id", "video_title", "video_desc", "published_date", "duration_seconds",
        counter("view_count"), counter("like_count"), counter("comment_count"),
        "like_per_view", "comment_per_view",
        "rn_by_views", "rn_by_like_rate", "rn_by_comment_rate", "rn_newest",
    )


def upload_heatmap(videos: DataFrame) -> DataFrame:
    """Distinct videos per weekday (0 = Sunday) and hour of publication; empty cells absent.

    ``videos`` is any table with ``video_id`` and ``video_published_at`` (entries or one row
    per video)."""
    published = videos.select("video_id", "video_published_at") \
        .where(F.col("video_published_at").isNotNull()).distinct()
    return published.groupBy(
        (F.dayofweek("video_published_at") - 1).alias("published_dow"),
        F.hour("video_published_at").alias("published_hour"),
    ).agg(F.countDistinct("video_id").alias("videos_count"))


def duration_distribution(distinct: DataFrame) -> DataFrame:
    """Video count and mean duration per bucket, in bucket order; one input row per video."""
    order = F.array_position(F.array(*[F.lit(b) for b in DURATION_BUCKETS]), F.col("duration_bucket"))
    return (distinct
            .groupBy("duration_bucket")
            .agg(F.count(F.lit(1)).alias("videos_count"),
                 F.avg("duration_seconds").alias("avg_duration_sec"))
            .orderBy(order))


def content_mix(distinct: DataFrame) -> DataFrame:
    """Count, views and mean like and comment rates per content type, largest count first;
    one input row per video."""
    return (distinct
            .groupBy("video_type")
            .agg(F.count(F.lit(1)).alias("videos_count"),
                 F.sum("view_count").alias("total_views"),
                 exact_mean(ratio(F.col("like_count"), F.col("view_count"))).alias("avg_like_per_view"),
                 exact_mean(ratio(F.col("comment_count"), F.col("view_count"))).alias("avg_comment_per_view"))
            .orderBy(F.desc("videos_count"), F.asc("video_type")))


def playlist_performance(playlists: DataFrame, videos: DataFrame, distinct: DataFrame,
                         nulls: str = "first") -> DataFrame:
    """Declared size, detected distinct videos and the top video of every playlist.

    The top video is the playlist's first distinct video by views descending (NULL first by
    default, so a private video wins), ties by ``video_id``. It is picked by a ``min`` over
    a sort-key struct, an aggregate with a map-side partial step, so a huge playlist is
    reduced before the shuffle instead of being sorted in one task. ``distinct`` supplies
    each video's title and views once, so only narrow pairs are deduplicated.
    """
    members = videos.select("playlist_id", "video_id").distinct().join(
        distinct.select("video_id", "video_title", "view_count"), "video_id")
    views = F.col("view_count")
    null_rank = views.isNotNull() if nulls == "first" else views.isNull()
    best = F.min(F.struct(null_rank.alias("n"), (F.lit(0) - views).alias("v"),
                          F.col("video_id").alias("id"), F.col("video_title").alias("t"),
                          views.alias("views")))
    per = members.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("items_detected"), best.alias("_top"))
    return playlists.join(per, "playlist_id", "left").select(
        "playlist_id", "playlist_title",
        F.col("item_count").alias("item_count_declared"),
        "items_detected", "channel_id", "channel_title", "playlist_thumbnail_url",
        F.col("_top.id").alias("top_video_id"),
        F.col("_top.t").alias("top_video_title"),
        F.col("_top.views").alias("top_video_views"),
    )


def comment_sentiment(comments: DataFrame) -> DataFrame:
    """Volume, share and engagement per sentiment label, largest first."""
    per = comments.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.avg("like_count").alias("avg_likes"),
        F.sum("like_count").alias("total_likes"),
        F.max("like_count").alias("max_likes"),
        F.avg("reply_count").alias("avg_replies"),
        F.sum("reply_count").alias("total_replies"),
        F.avg("comment_length").alias("avg_length"),
        F.max("comment_length").alias("max_length"),
        F.min("comment_length").alias("min_length"),
        F.avg("emoji_count").alias("avg_emojis"),
        exact_mean(F.col("engagement_score")).alias("avg_engagement_score"),
        F.max("engagement_score").alias("max_engagement_score"),
    )
    # At most three rows, so the window over all of them is trivially small.
    total = F.sum("comment_count").over(Window.partitionBy())
    return per.select(
        "sentiment", "comment_count", pct(F.col("comment_count"), total, 2).alias("percentage"),
        *[c for c in per.columns if c not in ("sentiment", "comment_count")],
    ).orderBy(F.desc("comment_count"), F.asc("sentiment"))


def _sentiment_counts() -> list[Column]:
    return [_count_if(F.col("sentiment") == label).alias(f"{label.lower()}_count")
            for label in ("POSITIVE", "NEGATIVE", "NEUTRAL")]


def comment_timeline(comments: DataFrame) -> DataFrame:
    """Daily volume, reach and sentiment, newest day first; days without comments absent."""
    daily = comments.where(F.col("published_at").isNotNull()).groupBy(
        F.to_date("published_at").cast("timestamp_ntz").alias("comment_date")
    ).agg(
        F.count(F.lit(1)).alias("daily_comments"),
        F.countDistinct("author_name").alias("unique_commenters"),
        F.countDistinct("video_id").alias("videos_with_comments"),
        F.avg("like_count").alias("avg_likes"),
        F.sum("like_count").alias("total_likes"),
        F.avg("reply_count").alias("avg_replies"),
        *_sentiment_counts(),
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


def top_commented_videos(videos: DataFrame, comments: DataFrame, distinct: DataFrame, as_of: dt.datetime,
                         dedupe_videos: bool = False) -> DataFrame:
    """Comment metrics for every video that is in a playlist and has comments.

    ``videos`` holds one row per playlist entry (only ``video_id`` is read). Joining
    comments to per-entry rows multiplies reply and sentiment sums by the video's
    number of playlist entries ``k``. Both sides are aggregated per video first and those
    four sums are multiplied by ``k`` (or by 1 with ``dedupe_videos``); distinct counts,
    means and rates do not depend on ``k``. ``k`` is counted on the narrow video IDs and the
    video's own columns come from ``distinct`` (one row per video).
    """
    per_video = videos.groupBy("video_id").agg(F.count(F.lit(1)).alias("_k")).join(
        distinct.select("video_id", "video_title", "video_published_at", "view_count", "like_count",
                        "comment_count"), "video_id")
    per_comment = comments.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.countDistinct("comment_id").alias("total_comments"),
        F.avg("like_count").alias("avg_comment_likes"),
        F.sum("reply_count").alias("_replies"),
        F.avg("comment_length").alias("avg_comment_length"),
        exact_mean(F.col("engagement_score")).alias("avg_engagement_score"),
        *_sentiment_counts(),
    )
    k = F.lit(1).cast("bigint") if dedupe_videos else F.col("_k")
    joined = per_video.join(per_comment, "video_id")
    return joined.select(
        "video_id", "video_title", "video_published_at", "total_comments", "avg_comment_likes",
        (F.col("_replies") * k).alias("total_replies"),
        "avg_comment_length", "avg_engagement_score",
        (F.col("positive_count") * k).alias("positive_comments"),
        (F.col("negative_count") * k).alias("negative_comments"),
        (F.col("neutral_count") * k).alias("neutral_comments"),
        pct(F.col("positive_count"), F.col("_n"), 2).alias("positive_rate"),
        pct(F.col("negative_count"), F.col("_n"), 2).alias("negative_rate"),
        pct(F.col("total_comments"), F.col("view_count"), 4).alias("comment_rate"),
        "view_count",
        F.col("like_count").alias("video_likes"),
        F.col("comment_count").alias("api_comment_count"),
        F.datediff(F.to_date(timestamp_literal(as_of)), F.to_date("video_published_at"))
        .alias("days_since_published"),
    ).orderBy(F.desc("total_comments"), F.asc("video_id"))


def top_commenters(comments: DataFrame, min_comments: int = 2, n: int = 100) -> DataFrame:
    """The ``n`` most active authors with at least ``min_comments`` distinct comments.

    Authors are grouped by name and channel ID together; NULL is its own group value.
    """
    per = comments.groupBy("author_name", "author_channel_id").agg(
        F.countDistinct("comment_id").alias("total_comments"),
        F.countDistinct("video_id").alias("videos_commented"),
        F.sum("like_count").alias("total_likes_received"),
        F.avg("like_count").alias("avg_likes_per_comment"),
        F.sum("reply_count").alias("total_replies_received"),
        F.avg("comment_length").alias("avg_comment_length"),
        F.sum("emoji_count").cast("bigint").alias("total_emojis_used"),
        F.sum("mention_count").cast("bigint").alias("total_mentions"),
        _count_if(F.col("sentiment") == "POSITIVE").alias("positive_comments"),
        _count_if(F.col("sentiment") == "NEGATIVE").alias("negative_comments"),
        _count_if(F.col("sentiment") == "NEUTRAL").alias("neutral_comments"),
        F.min("published_at").alias("first_comment_at"),
        F.max("published_at").alias("last_comment_at"),
        exact_mean(F.col("engagement_score")).alias("avg_engagement_score"),
    )
    return per.where(F.col("total_comments") >= min_comments).select(
        "author_name", "author_channel_id", "total_comments", "videos_commented",
        "total_likes_received", "avg_likes_per_comment", "total_replies_received",
        "avg_comment_length", "total_emojis_used", "total_mentions", "positive_comments",
        "negative_comments", "neutral_comments", "first_comment_at", "last_comment_at",
        F.datediff(F.to_date("last_comment_at"), F.to_date("first_comment_at")).alias("active_days"),
        "avg_engagement_score",
    ).orderBy(F.desc("total_comments"), F.col("author_name").asc_nulls_first(),
              F.col("author_channel_id").asc_nulls_first()).limit(n)
