"""Counter growth from the appended history readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.casts import timestamp_literal
from reelstat.functions.numeric import exact_mean, median, ratio
from reelstat.operators.history import distinct_readings


def video_daily_growth(history: DataFrame) -> DataFrame:
    """Per video and reading date: the day's last reading and its growth since the previous date."""
    readings = distinct_readings(history)
    daily = readings.groupBy("video_id", F.to_date("snapshot_at").alias("reading_date")).agg(
        F.max(F.struct("snapshot_at", "history_id", "view_count", "like_count", "comment_count")).alias("_r"))
    w = Window.partitionBy("video_id").orderBy("reading_date")
    out = daily.select("video_id", "reading_date", "_r.view_count", "_r.like_count", "_r.comment_count")
    return out.select(
        "*",
        (F.col("view_count") - F.lag("view_count").over(w)).alias("views_gained"),
        (F.col("like_count") - F.lag("like_count").over(w)).alias("likes_gained"),
        (F.col("comment_count") - F.lag("comment_count").over(w)).alias("comments_gained"),
        F.datediff(F.col("reading_date"), F.lag("reading_date").over(w)).alias("days_since_prev"),
    )


def trending_videos(history: DataFrame, start: dt.datetime, end: dt.datetime, n: int = 20) -> DataFrame:
    """The ``n`` videos with the largest view gain between their first and last reading in
    ``[start, end)``; videos need two readings there. Ties by ``video_id``."""
    lo, hi = timestamp_literal(start), timestamp_literal(end)
    readings = distinct_readings(history.where((F.col("snapshot_at") >= lo) & (F.col("snapshot_at") < hi)))
    per = readings.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("snapshot_at", "history_id", "view_count")).alias("_first"),
        F.max(F.struct("snapshot_at", "history_id", "view_count")).alias("_last"))
    gained = per.where(F.col("_n") >= 2).select(
        "video_id", F.col("_first.view_count").alias("first_views"),
        F.col("_last.view_count").alias("last_views"),
        (F.col("_last.view_count") - F.col("_first.view_count")).alias("views_gained"))
    top = gained.orderBy(F.desc("views_gained"), F.asc("video_id")).limit(n)
    # The window runs over the n rows kept by the top-k, not over the input.
    rank = F.row_number().over(Window.orderBy(F.desc("views_gained"), F.asc("video_id")))
    return top.select(rank.cast("int").alias("rank"), "video_id", "first_views", "last_views", "views_gained")


def channel_daily_views(daily: DataFrame, membership: DataFrame) -> DataFrame:
    """Per channel and date: videos read, their total views and summed view growth.

    ``daily`` is :func:`video_daily_growth`; ``membership`` distinct ``(video_id, channel_id)``.
    """
    joined = daily.join(membership, "video_id")
    return joined.groupBy("channel_id", "reading_date").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").alias("total_views"),
        F.coalesce(F.sum("views_gained"), F.lit(0).cast("bigint")).alias("views_gained"))


# Age bands, in days since publication, for the engagement-decay report.
AGE_BANDS = [(0, 7, "0-7d"), (8, 30, "8-30d"), (31, 90, "31-90d"), (91, 365, "91-365d")]
OLDEST_BAND = "365d+"


def engagement_decay(daily: DataFrame, videos: DataFrame) -> DataFrame:
    """Mean daily view and comment gain by content type and video age at the reading.

    ``daily`` is :func:`video_daily_growth`; ``videos`` one row per video with its type and
    publication time. Gains are spread over the days since the previous reading, so a gap
    in the crawls does not inflate a day.
    """
    age = F.datediff(F.col("reading_date"), F.to_date("video_published_at"))
    band = None
    for lo, hi, label in AGE_BANDS:
        cond = (age >= lo) & (age <= hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    band = band.otherwise(OLDEST_BAND)
    rows = daily.where(F.col("views_gained").isNotNull()).join(
        videos.where(F.col("video_published_at").isNotNull()).select("video_id", "video_type", "video_published_at"),
        "video_id").where(age >= 0)
    per_day = F.col("days_since_prev").cast("double")
    return rows.groupBy("video_type", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("video_id").alias("videos"),
        exact_mean(F.col("views_gained") / per_day).alias("avg_views_per_day"),
        exact_mean(F.col("comments_gained") / per_day).alias("avg_comments_per_day"))


def playlist_growth(items: DataFrame) -> DataFrame:
    """Per playlist and day entries were added: entries added that day and the playlist's
    size to date. ``items`` is the typed entry table; an entry landed several times counts
    once, on its earliest added time, and entries without an added time are left out."""
    entries = items.where(F.col("playlist_id").isNotNull() & F.col("playlist_item_id").isNotNull()) \
        .groupBy("playlist_id", "playlist_item_id").agg(F.min("added_at").alias("added_at")) \
        .where(F.col("added_at").isNotNull())
    daily = entries.groupBy("playlist_id", F.to_date("added_at").alias("added_date")) \
        .agg(F.count(F.lit(1)).alias("items_added"))
    # One row per playlist and day, so the running sum per playlist is bounded by its days.
    to_date = F.sum("items_added").over(
        Window.partitionBy("playlist_id").orderBy("added_date").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("playlist_id", "added_date", "items_added", to_date.cast("bigint").alias("items_to_date"))


def view_anomalies(daily: DataFrame, min_gains: int = 7, min_views: int = 100, factor: float = 6) -> DataFrame:
    """Days on which a video gained far more or fewer views than it usually does.

    ``daily`` is :func:`video_daily_growth`. A gain is spread over the days since the previous reading. It
    is far off if it differs from the video's median gain by more than ``min_views`` and by more than
    ``factor`` times the median of these differences. Videos with fewer than ``min_gains`` gains are left out.
    """
    gain = F.col("views_gained") / F.col("days_since_prev")
    # One entry for each day of a video, so the arrays are bounded by the calendar.
    videos = daily.where(F.col("views_gained").isNotNull()).groupBy("video_id").agg(
        F.collect_list(F.struct("reading_date", gain.alias("daily_gain"))).alias("_days")).where(F.size("_days") >= min_gains)
    usual = videos.withColumn("usual_gain", median(F.col("_days.daily_gain")))
    spread = usual.withColumn("spread", median(F.transform("_days.daily_gain", lambda g: F.abs(g - F.col("usual_gain")))))
    off = F.abs(F.col("daily_gain") - F.col("usual_gain"))
    return spread.select("video_id", "usual_gain", "spread", F.inline("_days")).where(
        (off > min_views) & (off > factor * F.col("spread"))).select(
        "video_id", "reading_date", "daily_gain", "usual_gain", "spread")


def _readings_by_time(history: DataFrame) -> DataFrame:
    return history.groupBy("video_id", "snapshot_at").agg(F.max("view_count").alias("view_count"))


def _micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def title_change_impact(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Views per day in the week before and the week after every change of a video's title.

    ``versions`` is a type-2 history, whose stored repeats count once; ``history`` holds the counter
    readings. A week's rate needs readings at two times at least, else it is NULL.
    """
    in_order = Window.partitionBy("video_id").orderBy("valid_from", "scd_id")
    titles = versions.select("scd_id", "video_id", F.col("valid_from").alias("changed_at"), "valid_from",
                             F.col("video_title").alias("new_title")).dropDuplicates(["scd_id"])
    changes = titles.withColumn("old_title", F.lag("new_title").over(in_order)).where("old_title <> new_title")

    def week(t: str, days: int = 0) -> Column:
        return F.floor((F.unix_date(F.to_date(t)) + days) / 7)

    # Changes meet the readings of the two or three calendar weeks around them, not all of the video's.
    near = changes.withColumn("_week", F.explode(F.sequence(week("changed_at", -7), week("changed_at", 7)))).alias("c")
    readings = _readings_by_time(history).withColumn("_week", week("snapshot_at")).alias("r")
    met = near.join(readings, (F.col("c.video_id") == F.col("r.video_id")) & (F.col("c._week") == F.col("r._week")), "left")
    at, changed = F.col("snapshot_at"), F.col("changed_at")
    days = F.expr("INTERVAL 7 DAYS")
    sides = {"before": (at >= changed - days) & (at < changed), "after": (at >= changed) & (at < changed + days)}
    reading = F.struct("snapshot_at", "view_count")
    ends = met.groupBy("scd_id", "c.video_id", "changed_at", "old_title", "new_title").agg(*[
        f(F.when(side, reading)).alias(f"_{end}_{name}")
        for name, side in sides.items() for end, f in (("first", F.min), ("last", F.max))])

    def per_day(name: str) -> Column:
        first, last = F.col(f"_first_{name}"), F.col(f"_last_{name}")
        gained = last["view_count"] - first["view_count"]
        return ratio(gained, _micros(first["snapshot_at"], last["snapshot_at"]) / F.lit(86400e6))

    rates = ends.withColumns({f"views_per_day_{name}": per_day(name) for name in sides})
    return rates.select("video_id", "scd_id", "changed_at", "old_title", "new_title", "views_per_day_before",
                        "views_per_day_after",
                        ratio(F.col("views_per_day_after"), F.col("views_per_day_before")).alias("change_ratio"))


def first_week_ranking(history: DataFrame, stats: DataFrame, membership: DataFrame, days: int = 7,
                       max_gap_days: int = 4, earlier: int = 9) -> DataFrame:
    """Views of each video ``days`` after its publication, ranked among the ones its channel published just before.

    Views at that moment lie on the straight line between the readings around it, which may be
    ``max_gap_days`` apart at most; videos without them are left out.
    """
    published = stats.where(F.col("video_published_at").isNotNull()).select(
        "video_id", "video_published_at", (F.col("video_published_at") + F.expr(f"INTERVAL {days} DAYS")).alias("_mark"))
    at, mark, gap = F.col("snapshot_at"), F.col("_mark"), F.expr(f"INTERVAL {max_gap_days} DAYS")
    near = _readings_by_time(history).join(published, "video_id").where((at >= mark - gap) & (at <= mark + gap))
    reading = F.struct("snapshot_at", "view_count")
    around = near.groupBy("video_id", "video_published_at", "_mark").agg(
        F.max(F.when(at <= mark, reading)).alias("_a"), F.min(F.when(at >= mark, reading)).alias("_b")) \
        .where(F.col("_b.snapshot_at") <= F.col("_a.snapshot_at") + gap)
    # Whole numbers throughout, so that a half is always seen as one.
    exact = around.select("*", _micros(F.col("_a.snapshot_at"), mark).cast("decimal(13,0)").alias("_into"),
                          _micros(F.col("_a.snapshot_at"), F.col("_b.snapshot_at")).cast("decimal(13,0)").alias("_gap"),
                          *[F.col(f"_{x}.view_count").cast("decimal(19,0)").alias(f"_views_{x}") for x in "ab"])
    between = F.expr("(2 * (_views_a * (_gap - _into) + _views_b * _into) + _gap) div nullif(2 * _gap, 0)")
    views = exact.select("video_id", "video_published_at",
                         F.coalesce(between, F.col("_a.view_count")).alias("first_week_views"))
    before = Window.partitionBy("channel_id").orderBy("video_published_at", "video_id").rowsBetween(-earlier, -1)
    ranked = views.join(membership, "video_id").withColumn("_before", F.collect_list("first_week_views").over(before))
    better = F.filter("_before", lambda v: v > F.col("first_week_views"))
    return ranked.select("channel_id", "video_id", "video_published_at", "first_week_views",
                         F.size("_before").alias("compared"), (F.size(better) + 1).alias("rank"),
                         median(F.col("_before")).alias("typical_views"))
