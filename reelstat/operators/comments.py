"""What comments say beyond their sentiment: copied texts, moments of videos, labels by other keywords.

Inputs are current comments (one row per comment, latest version) unless stated otherwise.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelstat.functions.numeric import pct

TAG = r"<[A-Za-z/][^>]*>"
ENTITY = r"&[A-Za-z0-9#]+;"
# A letter or digit with what follows it of letters, digits and combining marks; or anything else.
_WORDS_OR_REST = r"([\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*)|[^\p{L}\p{Nd}]+"


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    # Spark has no expression for Unicode normalisation.
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def comparable(text: Column) -> Column:
    """``text`` reduced to its letters and digits, lower-case and composed.

    Texts that differ only in case, white space, punctuation, emoji, HTML tags and entities, or in
    how accents are stored, become equal. ``''`` if nothing is left; NULL stays NULL.
    """
    bare = F.regexp_replace(text, f"{TAG}|{ENTITY}", "")
    return _composed(F.lower(F.regexp_replace(bare, _WORDS_OR_REST, "$1")))


def copied_comments(comments: DataFrame, min_videos: int = 3) -> DataFrame:
    """Texts found under at least ``min_videos`` videos: how often, by how many accounts, and since when.

    Texts are compared as :func:`comparable` gives them. NULL and ``nan`` are no texts.
    """
    known = comments.where(F.col("comment_text") != "nan").withColumn("text", comparable(F.col("comment_text")))
    account = F.when(F.col("author_channel_id") != "", F.col("author_channel_id"))
    return known.where("text <> ''").groupBy("text").agg(
        F.min_by("comment_text", "comment_id").alias("example"),
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct("video_id").alias("videos"),
        F.countDistinct(account).alias("accounts"),
        F.min("published_at").alias("first_posted_at"),
        F.max("published_at").alias("last_posted_at")).where(F.col("videos") >= min_videos)


def clock_times(text: Column) -> Column:
    """The clock times (``m:ss`` to ``hh:mm:ss``) named in a text, in seconds."""
    runs = F.regexp_extract_all(F.regexp_replace(text, TAG, " "), F.lit("[0-9:]+"), F.lit(0))
    shown = F.filter(F.transform(runs, lambda r: F.btrim(r, F.lit(":"))),
                     lambda r: r.rlike(r"^([0-9]{1,2}:[0-5][0-9]|[0-9]{1,2}):[0-5][0-9]$"))
    return F.transform(shown, lambda r: F.aggregate(
        F.split(r, ":"), F.lit(0).cast("bigint"), lambda total, part: total * 60 + part.cast("bigint")))


def video_highlights(comments: DataFrame, stats: DataFrame, seconds: int = 10, n: int = 5) -> DataFrame:
    """The ``n`` stretches of each video whose clock times appear in most comments; ties go to the earlier one.

    A comment counts once in every stretch of ``seconds`` that it names. Times past the end of the video
    don't count, nor do videos without statistics.
    """
    named = comments.select("comment_id", "video_id", "like_count", F.explode(clock_times(F.col("comment_text"))).alias("at"))
    stretch = F.floor(F.col("at") / seconds).cast("bigint") * seconds
    # A stretch that the video's end cuts counts if the comment's earliest time in it is before the end.
    once = named.groupBy("video_id", "comment_id", stretch.alias("start_second")).agg(
        F.min("at").alias("at"), F.max("like_count").alias("likes"))
    # Reduced to a row for each second before the join, however many comments a video has.
    per_second = once.groupBy("video_id", "start_second", "at").agg(
        F.count(F.lit(1)).alias("comments"), F.sum(F.coalesce("likes", F.lit(0))).alias("likes"))
    within = per_second.join(stats.select("video_id", "duration_seconds"), "video_id").where("at <= duration_seconds")
    totals = within.groupBy("video_id", "start_second").agg(
        F.sum("comments").cast("bigint").alias("comments"), F.sum("likes").cast("bigint").alias("likes"))
    rank = F.row_number().over(Window.partitionBy("video_id").orderBy(F.desc("comments"), "start_second"))
    return totals.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n).select(
        "video_id", "rank", "start_second", "comments", "likes")


def label_changes(labelled: DataFrame) -> DataFrame:
    """Comments, videos and share of all comments for every pair of ``old_sentiment`` and ``sentiment``."""
    pairs = labelled.groupBy("old_sentiment", F.col("sentiment").alias("new_sentiment")).agg(
        F.count(F.lit(1)).alias("comments"), F.countDistinct("video_id").alias("videos"))
    total = F.sum("comments").over(Window.partitionBy())  # over nine rows at most
    return pairs.withColumn("percentage", pct(F.col("comments"), total, 2))
