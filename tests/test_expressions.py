"""Column expressions on small hand-made rows, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstat.functions.casts import lenient_number, lenient_timestamp, strict_long, strict_timestamp
from reelstat.functions.duration import duration_bucket, duration_seconds, video_type
from reelstat.functions.numeric import pct
from reelstat.functions.text import Lexicon, crawler_clean
from reelstat.operators.silver import silver_comments

# Comment texts made up for the test, with the features the comment model gives them.
COMMENTS = [
    ("Bài này HAY quá", "POSITIVE", 15, 0, 0, 0),
    ("ĐỈNH 🔥🔥", "POSITIVE", 7, 0, 2, 0),
    ("love it but bad audio", "POSITIVE", 21, 0, 0, 0),
    ("so bad 👎🏼", "NEGATIVE", 9, 0, 2, 0),
    ("whatever", "NEGATIVE", 8, 0, 0, 0),
    ("tệ quá", "NEGATIVE", 6, 0, 0, 0),
    ("❤", "POSITIVE", 1, 0, 0, 0),
    ("🤣 lol", "NEUTRAL", 5, 0, 0, 0),
    ("@an @đức a@b.c", "NEUTRAL", 14, 2, 0, 0),
    ("at 3:45 in 2024", "NEUTRAL", 15, 0, 0, 3),
    ("  two   spaces ", "NEUTRAL", 15, 0, 0, 0),
    ("   ", "NEUTRAL", 3, 0, 0, 0),
    ("first 😀🚀", "NEUTRAL", 8, 0, 2, 0),
]


def _comment_frame(spark, texts):
    rows = [(f"c{i}", "v1", "a", "UCa", t, 1, "2025-03-21T17:33:07Z", "", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "comment_id string, video_id string, author_name string, "
                                       "author_channel_id string, comment_text string, like_count bigint, "
                                       "published_at string, updated_at string, reply_count bigint")


def test_comment_features(spark):
    df = silver_comments(_comment_frame(spark, [c[0] for c in COMMENTS] + ["nan", "", None]))
    got = {r.comment_id: r for r in df.collect()}
    assert len(got) == len(COMMENTS)
    for i, (text, label, length, mentions, emoji, numbers) in enumerate(COMMENTS):
        r = got[f"c{i}"]
        assert (r.sentiment, r.comment_length, r.mention_count, r.emoji_count, r.number_count) == \
            (label, length, mentions, emoji, numbers), text
        assert r.engagement_score == pytest.approx((10 + 10 + 2 * mentions) / length)
    assert got["c10"].comment_text == "two spaces"
    assert got["c11"].comment_text == ""
    assert got["c0"].published_at == dt.datetime(2025, 3, 21, 17, 33, 7)
    assert got["c0"].updated_at is None


DURATIONS = [
    ("PT59S", 59, "0-1m", "Shorts"), ("PT1M", 60, "1-5m", "Normal videos"),
    ("PT4M59S", 299, "1-5m", "Normal videos"), ("PT5M", 300, "5-15m", "Normal videos"),
    ("PT15M", 900, "15-30m", "Normal videos"), ("PT30M", 1800, "30-60m", "Normal videos"),
    ("PT1H", 3600, "60m+", "Normal videos"), ("PT1H2M3S", 3723, "60m+", "Normal videos"),
    ("P1DT2H", 7200, "60m+", "Normal videos"), ("P1DT2H3M", 7380, "60m+", "Normal videos"),
    ("PT1.5S", 5, "0-1m", "Shorts"), ("PT12.5S", 5, "0-1m", "Shorts"),
    ("P0D", 0, "0-1m", "Shorts"), ("", 0, "0-1m", "Shorts"), (None, 0, "0-1m", "Shorts"),
]


def test_durations_buckets_and_types(spark):
    df = spark.createDataFrame([(d,) for d, *_ in DURATIONS], "d string")
    secs = duration_seconds("d")
    out = df.select(secs.alias("s"), duration_bucket(secs).alias("b"),
                    video_type(F.lit(None).cast("timestamp_ntz"), secs).alias("t")).collect()
    assert [(r.s, r.b, r.t) for r in out] == [tuple(x[1:]) for x in DURATIONS]
    private = spark.range(1).select(duration_bucket(F.lit(None).cast("bigint")).alias("b"),
                                    video_type(F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint")).alias("t"))
    assert tuple(private.first()) == ("60m+", "Private videos")
    live = spark.range(1).select(video_type(F.lit("2026-02-01").cast("timestamp_ntz"), F.lit(0).cast("bigint")))
    assert live.first()[0] == "Live"


def test_casts(spark):
    df = spark.createDataFrame([("2025-03-21T17:33:07Z",), ("2025-03-21T17:33:07.12345Z",),
                                ("2025-03-21 17:33:07+00:00",), ("",), (None,), ("bad",)], "s string")
    got = [r[0] for r in df.select(lenient_timestamp("s")).collect()]
    assert got[:3] == [dt.datetime(2025, 3, 21, 17, 33, 7), dt.datetime(2025, 3, 21, 17, 33, 7, 123450),
                       dt.datetime(2025, 3, 21, 17, 33, 7)]
    assert got[3:] == [None, None, None]
    nums = spark.createDataFrame([("12.5",), ("-12.5",), ("n/a",), ("",), ("18570588055",)], "s string")
    assert [r[0] for r in nums.select(lenient_number("s")).collect()] == [13, -13, None, None, 18570588055]
    with pytest.raises(Exception):
        nums.select(strict_long("s")).collect()
    with pytest.raises(Exception):
        df.select(strict_timestamp("s")).collect()


def test_pct_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1005, 100000), (1, 0), (None, 5), (201, 200)], "a bigint, b bigint")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [33.33, 66.67, 1.01, None, None, 100.5]


def test_crawler_clean_is_idempotent(spark):
    # Made-up values with assorted whitespace, including no-break space and U+001C..U+001F.
    values = [None, "nan", " nan ", "a  b", "x\x1cy\x1fz", "  tab\tand\nline\r\n", "NaN", "&quot;<br>"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(crawler_clean("v").alias("v"))
    twice = once.select(crawler_clean("v").alias("v"))
    got = [r[0] for r in once.collect()]
    assert got == ["", "", "", "a b", "x y z", "tab and line", "NaN", "&quot;<br>"]
    assert [r[0] for r in twice.collect()] == got


def test_pct_is_exact_for_very_large_counts(spark):
    pairs = [(a, 9 * 10**12 + 7) for a in range(10**12, 9 * 10**12, 10**11 + 3)]
    got = [r[0] for r in spark.createDataFrame(pairs, "a bigint, b bigint").select(pct(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [(2 * a * 10**4 + b) // (2 * b) / 100 for a, b in pairs]


def test_comments_take_another_keyword_list(spark):
    # made-up comments
    rows = [("c1", "v", "Sehr SCHÖN"), ("c2", "v", "langweilig, aber schön"), ("c3", "v", "langweilig"), ("c4", "v", "great")]
    comments = spark.createDataFrame(rows, "comment_id string, video_id string, comment_text string").selectExpr(
        "*", "'n' author_name", "'a' author_channel_id", "1L like_count", "'' published_at", "'' updated_at", "0L reply_count")
    found = lambda *lexicon: [r.sentiment for r in silver_comments(comments, *lexicon).orderBy("comment_id").collect()]
    assert found(Lexicon(["schön"], ["langweilig"])) == ["POSITIVE", "POSITIVE", "NEGATIVE", "NEUTRAL"]
    assert found(Lexicon([], ["langweilig"])) == ["NEUTRAL", "NEGATIVE", "NEGATIVE", "NEUTRAL"]
    assert found() == ["NEUTRAL", "NEUTRAL", "NEUTRAL", "POSITIVE"]
