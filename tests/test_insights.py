"""Reports on crawls, comments and view counts, on small rows made up for the tests."""

from datetime import datetime, timedelta

import pytest

from reelstat.operators import comments, crawl, growth, upkeep
from reelstat.streaming.jobs import COMMENT_SCHEMA

T = datetime(2025, 12, 1)
READINGS = "history_id string, video_id string, view_count long, like_count long, comment_count long, snapshot_at timestamp_ntz"


def _readings(spark, rows):
    return spark.createDataFrame([(f"{v}_{t}", v, n, 0, 0, T + timedelta(hours=t)) for v, t, n in rows], READINGS)


def _comments(spark, rows):
    return spark.createDataFrame([(f"c{i}", video, "name", account, text, likes, T, T, 0)
                                  for i, (video, account, text, likes) in enumerate(rows)], COMMENT_SCHEMA)


def test_copied_comments_compare_letters_and_digits(spark):
    rows = [("v1", "a", "Mùa hè, 2025!", 0), ("v2", "", "<b>MÙA</b>&nbsp;hè 🔥 2025", 0),
            ("v3", None, "mùa hè 2025", 0), ("v3", "b", "mùa   hè\n2025", 0),
            ("v1", "a", "mua he 2025", 0), ("v1", "a", "!!!", 0), ("v2", "a", "🔥", 0), ("v3", "a", "?", 0),
            ("v1", "a", "nan", 0), ("v2", "a", "nan", 0), ("v3", "a", "nan", 0), ("v1", "a", None, 0)]
    got = comments.copied_comments(_comments(spark, rows)).collect()
    assert [(r.text, r.example, r.comments, r.videos, r.accounts) for r in got] == [("mùahè2025", "Mùa hè, 2025!", 4, 3, 2)]


def test_very_long_texts_are_compared_whole(spark):
    long = "aé1 " * 100_000
    got = comments.copied_comments(_comments(spark, [(v, "a", long + v[0], 0) for v in ("v1", "v2", "v3")])).first()
    assert len(got.text) == 300_001


@pytest.mark.parametrize("text, want", [
    ("0:05 and 75:30 and 1:02:03", [5, 4530, 3723]), (":1:10:", [70]), ("1:60", []), ("1:75:00", []), ("123:10", []),
    ("1:2", []), ("<a href='t=9:59'>1:00</a>", [60]), ("1:2:3:4", []), ("", []), ("12:34:56", [45296])])
def test_clock_times(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(comments.clock_times(df.t)).first()[0] == want


def test_highlights_count_a_comment_once_in_each_stretch(spark):
    rows = [("v", "a", "0:11 0:12 0:19", 3), ("v", "b", "0:15, then 0:41", None), ("v", "b", "0:58", 1),
            ("v", "c", "1:01", 9), ("gone", "c", "0:01", 9)]
    stats = spark.createDataFrame([("v", 58)], "video_id string, duration_seconds long")
    got = comments.video_highlights(_comments(spark, rows), stats).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 10, 2, 3), (2, 40, 1, 0), (3, 50, 1, 1)]


def test_backfill_uses_every_day_in_full(spark):
    stats = spark.createDataFrame([("a", 9, 250), ("b", 5, 100), ("c", None, 1), ("done", 7, 2), ("unknown", 8, None)],
                                  "video_id string, view_count long, comment_count long")
    stored = _comments(spark, [("done", "x", "t", 0), ("done", "x", "t", 0), ("b", "x", "t", 0)])
    got = crawl.comment_backfill_plan(stats, stored, per_day=2).collect()
    assert sorted(tuple(r) for r in got) == [("a", 250, 0, 3, 1, 2), ("b", 100, 1, 1, 2, 2), ("c", 1, 0, 1, 3, 3)]


def test_outages_span_failures_between_successes(spark):
    log = [("a", 0, "SUCCESS"), ("a", 1, "FAILED"), ("a", 2, None), ("a", 2, "PARTIAL"), ("a", 3, "FAILED"), ("a", 3, "SUCCESS"),
           ("b", 1, "FAILED"), ("b", 30, "FAILED"), ("c", 3, "FAILED"), ("d", 2, "SUCCESS"), ("a", 30, "FAILED")]
    df = spark.createDataFrame([("videos", e, T + timedelta(hours=h), s) for e, h, s in log] * 2,
                               "entity_type string, entity_id string, last_crawl_at timestamp_ntz, status string")

    def hours(t):
        return t and (t - T) // timedelta(hours=1)

    got = {(r.entity_id, hours(r.started_at)): (r.failed_attempts, hours(r.last_success_at), hours(r.recovered_at), r.entities_down)
           for r in crawl.crawl_outages(df).collect()}
    assert got == {("a", 1): (2, 0, 3, 2), ("a", 30): (1, 3, None, 3),
                   ("b", 1): (2, None, None, 2), ("c", 3): (1, None, None, 2)}


def test_anomalies_spread_gains_over_days_without_a_crawl(spark):
    gains = [(1, 10), (1, 10), (1, 12), (1, 9), (1, 10), (1, 500), (50, 500), (1, -300)]
    rows, day, views = [("v", 0, 1000), ("short", 0, 0), ("short", 24, 9999)], 0, 1000
    for days, gain in gains:
        day, views = day + days, views + gain
        rows.append(("v", 24 * day, views))
    got = growth.view_anomalies(growth.video_daily_growth(_readings(spark, rows + rows[:3]))).collect()
    assert sorted((r.video_id, r.daily_gain, r.usual_gain) for r in got) == [("v", -300.0, 10.0), ("v", 500.0, 10.0)]


def test_title_changes_compare_the_weeks_around_them(spark):
    versions = [("v", "s1", T, "Old"), ("v", "s2", T + timedelta(days=10), "New"), ("v", "s2", T + timedelta(days=10), "New"),
                ("v", "s3", T + timedelta(days=40), None), ("v", "s4", T + timedelta(days=50), "Other"), ("w", "s5", T, "New"),
                ("v", "s6", T + timedelta(days=60), "Last")]
    titles = spark.createDataFrame(versions, "video_id string, scd_id string, valid_from timestamp_ntz, video_title string")
    rows = [("v", 24 * 2, 0), ("v", 24 * 3, 10), ("v", 24 * 9, 70), ("v", 24 * 10, 100), ("v", 24 * 10, 90), ("v", 24 * 16 + 12, 230)]
    got = {r.scd_id: r for r in growth.title_change_impact(titles, _readings(spark, rows)).collect()}
    assert set(got) == {"s2", "s6"}
    assert (got["s2"].views_per_day_before, got["s2"].views_per_day_after, got["s2"].change_ratio) == (10.0, 20.0, 2.0)
    assert (got["s6"].views_per_day_before, got["s6"].change_ratio) == (None, None)


def test_first_week_views_lie_between_readings(spark):
    stats = spark.createDataFrame([(v, T + timedelta(hours=h)) for v, h in (("a", 0), ("b", 1), ("c", 2), ("far", 3))] + [("x", None)],
                                  "video_id string, video_published_at timestamp_ntz")
    week = 7 * 24
    rows = [("a", week - 1, 10), ("a", week + 1, 11), ("b", week + 1, 40), ("b", week + 2, 90), ("c", week, 20), ("c", week + 4, 24),
            ("far", week - 60, 1), ("far", week + 60, 9)]
    members = spark.createDataFrame([(v, "ch") for v in ("a", "b", "c", "far")], "video_id string, channel_id string")
    got = growth.first_week_ranking(_readings(spark, rows), stats, members).orderBy("video_id").collect()
    assert [tuple(r)[1:2] + tuple(r)[3:] for r in got] == [("a", 11, 0, 1, None), ("b", 40, 1, 1, 11.0), ("c", 22, 2, 2, 25.5)]


def test_repair_leaves_one_version_at_any_time(spark, odd):
    stored = spark.read.parquet(f"{odd}/snp_video.parquet")
    once = upkeep.repaired_versions(stored).checkpoint()
    assert sorted(map(str, upkeep.repaired_versions(once).collect())) == sorted(map(str, once.collect()))
    assert once.where("valid_to IS NULL").count() == once.select("video_id").distinct().count()


def test_compacting_daily_equals_compacting_once(spark):
    rows = [(v, 5 * k, k) for v in "ab" for k in range(0, 150, 1 + (v == "b"))]
    log = _readings(spark, rows + rows[:40])
    daily = log
    for day in range(20, 32):
        daily = upkeep.compacted_readings(daily, T + timedelta(days=day)).checkpoint()
    once = upkeep.compacted_readings(log, T + timedelta(days=31)).collect()
    assert sorted(daily.collect()) == sorted(once)
    assert len(once) < len(rows) and {r.history_id for r in once} >= {"a_0", "b_0", "a_745", "b_740"}


def test_empty_tables(spark):
    none, texts = _readings(spark, []), _comments(spark, [])
    stats = spark.createDataFrame([], "video_id string, view_count long, comment_count long, duration_seconds long, video_published_at timestamp_ntz")
    members = spark.createDataFrame([], "video_id string, channel_id string")
    for result in (comments.copied_comments(texts), comments.video_highlights(texts, stats), crawl.comment_backfill_plan(stats, texts),
                   growth.view_anomalies(growth.video_daily_growth(none)), growth.first_week_ranking(none, stats, members),
                   upkeep.compacted_readings(none, T)):
        assert result.collect() == []
