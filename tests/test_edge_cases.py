"""Relational edge cases on a tiny crawl built by the test (all values made up)."""

import datetime as dt
import tempfile

import pytest

from reelstat.plans import reports
from reelstat.sources.tables import EXTRACT_COLUMNS

CHANNELS = [("UC1", "One", "@one", "2020-01-01T00:00:00Z", "VN", "10", "100", "3", "t")]
PLAYLISTS = [
    ("PL1", "first", "", "2021-01-01T00:00:00Z", "UC1", "t1", "2"),
    ("PL2", "second", "", "2021-01-02 00:00:00+00:00", "UC1", "t2", "1"),
    ("PL3", "empty", "", "2021-01-03T00:00:00.12345Z", "UC1", "t3", "0"),
]
ITEMS = [
    ("i1", "PL1", "Vpub", "2021-02-01T00:00:00Z", "0", "2021-02-02T00:00:00Z"),
    ("i2", "PL1", "Vpriv", "", "1", "2021-02-02T00:00:00Z"),
    ("i3", "PL2", "Vpub", "2021-02-01T00:00:00Z", "0", "2021-02-03T00:00:00Z"),
    ("i4", "PL2", "Vzero", "2021-03-01T00:00:00Z", "1", "2021-03-02T00:00:00Z"),
]
STATS = [
    ("Vpub", "Public", "d", "2021-02-01T10:00:00Z", "PT4M59S", "1000", "50", "5", "", "", ""),
    ("Vzero", "Zero", "d", "2021-03-01T10:00:00Z", "PT59S", "0", "0", "0", "", "", ""),
    ("Vlone", "Lonely", "d", "2021-04-01T10:00:00Z", "PT1H", "10", "1", "1", "", "", ""),
]
COMMENTS = [
    ("c1", "Vpub", "alice", "UCa", "love it", "4", "2025-01-01T23:59:00Z", "2025-01-01T23:59:00Z", "3"),
    ("c2", "Vpub", "alice", "UCa", "ok", "0", "2025-01-02T00:01:00Z", "2025-01-02T00:01:00Z", "0"),
    ("c3", "Vlone", "bob", "UCb", "bad", "1", "2025-01-02T00:01:00Z", "2025-01-02T00:01:00Z", "0"),
]


@pytest.fixture(scope="module")
def crawl(spark):
    root = tempfile.mkdtemp(prefix="crawl-")
    for name, rows in [("channels", CHANNELS), ("playlists", PLAYLISTS), ("playlist_items", ITEMS),
                       ("video_stats", STATS), ("video_comments", COMMENTS)]:
        schema = ", ".join(f"`{c}` string" for c in EXTRACT_COLUMNS[name])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_fan_out_over_playlist_entries(spark, crawl):
    fan = {r.video_id: r for r in reports.top_commented_videos(spark, crawl).collect()}
    assert set(fan) == {"Vpub"}  # a comment on a video in no playlist is absent
    r = fan["Vpub"]
    assert (r.total_comments, r.positive_comments, r.neutral_comments, r.total_replies) == (2, 2, 2, 6)
    assert (r.positive_rate, r.comment_rate, r.days_since_published) == (50.0, 0.2, 1795)
    dedup = reports.top_commented_videos_dedup(spark, crawl).first()
    assert (dedup.positive_comments, dedup.total_replies) == (1, 3)


def test_counts_everywhere_else_include_the_lonely_comment(spark, crawl):
    assert sum(r.comment_count for r in reports.comment_sentiment(spark, crawl).collect()) == 3
    assert sum(r.daily_comments for r in reports.comment_timeline(spark, crawl).collect()) == 3


def test_private_video_tops_its_playlist_unless_nulls_last(spark, crawl):
    first = {r.playlist_id: r for r in reports.playlist_performance(spark, crawl).collect()}
    last = {r.playlist_id: r for r in reports.playlist_performance_nulls_last(spark, crawl).collect()}
    assert (first["PL1"].top_video_id, first["PL1"].top_video_views, first["PL1"].items_detected) == ("Vpriv", None, 2)
    assert (last["PL1"].top_video_id, last["PL1"].top_video_views) == ("Vpub", 1000)
    assert first["PL3"].items_detected is None and first["PL3"].top_video_id is None
    assert first["PL2"].top_video_id == "Vpub"


def test_zero_view_video_ranks_first_by_rate(spark, crawl):
    ranks = {r.video_id: r for r in reports.video_rankings(spark, crawl).collect()}
    assert set(ranks) == {"Vpub", "Vzero"}  # the private video has no title
    assert ranks["Vzero"].rn_by_like_rate == 1 and ranks["Vzero"].like_per_view is None
    assert ranks["Vpub"].rn_by_views == 1
    last = {r.video_id: r for r in reports.video_rankings_nulls_last(spark, crawl).collect()}
    assert last["Vzero"].rn_by_like_rate == 2


def test_active_days_count_midnights(spark, crawl):
    alice = [r for r in reports.top_commenters(spark, crawl).collect() if r.author_name == "alice"][0]
    assert alice.active_days == 1 and alice.total_comments == 2
    assert alice.first_comment_at == dt.datetime(2025, 1, 1, 23, 59)


def test_types_buckets_and_private_videos(spark, crawl):
    mix = {r.video_type: r for r in reports.content_mix(spark, crawl).collect()}
    assert mix["Private videos"].videos_count == 1 and mix["Private videos"].total_views is None
    buckets = {r.duration_bucket: r for r in reports.duration_distribution(spark, crawl).collect()}
    assert buckets["60m+"].videos_count == 1 and buckets["60m+"].avg_duration_sec is None
    overview = reports.channel_overview(spark, crawl).first()
    assert overview.avg_video_length_sec == pytest.approx((299 + 59) / 2)
    assert overview.avg_like_per_view == pytest.approx(0.05)
