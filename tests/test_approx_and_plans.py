"""Approximate reports stay within their error bounds; plans avoid single-task and Python steps."""

import math

import pytest
from pyspark.sql import functions as F

from reelstat.plans import audience, reports
from reelstat.plans.layers import Layers


def test_timeline_distinct_estimates_within_bounds(spark, sf01):
    approx = {r.comment_date: r for r in audience.comment_timeline_approx(spark, sf01).collect()}
    exact = {r.comment_date: r for r in reports.comment_timeline(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for day, e in exact.items():
        a = approx[day]
        for c in ["unique_commenters", "videos_with_comments"]:
            assert abs(a[c] - e[c]) <= max(1, 0.05 * e[c])
        assert (a.daily_comments, a.positive_count, a.positive_rate) == \
            (e.daily_comments, e.positive_count, e.positive_rate)


def test_channel_commenters_within_bounds(spark, sf01):
    lay = Layers(spark, sf01)
    approx = {r.channel_id: r for r in audience.channel_commenters_approx(spark, sf01).collect()}
    membership = audience.audience.channel_membership(lay.raw("playlist_items"), lay.raw("playlists"))
    comments = lay.raw("video_comments").join(membership, "video_id")
    exact = comments.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct(F.when(F.col("author_channel_id") != "", F.col("author_channel_id"))).alias("commenters"))
    for e in exact.collect():
        a = approx[e.channel_id]
        assert a.comments == e.comments
        assert abs(a.commenters - e.commenters) <= max(1, 0.05 * e.commenters)


def test_view_quantiles_are_actual_values_with_close_ranks(spark, sf01):
    videos = Layers(spark, sf01).distinct_videos.where("view_count IS NOT NULL")
    by_type = {}
    for r in videos.select("video_type", "view_count").collect():
        by_type.setdefault(r.video_type, []).append(r.view_count)
    for r in audience.view_quantiles_approx(spark, sf01).collect():
        values = sorted(by_type[r.video_type])
        n = len(values)
        assert r.videos == n and r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.content_mix, reports.top_commented_videos, reports.top_commenters,
                                 reports.playlist_performance, reports.comment_timeline,
                                 audience.channel_audience_overlap, audience.channel_sentiment])
def test_plans_have_no_python_or_cartesian_steps(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(reports.comment_sentiment(spark, sf01))
    assert "author_name" not in plan.split("ReadSchema")[1].split("\n")[0]
