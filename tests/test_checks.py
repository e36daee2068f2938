"""Each kind of data check catches a planted fault and treats NULL as declared."""

import tempfile

from pyspark.sql import functions as F

from reelstat.operators import checks
from reelstat.plans import reports


def test_each_check_kind_on_planted_faults(spark):
    df = spark.createDataFrame(
        [("a", "VN", 5, "x"), ("a", "vn", 0, "x"), ("b", None, None, None), (None, "", 20000, None), (None, "", 7, None)],
        "k string, country string, n int, p string")
    parent = spark.createDataFrame([("x",)], "p string")
    assert checks.check_not_null(df, "k").count() == 2
    assert [tuple(r) for r in checks.check_unique(df, "k").collect()] == [("a", 2)]
    assert sorted(tuple(r) for r in checks.check_accepted_values(df, "country", ["VN"]).collect()) == \
        [("", 2), ("vn", 1)]
    assert sorted(r.n for r in checks.check_accepted_range(df, "n", 1, 10000).collect()) == [0, 20000]
    assert checks.check_accepted_range(df, "n", lo=1).count() == 1
    combos = {tuple(r) for r in checks.check_unique_combination(df, ["k", "p"]).collect()}
    assert combos == {("a", "x", 2), (None, None, 2)}
    orphan = spark.createDataFrame([("x",), ("y",), (None,)], "p string")
    assert [r.p for r in checks.check_relationship(orphan, "p", parent, "p").collect()] == ["y"]


def test_quality_report_counts_every_declared_check(spark, sf001):
    from reelstat.plans.layers import Layers

    lay = Layers(spark, sf001)
    tables = {name: getattr(reports, name)(spark, sf001) for name in [
        "bronze_channels", "bronze_playlists", "bronze_playlist_items", "bronze_video_stats", "silver_channels",
        "silver_playlists", "silver_videos", "silver_comments", "channel_overview", "video_rankings",
        "upload_heatmap", "duration_distribution", "content_mix", "playlist_performance", "comment_sentiment",
        "comment_timeline", "top_commented_videos", "top_commenters"]}
    tables["video_comments"] = lay.raw("video_comments")
    # Plant one fault of each kind.
    tables["bronze_channels"] = tables["bronze_channels"].unionByName(tables["bronze_channels"].limit(1))
    tables["content_mix"] = tables["content_mix"].withColumn("video_type", F.lit("Other"))
    tables["top_commenters"] = tables["top_commenters"].withColumn("total_comments", F.lit(1).cast("bigint"))
    tables["upload_heatmap"] = tables["upload_heatmap"].withColumn("published_hour", F.lit(3))
    tables["bronze_playlists"] = tables["bronze_playlists"].withColumn("channel_id", F.lit("UCnone"))
    tables["comment_timeline"] = tables["comment_timeline"].withColumn("comment_date", F.lit(None).cast("timestamp_ntz"))
    report = {(r.table_name, r.column_name, r.check_kind): r.failures for r in checks.quality_report(tables).collect()}
    assert len(report) == 60
    assert report[("bronze_channels", "channel_id", "unique")] == 1
    assert report[("content_mix", "video_type", "accepted_values")] > 0
    assert report[("top_commenters", "total_comments", "accepted_range")] > 0
    assert report[("upload_heatmap", "published_dow,published_hour", "unique_combination")] > 0
    assert report[("bronze_playlists", "channel_id", "relationship")] == tables["bronze_playlists"].count()
    assert report[("comment_timeline", "comment_date", "not_null")] == tables["comment_timeline"].count()


def test_results_do_not_depend_on_how_input_is_split(spark, sf01):
    folder = tempfile.mkdtemp(prefix="split-")
    for name in ["channels", "playlists", "playlist_items", "video_stats", "video_comments"]:
        spark.read.parquet(f"{sf01}/{name}.parquet").repartition(7).write.parquet(f"{folder}/{name}.parquet")
    for job in [reports.content_mix, reports.top_commenters, reports.playlist_performance,
                reports.top_commented_videos, reports.video_rankings]:
        a = sorted(map(str, job(spark, sf01).collect()))
        b = sorted(map(str, job(spark, folder).collect()))
        assert a == b, job.__name__
