"""Typed, enriched and reporting tables against their DuckDB statements."""

import pytest
from compare import assert_same, duckdb_over

from reelstat.plans import reference_sql as sql
from reelstat.plans import reports

CASES = {
    "bronze_channels": sql.BRONZE_CHANNELS_SQL,
    "bronze_playlists": sql.BRONZE_PLAYLISTS_SQL,
    "bronze_playlist_items": sql.BRONZE_PLAYLIST_ITEMS_SQL,
    "bronze_video_stats": sql.BRONZE_VIDEO_STATS_SQL,
    "bronze_comments": sql.BRONZE_COMMENTS_SQL,
    "silver_channels": sql.SILVER_CHANNELS_SQL,
    "silver_playlists": sql.SILVER_PLAYLISTS_SQL,
    "silver_videos": sql.SILVER_VIDEOS_SQL,
    "silver_comments": sql.SILVER_COMMENTS_SQL,
    "distinct_videos": sql.DISTINCT_VIDEOS_SQL,
    "channel_overview": sql.CHANNEL_OVERVIEW_SQL,
    "channel_overview_per_channel": sql.CHANNEL_OVERVIEW_PER_CHANNEL_SQL,
    "video_rankings": sql.VIDEO_RANKINGS_SQL,
    "video_rankings_nulls_last": sql.VIDEO_RANKINGS_NULLS_LAST_SQL,
    "upload_heatmap": sql.UPLOAD_HEATMAP_SQL,
    "duration_distribution": sql.DURATION_DISTRIBUTION_SQL,
    "content_mix": sql.CONTENT_MIX_SQL,
    "playlist_performance": sql.PLAYLIST_PERFORMANCE_SQL,
    "playlist_performance_nulls_last": sql.PLAYLIST_PERFORMANCE_NULLS_LAST_SQL,
    "comment_sentiment": sql.COMMENT_SENTIMENT_SQL,
    "comment_timeline": sql.COMMENT_TIMELINE_SQL,
    "top_commented_videos": sql.TOP_COMMENTED_VIDEOS_SQL,
    "top_commented_videos_dedup": sql.TOP_COMMENTED_VIDEOS_DEDUP_SQL,
    "top_commenters": sql.TOP_COMMENTERS_SQL,
}
ORDERED = {"duration_distribution", "comment_timeline"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(reports, name)(spark, root)
    assert_same(df, duckdb_over(root), CASES[name], ordered=name in ORDERED)


def test_rank_columns_are_permutations(spark, sf01):
    df = reports.video_rankings(spark, sf01)
    n = df.count()
    for c in ["rn_by_views", "rn_by_like_rate", "rn_by_comment_rate", "rn_newest"]:
        got = sorted(r[0] for r in df.select(c).collect())
        assert got == list(range(1, n + 1))


def test_mix_and_buckets_sum_to_distinct_videos(spark, sf01):
    n = reports.distinct_videos(spark, sf01).count()
    assert reports.content_mix(spark, sf01).agg({"videos_count": "sum"}).first()[0] == n
    assert reports.duration_distribution(spark, sf01).agg({"videos_count": "sum"}).first()[0] == n
