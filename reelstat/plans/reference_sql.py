"""What the typed, enriched and reporting tables contain, stated as plain DuckDB SQL.

Each constant is one SELECT over the raw tables registered as views under their own
names. They are written in the straightforward relational form (one big join, then
group), independent of the Spark plans, so the tests can compare the two.
"""

from __future__ import annotations

from reelstat.functions.text import EMOJI_PATTERN as _EMOJI
from reelstat.functions.text import NEGATIVE_WORDS as _NEGATIVE
from reelstat.functions.text import POSITIVE_WORDS as _POSITIVE

AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"


def pct_sql(a: str, b: str, digits: int) -> str:
    """round(100·a/b, digits) half up, in exact integer arithmetic; NULL when b is 0."""
    a, b = f"CAST({a} AS BIGINT)", f"CAST({b} AS BIGINT)"
    return (f"(CASE WHEN {b} <> 0 THEN ((2 * {a} * {10 ** (digits + 2)} + {b}) // (2 * {b}))"
            f" / {float(10 ** digits)} END)")


def exact_mean_sql(x: str) -> str:
    """Mean of a fractional expression from a fixed-point sum; text in between makes both casts exact."""
    total = f"SUM(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)))"
    return f"(CAST(CAST({total} AS VARCHAR) AS DOUBLE) / NULLIF(COUNT({x}), 0))"


def _ratio(a: str, b: str) -> str:
    return f"(CASE WHEN {b} <> 0 THEN CAST({a} AS DOUBLE) / {b} END)"


def _count(pattern: str, col: str = "comment_text") -> str:
    return f"CAST(len(regexp_extract_all({col}, '{pattern}')) AS INTEGER)"


def _any(words: list[str]) -> str:
    return " OR ".join(f"contains(lower(comment_text), '{w}')" for w in words)


def _part(unit: str) -> str:
    digits = f"regexp_extract(coalesce(duration_iso8601, ''), '^[^{unit}]*?([0-9]*){unit}', 1)"
    return f"(CASE WHEN {digits} = '' THEN 0 ELSE CAST({digits} AS BIGINT) END)"


BRONZE_CHANNELS_SQL = """
SELECT channel_id, title, customUrl AS customurl,
       CAST(NULLIF(publishedAt, '') AS TIMESTAMP) AS published_at,
       country,
       CAST(NULLIF(subscriberCount, '') AS BIGINT) AS subscriber_count,
       CAST(NULLIF(viewCount, '') AS BIGINT) AS view_count,
       CAST(NULLIF(videoCount, '') AS BIGINT) AS video_count,
       thumbnail_high AS channel_thumbnail_url
FROM channels"""

BRONZE_PLAYLISTS_SQL = """
SELECT playlist_id, playlist_title, playlist_desc,
       CAST(NULLIF(published_at, '') AS TIMESTAMP) AS published_at,
       channel_id, thumb_high AS playlist_thumbnail_url,
       CAST(NULLIF(item_count, '') AS BIGINT) AS item_count
FROM playlists"""

BRONZE_PLAYLIST_ITEMS_SQL = """
SELECT id AS playlist_item_id, playlist_id, video_id,
       CAST(NULLIF(videoPublishedAt, '') AS TIMESTAMP) AS video_published_at,
       CAST(NULLIF(position, '') AS INTEGER) AS position,
       CAST(NULLIF(publishedAt, '') AS TIMESTAMP) AS added_at
FROM playlist_items"""

BRONZE_VIDEO_STATS_SQL = f"""
SELECT video_id, video_title, video_desc,
       TRY_CAST(NULLIF(video_published_at, '') AS TIMESTAMP) AS video_published_at,
       duration_iso8601,
       TRY_CAST(TRY_CAST(NULLIF(view_count, '') AS DECIMAL(38, 0)) AS BIGINT) AS view_count,
       TRY_CAST(TRY_CAST(NULLIF(like_count, '') AS DECIMAL(38, 0)) AS BIGINT) AS like_count,
       TRY_CAST(TRY_CAST(NULLIF(comment_count, '') AS DECIMAL(38, 0)) AS BIGINT) AS comment_count,
       {_part('H')} * 3600 + {_part('M')} * 60 + {_part('S')} AS duration_seconds,
       TRY_CAST(NULLIF(live_actual_start, '') AS TIMESTAMP) AS live_actual_start,
       TRY_CAST(NULLIF(live_actual_end, '') AS TIMESTAMP) AS live_actual_end,
       TRY_CAST(NULLIF(live_scheduled_start, '') AS TIMESTAMP) AS live_scheduled_start
FROM video_stats"""

BRONZE_COMMENTS_SQL = """
SELECT comment_id, video_id, author_name, author_channel_id, comment_text,
       TRY_CAST(NULLIF(like_count, '') AS BIGINT) AS like_count,
       published_at, updated_at,
       TRY_CAST(NULLIF(reply_count, '') AS BIGINT) AS reply_count
FROM video_comments"""

SILVER_CHANNELS_SQL = BRONZE_CHANNELS_SQL

SILVER_PLAYLISTS_SQL = f"""
SELECT p.*, c.title AS channel_title
FROM ({BRONZE_PLAYLISTS_SQL}) p LEFT JOIN ({BRONZE_CHANNELS_SQL}) c ON p.channel_id = c.channel_id"""

SILVER_VIDEOS_SQL = f"""
SELECT i.playlist_item_id, i.playlist_id, p.channel_id, i.video_id,
       s.video_title, s.video_desc, s.video_published_at, s.view_count, s.like_count,
       s.comment_count, s.duration_seconds,
       CAST(date_diff('day', CAST(s.video_published_at AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER)
           AS video_age_days,
       CASE WHEN s.live_scheduled_start IS NOT NULL THEN 'Live'
            WHEN s.duration_seconds < 60 THEN 'Shorts'
            WHEN s.duration_seconds IS NULL THEN 'Private videos'
            ELSE 'Normal videos' END AS video_type,
       CASE WHEN s.duration_seconds < 60 THEN '0-1m'
            WHEN s.duration_seconds < 300 THEN '1-5m'
            WHEN s.duration_seconds < 900 THEN '5-15m'
            WHEN s.duration_seconds < 1800 THEN '15-30m'
            WHEN s.duration_seconds < 3600 THEN '30-60m'
            ELSE '60m+' END AS duration_bucket,
       i.added_at AS video_added_to_playlist_at,
       i.position AS video_position_in_playlist,
       CAST(NULL AS VARCHAR) AS video_thumbnail_url
FROM ({BRONZE_PLAYLIST_ITEMS_SQL}) i
LEFT JOIN ({BRONZE_PLAYLISTS_SQL}) p ON i.playlist_id = p.playlist_id
LEFT JOIN ({BRONZE_VIDEO_STATS_SQL}) s ON i.video_id = s.video_id"""

SILVER_COMMENTS_SQL = f"""
SELECT comment_id, video_id, author_name, author_channel_id,
       trim(regexp_replace(comment_text, '[ \\t\\n\\r\\f]+', ' ', 'g'), ' ') AS comment_text,
       CASE WHEN {_any(_POSITIVE)} THEN 'POSITIVE'
            WHEN {_any(_NEGATIVE)} THEN 'NEGATIVE'
            ELSE 'NEUTRAL' END AS sentiment,
       like_count,
       TRY_CAST(NULLIF(published_at, '') AS TIMESTAMP) AS published_at,
       TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) AS updated_at,
       reply_count,
       {_count('@[A-Za-z0-9_]+')} AS mention_count,
       CAST(length(comment_text) AS INTEGER) AS comment_length,
       {_count(_EMOJI)} AS emoji_count,
       {_count('[0-9]+')} AS number_count,
       CASE WHEN length(comment_text) > 0
            THEN CAST(like_count * 10 + reply_count * 5 + {_count('@[A-Za-z0-9_]+')} * 2 AS DOUBLE)
                 / length(comment_text)
            ELSE 0 END AS engagement_score
FROM ({BRONZE_COMMENTS_SQL}) b
WHERE comment_text IS NOT NULL AND comment_text <> '' AND comment_text <> 'nan'"""

DISTINCT_VIDEOS_SQL = f"""
SELECT DISTINCT video_id, video_title, video_desc, video_published_at, view_count, like_count,
       comment_count, duration_seconds, video_age_days, video_type, duration_bucket
FROM ({SILVER_VIDEOS_SQL}) v"""

_CHANNEL_FIELDS = """c.channel_id, c.title AS channel_title, c.customurl AS channel_custom_url,
       c.published_at AS channel_published_at, c.country, c.subscriber_count,
       c.view_count AS channel_view_count, c.video_count AS channel_video_count,
       c.channel_thumbnail_url"""

_AVERAGES = f"""avg(duration_seconds) AS avg_video_length_sec,
       {exact_mean_sql(_ratio('like_count', 'view_count'))} AS avg_like_per_view,
       {exact_mean_sql(_ratio('comment_count', 'view_count'))} AS avg_comment_per_view"""

CHANNEL_OVERVIEW_SQL = f"""
WITH a AS (SELECT {_AVERAGES} FROM ({DISTINCT_VIDEOS_SQL}) d)
SELECT {_CHANNEL_FIELDS}, a.avg_video_length_sec, a.avg_like_per_view, a.avg_comment_per_view
FROM ({BRONZE_CHANNELS_SQL}) c LEFT JOIN a ON TRUE"""

CHANNEL_OVERVIEW_PER_CHANNEL_SQL = f"""
WITH pairs AS (SELECT DISTINCT channel_id, video_id, duration_seconds, like_count, view_count,
                      comment_count
               FROM ({SILVER_VIDEOS_SQL}) v WHERE channel_id IS NOT NULL),
     a AS (SELECT channel_id, {_AVERAGES} FROM pairs GROUP BY channel_id)
SELECT {_CHANNEL_FIELDS}, a.avg_video_length_sec, a.avg_like_per_view, a.avg_comment_per_view
FROM ({BRONZE_CHANNELS_SQL}) c LEFT JOIN a ON c.channel_id = a.channel_id"""


def _rankings_sql(nulls: str) -> str:
    n = f"NULLS {nulls.upper()}"
    return f"""
WITH d AS (SELECT *, {_ratio('like_count', 'view_count')} AS like_per_view,
                  {_ratio('comment_count', 'view_count')} AS comment_per_view
           FROM ({DISTINCT_VIDEOS_SQL}) x WHERE video_title IS NOT NULL)
SELECT video_id, video_title, video_desc, CAST(video_published_at AS DATE) AS published_date,
       duration_seconds, coalesce(view_count, 0) AS view_count, coalesce(like_count, 0) AS like_count,
       coalesce(comment_count, 0) AS comment_count, like_per_view, comment_per_view,
       CAST(row_number() OVER (ORDER BY view_count DESC {n}, video_id) AS INTEGER) AS rn_by_views,
       CAST(row_number() OVER (ORDER BY like_per_view DESC {n}, video_id) AS INTEGER) AS rn_by_like_rate,
       CAST(row_number() OVER (ORDER BY comment_per_view DESC {n}, video_id) AS INTEGER)
           AS rn_by_comment_rate,
       CAST(row_number() OVER (ORDER BY video_published_at DESC {n}, video_id) AS INTEGER) AS rn_newest
FROM d"""


VIDEO_RANKINGS_SQL = _rankings_sql("first")
VIDEO_RANKINGS_NULLS_LAST_SQL = _rankings_sql("last")

UPLOAD_HEATMAP_SQL = f"""
SELECT CAST(dayofweek(video_published_at) AS INTEGER) AS published_dow,
       CAST(hour(video_published_at) AS INTEGER) AS published_hour,
       count(DISTINCT video_id) AS videos_count
FROM (SELECT DISTINCT video_id, video_published_at FROM ({SILVER_VIDEOS_SQL}) v
      WHERE video_published_at IS NOT NULL) p
GROUP BY 1, 2"""

DURATION_DISTRIBUTION_SQL = f"""
SELECT duration_bucket, count(*) AS videos_count, avg(duration_seconds) AS avg_duration_sec
FROM ({DISTINCT_VIDEOS_SQL}) d
GROUP BY duration_bucket
ORDER BY list_position(['0-1m', '1-5m', '5-15m', '15-30m', '30-60m', '60m+'], duration_bucket)"""

CONTENT_MIX_SQL = f"""
SELECT video_type, count(*) AS videos_count, CAST(sum(view_count) AS BIGINT) AS total_views,
       {exact_mean_sql(_ratio('like_count', 'view_count'))} AS avg_like_per_view,
       {exact_mean_sql(_ratio('comment_count', 'view_count'))} AS avg_comment_per_view
FROM ({DISTINCT_VIDEOS_SQL}) d
GROUP BY video_type
ORDER BY videos_count DESC, video_type"""


def _playlist_performance_sql(nulls: str) -> str:
    return f"""
WITH m AS (SELECT DISTINCT playlist_id, video_id, video_title, view_count FROM ({SILVER_VIDEOS_SQL}) v),
     n AS (SELECT playlist_id, count(*) AS items_detected FROM m GROUP BY playlist_id),
     t AS (SELECT *, row_number() OVER (PARTITION BY playlist_id
                                        ORDER BY view_count DESC NULLS {nulls.upper()}, video_id) AS rn
           FROM m)
SELECT p.playlist_id, p.playlist_title, p.item_count AS item_count_declared, n.items_detected,
       p.channel_id, p.channel_title, p.playlist_thumbnail_url,
       t.video_id AS top_video_id, t.video_title AS top_video_title, t.view_count AS top_video_views
FROM ({SILVER_PLAYLISTS_SQL}) p
LEFT JOIN n ON p.playlist_id = n.playlist_id
LEFT JOIN t ON p.playlist_id = t.playlist_id AND t.rn = 1"""


PLAYLIST_PERFORMANCE_SQL = _playlist_performance_sql("first")
PLAYLIST_PERFORMANCE_NULLS_LAST_SQL = _playlist_performance_sql("last")

COMMENT_SENTIMENT_SQL = f"""
WITH g AS (
  SELECT sentiment, count(*) AS comment_count, avg(like_count) AS avg_likes,
         CAST(sum(like_count) AS BIGINT) AS total_likes, max(like_count) AS max_likes,
         avg(reply_count) AS avg_replies, CAST(sum(reply_count) AS BIGINT) AS total_replies,
         avg(comment_length) AS avg_length, max(comment_length) AS max_length,
         min(comment_length) AS min_length, avg(emoji_count) AS avg_emojis,
         {exact_mean_sql('engagement_score')} AS avg_engagement_score, max(engagement_score) AS max_engagement_score
  FROM ({SILVER_COMMENTS_SQL}) c GROUP BY sentiment)
SELECT sentiment, comment_count, {pct_sql('comment_count', 'sum(comment_count) OVER ()', 2)} AS percentage,
       avg_likes, total_likes, max_likes, avg_replies, total_replies, avg_length, max_length,
       min_length, avg_emojis, avg_engagement_score, max_engagement_score
FROM g ORDER BY comment_count DESC, sentiment"""

_TIMELINE_BODY = f"""count(*) AS daily_comments,
         count(DISTINCT author_name) AS unique_commenters,
         count(DISTINCT video_id) AS videos_with_comments,
         avg(like_count) AS avg_likes, CAST(sum(like_count) AS BIGINT) AS total_likes,
         avg(reply_count) AS avg_replies,
         count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive_count,
         count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative_count,
         count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral_count,
         avg(comment_length) AS avg_comment_length, avg(emoji_count) AS avg_emojis,
         {exact_mean_sql('engagement_score')} AS avg_engagement_score"""

COMMENT_TIMELINE_SQL = f"""
WITH g AS (
  SELECT CAST(CAST(published_at AS DATE) AS TIMESTAMP) AS comment_date, {_TIMELINE_BODY}
  FROM ({SILVER_COMMENTS_SQL}) c WHERE published_at IS NOT NULL GROUP BY 1)
SELECT comment_date, daily_comments, unique_commenters, videos_with_comments, avg_likes,
       total_likes, avg_replies, positive_count, negative_count, neutral_count,
       {pct_sql('positive_count', 'daily_comments', 2)} AS positive_rate,
       avg_comment_length, avg_emojis, avg_engagement_score
FROM g ORDER BY comment_date DESC"""


def _top_commented_sql(videos: str) -> str:
    return f"""
WITH j AS (
  SELECT v.video_id, v.video_title, v.video_published_at, v.view_count,
         v.like_count AS video_likes, v.comment_count AS api_comment_count,
         c.comment_id, c.like_count, c.reply_count, c.comment_length, c.engagement_score, c.sentiment
  FROM ({videos}) v JOIN ({SILVER_COMMENTS_SQL}) c ON v.video_id = c.video_id),
g AS (
  SELECT video_id, video_title, video_published_at, view_count, video_likes, api_comment_count,
         count(DISTINCT comment_id) AS total_comments, avg(like_count) AS avg_comment_likes,
         CAST(sum(reply_count) AS BIGINT) AS total_replies, avg(comment_length) AS avg_comment_length,
         {exact_mean_sql('engagement_score')} AS avg_engagement_score,
         count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive_comments,
         count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative_comments,
         count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral_comments,
         count(*) AS joined_rows
  FROM j GROUP BY video_id, video_title, video_published_at, view_count, video_likes, api_comment_count)
SELECT video_id, video_title, video_published_at, total_comments, avg_comment_likes, total_replies,
       avg_comment_length, avg_engagement_score, positive_comments, negative_comments, neutral_comments,
       {pct_sql('positive_comments', 'joined_rows', 2)} AS positive_rate,
       {pct_sql('negative_comments', 'joined_rows', 2)} AS negative_rate,
       {pct_sql('total_comments', 'view_count', 4)} AS comment_rate,
       view_count, video_likes, api_comment_count,
       CAST(date_diff('day', CAST(video_published_at AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER)
           AS days_since_published
FROM g ORDER BY total_comments DESC, video_id"""


TOP_COMMENTED_VIDEOS_SQL = _top_commented_sql(SILVER_VIDEOS_SQL)
TOP_COMMENTED_VIDEOS_DEDUP_SQL = _top_commented_sql(
    f"SELECT DISTINCT video_id, video_title, video_published_at, view_count, like_count, comment_count "
    f"FROM ({SILVER_VIDEOS_SQL}) sv")

TOP_COMMENTERS_SQL = f"""
SELECT author_name, author_channel_id,
       count(DISTINCT comment_id) AS total_comments, count(DISTINCT video_id) AS videos_commented,
       CAST(sum(like_count) AS BIGINT) AS total_likes_received, avg(like_count) AS avg_likes_per_comment,
       CAST(sum(reply_count) AS BIGINT) AS total_replies_received,
       avg(comment_length) AS avg_comment_length,
       CAST(sum(emoji_count) AS BIGINT) AS total_emojis_used,
       CAST(sum(mention_count) AS BIGINT) AS total_mentions,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive_comments,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative_comments,
       count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral_comments,
       min(published_at) AS first_comment_at, max(published_at) AS last_comment_at,
       CAST(date_diff('day', CAST(min(published_at) AS DATE), CAST(max(published_at) AS DATE)) AS INTEGER)
           AS active_days,
       {exact_mean_sql('engagement_score')} AS avg_engagement_score
FROM ({SILVER_COMMENTS_SQL}) c
GROUP BY author_name, author_channel_id
HAVING count(DISTINCT comment_id) >= 2
ORDER BY total_comments DESC, author_name ASC NULLS FIRST, author_channel_id ASC NULLS FIRST
LIMIT 100"""

# Row counts of the nineteen tables of the daily refresh, in build order.
DAILY_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t"
    for name, sql in [
        ("bronze_channels", BRONZE_CHANNELS_SQL), ("bronze_playlists", BRONZE_PLAYLISTS_SQL),
        ("bronze_playlist_items", BRONZE_PLAYLIST_ITEMS_SQL), ("bronze_video_stats", BRONZE_VIDEO_STATS_SQL),
        ("bronze_comments", BRONZE_COMMENTS_SQL), ("silver_channels", SILVER_CHANNELS_SQL),
        ("silver_playlists", SILVER_PLAYLISTS_SQL), ("silver_videos", SILVER_VIDEOS_SQL),
        ("silver_comments", SILVER_COMMENTS_SQL), ("channel_overview", CHANNEL_OVERVIEW_SQL),
        ("video_rankings", VIDEO_RANKINGS_SQL), ("upload_heatmap", UPLOAD_HEATMAP_SQL),
        ("duration_distribution", DURATION_DISTRIBUTION_SQL), ("content_mix", CONTENT_MIX_SQL),
        ("playlist_performance", PLAYLIST_PERFORMANCE_SQL), ("comment_sentiment", COMMENT_SENTIMENT_SQL),
        ("comment_timeline", COMMENT_TIMELINE_SQL), ("top_commented_videos", TOP_COMMENTED_VIDEOS_SQL),
        ("top_commenters", TOP_COMMENTERS_SQL)])
