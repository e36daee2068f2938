"""What the audience and channel reports return, as plain DuckDB SQL."""

from __future__ import annotations

from reelstat.plans.reference_sql import (
    AS_OF,
    BRONZE_PLAYLISTS_SQL,
    BRONZE_VIDEO_STATS_SQL,
    SILVER_COMMENTS_SQL,
    SILVER_VIDEOS_SQL,
    pct_sql,
)

_MEMBERSHIP = """(SELECT DISTINCT i.video_id, p.channel_id FROM playlist_items i
                 JOIN playlists p ON i.playlist_id = p.playlist_id WHERE p.channel_id IS NOT NULL)"""

CHANNEL_SENTIMENT_SQL = f"""
WITH m AS (SELECT DISTINCT i.video_id, p.channel_id FROM playlist_items i
           JOIN ({BRONZE_PLAYLISTS_SQL}) p ON i.playlist_id = p.playlist_id WHERE p.channel_id IS NOT NULL),
j AS (SELECT m.channel_id, c.* FROM ({SILVER_COMMENTS_SQL}) c JOIN m ON c.video_id = m.video_id)
SELECT channel_id, count(*) AS comments,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral,
       {pct_sql("count(*) FILTER (WHERE sentiment = 'POSITIVE')", "count(*)", 2)} AS positive_rate,
       count(DISTINCT NULLIF(author_channel_id, '')) AS commenters
FROM j GROUP BY channel_id"""

CHANNEL_AUDIENCE_OVERLAP_SQL = f"""
WITH a AS (SELECT DISTINCT m.channel_id, c.author_channel_id AS commenter
           FROM video_comments c JOIN {_MEMBERSHIP} m ON c.video_id = m.video_id
           WHERE c.author_channel_id IS NOT NULL AND c.author_channel_id <> ''),
sizes AS (SELECT channel_id, count(*) AS n FROM a GROUP BY channel_id)
SELECT x.channel_id AS channel_a, y.channel_id AS channel_b, count(*) AS shared_commenters,
       sa.n AS audience_a, sb.n AS audience_b
FROM a x JOIN a y ON x.commenter = y.commenter AND x.channel_id < y.channel_id
JOIN sizes sa ON sa.channel_id = x.channel_id JOIN sizes sb ON sb.channel_id = y.channel_id
GROUP BY x.channel_id, y.channel_id, sa.n, sb.n"""

COMMENT_ACTIVITY_HEATMAP_SQL = f"""
SELECT CAST(dayofweek(published_at) AS INTEGER) AS comment_dow, CAST(hour(published_at) AS INTEGER) AS comment_hour,
       count(*) AS comments, count(DISTINCT NULLIF(author_channel_id, '')) AS commenters,
       count(DISTINCT video_id) AS videos
FROM ({SILVER_COMMENTS_SQL}) c WHERE published_at IS NOT NULL GROUP BY 1, 2"""

NEW_VS_RETURNING_COMMENTERS_SQL = f"""
WITH d AS (SELECT DISTINCT author_channel_id AS commenter, CAST(published_at AS DATE) AS comment_date
           FROM ({SILVER_COMMENTS_SQL}) c
           WHERE published_at IS NOT NULL AND author_channel_id IS NOT NULL AND author_channel_id <> ''),
f AS (SELECT commenter, min(comment_date) AS first_day FROM d GROUP BY commenter)
SELECT d.comment_date, count(*) AS commenters,
       count(*) FILTER (WHERE d.comment_date = f.first_day) AS new_commenters,
       count(*) - count(*) FILTER (WHERE d.comment_date = f.first_day) AS returning_commenters
FROM d JOIN f ON d.commenter = f.commenter GROUP BY d.comment_date"""

COMMENTER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT author_channel_id AS commenter, CAST(published_at AS DATE) AS comment_date
           FROM ({SILVER_COMMENTS_SQL}) c
           WHERE published_at IS NOT NULL AND author_channel_id IS NOT NULL AND author_channel_id <> ''),
n AS (SELECT comment_date,
             lead(comment_date) OVER (PARTITION BY commenter ORDER BY comment_date) - comment_date AS gap
      FROM d),
p AS (SELECT comment_date, count(*) AS commenters,
             count(*) FILTER (WHERE gap <= 7) AS returned_7d,
             count(*) FILTER (WHERE gap <= 30) AS returned_30d
      FROM n GROUP BY comment_date)
SELECT comment_date, commenters,
       returned_7d, {pct_sql('returned_7d', 'commenters', 2)} AS retention_7d,
       comment_date + 7 <= (SELECT max(comment_date) FROM d) AS complete_7d,
       returned_30d, {pct_sql('returned_30d', 'commenters', 2)} AS retention_30d,
       comment_date + 30 <= (SELECT max(comment_date) FROM d) AS complete_30d
FROM p"""

CHANNEL_UPLOAD_CADENCE_SQL = f"""
WITH v AS (SELECT DISTINCT channel_id, video_id, video_published_at FROM ({SILVER_VIDEOS_SQL}) s
           WHERE channel_id IS NOT NULL AND video_published_at IS NOT NULL AND video_published_at <= {AS_OF})
SELECT channel_id, count(*) AS videos, min(video_published_at) AS first_upload,
       max(video_published_at) AS last_upload,
       CASE WHEN count(*) > 1 THEN
            (epoch_us(max(video_published_at)) - epoch_us(min(video_published_at))) / 1e6 / 86400.0 / (count(*) - 1)
       END AS avg_gap_days,
       count(*) FILTER (WHERE video_published_at >= {AS_OF} - INTERVAL 90 DAY) AS uploads_last_90d
FROM v GROUP BY channel_id"""

LIVE_STREAM_SUMMARY_SQL = f"""
SELECT video_id, video_title, live_actual_start, live_actual_end, view_count,
       (epoch_us(live_actual_end) - epoch_us(live_actual_start)) / 60e6 AS live_minutes,
       CAST(trunc((epoch_us(live_actual_start) - epoch_us(live_scheduled_start)) / 1e6) AS BIGINT)
           AS start_delay_sec
FROM ({BRONZE_VIDEO_STATS_SQL}) s
WHERE live_actual_start IS NOT NULL AND live_actual_end IS NOT NULL"""
