"""What the history, run-log and growth jobs return, as plain DuckDB SQL."""

from __future__ import annotations

from reelstat.plans.reference_sql import (
    AS_OF,
    BRONZE_PLAYLIST_ITEMS_SQL,
    BRONZE_VIDEO_STATS_SQL,
    DISTINCT_VIDEOS_SQL,
)

CRAWL_HEALTH_SQL = """
WITH per AS (
  SELECT CAST(last_crawl_at AS DATE) AS crawl_date, entity_type, entity_id,
         count(*) AS runs,
         count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
         count(*) FILTER (WHERE status = 'FAILED') AS failed,
         count(*) FILTER (WHERE status = 'PARTIAL') AS partial,
         sum(items_crawled) AS items
  FROM crawl_metadata GROUP BY 1, 2, 3)
SELECT crawl_date, entity_type, CAST(sum(runs) AS BIGINT) AS runs,
       CAST(sum(succeeded) AS BIGINT) AS succeeded, CAST(sum(failed) AS BIGINT) AS failed,
       CAST(sum(partial) AS BIGINT) AS partial, count(*) AS entities, CAST(sum(items) AS BIGINT) AS items,
       count(*) FILTER (WHERE succeeded = 0) AS entities_without_success
FROM per GROUP BY crawl_date, entity_type"""

LAST_CRAWL_SQL = """
SELECT entity_type, entity_id, max(last_crawl_at) AS last_crawl_at
FROM crawl_metadata GROUP BY entity_type, entity_id"""

STALE_ENTITIES_SQL = f"""
WITH per AS (
  SELECT entity_type, entity_id,
         max(last_crawl_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at,
         max(last_crawl_at) AS last_attempt_at
  FROM crawl_metadata GROUP BY 1, 2),
status AS (
  SELECT m.entity_type, m.entity_id,
         CASE WHEN bool_or(m.status = 'SUCCESS') THEN 'SUCCESS' ELSE min(m.status) END AS last_status
  FROM crawl_metadata m JOIN per p
    ON m.entity_type = p.entity_type AND m.entity_id = p.entity_id AND m.last_crawl_at = p.last_attempt_at
  GROUP BY 1, 2)
SELECT p.entity_type, p.entity_id, p.last_success_at, p.last_attempt_at, s.last_status
FROM per p JOIN status s ON p.entity_type = s.entity_type AND p.entity_id = s.entity_id
WHERE p.last_success_at IS NULL OR p.last_success_at < {AS_OF} - INTERVAL 48 HOUR"""

_VERSIONS = "(SELECT DISTINCT * FROM snp_video)"

SNAPSHOT_CURRENT_SQL = f"""
SELECT video_id, video_title, video_desc, video_published_at, view_count, like_count, comment_count,
       duration_seconds, scd_id, valid_from
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY valid_from DESC, scd_id DESC) AS rn
      FROM {_VERSIONS} v WHERE valid_to IS NULL) x
WHERE rn = 1"""

SNAPSHOT_AS_OF_SQL = f"""
SELECT video_id, video_title, view_count, like_count, comment_count, duration_seconds, scd_id,
       valid_from, valid_to
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY valid_from DESC, scd_id DESC) AS rn
      FROM {_VERSIONS} v
      WHERE valid_from <= TIMESTAMP '2025-12-15 00:00:00'
        AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-12-15 00:00:00')) x
WHERE rn = 1"""

SNAPSHOT_CHANGES_SQL = f"""
SELECT video_id, valid_from, prev_valid_from, view_count - pv AS view_delta,
       like_count - pl AS like_delta, comment_count - pc AS comment_delta,
       video_title IS DISTINCT FROM pt AS title_changed
FROM (SELECT *, lag(valid_from) OVER w AS prev_valid_from, lag(view_count) OVER w AS pv,
             lag(like_count) OVER w AS pl, lag(comment_count) OVER w AS pc, lag(video_title) OVER w AS pt,
             row_number() OVER w AS rn
      FROM {_VERSIONS} v
      WINDOW w AS (PARTITION BY video_id ORDER BY valid_from, scd_id)) x
WHERE rn > 1"""

DISTINCT_READINGS_SQL = """
SELECT history_id, video_id, view_count, like_count, comment_count, snapshot_at
FROM (SELECT *, row_number() OVER (PARTITION BY history_id
                                   ORDER BY view_count DESC, like_count DESC, comment_count DESC) AS rn
      FROM video_history) x
WHERE rn = 1"""

SNAPSHOT_REPLAY_SQL = f"""
WITH r AS ({DISTINCT_READINGS_SQL}),
f AS (SELECT *, CASE WHEN lag(snapshot_at) OVER w IS NULL THEN 1
                     WHEN view_count IS NOT DISTINCT FROM lag(view_count) OVER w
                      AND like_count IS NOT DISTINCT FROM lag(like_count) OVER w
                      AND comment_count IS NOT DISTINCT FROM lag(comment_count) OVER w THEN 0
                     ELSE 1 END AS opens
      FROM r WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_at, history_id)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY video_id ORDER BY snapshot_at, history_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM f),
v AS (SELECT video_id, version, min(snapshot_at) AS valid_from, count(*) AS readings,
             arg_min(view_count, snapshot_at) AS view_count, arg_min(like_count, snapshot_at) AS like_count,
             arg_min(comment_count, snapshot_at) AS comment_count
      FROM n GROUP BY video_id, version)
SELECT video_id, view_count, like_count, comment_count, valid_from,
       lead(valid_from) OVER (PARTITION BY video_id ORDER BY version) AS valid_to, readings
FROM v"""

VIDEO_DAILY_GROWTH_SQL = f"""
WITH r AS ({DISTINCT_READINGS_SQL}),
d AS (SELECT video_id, CAST(snapshot_at AS DATE) AS reading_date, view_count, like_count, comment_count,
             row_number() OVER (PARTITION BY video_id, CAST(snapshot_at AS DATE)
                                ORDER BY snapshot_at DESC, history_id DESC) AS rn
      FROM r)
SELECT video_id, reading_date, view_count, like_count, comment_count,
       view_count - lag(view_count) OVER w AS views_gained,
       like_count - lag(like_count) OVER w AS likes_gained,
       comment_count - lag(comment_count) OVER w AS comments_gained,
       CAST(reading_date - lag(reading_date) OVER w AS INTEGER) AS days_since_prev
FROM d WHERE rn = 1
WINDOW w AS (PARTITION BY video_id ORDER BY reading_date)"""

TRENDING_VIDEOS_SQL = f"""
WITH r AS (SELECT * FROM ({DISTINCT_READINGS_SQL}) x
           WHERE snapshot_at >= TIMESTAMP '2025-12-25 00:00:00' AND snapshot_at < {AS_OF}),
g AS (SELECT video_id, count(*) AS n,
             arg_min(view_count, (snapshot_at, history_id)) AS first_views,
             arg_max(view_count, (snapshot_at, history_id)) AS last_views
      FROM r GROUP BY video_id HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY last_views - first_views DESC, video_id) AS INTEGER) AS rank,
       video_id, first_views, last_views, last_views - first_views AS views_gained
FROM g ORDER BY rank LIMIT 20"""

CHANNEL_DAILY_VIEWS_SQL = f"""
WITH m AS (SELECT DISTINCT i.video_id, p.channel_id FROM playlist_items i
           JOIN playlists p ON i.playlist_id = p.playlist_id WHERE p.channel_id IS NOT NULL),
g AS ({VIDEO_DAILY_GROWTH_SQL})
SELECT m.channel_id, g.reading_date, count(*) AS videos, CAST(sum(g.view_count) AS BIGINT) AS total_views,
       CAST(coalesce(sum(g.views_gained), 0) AS BIGINT) AS views_gained
FROM g JOIN m ON g.video_id = m.video_id GROUP BY 1, 2"""

VIDEO_HISTORY_APPEND_SQL = f"""
SELECT video_id || '_' || strftime({AS_OF}, '%Y%m%d_%H%M%S') AS history_id, video_id,
       coalesce(view_count, 0) AS view_count, coalesce(like_count, 0) AS like_count,
       coalesce(comment_count, 0) AS comment_count, {AS_OF} AS snapshot_at
FROM ({BRONZE_VIDEO_STATS_SQL}) s"""

CRAWL_LOG_SQL = f"""
WITH m AS (SELECT DISTINCT i.video_id, p.channel_id FROM playlist_items i
           JOIN playlists p ON i.playlist_id = p.playlist_id
           WHERE p.channel_id IS NOT NULL AND i.video_id IN (SELECT video_id FROM video_stats)),
c AS (SELECT video_id, count(*) AS n FROM video_comments GROUP BY video_id),
per AS (SELECT ch.channel_id, count(m.video_id) AS videos, coalesce(sum(c.n), 0) AS comments
        FROM (SELECT DISTINCT channel_id FROM channels) ch
        LEFT JOIN m ON ch.channel_id = m.channel_id LEFT JOIN c ON m.video_id = c.video_id
        GROUP BY ch.channel_id),
rows AS (SELECT 'videos' AS entity_type, channel_id, videos AS items FROM per
         UNION ALL SELECT 'comments', channel_id, comments FROM per WHERE comments > 0)
SELECT entity_type || '_' || channel_id || '_20260101_000000' AS crawl_id, entity_type,
       channel_id AS entity_id, {AS_OF} AS last_crawl_at, CAST(items AS BIGINT) AS items_crawled,
       'SUCCESS' AS status, CAST(NULL AS VARCHAR) AS error_message, {AS_OF} AS updated_at
FROM rows"""

_TRACKED = ["video_title", "video_desc", "video_published_at", "view_count", "like_count", "comment_count",
            "duration_seconds"]

SNAPSHOT_VIDEOS_SQL = f"""
WITH s AS ({DISTINCT_VIDEOS_SQL}),
h AS (SELECT * FROM snp_video),
closed AS (
  SELECT h.video_id, h.video_title, h.video_desc, h.video_published_at, h.view_count, h.like_count,
         h.comment_count, h.duration_seconds, h.scd_id, h.updated_at, h.valid_from,
         CASE WHEN h.valid_to IS NULL AND s.video_id IS NOT NULL
               AND NOT ({" AND ".join(f"h.{c} IS NOT DISTINCT FROM s.{c}" for c in _TRACKED)})
              THEN {AS_OF} ELSE h.valid_to END AS valid_to,
         (h.valid_to IS NULL AND s.video_id IS NOT NULL
          AND NOT ({" AND ".join(f"h.{c} IS NOT DISTINCT FROM s.{c}" for c in _TRACKED)})) AS changed
  FROM h LEFT JOIN s ON h.video_id = s.video_id),
opened AS (
  SELECT s.video_id, {", ".join(f"s.{c}" for c in _TRACKED)},
         md5(s.video_id || '|' || strftime({AS_OF}, '%Y-%m-%dT%H:%M:%S.%f')) AS scd_id,
         {AS_OF} AS updated_at, {AS_OF} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
  FROM s
  WHERE s.video_id IN (SELECT video_id FROM closed WHERE changed)
     OR s.video_id NOT IN (SELECT video_id FROM h))
SELECT video_id, {", ".join(_TRACKED)}, scd_id, updated_at, valid_from, valid_to FROM closed
UNION ALL SELECT * FROM opened"""

PLAYLIST_GROWTH_SQL = f"""
WITH e AS (SELECT playlist_id, playlist_item_id, min(added_at) AS added_at
           FROM ({BRONZE_PLAYLIST_ITEMS_SQL}) i
           WHERE playlist_id IS NOT NULL AND playlist_item_id IS NOT NULL
           GROUP BY playlist_id, playlist_item_id),
d AS (SELECT playlist_id, CAST(added_at AS DATE) AS added_date, count(*) AS items_added
      FROM e WHERE added_at IS NOT NULL GROUP BY 1, 2)
SELECT playlist_id, added_date, items_added,
       CAST(sum(items_added) OVER (PARTITION BY playlist_id ORDER BY added_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS items_to_date
FROM d"""
