"""What the ingestion and comment-table jobs return, as plain DuckDB SQL."""

from __future__ import annotations

from reelstat.plans.reference_sql import BRONZE_COMMENTS_SQL, BRONZE_VIDEO_STATS_SQL, COMMENT_TIMELINE_SQL

VIDEO_WORKLIST_SQL = "SELECT DISTINCT video_id FROM playlist_items"

TOP_VIEWED_VIDEOS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, video_id) AS INTEGER) AS rank, video_id, view_count
FROM ({BRONZE_VIDEO_STATS_SQL}) s WHERE view_count IS NOT NULL
ORDER BY view_count DESC, video_id LIMIT 20"""

INGEST_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS entity, count(*) AS row_count FROM {t}"
    for t in ["channels", "playlists", "playlist_items", "video_stats", "video_comments"])

# Python's str.split() whitespace: Unicode white space plus U+001C..U+001F.
_PY_WHITESPACE = ("[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                  "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+")


def _clean(col: str) -> str:
    cleaned = f"trim(regexp_replace(coalesce({col}, ''), '{_PY_WHITESPACE}', ' ', 'g'), ' ')"
    return f"CASE WHEN {cleaned} = 'nan' THEN '' ELSE {cleaned} END AS {col}"


CLEAN_TEXT_SQL = "SELECT " + ", ".join(_clean(c) for c in [
    "comment_id", "video_id", "author_name", "author_channel_id", "comment_text", "like_count",
    "published_at", "updated_at", "reply_count"]) + " FROM video_comments"

_TYPED_COMMENTS = f"""
SELECT comment_id, video_id, author_name, author_channel_id, comment_text, like_count,
       TRY_CAST(NULLIF(published_at, '') AS TIMESTAMP) AS published_at,
       TRY_CAST(NULLIF(updated_at, '') AS TIMESTAMP) AS updated_at, reply_count
FROM ({BRONZE_COMMENTS_SQL}) b"""

COMMENTS_UPSERT_SQL = f"""
SELECT comment_id, video_id, author_name, author_channel_id, comment_text, like_count, published_at,
       updated_at, reply_count
FROM (SELECT *, row_number() OVER (
        PARTITION BY comment_id
        ORDER BY updated_at DESC NULLS LAST, like_count DESC NULLS LAST, reply_count DESC NULLS LAST,
                 video_id DESC NULLS LAST, author_name DESC NULLS LAST, author_channel_id DESC NULLS LAST,
                 comment_text DESC NULLS LAST, published_at DESC NULLS LAST) AS rn
      FROM ({_TYPED_COMMENTS}) t) x
WHERE rn = 1"""

SNAPSHOT_BY_TIMESTAMP_SQL = f"""
WITH v AS (
  SELECT comment_id, comment_text, like_count, reply_count, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY comment_id, updated_at
                                     ORDER BY like_count DESC NULLS LAST, reply_count DESC NULLS LAST,
                                              comment_text DESC NULLS LAST) AS rn
        FROM ({_TYPED_COMMENTS}) t WHERE updated_at IS NOT NULL) x
  WHERE rn = 1)
SELECT comment_id, comment_text, like_count, reply_count, updated_at,
       md5(comment_id || '|' || strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%f')) AS scd_id,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY comment_id ORDER BY updated_at) AS valid_to
FROM v"""

VIDEO_HISTORY_STREAM_LATEST_SQL = """
SELECT video_id, history_id, view_count, like_count, comment_count, snapshot_at
FROM (SELECT *, row_number() OVER (PARTITION BY video_id
                                   ORDER BY snapshot_at DESC, history_id DESC, view_count DESC,
                                            like_count DESC, comment_count DESC) AS rn
      FROM video_history) x
WHERE rn = 1"""

CRAWL_STATUS_STREAM_SQL = """
SELECT entity_type, status, count(*) AS runs, CAST(sum(items_crawled) AS BIGINT) AS items,
       count(DISTINCT entity_id) AS entities, max(last_crawl_at) AS last_crawl_at
FROM crawl_metadata GROUP BY entity_type, status"""

COMMENT_TIMELINE_STREAM_SQL = COMMENT_TIMELINE_SQL
COMMENTS_STREAM_DEDUP_SQL = COMMENTS_UPSERT_SQL


def _good_pages(resource: str) -> str:
    """Latest landing of each page of ``resource`` whose payload is a usable JSON object."""
    return f"""
SELECT request_key, page_no, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY resource, request_key, page_no
                               ORDER BY fetched_at DESC, payload DESC NULLS LAST) AS rn
  FROM api_pages WHERE resource = '{resource}') l
WHERE rn = 1 AND payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND NOT list_contains(json_keys(payload), 'error')
  AND json_type(payload, '$.items') = 'ARRAY' AND json_array_length(payload, '$.items') > 0"""


def _items_sql(resource: str) -> str:
    return f"""
SELECT request_key, page_no, pos, json_extract(payload, '$.items[' || pos || ']') AS item
FROM (SELECT request_key, page_no, payload,
             unnest(range(CAST(json_array_length(payload, '$.items') AS BIGINT))) AS pos
      FROM ({_good_pages(resource)}) g) x"""


def _t(path: str, default: str = "''") -> str:
    return f"coalesce(json_extract_string(item, '$.{path}'), {default})"


EXTRACT_CHANNELS_SQL = f"""
SELECT request_key AS channel_id, {_t('snippet.title')} AS title, {_t('snippet.customUrl')} AS customUrl,
       {_t('snippet.publishedAt')} AS publishedAt, {_t('snippet.country')} AS country,
       {_t('statistics.subscriberCount', "'0'")} AS subscriberCount,
       {_t('statistics.viewCount', "'0'")} AS viewCount, {_t('statistics.videoCount', "'0'")} AS videoCount,
       {_t('snippet.thumbnails.high.url')} AS thumbnail_high
FROM ({_items_sql('channels')}) i WHERE pos = 0"""

EXTRACT_PLAYLISTS_SQL = f"""
SELECT json_extract_string(item, '$.id') AS playlist_id, {_t('snippet.title')} AS playlist_title,
       {_t('snippet.description')} AS playlist_desc, {_t('snippet.publishedAt')} AS published_at,
       request_key AS channel_id, {_t('snippet.thumbnails.high.url')} AS thumb_high,
       {_t('contentDetails.itemCount', "'0'")} AS item_count
FROM ({_items_sql('playlists')}) i"""

EXTRACT_PLAYLIST_ITEMS_SQL = f"""
SELECT json_extract_string(item, '$.id') AS id, request_key AS playlist_id,
       json_extract_string(item, '$.contentDetails.videoId') AS video_id,
       {_t('contentDetails.videoPublishedAt')} AS videoPublishedAt,
       {_t('snippet.position', "'0'")} AS position, {_t('snippet.publishedAt')} AS publishedAt
FROM ({_items_sql('playlistItems')}) i"""

EXTRACT_VIDEO_STATS_SQL = f"""
SELECT json_extract_string(item, '$.id') AS video_id, {_t('snippet.title')} AS video_title,
       {_t('snippet.description')} AS video_desc, {_t('snippet.publishedAt')} AS video_published_at,
       {_t('contentDetails.duration')} AS duration_iso8601,
       {_t('statistics.viewCount', "'0'")} AS view_count, {_t('statistics.likeCount', "'0'")} AS like_count,
       {_t('statistics.commentCount', "'0'")} AS comment_count,
       {_t('liveStreamingDetails.actualStartTime')} AS live_actual_start,
       {_t('liveStreamingDetails.actualEndTime')} AS live_actual_end,
       {_t('liveStreamingDetails.scheduledStartTime')} AS live_scheduled_start
FROM ({_items_sql('videos')}) i"""

_TOP = "snippet.topLevelComment"

EXTRACT_COMMENTS_SQL = f"""
SELECT json_extract_string(item, '$.{_TOP}.id') AS comment_id, request_key AS video_id,
       {_t(_TOP + '.snippet.authorDisplayName')} AS author_name,
       {_t(_TOP + '.snippet.authorChannelId.value')} AS author_channel_id,
       {_t(_TOP + '.snippet.textDisplay')} AS comment_text,
       {_t(_TOP + '.snippet.likeCount', "'0'")} AS like_count,
       {_t(_TOP + '.snippet.publishedAt')} AS published_at, {_t(_TOP + '.snippet.updatedAt')} AS updated_at,
       {_t('snippet.totalReplyCount', "'0'")} AS reply_count
FROM (SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY page_no, pos) AS rn
      FROM ({_items_sql('commentThreads')}) i) x
WHERE rn <= 100"""

PAGES_STREAM_EXTRACT_COMMENTS_SQL = EXTRACT_COMMENTS_SQL

LANDED_PAGES_VALIDATION_SQL = """
WITH s AS (
  SELECT resource, request_key, page_no,
         CASE WHEN payload IS NULL THEN 'null'
              WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
              WHEN list_contains(json_keys(payload), 'error') THEN 'error'
              WHEN coalesce(json_type(payload, '$.items') = 'ARRAY' AND json_array_length(payload, '$.items') > 0,
                            false) THEN 'good'
              ELSE 'empty' END AS status
  FROM api_pages),
k AS (SELECT resource, request_key, page_no, count(*) AS n FROM s GROUP BY 1, 2, 3),
r AS (SELECT resource, CAST(sum(n - 1) AS BIGINT) AS repeats FROM k GROUP BY resource)
SELECT s.resource, count(*) AS pages, any_value(r.repeats) AS repeats,
       count(*) FILTER (WHERE status = 'null') AS null_payload,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'error') AS error_pages,
       count(*) FILTER (WHERE status = 'empty') AS empty_pages,
       count(*) FILTER (WHERE status = 'good') AS good
FROM s JOIN r ON s.resource = r.resource GROUP BY s.resource"""

CRAWL_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS entity, count(*) AS row_count FROM ({sql}) e"
    for name, sql in [("channels", EXTRACT_CHANNELS_SQL), ("playlists", EXTRACT_PLAYLISTS_SQL),
                      ("playlist_items", EXTRACT_PLAYLIST_ITEMS_SQL), ("video_stats", EXTRACT_VIDEO_STATS_SQL),
                      ("video_comments", EXTRACT_COMMENTS_SQL)])

WRITE_SEED_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" for c in [
        "video_id", "video_title", "video_desc", "video_published_at", "duration_iso8601", "view_count",
        "like_count", "comment_count", "live_actual_start", "live_actual_end", "live_scheduled_start"]
) + " FROM video_stats"

PUBLISH_SQL = "SELECT * FROM playlists"
