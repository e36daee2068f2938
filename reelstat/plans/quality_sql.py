"""What the data checks and the reference-integrity reports return, as plain DuckDB SQL."""

from __future__ import annotations

from reelstat.plans.quality import ACCEPTED_COUNTRIES, COMMENT_LENGTH_RANGE
from reelstat.plans.reference_sql import BRONZE_PLAYLISTS_SQL, SILVER_COMMENTS_SQL

CHECK_NOT_NULL_SQL = "SELECT * FROM video_comments WHERE comment_text IS NULL"

CHECK_UNIQUE_SQL = """
SELECT comment_id, count(*) AS n_records FROM video_comments
WHERE comment_id IS NOT NULL GROUP BY comment_id HAVING count(*) > 1"""

CHECK_RELATIONSHIP_SQL = """
SELECT i.* FROM playlist_items i
WHERE i.playlist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM playlists p WHERE p.playlist_id = i.playlist_id)"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT country AS value, count(*) AS n_records FROM channels
WHERE country IS NOT NULL AND country NOT IN ({", ".join(f"'{c}'" for c in ACCEPTED_COUNTRIES)})
GROUP BY country"""

CHECK_ACCEPTED_RANGE_SQL = f"""
SELECT comment_id, video_id, comment_length FROM ({SILVER_COMMENTS_SQL}) c
WHERE comment_length < {COMMENT_LENGTH_RANGE[0]} OR comment_length > {COMMENT_LENGTH_RANGE[1]}"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT video_id, snapshot_at, count(*) AS n_records FROM video_history
GROUP BY video_id, snapshot_at HAVING count(*) > 1"""


def _orphans(name: str, child: str, col: str, parent: str, field: str) -> str:
    return f"""
SELECT '{name}' AS relation, count(*) AS orphan_rows, count(DISTINCT c.{col}) AS orphan_keys
FROM {child} c
WHERE c.{col} IS NOT NULL AND c.{col} <> ''
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = c.{col})"""


ORPHAN_REPORT_SQL = " UNION ALL ".join([
    _orphans("playlists.channel_id->channels", "playlists", "channel_id", "channels", "channel_id"),
    _orphans("playlist_items.playlist_id->playlists", "playlist_items", "playlist_id", "playlists", "playlist_id"),
    _orphans("playlist_items.video_id->video_stats", "playlist_items", "video_id", "video_stats", "video_id"),
    _orphans("video_comments.video_id->video_stats", "video_comments", "video_id", "video_stats", "video_id"),
])

PLAYLIST_COUNT_DRIFT_SQL = f"""
WITH found AS (SELECT playlist_id, count(*) AS n, count(DISTINCT video_id) AS v
               FROM playlist_items GROUP BY playlist_id)
SELECT p.playlist_id, p.item_count AS item_count_declared, coalesce(f.n, 0) AS entries_found,
       coalesce(f.v, 0) AS distinct_videos
FROM ({BRONZE_PLAYLISTS_SQL}) p LEFT JOIN found f ON p.playlist_id = f.playlist_id
WHERE p.item_count IS NULL OR p.item_count <> coalesce(f.n, 0)"""
