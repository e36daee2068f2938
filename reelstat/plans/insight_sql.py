"""What the reports on crawls, comments and view counts return, as plain DuckDB SQL."""

from __future__ import annotations

from reelstat.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from reelstat.plans.history_sql import VIDEO_DAILY_GROWTH_SQL
from reelstat.plans.ingest_sql import COMMENTS_UPSERT_SQL
from reelstat.plans.reference_sql import AS_OF, BRONZE_VIDEO_STATS_SQL

_BARE = "regexp_replace(comment_text, '<[A-Za-z/][^>]*>|&[A-Za-z0-9#]+;', '', 'g')"
_LETTERS = f"regexp_replace({_BARE}, '([\\p{{L}}\\p{{Nd}}]\\p{{M}}*)|[^\\p{{L}}\\p{{Nd}}]', '\\1', 'g')"

COPIED_COMMENTS_SQL = f"""
WITH t AS (SELECT *, nfc_normalize(lower({_LETTERS})) AS text FROM ({COMMENTS_UPSERT_SQL}) c
           WHERE comment_text <> 'nan')
SELECT text, arg_min(comment_text, comment_id) AS example, count(*) AS comments, count(DISTINCT video_id) AS videos,
       count(DISTINCT nullif(author_channel_id, '')) AS accounts,
       min(published_at) AS first_posted_at, max(published_at) AS last_posted_at
FROM t WHERE text <> '' GROUP BY text HAVING count(DISTINCT video_id) >= 3"""

VIDEO_HIGHLIGHTS_SQL = f"""
WITH runs AS (
  SELECT comment_id, video_id, coalesce(like_count, 0) AS likes,
         trim(unnest(regexp_extract_all(regexp_replace(comment_text, '<[A-Za-z/][^>]*>', ' ', 'g'), '[0-9:]+')), ':') AS run
  FROM ({COMMENTS_UPSERT_SQL}) c),
parts AS (SELECT *, string_split(run, ':') AS p FROM runs
          WHERE regexp_full_match(run, '[0-9]{{1,2}}:[0-5][0-9]|[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]')),
times AS (SELECT *, CASE len(p) WHEN 2 THEN p[1]::BIGINT * 60 + p[2]::BIGINT
                    ELSE p[1]::BIGINT * 3600 + p[2]::BIGINT * 60 + p[3]::BIGINT END AS at FROM parts),
named AS (SELECT DISTINCT t.video_id, t.comment_id, t.likes, t.at // 10 * 10 AS start_second
          FROM times t JOIN ({BRONZE_VIDEO_STATS_SQL}) s ON t.video_id = s.video_id WHERE t.at <= s.duration_seconds),
totals AS (SELECT video_id, start_second, count(*) AS comments, CAST(sum(likes) AS BIGINT) AS likes FROM named GROUP BY 1, 2)
SELECT video_id, CAST(row_number() OVER w AS INTEGER) AS rank, start_second, comments, likes
FROM totals WINDOW w AS (PARTITION BY video_id ORDER BY comments DESC, start_second)
QUALIFY row_number() OVER w <= 5"""

COMMENT_BACKFILL_PLAN_SQL = f"""
WITH stored AS (SELECT video_id, count(*) + sum(coalesce(reply_count, 0)) AS n FROM ({COMMENTS_UPSERT_SQL}) c GROUP BY 1),
due AS (SELECT s.video_id, s.view_count, s.comment_count, CAST(coalesce(n, 0) AS BIGINT) AS stored_comments,
               (s.comment_count + 99) // 100 AS requests
        FROM ({BRONZE_VIDEO_STATS_SQL}) s LEFT JOIN stored ON s.video_id = stored.video_id
        WHERE s.comment_count > 0 AND s.comment_count > coalesce(n, 0)),
placed AS (SELECT *, CAST(sum(requests) OVER (ORDER BY view_count DESC NULLS LAST, video_id
                                              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS last FROM due)
SELECT video_id, comment_count, stored_comments, requests, (last - requests) // 10000 + 1 AS first_day,
       (last + 9999) // 10000 AS last_day
FROM placed"""

_POSITIVE = ["đỉnh", "tuyệt", "đẹp", "thích", "amazing", "love", "great", "best", "excellent", "❤", "🔥"]
_NEGATIVE = ["dở", "tệ", "kém", "chán", "bad", "hate", "terrible", "👎"]


def _label(positive: list[str], negative: list[str]) -> str:
    first, second = [" OR ".join(f"contains(lower(comment_text), '{w}')" for w in words) for words in (positive, negative)]
    return f"CASE WHEN {first} THEN 'POSITIVE' WHEN {second} THEN 'NEGATIVE' ELSE 'NEUTRAL' END"


RELABEL_COMMENTS_SQL = f"""
WITH labels AS (SELECT video_id, {_label(POSITIVE_WORDS, NEGATIVE_WORDS)} AS old_sentiment,
                       {_label(_POSITIVE, _NEGATIVE)} AS new_sentiment
                FROM video_comments WHERE comment_text NOT IN ('', 'nan'))
SELECT old_sentiment, new_sentiment, count(*) AS comments, count(DISTINCT video_id) AS videos,
       CAST(round(CAST(100 * count(*) AS DOUBLE) / sum(count(*)) OVER (), 2) AS DOUBLE) AS percentage
FROM labels GROUP BY 1, 2"""

VIEW_ANOMALIES_SQL = f"""
WITH g AS (SELECT video_id, reading_date, views_gained / days_since_prev AS daily_gain
           FROM ({VIDEO_DAILY_GROWTH_SQL}) d WHERE views_gained IS NOT NULL),
u AS (SELECT video_id, median(daily_gain) AS usual_gain FROM g GROUP BY 1 HAVING count(*) >= 7),
s AS (SELECT g.video_id, any_value(usual_gain) AS usual_gain, median(abs(daily_gain - usual_gain)) AS spread
      FROM g JOIN u ON g.video_id = u.video_id GROUP BY 1)
SELECT g.video_id, reading_date, daily_gain, usual_gain, spread FROM g JOIN s ON g.video_id = s.video_id
WHERE abs(daily_gain - usual_gain) > 100 AND abs(daily_gain - usual_gain) > 6 * spread"""

_READINGS = "SELECT video_id, snapshot_at, max(view_count) AS view_count FROM video_history GROUP BY 1, 2"


def _per_day(condition: str) -> str:
    return f"""(SELECT (arg_max(view_count, snapshot_at) - arg_min(view_count, snapshot_at))
    / nullif(date_diff('microsecond', min(snapshot_at), max(snapshot_at)) / 86400e6, 0)
    FROM r WHERE r.video_id = c.video_id AND {condition})"""


TITLE_CHANGE_IMPACT_SQL = f"""
WITH r AS ({_READINGS}),
v AS (SELECT *, lag(video_title) OVER (PARTITION BY video_id ORDER BY valid_from, scd_id) AS old_title
      FROM (SELECT DISTINCT video_id, scd_id, valid_from, video_title FROM snp_video) d),
c AS (SELECT * FROM v WHERE old_title <> video_title),
x AS (SELECT video_id, scd_id, valid_from AS changed_at, old_title, video_title AS new_title,
             {_per_day("snapshot_at >= valid_from - INTERVAL 7 DAY AND snapshot_at < valid_from")} AS before,
             {_per_day("snapshot_at >= valid_from AND snapshot_at < valid_from + INTERVAL 7 DAY")} AS after
      FROM c)
SELECT video_id, scd_id, changed_at, old_title, new_title, before AS views_per_day_before, after AS views_per_day_after,
       after / nullif(before, 0) AS change_ratio
FROM x"""

FIRST_WEEK_RANKING_SQL = f"""
WITH r AS ({_READINGS}),
s AS (SELECT video_id, video_published_at, video_published_at + INTERVAL 7 DAY AS mark FROM ({BRONZE_VIDEO_STATS_SQL}) b),
e AS (SELECT s.video_id, video_published_at, mark,
             max(snapshot_at) FILTER (WHERE snapshot_at <= mark) AS t0, min(snapshot_at) FILTER (WHERE snapshot_at >= mark) AS t1
      FROM s JOIN r ON s.video_id = r.video_id GROUP BY 1, 2, 3),
n AS (SELECT e.*, a.view_count::HUGEINT AS v0, b.view_count::HUGEINT AS v1,
             date_diff('microsecond', t0, mark)::HUGEINT AS i, date_diff('microsecond', t0, t1)::HUGEINT AS gap
      FROM e JOIN r a ON a.video_id = e.video_id AND a.snapshot_at = t0 JOIN r b ON b.video_id = e.video_id AND b.snapshot_at = t1
      WHERE t1 <= t0 + INTERVAL 4 DAY),
f AS (SELECT video_id, video_published_at, CAST(CASE WHEN gap = 0 THEN v0
             ELSE (2 * (v0 * (gap - i) + v1 * i) + gap) // (2 * gap) END AS BIGINT) AS views FROM n),
m AS (SELECT DISTINCT i.video_id, p.channel_id FROM playlist_items i
      JOIN playlists p ON i.playlist_id = p.playlist_id WHERE p.channel_id IS NOT NULL),
o AS (SELECT m.channel_id, f.*, row_number() OVER (PARTITION BY channel_id ORDER BY video_published_at, f.video_id) AS k
      FROM f JOIN m ON f.video_id = m.video_id)
SELECT o.channel_id, o.video_id, o.video_published_at, o.views AS first_week_views, CAST(count(p.k) AS INTEGER) AS compared,
       CAST(1 + count(*) FILTER (WHERE p.views > o.views) AS INTEGER) AS rank, CAST(median(p.views) AS DOUBLE) AS typical_views
FROM o LEFT JOIN o p ON p.channel_id = o.channel_id AND p.k BETWEEN o.k - 9 AND o.k - 1
GROUP BY 1, 2, 3, 4"""

REMOVED_VIDEOS_SQL = """
WITH v AS (SELECT * FROM snp_video WHERE video_title IS NOT NULL AND video_id NOT IN (SELECT video_id FROM video_stats)
           QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY valid_from DESC, scd_id DESC) = 1)
SELECT v.video_id, video_title, video_published_at, view_count, like_count, comment_count, valid_from AS last_changed_at,
       (SELECT count(*) FROM playlist_items i WHERE i.video_id = v.video_id) AS playlist_entries,
       (SELECT count(DISTINCT playlist_id) FROM playlist_items i WHERE i.video_id = v.video_id) AS playlists
FROM v"""

CRAWL_OUTAGES_SQL = """
WITH a AS (SELECT entity_type, entity_id, last_crawl_at AS tried_at, coalesce(bool_or(status = 'SUCCESS'), false) AS ok
           FROM crawl_attempts GROUP BY 1, 2, 3),
n AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY entity_type, entity_id ORDER BY tried_at) AS successes FROM a),
o AS (SELECT entity_type, entity_id, successes, min(tried_at) FILTER (WHERE NOT ok) AS started_at,
             count(*) FILTER (WHERE NOT ok) AS failed_attempts, max(tried_at) FILTER (WHERE ok) AS last_success_at
      FROM n GROUP BY 1, 2, 3),
r AS (SELECT o.*, s.tried_at AS recovered_at FROM o LEFT JOIN n s ON s.entity_type = o.entity_type AND s.entity_id = o.entity_id
                                                         AND s.ok AND s.successes = o.successes + 1
      WHERE failed_attempts > 0)
SELECT entity_type, entity_id, started_at, failed_attempts, last_success_at, recovered_at,
       (SELECT count(*) FROM r x WHERE x.entity_type = r.entity_type AND x.started_at <= r.started_at
          AND (x.recovered_at IS NULL OR x.recovered_at > r.started_at)) AS entities_down
FROM r"""

_STATE = "(video_title, video_desc, video_published_at, view_count, like_count, comment_count, duration_seconds)"

SNAPSHOT_REPAIR_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM snp_video QUALIFY row_number() OVER (
             PARTITION BY video_id, valid_from ORDER BY updated_at DESC, scd_id DESC) = 1),
k AS (SELECT * FROM v WINDOW w AS (PARTITION BY video_id ORDER BY valid_from)
      QUALIFY lag(scd_id) OVER w IS NULL OR {_STATE} IS DISTINCT FROM lag({_STATE}) OVER w)
SELECT * REPLACE (lead(valid_from) OVER (PARTITION BY video_id ORDER BY valid_from) AS valid_to) FROM k"""

COMPACT_VIDEO_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM video_history QUALIFY row_number() OVER (
             PARTITION BY video_id, snapshot_at
             ORDER BY view_count DESC, like_count DESC, comment_count DESC, history_id DESC) = 1),
m AS (SELECT *, snapshot_at >= {AS_OF} - INTERVAL 7 DAY AS recent, row_number() OVER (PARTITION BY video_id ORDER BY snapshot_at) AS n FROM r)
SELECT history_id, video_id, view_count, like_count, comment_count, snapshot_at FROM m
QUALIFY recent OR n = 1
     OR row_number() OVER (PARTITION BY video_id, recent, date_trunc('week', snapshot_at) ORDER BY snapshot_at DESC) = 1"""
