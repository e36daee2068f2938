"""History and change capture: type-2 snapshots, counter readings and the crawl run log.

Snapshots follow four rules: a new key opens a version; a null-safe change in any
tracked column closes the open version at the run time and opens another; an unchanged
key is left alone (so repeating a run changes nothing); a key missing from the source
stays open. Every function returns the whole new table; storing it as a new version is
left to :mod:`reelstat.sources.versioned`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.casts import timestamp_literal
from reelstat.functions.ids import scd_id, stamp

VIDEO_TRACKED = ["video_title", "video_desc", "video_published_at", "view_count", "like_count",
                 "comment_count", "duration_seconds"]
PLAYLIST_TRACKED = ["playlist_title", "playlist_desc", "published_at", "channel_id", "item_count",
                    "playlist_thumbnail_url"]
VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _same(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, [x.eqNullSafe(y) for x, y in zip(a, b)])


def snapshot(history: DataFrame, source: DataFrame, key: str, tracked: list[str],
             as_of: dt.datetime) -> DataFrame:
    """Merge one run of ``source`` (one row per key) into a type-2 ``history``.

    Open rows whose source row differs get ``valid_to = as_of``; each such key and each
    source key without any history gets a new open version at ``as_of``. All other rows
    are kept as they are, stored repeats included.
    """
    run_at = timestamp_literal(as_of)
    src = source.select(key, *tracked)
    incoming = src.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in tracked])
    joined = history.join(incoming, history[key] == incoming["_key"], "left")
    differs = (F.col("valid_to").isNull() & F.col("_key").isNotNull()
               & ~_same([F.col(c) for c in tracked], [F.col(f"_new_{c}") for c in tracked]))
    kept = joined.select(
        *[F.col(c) for c in history.columns if c != "valid_to"],
        F.when(differs, run_at).otherwise(F.col("valid_to")).alias("valid_to"),
        differs.alias("_closed"),
    )
    changed = kept.where("_closed").select(key).distinct()
    unseen = src.select(key).join(history.select(key), key, "left_anti")
    opened = src.join(changed.unionByName(unseen), key, "left_semi").select(
        key, *tracked,
        scd_id(F.col(key), run_at).alias("scd_id"),
        run_at.alias("updated_at"), run_at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return kept.drop("_closed").select(*history.columns).unionByName(opened.select(*history.columns))


def empty_history(source: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """An empty type-2 table with the key, tracked and version columns of ``source``."""
    types = dict(source.dtypes)
    cols = [f"`{c}` {types[c]}" for c in [key, *tracked]]
    cols += ["scd_id string", "updated_at timestamp_ntz", "valid_from timestamp_ntz", "valid_to timestamp_ntz"]
    return source.sparkSession.createDataFrame([], ", ".join(cols))


def snapshot_videos(history: DataFrame, videos: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type-2 video history; ``videos`` is one row per video (the distinct enriched videos)."""
    return snapshot(history, videos, "video_id", VIDEO_TRACKED, as_of)


def snapshot_playlists(history: DataFrame, playlists: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type-2 playlist history over the typed playlists."""
    return snapshot(history, playlists, "playlist_id", PLAYLIST_TRACKED, as_of)


def snapshot_by_timestamp(history: DataFrame, rows: DataFrame, key: str, updated_at: str,
                          tracked: list[str], prefer: list[str]) -> DataFrame:
    """Type-2 history that opens a version whenever a key's ``updated_at`` advances.

    Rows sharing ``(key, updated_at)`` collapse to the one largest in ``prefer`` (NULL
    smallest). A new version is valid from its ``updated_at`` until the next one of its key.
    """
    ranked = rows.where(F.col(updated_at).isNotNull()).groupBy(key, updated_at).agg(
        F.max(F.struct(*[F.col(c) for c in prefer], *[F.col(c) for c in tracked if c not in prefer]))
        .alias("_best"))
    candidates = ranked.select(key, updated_at, *[F.col(f"_best.{c}").alias(c) for c in tracked])
    open_at = history.where(F.col("valid_to").isNull()).groupBy(key).agg(F.max("valid_from").alias("_open"))
    fresh = candidates.join(open_at, key, "left").where(
        F.col("_open").isNull() | (F.col(updated_at) > F.col("_open"))).drop("_open")
    new_rows = fresh.select(
        key, *tracked, F.col(updated_at).alias("updated_at"),
        scd_id(F.col(key), F.col(updated_at)).alias("scd_id"),
        F.col(updated_at).alias("valid_from"))
    touched = new_rows.select(key).distinct()
    reopened = history.join(touched, key, "left_semi").where(F.col("valid_to").isNull())
    untouched = history.join(reopened.select("scd_id"), "scd_id", "left_anti")
    chain = reopened.drop("valid_to").unionByName(new_rows.select(*reopened.drop("valid_to").columns))
    chain = chain.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
    return untouched.select(*history.columns).unionByName(chain.select(*history.columns))


def current_versions(history: DataFrame, columns: list[str]) -> DataFrame:
    """Open versions, the latest ``valid_from`` per video; stored repeats count once."""
    open_rows = history.where(F.col("valid_to").isNull())
    return _latest_per_video(open_rows, columns)


def versions_as_of(history: DataFrame, t: dt.datetime, columns: list[str]) -> DataFrame:
    """The version of each video valid at ``t`` (latest ``valid_from`` if several are)."""
    at = timestamp_literal(t)
    valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return _latest_per_video(valid, columns)


def _latest_per_video(rows: DataFrame, columns: list[str]) -> DataFrame:
    # A max over (valid_from, scd_id, ...) per key: a partial aggregate, so a key with many
    # versions is reduced before the shuffle.
    rest = [c for c in columns if c not in ("video_id", "valid_from", "scd_id")]
    best = F.max(F.struct(F.col("valid_from"), F.col("scd_id"), *[F.col(c) for c in rest]))
    return rows.groupBy("video_id").agg(best.alias("_v")).select(
        *[F.col("video_id") if c == "video_id" else F.col(f"_v.{c}").alias(c) for c in columns])


def version_changes(history: DataFrame) -> DataFrame:
    """For each version with an earlier one of the same video: counter deltas and title change."""
    versions = history.select("video_id", "valid_from", "scd_id", "video_title", "view_count",
                              "like_count", "comment_count").distinct()
    w = Window.partitionBy("video_id").orderBy("valid_from", "scd_id")
    prev = versions.select(
        "*",
        F.lag("valid_from").over(w).alias("prev_valid_from"),
        F.lag("view_count").over(w).alias("_pv"), F.lag("like_count").over(w).alias("_pl"),
        F.lag("comment_count").over(w).alias("_pc"), F.lag("video_title").over(w).alias("_pt"),
        F.row_number().over(w).alias("_n"),
    )
    return prev.where(F.col("_n") > 1).select(
        "video_id", "valid_from", "prev_valid_from",
        (F.col("view_count") - F.col("_pv")).alias("view_delta"),
        (F.col("like_count") - F.col("_pl")).alias("like_delta"),
        (F.col("comment_count") - F.col("_pc")).alias("comment_delta"),
        (~F.col("video_title").eqNullSafe(F.col("_pt"))).alias("title_changed"),
    )


def removed_videos(history: DataFrame, stats: DataFrame, items: DataFrame) -> DataFrame:
    """Videos with a titled version but no statistics any more: their last titled state and what still links to them."""
    state = ["video_title", "video_published_at", "view_count", "like_count", "comment_count"]
    last = history.where(F.col("video_title").isNotNull()).groupBy("video_id").agg(
        F.max(F.struct("valid_from", "scd_id", *state)).alias("_v"))
    links = items.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("playlist_entries"), F.countDistinct("playlist_id").alias("playlists"))
    return last.join(stats.select("video_id"), "video_id", "left_anti").join(links, "video_id", "left").select(
        "video_id", *[F.col(f"_v.{c}").alias(c) for c in state], F.col("_v.valid_from").alias("last_changed_at"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("playlist_entries", "playlists")])


def distinct_readings(history: DataFrame) -> DataFrame:
    """Counter readings with repeats of a ``history_id`` counted once (largest views win)."""
    best = F.max(F.struct("view_count", "like_count", "comment_count", "snapshot_at", "video_id"))
    return history.groupBy("history_id").agg(best.alias("_r")).select(
        "history_id", "_r.video_id", "_r.view_count", "_r.like_count", "_r.comment_count", "_r.snapshot_at")


def replay_counter_history(history: DataFrame) -> DataFrame:
    """Type-2 counter history rebuilt from every reading applied in time order.

    A reading opens a version exactly when its counters differ from the previous reading
    of the video, because an equal reading leaves the open version unchanged.
    """
    readings = distinct_readings(history)
    counters = ["view_count", "like_count", "comment_count"]
    w = Window.partitionBy("video_id").orderBy("snapshot_at", "history_id")
    flagged = readings.select(
        "video_id", "snapshot_at", "history_id", *counters,
        F.when(F.lag("snapshot_at").over(w).isNull(), 1)
        .when(_same([F.col(c) for c in counters], [F.lag(c).over(w) for c in counters]), 0)
        .otherwise(1).alias("_opens"))
    numbered = flagged.withColumn(
        "_version", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("video_id", "_version").agg(
        F.min(F.struct("snapshot_at", *counters)).alias("_first"),
        F.count(F.lit(1)).alias("readings"))
    wv = Window.partitionBy("video_id").orderBy("_version")
    return versions.select(
        "video_id", "_first.view_count", "_first.like_count", "_first.comment_count",
        F.col("_first.snapshot_at").alias("valid_from"),
        F.lead("_first.snapshot_at").over(wv).alias("valid_to"),
        "readings")


def history_readings(stats: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One counter reading per typed video statistics row at ``as_of``, NULL counters as 0."""
    run_at = timestamp_literal(as_of)
    return stats.select(
        F.concat_ws("_", F.col("video_id"), stamp(run_at)).alias("history_id"),
        "video_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ["view_count", "like_count", "comment_count"]],
        run_at.alias("snapshot_at"),
    )


def crawl_log_rows(channels: DataFrame, channel_videos: DataFrame, comments: DataFrame,
                   as_of: dt.datetime) -> DataFrame:
    """Run-log rows of one crawl: per channel a ``videos`` row and, when positive, a ``comments`` row.

    ``channel_videos`` holds distinct ``(channel_id, video_id)`` pairs of the videos whose
    statistics were collected, with ``stats_rows``, the statistics rows collected for the
    video; ``comments`` holds the collected comment rows.
    """
    run_at = timestamp_literal(as_of)
    per_video = comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("_c"))
    counts = channel_videos.join(per_video, "video_id", "left").groupBy("channel_id").agg(
        F.sum("stats_rows").alias("videos"), F.sum(F.coalesce("_c", F.lit(0))).alias("comments"))
    per_channel = channels.select("channel_id").distinct().join(counts, "channel_id", "left")
    rows = per_channel.select(
        "channel_id",
        F.inline(F.array(
            F.struct(F.lit("videos").alias("entity_type"),
                     F.coalesce("videos", F.lit(0)).cast("bigint").alias("items_crawled")),
            F.struct(F.lit("comments").alias("entity_type"),
                     F.coalesce("comments", F.lit(0)).cast("bigint").alias("items_crawled")))))
    rows = rows.where((F.col("entity_type") == "videos") | (F.col("items_crawled") > 0))
    return crawl_log(rows.withColumnRenamed("channel_id", "entity_id"), as_of)


def video_history(stats: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The readings one crawl appends to the counter log (see :func:`history_readings`)."""
    return history_readings(stats, as_of)


def crawl_log(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Run-log rows for ``runs`` (entity_type, entity_id, items_crawled and optionally status
    and error_message); the status defaults to ``SUCCESS`` and both times are ``as_of``."""
    run_at = timestamp_literal(as_of)
    status = F.coalesce(F.col("status"), F.lit("SUCCESS")) if "status" in runs.columns else F.lit("SUCCESS")
    error = F.col("error_message") if "error_message" in runs.columns else F.lit(None).cast("string")
    return runs.select(
        F.concat_ws("_", "entity_type", "entity_id", stamp(run_at)).alias("crawl_id"),
        "entity_type", "entity_id", run_at.alias("last_crawl_at"),
        F.col("items_crawled").cast("bigint").alias("items_crawled"),
        status.alias("status"), error.alias("error_message"), run_at.alias("updated_at"))


def last_crawl(log: DataFrame) -> DataFrame:
    """Latest ``last_crawl_at`` per entity type and entity, whatever the status."""
    return log.groupBy("entity_type", "entity_id").agg(F.max("last_crawl_at").alias("last_crawl_at"))


def stale_entities(log: DataFrame, as_of: dt.datetime, max_age_hours: int = 48) -> DataFrame:
    """Entities whose last successful crawl is missing or older than ``max_age_hours``."""
    per = log.groupBy("entity_type", "entity_id").agg(
        F.max(F.when(F.col("status") == "SUCCESS", F.col("last_crawl_at"))).alias("last_success_at"),
        F.max("last_crawl_at").alias("last_attempt_at"))
    latest = log.join(per, ["entity_type", "entity_id"]).where(F.col("last_crawl_at") == F.col("last_attempt_at"))
    status = latest.groupBy("entity_type", "entity_id").agg(
        F.min(F.struct((F.col("status") != "SUCCESS").alias("_not_ok"), F.col("status"))).alias("_s"))
    cutoff = timestamp_literal(as_of) - F.expr(f"INTERVAL {max_age_hours} HOURS")
    return per.join(status, ["entity_type", "entity_id"]).where(
        F.col("last_success_at").isNull() | (F.col("last_success_at") < cutoff)).select(
        "entity_type", "entity_id", "last_success_at", "last_attempt_at",
        F.col("_s.status").alias("last_status"))


def crawl_health(log: DataFrame) -> DataFrame:
    """Daily crawl outcomes per entity type: runs, outcomes, entities and items."""
    status = F.col("status")
    per_entity = log.groupBy(F.to_date("last_crawl_at").alias("crawl_date"), "entity_type", "entity_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "SUCCESS").alias("succeeded"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(status == "PARTIAL").alias("partial"),
        F.sum("items_crawled").alias("items"))
    return per_entity.groupBy("crawl_date", "entity_type").agg(
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("succeeded").cast("bigint").alias("succeeded"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum("partial").cast("bigint").alias("partial"),
        F.count(F.lit(1)).alias("entities"),
        F.sum("items").cast("bigint").alias("items"),
        F.count_if(F.col("succeeded") == 0).cast("bigint").alias("entities_without_success"))
