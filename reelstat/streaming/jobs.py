"""Streaming jobs: the comment table, the daily timeline, latest counters, crawl totals and
comment extraction, each kept up to date while its input arrives.

Each job reads its table as a file stream and processes whatever has arrived in
micro-batches; progress lives in a checkpoint folder, and batch outputs are written
exactly once (see :mod:`reelstat.streaming.batches`), so a stopped job restarts without
losing or double counting rows. Late rows are applied, never dropped. Results do not depend on
how the input was split into batches. The streams keep no state of their own, which would grow
for ever: each batch is reduced by itself and merged into stored tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.casts import lenient_timestamp
from reelstat.functions.numeric import exact_sum, mean_of, pct
from reelstat.operators import bronze, silver
from reelstat.sources import pages as P
from reelstat.sources import versioned
from reelstat.sources.tables import API_PAGES_SCHEMA, CRAWL_LOG_SCHEMA, VIDEO_HISTORY_SCHEMA, extract_schema
from reelstat.streaming.batches import last_batch, read_batches, run_to_end, table_stream, write_batch

COMMENT_COLUMNS = ["comment_id", "video_id", "author_name", "author_channel_id", "comment_text",
                   "like_count", "published_at", "updated_at", "reply_count"]
COMMENT_SCHEMA = ("comment_id string, video_id string, author_name string, author_channel_id string, "
                  "comment_text string, like_count bigint, published_at timestamp_ntz, "
                  "updated_at timestamp_ntz, reply_count bigint")


def typed_comments(raw: DataFrame) -> DataFrame:
    """Comment extract rows typed as in bronze, with both timestamps parsed leniently."""
    typed = bronze.bronze_comments(raw)
    return typed.select(*[lenient_timestamp(c).alias(c) if c in ("published_at", "updated_at") else F.col(c)
                          for c in COMMENT_COLUMNS])


def latest_comments(rows: DataFrame) -> DataFrame:
    """One row per comment: latest ``updated_at``, then most likes, then most replies (NULL
    oldest or smallest); the remaining columns only break exact ties. A ``max`` aggregate is
    associative, so merging in any order or batching gives the same table."""
    rest = [c for c in COMMENT_COLUMNS if c not in ("comment_id", "updated_at", "like_count", "reply_count")]
    best = F.max(F.struct("updated_at", "like_count", "reply_count", *rest))
    return rows.groupBy("comment_id").agg(best.alias("_b")).select(
        "comment_id", *[F.col(f"_b.{c}").alias(c) for c in COMMENT_COLUMNS if c != "comment_id"])


def upsert_comments(store: str, raw: DataFrame) -> DataFrame:
    """Merge a comment extract into the stored current comment table and commit the result."""
    spark = raw.sparkSession
    current = versioned.read_current(spark, store, COMMENT_SCHEMA)
    merged = latest_comments(current.unionByName(typed_comments(raw)))
    return spark.read.parquet(versioned.commit(merged, store))


def stream_current_comments(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Maintain the current comment table from the comment extract read as a stream.

    Every micro-batch writes the latest version of each of its comments. When the stream has caught up, the changes of batches
    not yet merged are upserted into the stored table, and the new version is tagged with
    the last batch merged, so each change is merged once and a rerun merges nothing new.
    """
    stream = table_stream(spark, root, "video_comments", extract_schema("video_comments"), max_files)
    changes = f"{out}/changes"
    run_to_end(stream, f"{out}/checkpoint", lambda df, bid: write_batch(latest_comments(typed_comments(df)), changes, bid))
    return merge_changes(spark, changes, f"{out}/current", COMMENT_SCHEMA, latest_comments)


def merge_changes(spark: SparkSession, changes: str, store: str, schema: str,
                  reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fold the batch outputs not merged yet into the stored table and return the table.

    ``reduce`` keeps one row per key of the union of the stored table and the new changes.
    The committed version is tagged with the last batch it includes, so every change is
    merged exactly once, and a rerun with nothing new returns the stored table as it is.
    """
    merged_up_to = versioned.current_marker(spark, store)
    done = int(merged_up_to[1:]) if merged_up_to else -1
    newest = last_batch(spark, changes)
    if newest > done or merged_up_to is None:
        current = versioned.read_current(spark, store, schema)
        fresh = read_batches(spark, changes, schema, after=done)
        versioned.commit_once(reduce(current.unionByName(fresh)), store, f"b{newest}")
    return spark.read.parquet(versioned.current_path(spark, store))


_PARTS = "comment_date timestamp_ntz, " + ", ".join(
    f"{c} bigint" for c in ["n", "likes", "n_likes", "replies", "n_replies", "positive", "negative",
                             "neutral", "length", "n_length", "emojis", "n_emojis", "n_engagement"]
) + ", engagement decimal(38,18)"


def _timeline_parts(comments: DataFrame) -> DataFrame:
    return comments.where(F.col("published_at").isNotNull()).groupBy(
        F.to_date("published_at").cast("timestamp_ntz").alias("comment_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("like_count").alias("likes"), F.count("like_count").alias("n_likes"),
        F.sum("reply_count").alias("replies"), F.count("reply_count").alias("n_replies"),
        F.count_if(F.col("sentiment") == "POSITIVE").cast("bigint").alias("positive"),
        F.count_if(F.col("sentiment") == "NEGATIVE").cast("bigint").alias("negative"),
        F.count_if(F.col("sentiment") == "NEUTRAL").cast("bigint").alias("neutral"),
        F.sum("comment_length").cast("bigint").alias("length"), F.count("comment_length").alias("n_length"),
        F.sum("emoji_count").cast("bigint").alias("emojis"), F.count("emoji_count").alias("n_emojis"),
        F.count("engagement_score").alias("n_engagement"), exact_sum(F.col("engagement_score")).alias("engagement"))


def _pairs(comments: DataFrame) -> DataFrame:
    dated = comments.where(F.col("published_at").isNotNull()).select(
        F.to_date("published_at").cast("timestamp_ntz").alias("comment_date"), "author_name", "video_id")
    return dated.select("comment_date", F.lit("author").alias("kind"), F.col("author_name").alias("value")) \
        .unionByName(dated.select("comment_date", F.lit("video").alias("kind"), F.col("video_id").alias("value"))) \
        .where(F.col("value").isNotNull())


def stream_comment_timeline(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """The daily comment timeline, maintained from the comment extract read as a stream.

    Each micro-batch is enriched as the comment table is; its per-day partial sums and its distinct
    (day, commenter) and (day, video) pairs are stored. The timeline adds up the sums and counts the
    distinct pairs of all batches, so late rows update their day.
    """
    schema = extract_schema("video_comments")
    stream = table_stream(spark, root, "video_comments", schema, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        enriched = silver.silver_comments(bronze.bronze_comments(batch))
        write_batch(_timeline_parts(enriched), f"{out}/parts", batch_id)
        write_batch(_pairs(enriched).distinct(), f"{out}/pairs", batch_id)

    run_to_end(stream, f"{out}/checkpoint", handle)
    parts = read_batches(spark, f"{out}/parts", _PARTS)
    pairs = read_batches(spark, f"{out}/pairs", "comment_date timestamp_ntz, kind string, value string")
    sums = parts.groupBy("comment_date").agg(*[F.sum(c).alias(c) for c in parts.columns if c != "comment_date"])
    reach = pairs.distinct().groupBy("comment_date").agg(
        F.count_if(F.col("kind") == "author").cast("bigint").alias("unique_commenters"),
        F.count_if(F.col("kind") == "video").cast("bigint").alias("videos_with_comments"))

    def mean(total: str, n: str):
        return mean_of(F.col(total), F.col(n))

    return sums.join(reach, "comment_date", "left").select(
        "comment_date", F.col("n").cast("bigint").alias("daily_comments"),
        F.coalesce("unique_commenters", F.lit(0).cast("bigint")).alias("unique_commenters"),
        F.coalesce("videos_with_comments", F.lit(0).cast("bigint")).alias("videos_with_comments"),
        mean("likes", "n_likes").alias("avg_likes"), F.col("likes").cast("bigint").alias("total_likes"),
        mean("replies", "n_replies").alias("avg_replies"),
        F.col("positive").cast("bigint").alias("positive_count"),
        F.col("negative").cast("bigint").alias("negative_count"),
        F.col("neutral").cast("bigint").alias("neutral_count"),
        pct(F.col("positive"), F.col("n"), 2).alias("positive_rate"),
        mean("length", "n_length").alias("avg_comment_length"),
        mean("emojis", "n_emojis").alias("avg_emojis"),
        mean("engagement", "n_engagement").alias("avg_engagement_score"),
    ).orderBy(F.desc("comment_date"))


_LATEST_READING = ("video_id string, history_id string, view_count bigint, like_count bigint, "
                   "comment_count bigint, snapshot_at timestamp_ntz")


def _latest_readings(rows: DataFrame) -> DataFrame:
    # Largest snapshot_at, then history_id, then views: repeats of a history_id collapse to
    # the largest views, and the order of arrival does not matter.
    best = F.max(F.struct("snapshot_at", "history_id", "view_count", "like_count", "comment_count"))
    return rows.groupBy("video_id").agg(best.alias("_r")).select(
        "video_id", "_r.history_id", "_r.view_count", "_r.like_count", "_r.comment_count", "_r.snapshot_at")


def stream_latest_readings(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Latest counters per video, kept up to date as readings arrive."""
    stream = table_stream(spark, root, "video_history", VIDEO_HISTORY_SCHEMA, max_files)
    changes = f"{out}/changes"
    run_to_end(stream, f"{out}/checkpoint", lambda df, bid: write_batch(_latest_readings(df), changes, bid))
    return merge_changes(spark, changes, f"{out}/current", _LATEST_READING, _latest_readings)


def stream_crawl_status(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Running totals per entity type and status from the run log read as a stream."""
    keys = ["entity_type", "status"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("runs"), F.sum("items_crawled").alias("items"),
            F.max("last_crawl_at").alias("last_crawl_at")), f"{out}/parts", batch_id)
        write_batch(batch.select(*keys, "entity_id").distinct(), f"{out}/entities", batch_id)

    run_to_end(table_stream(spark, root, "crawl_metadata", CRAWL_LOG_SCHEMA, max_files), f"{out}/checkpoint", handle)
    parts = read_batches(spark, f"{out}/parts", "entity_type string, status string, runs bigint, items bigint, "
                                                 "last_crawl_at timestamp_ntz")
    entities = read_batches(spark, f"{out}/entities", "entity_type string, status string, entity_id string")
    totals = parts.groupBy(*keys).agg(F.sum("runs").alias("runs"), F.sum("items").alias("items"),
                                      F.max("last_crawl_at").alias("last_crawl_at"))
    reach = entities.groupBy(*keys).agg(F.count_distinct("entity_id").alias("entities"))
    return totals.join(reach, keys, "left").select(
        *keys, "runs", "items", F.coalesce("entities", F.lit(0).cast("bigint")).alias("entities"), "last_crawl_at")


def stream_extract_comments(spark: SparkSession, root: str, out: str, max_files: int | None = None,
                            max_per_video: int = 100) -> DataFrame:
    """Comments extracted from API pages as they land.

    Each micro-batch stores its comment pages, setting unusable ones aside. The stored
    extract is then brought up to date for the videos whose pages arrived since it was last
    committed: their comments are extracted again over all their stored pages (a later
    landing replaces an earlier one, and the first ``max_per_video`` comments per video are
    chosen over all pages of the video); other videos keep their rows.
    """
    stream = table_stream(spark, root, "api_pages", API_PAGES_SCHEMA, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        threads = batch.where(F.col("resource") == "commentThreads")
        write_batch(P.quarantined_pages(threads), f"{out}/quarantine", batch_id)
        write_batch(threads, f"{out}/pages", batch_id)

    run_to_end(stream, f"{out}/checkpoint", handle)
    store = f"{out}/comments"
    merged_up_to = versioned.current_marker(spark, store)
    done = int(merged_up_to[1:]) if merged_up_to else -1
    newest = last_batch(spark, f"{out}/pages")
    if newest > done or merged_up_to is None:
        touched = read_batches(spark, f"{out}/pages", API_PAGES_SCHEMA, after=done).select(
            F.col("request_key").alias("video_id")).distinct()
        pages = read_batches(spark, f"{out}/pages", API_PAGES_SCHEMA).join(
            touched.withColumnRenamed("video_id", "request_key"), "request_key", "left_semi")
        redone = P.extract_comments(pages, max_per_video)
        kept = versioned.read_current(spark, store, _COMMENT_EXTRACT).join(touched, "video_id", "left_anti") \
            .select(*redone.columns)
        versioned.commit_once(kept.unionByName(redone), store, f"b{newest}")
    return spark.read.parquet(versioned.current_path(spark, store))


_COMMENT_EXTRACT = extract_schema("video_comments")
