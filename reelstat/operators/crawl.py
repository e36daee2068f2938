"""Crawl bookkeeping: what to fetch next, how much was fetched, and when fetching failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.ranking import running_totals

COMMENTS_PER_REQUEST = 100


def video_worklist(items: DataFrame) -> DataFrame:
    """Distinct video IDs of the playlist entries, whose statistics must be fetched."""
    return items.select("video_id").distinct()


def top_viewed_videos(stats: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` typed statistics rows with the most views, ranked; ties by ``video_id``.

    The top-k is taken first, so the ranking window only ever sees ``n`` rows.
    """
    order = [F.desc("view_count"), F.asc("video_id")]
    top = stats.where(F.col("view_count").isNotNull()).select("video_id", "view_count").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "video_id", "view_count")


def ingest_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per extract, one row per entity even when the extract is empty."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("entity"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def comment_backfill_plan(stats: DataFrame, comments: DataFrame, per_day: int = 10_000) -> DataFrame:
    """Videos with comments not stored yet: the requests that fetch them all, and the days these are due.

    ``stats`` are typed statistics and ``comments`` the current comments, one row each. Videos with
    most views come first. The API allows ``per_day`` requests; every day but the last uses them all.
    """
    stored = comments.groupBy("video_id").agg(
        (F.count(F.lit(1)) + F.sum(F.coalesce("reply_count", F.lit(0)))).alias("stored_comments"))
    known = stats.select("video_id", "view_count", "comment_count").join(stored, "video_id", "left") \
        .withColumn("stored_comments", F.coalesce("stored_comments", F.lit(0).cast("bigint")))
    due = known.where("comment_count > 0 AND comment_count > stored_comments").withColumn(
        "requests", F.ceil(F.col("comment_count") / COMMENTS_PER_REQUEST))
    placed = running_totals(due, "requests", [F.desc_nulls_last("view_count"), F.asc("video_id")], "last_request")

    def day(request: Column) -> Column:
        return F.ceil(request / per_day)

    return placed.select("video_id", "comment_count", "stored_comments", "requests",
                         day(F.col("last_request") - F.col("requests") + 1).alias("first_day"),
                         day(F.col("last_request")).alias("last_day"))


def crawl_outages(log: DataFrame) -> DataFrame:
    """Every unbroken run of unsuccessful attempts at an entity, with how many entities were down when it began.

    Log rows of an entity with the same time are one attempt, successful if any of them is. An outage
    lasts until the next successful attempt, or without end.
    """
    entity = ["entity_type", "entity_id"]
    attempts = log.groupBy(*entity, F.col("last_crawl_at").alias("at")).agg(
        F.max(F.coalesce(F.col("status") == "SUCCESS", F.lit(False))).alias("ok"))
    in_time = Window.partitionBy(*entity).orderBy("at")
    # Each success opens a span that holds the failures behind it; the next span's success ends them.
    spans = attempts.withColumn("last_success_at", F.max(F.when(F.col("ok"), F.col("at"))).over(in_time)).groupBy(
        *entity, "last_success_at").agg(F.min(F.when(~F.col("ok"), F.col("at"))).alias("started_at"),
                                        F.count_if(~F.col("ok")).alias("failed_attempts"))
    recovered = F.lead("last_success_at").over(Window.partitionBy(*entity).orderBy(F.asc_nulls_first("last_success_at")))
    outages = spans.withColumn("recovered_at", recovered).where("failed_attempts > 0")
    down = _entities_down(outages).withColumnRenamed("at", "started_at")
    return outages.join(down, ["entity_type", "started_at"]).select(
        *entity, "started_at", "failed_attempts", "last_success_at", "recovered_at", "entities_down")


def _entities_down(outages: DataFrame) -> DataFrame:
    """(entity_type, at, entities_down) for every time at which an outage begins or ends.

    There are few entity types, so times are added up within each hour, and then over the hours.
    """
    changes = outages.select("entity_type", F.inline(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("recovered_at").alias("at"), F.lit(-1).alias("change"))))).where("at IS NOT NULL")
    hour = ["entity_type", "day", "hour"]
    changes = changes.groupBy("entity_type", "at").agg(F.sum("change").alias("change")).withColumns(
        {"day": F.to_date("at"), "hour": F.hour("at")})
    hours = changes.groupBy(*hour).agg(F.sum("change").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("entity_type").orderBy("day", "hour")) - F.col("_n")
    within = F.sum("change").over(Window.partitionBy(*hour).orderBy("at"))
    return changes.withColumn("_within", within).join(hours.select(*hour, before.alias("_before")), hour).select(
        "entity_type", "at", (F.col("_within") + F.col("_before")).alias("entities_down"))
