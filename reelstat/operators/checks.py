"""Data checks. Each returns its violations and passes when they are empty.

Row-level checks (not null, accepted values, accepted range) of one table are evaluated
together in one aggregate pass by :func:`quality_report`; key checks are one aggregate or
anti join each.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (``''`` is not NULL)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value of ``col`` occurring in two or more rows, with ``n_records``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` equals no ``parent_col`` of ``parent``."""
    keys = parent.select(F.col(parent_col).alias("_parent_key"))
    return child.where(F.col(col).isNotNull()).join(
        keys, child[col] == keys["_parent_key"], "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Each non-NULL value outside ``values`` (compared exactly), with ``n_records``."""
    c = F.col(col)
    return (df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def _out_of_range(c: Column, lo, hi) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return cond


def check_accepted_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows whose ``col`` lies outside the inclusive bounds; NULL passes."""
    return df.where(_out_of_range(F.col(col), lo, hi))


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each tuple of ``cols`` occurring in two or more rows (NULLs equal each other)."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # not_null, unique, relationship, accepted_values, accepted_range, unique_combination
    args: dict = field(default_factory=dict)


def _c(table, column, kind, **args):
    return Check(table, column, kind, args)


_SENTIMENTS = ["POSITIVE", "NEGATIVE", "NEUTRAL"]
_BUCKETS = ["0-1m", "1-5m", "5-15m", "15-30m", "30-60m", "60m+"]
_TYPES = ["Live", "Shorts", "Normal videos", "Private videos"]

# The declared checks of the daily refresh: raw comments, typed, enriched and reporting tables.
DECLARED_CHECKS: list[Check] = [
    _c("video_comments", "comment_id", "unique"),
    _c("video_comments", "comment_id", "not_null"),
    _c("video_comments", "video_id", "not_null"),
    _c("video_comments", "comment_text", "not_null"),
    _c("bronze_channels", "channel_id", "unique"),
    _c("bronze_channels", "channel_id", "not_null"),
    _c("bronze_playlists", "playlist_id", "unique"),
    _c("bronze_playlists", "playlist_id", "not_null"),
    _c("bronze_playlists", "channel_id", "relationship", parent="bronze_channels", field="channel_id"),
    _c("bronze_playlist_items", "playlist_item_id", "unique"),
    _c("bronze_playlist_items", "playlist_item_id", "not_null"),
    _c("bronze_playlist_items", "playlist_id", "relationship", parent="bronze_playlists", field="playlist_id"),
    _c("bronze_video_stats", "video_id", "unique"),
    _c("bronze_video_stats", "video_id", "not_null"),
    _c("silver_channels", "channel_id", "unique"),
    _c("silver_channels", "channel_id", "not_null"),
    _c("silver_playlists", "playlist_id", "unique"),
    _c("silver_playlists", "playlist_id", "not_null"),
    _c("silver_playlists", "channel_id", "relationship", parent="silver_channels", field="channel_id"),
    _c("silver_videos", "video_id", "not_null"),
    _c("silver_videos", "playlist_id", "relationship", parent="silver_playlists", field="playlist_id"),
    _c("silver_comments", "comment_id", "unique"),
    _c("silver_comments", "comment_id", "not_null"),
    _c("silver_comments", "video_id", "not_null"),
    _c("silver_comments", "sentiment", "accepted_values", values=_SENTIMENTS),
    _c("silver_comments", "comment_length", "accepted_range", lo=1, hi=10000),
    _c("channel_overview", "channel_id", "unique"),
    _c("channel_overview", "channel_id", "not_null"),
    _c("channel_overview", "subscriber_count", "not_null"),
    _c("channel_overview", "channel_view_count", "not_null"),
    _c("channel_overview", "channel_video_count", "not_null"),
    _c("video_rankings", "video_id", "unique"),
    _c("video_rankings", "video_id", "not_null"),
    _c("video_rankings", "video_id", "relationship", parent="silver_videos", field="video_id"),
    _c("video_rankings", "view_count", "not_null"),
    _c("video_rankings", "like_count", "not_null"),
    _c("video_rankings", "comment_count", "not_null"),
    _c("upload_heatmap", "published_dow,published_hour", "unique_combination"),
    _c("upload_heatmap", "published_dow", "not_null"),
    _c("upload_heatmap", "published_dow", "accepted_values", values=list(range(7))),
    _c("upload_heatmap", "published_hour", "not_null"),
    _c("upload_heatmap", "published_hour", "accepted_values", values=list(range(24))),
    _c("upload_heatmap", "videos_count", "not_null"),
    _c("duration_distribution", "duration_bucket", "unique"),
    _c("duration_distribution", "duration_bucket", "not_null"),
    _c("duration_distribution", "duration_bucket", "accepted_values", values=_BUCKETS),
    _c("duration_distribution", "videos_count", "not_null"),
    _c("content_mix", "video_type", "unique_combination"),
    _c("content_mix", "video_type", "not_null"),
    _c("content_mix", "video_type", "accepted_values", values=_TYPES),
    _c("content_mix", "videos_count", "not_null"),
    _c("playlist_performance", "playlist_id", "not_null"),
    _c("playlist_performance", "playlist_id", "relationship", parent="silver_playlists", field="playlist_id"),
    _c("playlist_performance", "top_video_id", "relationship", parent="silver_videos", field="video_id"),
    _c("comment_sentiment", "sentiment", "accepted_values", values=_SENTIMENTS),
    _c("comment_timeline", "comment_date", "not_null"),
    _c("top_commented_videos", "video_id", "not_null"),
    _c("top_commented_videos", "total_comments", "accepted_range", lo=1),
    _c("top_commenters", "author_name", "not_null"),
    _c("top_commenters", "total_comments", "accepted_range", lo=2),
]

_ROW_LEVEL = {"not_null", "accepted_values", "accepted_range"}


def _row_violation(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(check.args["values"]))
    return _out_of_range(c, check.args.get("lo"), check.args.get("hi"))


def _key_violations(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[check.table]
    if check.kind == "unique":
        return check_unique(df, check.column)
    if check.kind == "unique_combination":
        return check_unique_combination(df, check.column.split(","))
    return check_relationship(df, check.column, tables[check.args["parent"]], check.args["field"])


def _describe(check: Check) -> str:
    if not check.args:
        return ""
    return ", ".join(f"{k}={v}" for k, v in check.args.items())


def row_level(table: str, checks: list[Check] | None = None) -> list[Check]:
    """The declared checks of a table that look at one row at a time."""
    return [c for c in (DECLARED_CHECKS if checks is None else checks) if c.table == table and c.kind in _ROW_LEVEL]


def row_counts(table: str, checks: list[Check] | None = None) -> list[Column]:
    """Aggregates over a table: ``row_count``, then the failures of each of its row-level checks.

    They can be observed while the table is written (:meth:`DataFrame.observe`), which saves a scan.
    """
    failures = [F.count_if(_row_violation(c)).cast("bigint").alias(f"failures_{i}") for i, c in enumerate(row_level(table, checks))]
    return [F.count(F.lit(1)).alias("row_count"), *failures]


def quality_report(tables: dict[str, DataFrame], checks: list[Check] | None = None,
                   counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """One row per declared check: table, column, kind, detail, failures, passed.

    ``counted`` holds the values of :func:`row_counts` for tables where they are known already.
    """
    checks = DECLARED_CHECKS if checks is None else checks
    counted = counted or {}
    parts: list[DataFrame] = []
    for check in checks:
        if check.kind not in _ROW_LEVEL:
            viol = _key_violations(check, tables)
            parts.append(viol.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
                F.lit(check.kind).alias("check_kind"), F.lit(_describe(check)).alias("detail"),
                "failures"))
    for table in dict.fromkeys(c.table for c in checks if c.kind in _ROW_LEVEL):
        counts = tables[table].sparkSession.range(1).select(*[F.lit(v).cast("bigint").alias(k) for k, v in counted[table].items()]) \
            if table in counted else tables[table].agg(*row_counts(table, checks))
        rows = F.array(*[F.struct(F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_kind"),
                                  F.lit(_describe(c)).alias("detail"), F.col(f"failures_{i}").alias("failures"))
                         for i, c in enumerate(row_level(table, checks))])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(rows)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)
