"""The daily refresh: raw extracts to every typed, enriched and reporting table.

Tables are built in dependency order. Each one is written as a new version of its
folder and read back before the next step uses it, so every later table reads stored
Parquet instead of recomputing its inputs, and a failure leaves the previous versions in
place. A table is published in the catalog only after its write has committed. Checks that look
at single rows count their failures while the tables are written; the others run over the stored
tables. Their report is written too; a failed check is reported, not fatal. A rerun of the same run reuses the tables it already
committed, so a restart after a stop finishes with the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession

from reelstat.operators import bronze, checks, marts, silver
from reelstat.plans.layers import DEFAULT_AS_OF
from reelstat.sources import versioned
from reelstat.sources.seeds import name_folder
from reelstat.sources.tables import read_extract
from reelstat.sources.workspace import run_dir

Builder = Callable[[dict, dt.datetime], DataFrame]

# Tables of one layer depend only on earlier layers, so their writes run as concurrent
# Spark jobs; small jobs then share the cluster instead of running one after another.
LAYERS = [
    ["bronze_channels", "bronze_playlists", "bronze_playlist_items", "bronze_video_stats", "bronze_comments"],
    ["silver_channels", "silver_playlists", "silver_videos", "silver_comments", "distinct_videos"],
    ["channel_overview", "video_rankings", "upload_heatmap", "duration_distribution", "content_mix",
     "playlist_performance", "comment_sentiment", "comment_timeline", "top_commented_videos", "top_commenters"],
]
CONCURRENT_JOBS = 4

# Every built table, in build order, with how it is made from the raw extracts ("raw_*")
# and the tables built before it.
BUILD: list[tuple[str, Builder]] = [
    ("bronze_channels", lambda t, a: bronze.bronze_channels(t["raw_channels"])),
    ("bronze_playlists", lambda t, a: bronze.bronze_playlists(t["raw_playlists"])),
    ("bronze_playlist_items", lambda t, a: bronze.bronze_playlist_items(t["raw_playlist_items"])),
    ("bronze_video_stats", lambda t, a: bronze.bronze_video_stats(t["raw_video_stats"])),
    ("bronze_comments", lambda t, a: bronze.bronze_comments(t["raw_video_comments"])),
    ("silver_channels", lambda t, a: silver.silver_channels(t["bronze_channels"])),
    ("silver_playlists", lambda t, a: silver.silver_playlists(t["bronze_playlists"], t["bronze_channels"])),
    ("silver_videos", lambda t, a: silver.silver_videos(t["bronze_playlist_items"], t["bronze_playlists"],
                                                        t["bronze_video_stats"], a)),
    ("silver_comments", lambda t, a: silver.silver_comments(t["bronze_comments"])),
    ("distinct_videos", lambda t, a: silver.videos_in_playlists(t["bronze_playlist_items"],
                                                                t["bronze_video_stats"], a)),
    ("channel_overview", lambda t, a: marts.channel_overview(t["silver_channels"], t["distinct_videos"])),
    ("video_rankings", lambda t, a: marts.video_rankings(t["distinct_videos"])),
    ("upload_heatmap", lambda t, a: marts.upload_heatmap(t["distinct_videos"])),
    ("duration_distribution", lambda t, a: marts.duration_distribution(t["distinct_videos"])),
    ("content_mix", lambda t, a: marts.content_mix(t["distinct_videos"])),
    ("playlist_performance", lambda t, a: marts.playlist_performance(t["silver_playlists"], t["silver_videos"],
                                                                     t["distinct_videos"])),
    ("comment_sentiment", lambda t, a: marts.comment_sentiment(t["silver_comments"])),
    ("comment_timeline", lambda t, a: marts.comment_timeline(t["silver_comments"])),
    ("top_commented_videos", lambda t, a: marts.top_commented_videos(t["bronze_playlist_items"], t["silver_comments"],
                                                                     t["distinct_videos"], a)),
    ("top_commenters", lambda t, a: marts.top_commenters(t["silver_comments"])),
]
# How tables differ where playlist entries come in the wide layout, which carries more about each video.
WIDE_BUILD: dict[str, Builder] = {
    "bronze_playlist_items": lambda t, a: bronze.bronze_playlist_items_wide(t["raw_playlist_items"]),
    "video_rankings": lambda t, a: marts.video_rankings(t["distinct_videos"], fill_counts=False),
}
# Stored for reuse by several reports, but not one of the reported tables.
INTERMEDIATE = {"distinct_videos"}
TABLES = [name for name, _ in BUILD if name not in INTERMEDIATE]
RAW = ["channels", "playlists", "playlist_items", "video_stats", "video_comments"]


def refresh(spark: SparkSession, raw: dict[str, DataFrame], out: str, as_of: dt.datetime,
            namespace: str | None = "reelstat", run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Build, store and publish every table; return ``(row counts, check report)``.

    Playlist items may come in either layout. Every call is a run of its own and reads its input anew,
    also for the same ``as_of``. To restart a run that was interrupted, pass its ``run_id`` again: tables
    that it has committed are reused. Without a namespace, the catalog is left as it is.
    """
    marker = run_id or uuid.uuid4().hex
    wide = "playlistItem_id" in raw["playlist_items"].columns
    builders = dict(BUILD) | (WIDE_BUILD if wide else {})
    stored: dict[str, DataFrame] = {f"raw_{k}": v for k, v in raw.items()}
    counted: dict[str, dict[str, int]] = {}

    def opened(name: str, path: str) -> DataFrame:
        return name_folder(spark, namespace, name, path) if namespace else spark.read.parquet(path)

    def write(name: str) -> str:
        """Stores a table, counting its rows and the failures of its row checks on the way."""
        path = versioned.committed_by(spark, f"{out}/{name}", marker)
        raw_comments = name == "bronze_comments"  # the one reader of the raw comments, which have checks as well
        if path:  # of a run that was interrupted; its counts are lost
            counted[name] = spark.read.parquet(path).agg(*checks.row_counts(name)).first().asDict()
            if raw_comments:
                counted["video_comments"] = raw["video_comments"].agg(*checks.row_counts("video_comments")).first().asDict()
            return path
        own, comments = Observation(), Observation()
        tables = stored
        if raw_comments:
            tables = stored | {"raw_video_comments": raw["video_comments"].observe(comments, *checks.row_counts("video_comments"))}
        table = builders[name](tables, as_of).observe(own, *checks.row_counts(name))
        path = versioned.commit_once(table, f"{out}/{name}", marker)
        counted[name] = own.get
        if raw_comments:
            counted["video_comments"] = comments.get
        return path

    for layer in LAYERS:
        with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
            paths = dict(zip(layer, pool.map(write, layer)))
        for name in layer:  # publish each table only once its write has committed
            stored[name] = opened(name, paths[name])
    tables = {name: stored[name] for name in TABLES}
    tables["video_comments"] = raw["video_comments"]
    report_path = versioned.commit_once(checks.quality_report(tables, counted=counted), f"{out}/quality_report", marker)
    report = opened("quality_report", report_path)
    return spark.createDataFrame([(name, counted[name]["row_count"]) for name in TABLES], "table_name string, row_count long"), report


def read_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five raw extracts of a crawl folder, by name."""
    return {name: read_extract(spark, root, name) for name in RAW}


def daily_refresh(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every table from the raw extracts of ``root`` into a fresh folder; row counts."""
    summary, _ = refresh(spark, read_raw(spark, root), run_dir(spark, "refresh"), as_of)
    return summary


def quality_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All declared checks over the tables of a fresh refresh: failures per check."""
    _, report = refresh(spark, read_raw(spark, root), run_dir(spark, "quality"), as_of, namespace=None)
    return report
