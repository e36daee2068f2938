"""Type-2 snapshots, append-only logs and restartable jobs."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from reelstat.operators import checks, history
from reelstat.plans import history as history_jobs
from reelstat.plans import refresh
from reelstat.sources import versioned
from reelstat.sources.version_history import VersionHistory

T0 = dt.datetime(2025, 12, 1)
T1 = dt.datetime(2026, 1, 1)
SCHEMA = ("k string, v bigint, w string, scd_id string, updated_at timestamp_ntz, "
          "valid_from timestamp_ntz, valid_to timestamp_ntz")


def _rows(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))


def test_snapshot_rules(spark):
    t0 = dt.datetime(2025, 11, 1)
    hist = spark.createDataFrame([
        ("a", 1, "x", "s1", t0, t0, None),       # changes to NULL
        ("b", 2, "y", "s2", t0, t0, None),       # unchanged
        ("c", 3, "z", "s3", t0, t0, T0),         # closed earlier, absent from the source
        ("e", 5, "q", "s5", t0, t0, None),       # missing from the source: stays open
        ("e", 5, "q", "s5", t0, t0, None),       # a stored repeat stays
    ], SCHEMA)
    src = spark.createDataFrame([("a", None, "x"), ("b", 2, "y"), ("d", 4, "n")], "k string, v bigint, w string")
    out = history.snapshot(hist, src, "k", ["v", "w"], T1)
    rows = {(r.k, r.valid_from, r.valid_to, r.v) for r in out.collect()}
    assert ("a", t0, T1, 1) in rows and ("a", T1, None, None) in rows
    assert ("b", t0, None, 2) in rows and ("d", T1, None, 4) in rows
    assert ("c", t0, T0, 3) in rows and ("e", t0, None, 5) in rows
    assert out.count() == 7
    again = history.snapshot(out, src, "k", ["v", "w"], T1)
    assert _rows(again) == _rows(out)
    scd = out.where("k = 'd'").select("scd_id").first()[0]
    expected = spark.range(1).select(F.md5(F.lit("d|2026-01-01T00:00:00.000000"))).first()[0]
    assert scd == expected


def test_snapshot_videos_is_idempotent_with_one_open_version_per_new_key(spark, sf01, tmp_path):
    versions = history_jobs.video_versions(f"{tmp_path}/snp_video")
    versions.start_from(spark, f"{sf01}/snp_video.parquet")
    source = history_jobs.Layers(spark, sf01).distinct_videos
    assert versions.merge(source, T1)
    first, folders = _rows(versions.read(spark)), versions.folders(spark)
    assert versions.merge(source, T1) == [] and versions.folders(spark) == folders
    assert first == _rows(versions.read(spark)) == _rows(history_jobs.snapshot_videos(spark, sf01))
    opened = versions.read(spark).where(F.col("valid_from") == F.lit("2026-01-01").cast("timestamp_ntz"))
    assert opened.groupBy("video_id").count().where("count > 1").count() == 0


def test_merges_rewrite_only_changed_buckets_and_never_closed_versions(spark, tmp_path):
    old, columns = dt.datetime(2025, 11, 1), "k string, v bigint, w string"
    stored = spark.createDataFrame([("gone", 0, "x", "s0", old, old, T0), ("k1", 1, "x", "s1", old, old, None), ("k1", 1, "x", "s1", old, old, None)], SCHEMA)
    stored.write.parquet(f"{tmp_path}/old")
    versions = VersionHistory(f"{tmp_path}/new", "k", ["v", "w"], buckets=8)
    versions.start_from(spark, f"{tmp_path}/old")
    plain, days = stored, [T0 + dt.timedelta(days=i) for i in range(40, 43)]
    runs = [[(f"k{i}", i, "x") for i in range(30)] + [("gone", 1, "y")], [("k5", 50, None)], [("k5", 50, None), ("k6", None, "x"), ("new", 1, "y")]]
    for day, run in zip(days, runs):
        source = spark.createDataFrame(run, columns)
        before = versions.folders(spark)
        touched = versions.merge(source, day)
        plain = spark.createDataFrame(history.snapshot(plain, source, "k", ["v", "w"], day).collect(), SCHEMA)
        assert _rows(versions.read(spark).select(*plain.columns)) == _rows(plain)
        kept = [f for f in before if f[0] == "closed" or f[1] not in touched]
        assert set(kept) <= set(versions.folders(spark)) and len(touched) <= max(len(run), 1)
    assert ("closed", None, f"{tmp_path}/old") in versions.folders(spark)
    assert versions.read(spark).where("k = 'gone'").count() == 1  # known, so no version is opened


def test_video_history_append_skips_stored_readings(spark, sf01, tmp_path):
    stats, base = history_jobs.Layers(spark, sf01).bronze_video_stats, f"{sf01}/video_history.parquet"
    readings = history.history_readings(stats, T1)
    log = history_jobs.video_history_log(f"{tmp_path}/log", base)
    assert log.append(readings.limit(100), T1, str(tmp_path)).count() == 100
    assert log.append(readings, T1, str(tmp_path)).count() == stats.count() - 100
    assert log.append(readings, T1, str(tmp_path)).count() == 0
    before = spark.read.parquet(base)
    assert log.read(spark).count() == before.count() + stats.count()
    # a rerun of a crawl whose readings are in the older table appends nothing either
    at = before.agg(F.max("snapshot_at")).first()[0]
    assert log.append(before.where(F.col("snapshot_at") == F.lit(at)), at, str(tmp_path)).count() == 0


def test_repeats_are_looked_up_in_one_date(spark, tmp_path):
    log = history_jobs.video_history_log(f"{tmp_path}/log")
    stats = spark.createDataFrame([("v", 1, 2, 3)], "video_id string, view_count long, like_count long, comment_count long")
    for day in (1, 2, 3):
        at = dt.datetime(2026, 1, day)
        assert log.append(history.history_readings(stats, at), at, str(tmp_path)).count() == 1
    assert len(log.read(spark).inputFiles()) == 3
    plan = log.stored_keys(spark, T1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan and "2026-01-01" in plan


def test_refresh_rerun_gives_identical_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="refresh-")
    raw = refresh.read_raw(spark, sf001)
    counts_1, report_1 = refresh.refresh(spark, raw, out, T1, namespace="refresh_test")
    counts_2, report_2 = refresh.refresh(spark, raw, out, T1, namespace="refresh_test")
    assert _rows(counts_1) == _rows(counts_2)
    assert len(_rows(counts_1)) == 19
    report = report_2.collect()
    assert len(report) == 60
    failures = {(r.table_name, r.column_name, r.check_kind): r.failures for r in report}
    comments = raw["video_comments"]
    assert failures[("video_comments", "comment_text", "not_null")] == comments.where("comment_text IS NULL").count()
    repeated = comments.groupBy("comment_id").count().where("count > 1").count()
    assert failures[("video_comments", "comment_id", "unique")] == repeated
    assert all(r.passed == (r.failures == 0) for r in report)


def test_failures_counted_while_writing_equal_those_of_the_stored_tables(spark, odd, tmp_path):
    raw = refresh.read_raw(spark, odd)
    _, report = refresh.refresh(spark, raw, str(tmp_path), T1, namespace=None, run_id="one")
    stored = {name: versioned.read_current(spark, f"{tmp_path}/{name}") for name in refresh.TABLES}
    assert _rows(report) == _rows(checks.quality_report(stored | {"video_comments": raw["video_comments"]}))


def test_refresh_of_empty_extracts(spark, sf001, tmp_path):
    raw = {name: df.limit(0) for name, df in refresh.read_raw(spark, sf001).items()}
    counts, report = refresh.refresh(spark, raw, str(tmp_path), T1, namespace=None)
    assert {r.row_count for r in counts.collect()} == {0} and report.where("passed").count() == 60


def test_snapshot_by_timestamp_advances_across_runs(spark):
    empty = spark.createDataFrame([], "k string, v bigint, updated_at timestamp_ntz, scd_id string, "
                                      "valid_from timestamp_ntz, valid_to timestamp_ntz")
    t1, t2, t3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
    run_1 = spark.createDataFrame([("a", 1, t1), ("a", 5, t1), ("b", 2, t1), ("c", 0, None)],
                                  "k string, v bigint, updated_at timestamp_ntz")
    h1 = history.snapshot_by_timestamp(empty, run_1, "k", "updated_at", ["v"], ["v"])
    assert sorted((r.k, r.v, r.valid_to) for r in h1.collect()) == [("a", 5, None), ("b", 2, None)]
    run_2 = spark.createDataFrame([("a", 7, t3), ("a", 6, t2), ("b", 9, t1)], "k string, v bigint, updated_at timestamp_ntz")
    h2 = history.snapshot_by_timestamp(h1, run_2, "k", "updated_at", ["v"], ["v"])
    got = sorted((r.k, r.v, r.valid_from, r.valid_to) for r in h2.collect())
    assert got == [("a", 5, t1, t2), ("a", 6, t2, t3), ("a", 7, t3, None), ("b", 2, t1, None)]
    assert _rows(history.snapshot_by_timestamp(h2, run_2, "k", "updated_at", ["v"], ["v"])) == _rows(h2)
