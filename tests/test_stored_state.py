"""What runs leave behind: reruns with new input, published tables with new columns, version IDs in any time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstat.functions.ids import scd_id, stamp
from reelstat.plans import refresh
from reelstat.sources import versioned
from reelstat.sources.seeds import publish


def test_refresh_for_the_same_date_uses_new_input(spark, sf001, tmp_path):
    raw = refresh.read_raw(spark, sf001)
    as_of, out = dt.datetime(2026, 1, 1), str(tmp_path / "refresh")
    refresh.refresh(spark, raw, out, as_of, namespace=None, run_id="first")
    before = versioned.read_current(spark, f"{out}/bronze_channels").count()
    raw["channels"] = raw["channels"].limit(before - 1)
    refresh.refresh(spark, raw, out, as_of, namespace=None)
    assert versioned.read_current(spark, f"{out}/bronze_channels").count() == before - 1


def test_a_restart_reuses_its_output_only_while_it_is_the_latest(spark, tmp_path):
    root = str(tmp_path / "t")
    first = versioned.commit_once(spark.range(1), root, "a")
    assert versioned.commit_once(spark.range(5), root, "a") == first
    versioned.commit_once(spark.range(2), root, "b")
    again = versioned.commit_once(spark.range(1), root, "a")
    assert again == versioned.current_path(spark, root) != first


@pytest.mark.parametrize("second", ["id as renamed", "id, 1 as added", "cast(id as string) as id"])
def test_second_publication_brings_its_own_columns(spark, tmp_path, second):
    publish(spark.range(3), "columns_change", "reelstat_tests", "table", str(tmp_path))
    new = spark.range(2).selectExpr(*second.split(", "))
    got = publish(new, "columns_change", "reelstat_tests", "table", str(tmp_path))
    assert got.dtypes == new.dtypes and sorted(got.collect()) == sorted(new.collect())


def test_version_ids_around_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("select explode(array(timestamp_ntz'2025-03-09 02:30:00', timestamp_ntz'2025-03-09 03:30:00.5')) t")
    ids = times.select(scd_id(F.lit("k"), F.col("t")), stamp(F.col("t")), F.md5(F.lit("k|2025-03-09T02:30:00.000000")))
    want = ids.collect()
    assert want[0][0] == want[0][2] and [r[1] for r in want] == ["20250309_023000", "20250309_033000"]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert ids.collect() == want and want[0][0] != want[1][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
