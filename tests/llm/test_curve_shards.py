"""Shards along a Hilbert curve: the curve itself, equal numbers of rows, and files that filters can skip."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import curve_shards
from reelstat.llm.running import running

ROWS = "doc_id long, lang string, n_chars long, shard string"


@pytest.mark.parametrize("columns, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_the_curve_visits_every_point_by_single_steps(columns, bits):
    points = np.array(list(product(range(1 << bits), repeat=columns)))
    index = curve_shards.curve_index([points[:, i] for i in range(columns)], bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_running_totals(spark):
    rows = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("weight"))
    found = {r.id: r.before for r in running(spark, rows.repartition(5), ["id"], "weight").collect()}
    assert found == {i: sum(j % 7 for j in range(i)) for i in range(1000)}


def test_all_rows_in_equal_shards(spark):
    # a third of the rows is the same, some have no values; a column has the name of a result
    rows = [(i, f"l{i % 5}" if i % 11 else None, i * 37 % 1000 if i % 13 else None, None) for i in range(400)] + [(None, "l1", 5, "x")] * 203
    found = curve_shards.sharded(spark, spark.createDataFrame(rows, ROWS), ["lang", "n_chars"], 8).collect()
    assert sorted(map(str, (tuple(r.row) for r in found))) == sorted(map(str, rows))
    slots = [sorted(r.slot for r in found if r.shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {75, 76}


def test_few_or_no_rows(spark):
    rows = spark.createDataFrame([(1, "a", 1, None), (2, None, None, None)], ROWS)
    assert sorted(r.slot for r in curve_shards.sharded(spark, rows, ["lang", "n_chars"], 16).collect()) == [0, 0]
    assert curve_shards.sharded(spark, rows.limit(0), ["lang", "n_chars"], 16).count() == 0


def test_filters_on_any_column_skip_most_shards(spark):
    rows = spark.range(4096).select(F.col("id").alias("doc_id"), F.format_string("l%02d", F.col("id") % 64).alias("lang"), F.expr("id div 64").alias("n_chars"), F.lit(None).cast("string").alias("shard"))
    files = curve_shards.written(spark, rows, ["lang", "n_chars"], 64)
    assert files.count() == 4096
    for hit in (F.col("row.lang") == "l20", F.col("row.n_chars") == 33):
        assert files.where(hit).select("shard").distinct().count() <= 12  # of 64; sorted by the other column, all of them
