"""Shards whose files cover small boxes of several metadata columns, so that filters on any of them skip most files.

Every column is quantised into cells that hold about equally many rows, which gives each row a
point in a grid. Rows are sorted by where a Hilbert curve passes their point; neighbours on the
curve are neighbours in every column. The sorted rows are cut into runs of equal length.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.running import running
from reelstat.llm.storage import stored
from reelstat.sources.workspace import run_dir

BITS = 6  # of a column's cell numbers: 64 cells a column
TEXT_START = 32  # characters of a text column that tell its cells apart


def curve_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """How far along the Hilbert curve the grid points lie whose coordinates these are, of so many bits each."""
    at = [np.asarray(x, np.int64).copy() for x in cells]
    for bit in reversed(range(1, bits)):  # undo, from large squares to small ones, how the curve turns and mirrors each
        low = (1 << bit) - 1
        for x in at:
            far = (x >> bit) & 1 == 1
            swapped = np.where(far, 0, (at[0] ^ x) & low)
            at[0] ^= np.where(far, low, swapped)
            if x is not at[0]:
                x ^= swapped
    for before, x in zip(at, at[1:]):  # the corners of a square are passed in Gray order
        x ^= before
    turned = reduce(np.bitwise_xor, [np.where((at[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0) for bit in range(1, bits)], np.zeros_like(at[0]))
    index = np.zeros_like(at[0])
    for bit in reversed(range(bits)):
        for x in at:
            index = index << 1 | ((x ^ turned) >> bit) & 1
    return index


def _measure(rows: DataFrame, column: str) -> Column:
    value = F.col(f"row.`{column}`")
    return F.substring(value, 1, TEXT_START) if dict(rows.dtypes)[column] == "string" else value


def _cell(spark: SparkSession, rows: DataFrame, measure: Column, bits: int) -> Column:
    """The number of a row's cell in one column: 0 for NULL, then in the order of its values."""
    counts = rows.select(measure.alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    placed = running(spark, counts, ["value"], "n")
    total, cells = placed.agg(F.sum("n")).first()[0] or 1, (1 << bits) - 1
    least = placed.groupBy(F.expr(f"before * {cells} div {total}")).agg(F.min("value").alias("value"))  # a row for each cell
    kind = placed.schema["value"].dataType
    starts = [F.lit(r["value"]).cast(kind) for r in least.orderBy("value").collect()]
    return F.coalesce(F.size(F.filter(F.array(*starts), lambda start: start <= measure)), F.lit(0)) if starts else F.lit(0)


def sharded(spark: SparkSession, rows: DataFrame, columns: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """(row, shard, slot): every row, its shard from 0 to ``shards - 1`` and its place there, from 0.

    ``columns`` are those to prune by. The numbers of rows of two shards differ by one at most; with fewer rows than
    shards some stay empty. A NULL has a cell of its own, before all values. Rows at one point of
    the grid are ordered by a hash of all their columns, so repeated rows stand together. The input
    row stays whole in ``row``, whatever its columns are called.
    """
    whole = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))

    @F.pandas_udf("long")
    def index(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(curve_index([cells[c].to_numpy() for c in cells], bits))

    cells = [_cell(spark, whole, _measure(rows, c), bits).alias(f"c{i}") for i, c in enumerate(columns)]
    ordered = running(spark, whole.select("row", index(F.struct(*cells)).alias("curve"), F.xxhash64("row").alias("hash"), F.lit(1).cast("long").alias("one")), ["curve", "hash"], "one")
    total = ordered.count()
    shard = F.expr(f"before * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ordered.select("row", "before", shard.cast("int").alias("shard")).select("row", "shard", (F.col("before") - first).alias("slot"))


def written(spark: SparkSession, rows: DataFrame, columns: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """(row, shard): the rows as Parquet files in a folder for each shard, in the order of the curve, read back.

    A shard's rows lie in one file or a few; their least and greatest values let readers skip them.
    """
    path = f"{run_dir(spark, 'shards')}/shards.parquet"
    placed = stored(spark, sharded(spark, rows, columns, shards, bits), "sharded")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").select("row", "shard").write.partitionBy("shard").parquet(path)
    return spark.read.parquet(path)
