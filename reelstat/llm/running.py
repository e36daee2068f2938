"""Running totals over a whole sorted table, without bringing it into one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from reelstat.llm.storage import stored


def running(spark: SparkSession, rows: DataFrame, order: list[str], weight: str) -> DataFrame:
    """``rows`` with a column ``before``: the weight of all rows that come before this one in this order.

    Partitions are ranges of the order and add up their own rows. What earlier partitions hold is
    then added from a table with one row for each partition. Equal rows stand in any order.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            weights = batch.column(batch.schema.get_field_index(weight)).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = total + np.cumsum(weights)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums - weights), pa.array(np.full(len(sums), part, np.int32))], [*batch.schema.names, "before", "part"])
            total = int(sums[-1]) if len(sums) else total

    schema = StructType([*rows.schema.fields, StructField("before", LongType()), StructField("part", IntegerType())])
    summed = stored(spark, rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(add_up, schema), "running")
    parts = summed.groupBy("part").agg(F.sum(weight).alias("held"))
    earlier = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("earlier"))
    return summed.join(F.broadcast(earlier), "part").select(*rows.columns, (F.col("before") + F.col("earlier")).alias("before"))
