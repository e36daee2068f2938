"""Whitened embeddings: coordinates along the main directions of the vectors, each with variance one.

Entries are taken as multiples of ``1 / SCALE`` in whole numbers, which makes sums and repeats exact.
Mean and covariance are those of the distinct vectors. The covariance is never formed: its
products with a few vectors at a time are summed over all tasks, and a Jacobi-Davidson search on
the driver, which holds a few vectors of one embedding's length, asks for about thirty of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.eigen import leading
from reelstat.llm.storage import stored

SCALE = 256
BLOCK = 4096  # vectors stored and multiplied together


@dataclass(frozen=True)
class Directions:
    """What whitening takes from the distinct vectors."""

    n: int  # distinct vectors
    sums: np.ndarray  # of each dimension, whole numbers
    vectors: np.ndarray  # unit eigenvectors of the covariance, as columns
    values: np.ndarray  # their eigenvalues, falling
    variance: float  # of all dimensions together
    identity_error: float  # the largest deviation of the whitened vectors' covariance from the identity


def whole_numbers(rows: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """(row, x): the rows whose vector has only finite entries, with these as whole multiples of ``1 / scale``, rounded down.

    Vectors of another length than the most frequent one are left out, as those with a NULL are.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(f"`{vector}`").cast("array<double>").alias("v"))
    usable = whole.where(F.col("v").isNotNull() & (F.size("v") > 0) & finite)
    usual = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return usable.where(F.size("v") == (usual["size"] if usual else 0)).select("row", F.transform("v", lambda x: F.floor(x * scale)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0), np.int64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as the bytes of a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield pa.RecordBatch.from_pydict({"block": [_matrix(batch.column(0).slice(start, BLOCK)).tobytes()]})


def _summed(blocks: DataFrame, term, kind: str) -> np.ndarray:
    """The sum of ``term(block)``, an array of fixed size, over all blocks; each task adds up its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                own = term(np.frombuffer(block.as_buffer(), np.int64))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(total.size, dtype=np.int32)), "value": pa.array(total.ravel())})

    rows = blocks.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()  # as many as the array has entries
    return rows.sort_values("at")["value"].to_numpy()


def fitted(spark: SparkSession, numbers: DataFrame, count: int) -> Directions | None:
    """The ``count`` main directions of the distinct vectors ``x``; None without vectors.

    A direction in which the vectors do not differ cannot be scaled to variance one and is left out.
    """
    blocks = stored(spark, numbers.select("x").distinct().mapInArrow(_packed, "block binary"), "vectors")
    any_row = numbers.select(F.size("x").alias("size")).first()
    if any_row is None:
        return None
    size = any_row["size"]
    sums = _summed(blocks, lambda block: np.append(block.reshape(-1, size).sum(0), len(block) // size), "long").astype(np.int64)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n

    def product(vectors: np.ndarray) -> np.ndarray:
        def term(block: np.ndarray) -> np.ndarray:
            centred = block.reshape(-1, size) - mean
            return centred.T @ (centred @ vectors)

        return _summed(blocks, term, "double").reshape(vectors.shape) / n

    variance = float(_summed(blocks, lambda block: np.array([np.square(block.reshape(-1, size) - mean).sum()]), "double")[0]) / n
    values, vectors = leading(product, size, count) if variance > 0 else (np.empty(0), np.empty((size, 0)))
    varied = values > 1e-12 * variance
    values, vectors = values[varied], vectors[:, varied]
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    return Directions(n, sums, vectors, values, variance, error)


def _squared(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Exact squared lengths of ``n * x - sums``, in 64-bit numbers where these are sure to hold them."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    apart = n * x.astype(np.int64 if most**2 * len(sums) < 1 << 63 else object) - sums
    return (apart * apart).sum(1)


def whitened(spark: SparkSession, rows: DataFrame, vector: str, count: int, scale: int = SCALE) -> DataFrame:
    """(row, component, n, deviation, whitened, explained, identity_error) for each usable row and component.

    ``component`` counts from 1 by falling variance; ``whitened`` is the row's coordinate there.
    ``n``: distinct vectors. ``deviation``: the squared distance to the mean, times n squared, exact.
    ``explained``: the component's share of the whole variance. Equal vectors count once in the fit,
    but each of their rows is returned. Without vectors, or if all are equal, the result is empty.
    """
    numbers = stored(spark, whole_numbers(rows, vector, scale), "whole_numbers")
    columns = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    found = fitted(spark, numbers, count)
    if found is None or not len(found.values):
        return numbers.where("false").select("row", *[F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, columns.split(", "))])
    n, sums, mean, scaled = found.n, found.sums, found.sums / found.n, found.vectors / np.sqrt(found.values)

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def placed(x: pd.Series) -> pd.DataFrame:
        own = np.stack(x.to_numpy()) if len(x) else np.empty((0, len(sums)), np.int64)
        return pd.DataFrame({"deviation": [Decimal(int(d)) for d in _squared(own, n, sums)], "whitened": list((own - mean) @ scaled)})

    explained = F.array(*[F.lit(float(v)) for v in found.values / found.variance])
    each = numbers.select("row", placed("x").alias("own"))
    each = each.select("row", "own.deviation", F.posexplode(F.arrays_zip(F.col("own.whitened").alias("whitened"), explained.alias("explained"))).alias("at", "c"))
    return each.select("row", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "c.whitened", "c.explained", F.lit(found.identity_error).alias("identity_error"))
