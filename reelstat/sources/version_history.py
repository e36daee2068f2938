"""Type-2 tables on disk, laid out so that a daily merge writes little.

Open versions lie in hash buckets of their key; a merge rewrites only the buckets in which something
changed. Versions that a merge closes are written once, to a folder of that merge, and never moved
again. Which folders make up the table is listed in a small table of its own
(:mod:`reelstat.sources.versioned`), whose new version switches readers in one step.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.operators import history
from reelstat.sources import versioned
from reelstat.sources.workspace import run_dir

BUCKETS = 16  # of tables whose open versions take some GB; larger ones want more
_FOLDERS = "state string, bucket int, path string"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class VersionHistory:
    """The type-2 table at ``path``, with one open version for each ``key`` and the ``tracked`` columns.

    A key whose versions are all closed has a row without ``scd_id`` among the open ones, which says
    that the key is known; readers don't see it.
    """

    def __init__(self, path: str, key: str, tracked: list[str], buckets: int = BUCKETS) -> None:
        self.path, self.key, self.tracked, self.buckets = path.rstrip("/"), key, tracked, buckets
        self.columns = [key, *tracked, *history.VERSION_COLUMNS]

    def folders(self, spark: SparkSession) -> list[tuple[str, int | None, str]]:
        """(state, bucket, path) of the folders that make up the table: one for each bucket and merge at most."""
        listed = versioned.read_current(spark, self.path, _FOLDERS)
        return sorted((tuple(r) for r in listed.collect()), key=str)

    def _read(self, spark: SparkSession, paths: list[str], schema: StructType | None) -> DataFrame:
        """The rows in these folders; a known schema saves looking into their files for it."""
        if not paths:
            return spark.createDataFrame([], schema)
        files = spark.read.option("recursiveFileLookup", "true")  # the folders are of several depths
        return (files.schema(schema) if schema else files).parquet(*paths).select(*self.columns)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All versions, open and closed; None before the first merge."""
        folders = self.folders(spark)
        if not folders:
            return None
        schema = self._read(spark, [folders[0][2]], None).schema
        opened = self._read(spark, [p for state, _, p in folders if state == "open"], schema)
        closed = self._read(spark, [p for state, _, p in folders if state == "closed"], schema)
        return opened.where("scd_id IS NOT NULL").unionByName(closed.where("valid_to IS NOT NULL"))

    def start_from(self, spark: SparkSession, table: str) -> None:
        """Goes on from the Parquet table at ``table``. Its closed versions are read there from now on, not copied."""
        rows = spark.read.parquet(table).select(*self.columns)
        known = rows.groupBy(self.key).agg(F.count_if(F.col("valid_to").isNull()).alias("open"), F.max("valid_to").alias("valid_to"))
        marks = known.where("open = 0").select(self.key, "valid_to")
        opened = rows.where("valid_to IS NULL").unionByName(marks, allowMissingColumns=True)
        self._commit(spark, [("closed", None, table)], opened)

    def _commit(self, spark: SparkSession, kept: list[tuple[str, int | None, str]], rows: DataFrame) -> None:
        """Writes ``rows`` by state and bucket, then lists the new folders beside the kept ones."""
        folder = f"{self.path}/data-{uuid.uuid4().hex}"
        closed = F.col("valid_to").isNotNull() & F.col("scd_id").isNotNull()
        placed = rows.withColumn("_state", F.when(closed, "closed").otherwise("open")).withColumn("_bucket", _bucket(self.key, self.buckets))
        placed.repartition("_bucket").write.partitionBy("_state", "_bucket").parquet(folder)
        written = spark.read.parquet(folder).select("_state", "_bucket").distinct().collect()  # two for each bucket at most
        states = sorted({(r["_state"], r["_bucket"] if r["_state"] == "open" else None) for r in written}, key=str)
        new = [(state, bucket, f"{folder}/_state={state}" + ("" if bucket is None else f"/_bucket={bucket}")) for state, bucket in states]
        versioned.commit(spark.createDataFrame([*kept, *new], _FOLDERS).coalesce(1), self.path)

    def merge(self, source: DataFrame, as_of: dt.datetime) -> list[int]:
        """Merges one run of ``source`` (see :func:`reelstat.operators.history.snapshot`); returns the rewritten buckets.

        Merging the same input again for the same ``as_of`` changes nothing and writes nothing.
        """
        spark, folders = source.sparkSession, self.folders(source.sparkSession)
        staged = f"{run_dir(spark, 'merge')}/source"  # it is read several times below
        source.select(self.key, *self.tracked).write.parquet(staged)
        incoming = spark.read.parquet(staged)
        nothing = history.empty_history(incoming, self.key, self.tracked)
        known = self._read(spark, [p for state, _, p in folders if state == "open"], nothing.schema)
        old = known.select(F.col(self.key).alias("_key"), "valid_to", F.struct(*self.tracked).alias("_old"))
        met = incoming.select(self.key, F.struct(*self.tracked).alias("_new")).join(old, F.col(self.key) == F.col("_key"), "left")
        changed = met.where(F.col("_key").isNull() | (F.col("valid_to").isNull() & ~F.col("_old").eqNullSafe(F.col("_new"))))
        buckets = sorted(r[0] for r in changed.select(_bucket(self.key, self.buckets)).distinct().collect())  # BUCKETS at most
        if buckets:
            rewritten = [(state, b, p) for state, b, p in folders if state == "open" and b in buckets]
            here = _bucket(self.key, self.buckets).isin(buckets)
            before = self._read(spark, [p for _, _, p in rewritten], nothing.schema)
            self._commit(spark, [f for f in folders if f not in rewritten],
                         history.snapshot(before, incoming.where(here), self.key, self.tracked, as_of))
        return buckets
