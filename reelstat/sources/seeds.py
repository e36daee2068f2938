"""Raw extracts as CSV files, and publishing results under a name.

The crawler exchanges its extracts as headed UTF-8 CSV with every field quoted and
inner quotes doubled. Fields may span lines, so such files are read with ``multiLine``
(each file is then one split); writing many files keeps the read parallel. Columns are
selected by header name, so column order and extra columns do not matter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources import versioned
from reelstat.sources.tables import EXTRACT_COLUMNS

_CSV = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def read_seed(spark: SparkSession, path: str, entity: str | list[str]) -> DataFrame:
    """Read headed, fully quoted CSV; every column is text and both ``''`` and NULL read as NULL.

    ``path`` is what :func:`write_seed` wrote to, of which only the last table is read, or any
    other CSV files. ``entity`` names a raw extract (its declared columns are selected) or lists the columns.
    A declared column missing from the header reads as NULL; extra columns are ignored.
    """
    columns = EXTRACT_COLUMNS[entity] if isinstance(entity, str) else entity
    raw = (spark.read.options(**_CSV).option("multiLine", "true").option("mode", "FAILFAST")
           .option("inferSchema", "false").option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").csv(current_seed(spark, path) or path))
    present = {c.lower(): c for c in raw.columns}
    return raw.select(*[(F.col(f"`{present[c.lower()]}`") if c.lower() in present
                         else F.lit(None).cast("string")).cast("string").alias(c) for c in columns])


def write_seed(df: DataFrame, path: str) -> str:
    """Replace the CSV extract at ``path``: header, every field quoted, quotes doubled, LF endings.

    NULL is written as an empty field. Each write is a new committed version under
    ``path`` (see :mod:`reelstat.sources.versioned`), which replaces the previous one for
    :func:`read_seed`, even when ``df`` is empty; earlier files are not deleted, and tools that
    read CSV by themselves need the folder that is returned.
    """
    target = versioned.next_version_path(df.sparkSession, path)
    (df.select(*[F.col(c).cast("string") for c in df.columns]).write.mode("errorifexists")
     .options(**_CSV).option("quoteAll", "true").option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").option("nullValue", "").csv(target))
    return target


def current_seed(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest committed CSV version written by :func:`write_seed`."""
    return versioned.current_path(spark, path)


def publish(source: DataFrame | str, name: str, namespace: str, kind: str, location: str | None = None) -> DataFrame:
    """Expose ``source`` as ``namespace.name`` and return the published object read back by name.

    ``kind='table'`` stores a DataFrame in a new Parquet folder under ``location`` and then switches the
    name to it. ``kind='view'`` gives the name to a query (SQL text), which runs anew at each read.
    """
    if kind == "view" and isinstance(source, str):
        return name_query(SparkSession.active(), namespace, name, source)
    if kind != "table" or isinstance(source, str):
        raise ValueError(f"a table is made from a DataFrame and a view from SQL text, not {kind!r} from {type(source).__name__}")
    if location is None:
        raise ValueError("a table needs a location")
    target = f"{location.rstrip('/')}/{namespace}/{name}/{uuid.uuid4().hex}"
    source.write.mode("errorifexists").parquet(target)
    return name_folder(source.sparkSession, namespace, name, target)


def parquet_query(path: str) -> str:
    """SQL that reads the Parquet files at ``path``."""
    return f"SELECT * FROM parquet.`{path.replace('`', '``')}`"


def name_folder(spark: SparkSession, namespace: str, name: str, path: str) -> DataFrame:
    """Make ``namespace.name`` read the Parquet folder at ``path``."""
    return name_query(spark, namespace, name, parquet_query(path))


def name_query(spark: SparkSession, namespace: str, name: str, query: str) -> DataFrame:
    """Make ``namespace.name`` the result of ``query``, whatever columns it had before.

    The name is a view in the catalog and changes in one step, so readers see the old result or the
    new one. A stored table of that name was made by somebody else; Spark then refuses, and it stays.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {query}")
    return spark.table(f"`{namespace}`.`{name}`")
