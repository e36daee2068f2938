"""From raw documents to token ids: quality rules, near-duplicates, benchmark leaks, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm import decontamination, quality_rules, queries, segmentation, simhash
from reelstat.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality rules reject; the labelled ones among them set the cutoffs."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = stored(spark, quality_rules.measured(docs.select(COLUMNS)), "measured")  # texts too: a join to fetch them later would shuffle them
    return quality_rules.verdicts(judged, quality_rules.cutoffs(spark, judged, labels)).where("kept").select(COLUMNS)


def keep_one_of_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: that with the smallest doc_id, then text hash.

    Ids may be NULL or repeated: a text that is alone in its group always stays.
    """
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.col("text_hash").alias("_hash")]
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best")
    chosen = stored(spark, simhash.grouped(spark, docs).groupBy("root").agg(best).select("best.*").select(key), "chosen")
    # both steps need the rows by key, so the texts are shuffled once, and repeated rows are cut down before that
    first = Window.partitionBy("_id", "_hash").orderBy(*COLUMNS[2:])
    keyed = docs.select(*COLUMNS, decontamination.text_hash(F.col("text")).alias("text_hash")).select(*COLUMNS, *key)
    single = keyed.withColumn("_row", F.row_number().over(first)).where("_row = 1")
    return single.join(chosen, ["_id", "_hash"], "left_semi").select(COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold benchmark items."""
    return decontamination.without_leaks(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns the texts into SentencePiece ids."""
    return segmentation.encoded(docs.select(COLUMNS), queries.tokenizer("piece_bpe_32k.model"))


STAGES = [("quality rules", keep_good), ("near-duplicates", keep_one_of_group), ("benchmark leaks", drop_leaks), ("encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents, each to what the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
