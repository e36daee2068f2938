"""The operators over the tables of a corpus folder: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import chat_repair, curve_shards, decontamination, html_text, language_model, prefix_trie, quality_rules, segmentation, simhash, token_files, url_filter, warc, whitening
from reelstat.llm.storage import stored

#: Which part of the web a crawl takes; the longest rule that fits a URL decides.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]
ARCHIVE_DATE = "2025-01-01T00:00:00Z"


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = quality_rules.measured(_table(spark, folder, "documents").select("doc_id", "lang", "text")).drop("text")
    docs = stored(spark, docs, "measured")
    judged = quality_rules.verdicts(docs, quality_rules.cutoffs(spark, docs, _table(spark, folder, "labels")))
    return judged.select("doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")], "kept")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that have leaked into documents."""
    return decontamination.leaks(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_hash")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(spark, _table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with its next best segmentations."""
    return segmentation.encoded(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer("piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, by their URLs."""
    return url_filter.judged(spark, _table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, read back from normalised archives."""
    whole = warc.archived(spark, _table(spark, folder, "pages"), ARCHIVE_DATE)
    return warc.read(warc.normalised(spark, whole))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a language model of six sevenths of the corpus predicts every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = language_model.scored(spark, docs, language_model.trained(spark, docs.where(~held_out).select("text")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation turn with its repaired role and rendered text."""
    return chat_repair.repair(spark, _table(spark, folder, "conversations"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the corpus' token files, with a checksum of its ids."""
    return token_files.read(token_files.written(spark, _table(spark, folder, "documents"), tokenizer("word_bpe_49k.json")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extracted(_table(spark, folder, "pages"))


def prefix_nodes(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every shared beginning of conversations, with totals of its subtree and a digest of the conversations that end there."""
    found = prefix_trie.trie(spark, turns, conversations)
    digests = found.nodes.join(prefix_trie.id_digests(found.ends), prefix_trie.NODE, "left")
    return digests.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates along the four main directions, each with variance one.

    ``deviation`` is NULL where the exact number needs more than 64 bits.
    """
    found = whitening.whitened(spark, _table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding", 4)
    return found.select("row.vec_id", "component", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened", "explained", "identity_error")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document goes among 16 shards that can be pruned by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = curve_shards.sharded(spark, docs, ["lang", "source", "n_chars"], 16)
    return placed.select("row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
