"""URL filter: explicit host and path rules first, then two character language models.

URLs known as accepted and as rejected each train a variable-order Markov model: the chance of a
character given up to four before it, every order smoothed towards the next shorter one. A URL is
blocked if its mean log-likelihood ratio per character exceeds a cutoff, which held-out accepted
URLs set: at most a given share of them lies above it.

Character sequences are counted exactly, in tables that grow with the URLs. Their log-likelihood
ratios reach the URLs by joins: those of the most frequent sequences, which make up most of any
URL, are broadcast, so only the rare ones are shuffled. Everything is built from Spark's own
column functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import stored

CONTEXT = 4
FREQUENT = 4096  # sequences whose ratios are broadcast
SMOOTHING = 2.0
MAX_FALSE_BLOCK = 0.005
HELD_OUT = 5  # one in so many known URLs sets the cutoff instead of training
_START, _END = "\x02", "\x03"

#: Words in host names that mark a site as unwanted, for training the rejected model.
UNWANTED = ["casino", "bets", "poker", "pills", "viagra", "porn", "xxx", "adult", "spam", "ads"]


class Rule(NamedTuple):
    """Allows or blocks a host, its subdomains, and there the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for NULL and for text without ``://``; A-Z in hosts become a-z."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _ruled(rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits, else NULL."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith("path", F.lit(rule.path))
        chosen = F.when(fits, value(rule)).otherwise(chosen)
    return chosen


def _padded(host: Column, path: Column) -> Column:
    return F.concat(F.lit(_START * CONTEXT), host, path, F.lit(_END))


def _sequences(urls: DataFrame) -> DataFrame:
    """``urls`` with a row for each character of host, path and end: it and the CONTEXT characters before it."""
    text = urls.withColumn("_s", _padded(F.col("host"), F.col("path")))
    places = F.sequence(F.lit(1), F.char_length("_s") - CONTEXT)
    return text.withColumn("sequence", F.explode(F.transform(places, lambda i: F.substring("_s", i, F.lit(CONTEXT + 1))))).drop("_s")


def log_ratios(counts: DataFrame) -> DataFrame:
    """(sequence, ratio): how much likelier the rejected model finds a sequence's last character than the accepted one.

    counts: sequence, accepted and rejected, how often the URLs of either kind have the sequence; 0
    for sequences that only other URLs have.
    """
    kinds, shorter = ("accepted", "rejected"), None
    for n in range(1, CONTEXT + 2):
        level = counts.groupBy(F.substring("sequence", CONTEXT + 2 - n, n).alias("s")).agg(*[F.sum(k).alias(k) for k in kinds])
        level = level.withColumn("context", F.substring("s", 1, n - 1))
        level = level.join(level.groupBy("context").agg(*[F.sum(k).alias(f"{k}_before") for k in kinds]), "context")
        if shorter is None:
            level = level.withColumns({f"{k}_shorter": F.lit(1 / 256) for k in kinds})
        else:
            level = level.withColumn("end", F.substring("s", 2, n - 1)).join(shorter, "end")
        chances = {k: (F.col(k) + SMOOTHING * F.col(f"{k}_shorter")) / (F.col(f"{k}_before") + SMOOTHING) for k in kinds}
        shorter = level.select(F.col("s").alias("end"), *[x.alias(f"{k}_shorter") for k, x in chances.items()])
    # decimals, so that sums don't depend on the order of rows
    return shorter.select(F.col("end").alias("sequence"), F.log(F.col("rejected_shorter") / F.col("accepted_shorter")).cast("decimal(12,8)").alias("ratio"))


def scored(spark: SparkSession, urls: DataFrame) -> DataFrame:
    """``urls`` (distinct host and path) with their mean log ratio per character.

    accepted and rejected say how often a URL counts for the training of either model.
    """
    counts = _sequences(urls).groupBy("sequence").agg(*[F.sum(k).alias(k) for k in ("accepted", "rejected")], F.count(F.lit(1)).alias("n"))
    counts = stored(spark, counts, "url_sequences")
    ratios = stored(spark, log_ratios(counts).join(counts.select("sequence", "n"), "sequence"), "url_ratios")
    frequent = F.broadcast(stored(spark, ratios.orderBy(F.desc("n"), "sequence").limit(FREQUENT).select("sequence", "ratio"), "frequent_ratios"))
    places = _sequences(urls.select("host", "path", F.xxhash64("host", "path").alias("url"))).select("url", "sequence")
    rare = places.join(frequent, "sequence", "left_anti").join(ratios.select("sequence", "ratio"), "sequence")
    means = places.join(frequent, "sequence").unionByName(rare).groupBy("url").agg((F.sum("ratio") / F.count("ratio")).cast("double").alias("ratio"))
    return urls.withColumn("url", F.xxhash64("host", "path")).join(means, "url").drop("url")


def judged(spark: SparkSession, pages: DataFrame, rules: list[Rule], unwanted: list[str] = UNWANTED, max_false_block: float = MAX_FALSE_BLOCK) -> DataFrame:
    """``pages`` (with a column url) plus host, path, rule and verdict, which replace columns of these names.

    The longest rule that fits decides. Where none fits, the models do. Rejected are, for their
    training, the URLs that a rule blocks and hosts with unwanted words; all others count as accepted,
    since few of them are bad. Without any accepted URL, and for URLs without host, they allow.
    """
    host, path = host_and_path(F.col("_url"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept).withColumn("_url", F.col("url")).withColumns({"host": host, "path": path}).drop("_url")
    ruled = split.withColumns({"rule": _ruled(rules, lambda r: r.host + r.path), "verdict": _ruled(rules, lambda r: r.verdict)})
    bad_host = F.col("host").rlike("|".join(unwanted)) if unwanted else F.lit(False)
    rejected = F.coalesce(F.col("verdict") == "block", F.lit(False)) | bad_host
    known = ruled.where("host <> ''").select("host", "path", F.col("verdict").isNull().alias("open"), (~rejected).alias("good"), (F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0).alias("held_out"))
    urls = known.groupBy(*known.columns).agg(F.count(F.lit(1)).alias("rows"))
    trains = {k: F.when(~F.col("held_out") & (F.col("good") == (k == "accepted")), F.col("rows")).otherwise(0) for k in ("accepted", "rejected")}
    ratios = stored(spark, scored(spark, stored(spark, urls.withColumns(trains), "urls")), "url_scores")
    held = ratios.where("held_out and good")
    cutoff = held.agg(F.percentile(F.round("ratio", 3), 1 - max_false_block, F.col("rows")).alias("cutoff")).first()["cutoff"]
    if cutoff is None:
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    blocked = ratios.where(F.col("open") & (F.col("ratio") > max(cutoff, 0.0))).select("host", "path", F.lit("block").alias("_model"))
    return ruled.join(blocked, ["host", "path"], "left").select(*kept, "host", "path", "rule", F.coalesce("verdict", "_model", F.lit("allow")).alias("verdict"))
