"""Quality rules whose cutoffs come with a guarantee: few good documents are rejected.

Each document gets fixed measures (word counts, symbols, repeated lines and phrases). Labelled
documents are split in two by a hash of their id. The good ones of the first half propose, per
stratum, a ladder of ever stricter cutoffs for all measures together; those of the second half
test every rung: the exact binomial tail of the number of good documents it rejects must stay
below the error level divided by the number of rungs and strata tested (Bonferroni). A stratum
takes the strictest rung that passes, and rejects nothing where none does.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import stored

#: Shares of the good documents that a rung's cutoffs keep, per measure, from lenient to strict.
RUNGS = [1.0, 0.9995, 0.999, 0.998, 0.995, 0.99]
#: At most this share of good documents may be rejected in a stratum ...
MAX_FALSE_REJECTION = 0.02
#: ... but for this chance, over all strata and rungs together.
ERROR_LEVEL = 0.05
MEASURES = ["symbols_per_word", "marks_per_word", "repeated_share", "duplicate_line_share", "long_words", "short_words"]


def words(text: Column) -> Column:
    """The words of a text: what ASCII white space separates. NULL has none."""
    spaced = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(word_list: Column, window: int = 3) -> Column:
    """How many words lie in a window of words that occurs twice or more in the list, first ones included."""
    ends = F.slice(word_list, window, F.greatest(F.size(word_list), F.lit(0)))
    hashes = F.transform(ends, lambda last, i: F.xxhash64(*[F.get(word_list, i + k) for k in range(window - 1)], last))

    def places(order: Column) -> Column:
        alike = lambda x, i: (F.get(order, i + 1)["h"] == x["h"]) | (F.get(order, i - 1)["h"] == x["h"])
        return F.array_sort(F.transform(F.filter(order, alike), lambda x: x["at"]))

    def covered(h: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = lambda so_far, at: F.struct((so_far["n"] + at + window - F.greatest(so_far["end"], at)).alias("n"), (at + window).alias("end"))
        order = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.aggregate(_with(order, lambda x: places(x)), start, add, lambda so_far: so_far["n"].cast("long"))

    # most texts repeat no window, which a set tells sooner than a sort
    return _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def _judgement(text: Column, word_list: Column) -> Column:
    """Counts of a text with these words, whether the base rule rejects it, and its measures."""
    per = lambda part, whole: F.round(F.coalesce(F.try_divide(part, whole), F.lit(0.0)), 3)
    counts = F.struct(
        F.size(word_list).cast("long").alias("n_words"),
        F.char_length(F.array_join(word_list, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[!?]")).cast("long").alias("n_marks"),
        _with(F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]")), lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
        repeated_words(word_list).alias("n_repeat_words"),
    )
    return _with(counts, lambda c: F.struct(
        c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
        c["lines"]["again"].alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words"),
        ((c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])).alias("base_failed"),
        F.array(*[per(c[x], c["n_words"]) for x in ("n_symbols", "n_marks", "n_repeat_words")], per(c["lines"]["again"], c["lines"]["all"]),
                per(c["word_chars"], c["n_words"]), -per(c["word_chars"], c["n_words"])).alias("measures"),
    ))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``quality``: counts, the fixed base rule and the measures that cutoffs apply to.

    NULL and blank texts have no words and fail the base rule. Repeated rows are judged alike.
    """
    bound = F.struct(F.coalesce(text, F.lit("")).alias("text"), words(F.col(text)).alias("words"))
    return docs.withColumn("quality", _with(bound, lambda x: _judgement(x["text"], x["words"])))


def _log_gamma(x: Column) -> Column:
    """ln Γ(x) for x >= 1, by Stirling's series at x + 8."""
    y = x + 8.0
    product = x
    for k in range(1, 8):
        product = product * (x + float(k))
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - F.log(product)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p); 1 from the mean on, where no test could pass."""
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.sequence(F.lit(0), F.least(k, F.lit(40) + 40 * F.sqrt(n * p)).cast("int"))  # what lies lower is below 1e-300
    start = F.struct(F.lit(0.0).alias("sum"), top.alias("term"))
    add = lambda x, i: F.struct((x["sum"] + x["term"]).alias("sum"), (x["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term"))
    return F.when(k >= n * p, 1.0).otherwise(F.aggregate(steps, start, add, lambda x: x["sum"]))


def _exceeds(measures: Column, cutoffs: Column) -> Column:
    return F.exists(F.arrays_zip(measures.alias("m"), cutoffs.alias("c")), lambda x: x["m"] > x["c"])


def cutoffs(spark: SparkSession, judged: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = MAX_FALSE_REJECTION, error_level: float = ERROR_LEVEL) -> DataFrame:
    """Per stratum, the strictest cutoffs that pass their test: columns stratum, cutoffs.

    judged: doc_id, the stratum's column and ``quality`` of ``measured``. labels: doc_id, quality
    (1 good, 0 bad; a document with both counts as bad, NULLs are left out). Only documents that
    pass the base rule take part.
    """
    good = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label")).where("label = 1")
    held = judged.where(~F.col("quality.base_failed")).select("doc_id", F.col(stratum).alias("stratum"), F.col("quality.measures").alias("measures")).join(good, "doc_id")
    held = stored(spark, held.select("stratum", "measures", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("proposes")), "labelled")
    proposed = held.where("proposes").groupBy("stratum").agg(F.array(*[F.percentile(F.get("measures", F.lit(i)), F.array(*map(F.lit, RUNGS))) for i in range(len(MEASURES))]).alias("by_measure"))
    ladder = proposed.select("stratum", F.explode(F.sequence(F.lit(0), F.lit(len(RUNGS) - 1))).alias("rung"), "by_measure").select(
        "stratum", "rung", F.transform("by_measure", lambda x: F.get(x, F.col("rung"))).alias("cutoffs"))
    ladder = stored(spark, ladder, "ladder")
    tests = ladder.count()
    tested = held.where("not proposes").join(ladder, held["stratum"].eqNullSafe(ladder["stratum"])).groupBy(ladder["stratum"], "rung").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_exceeds(F.col("measures"), F.col("cutoffs"))).alias("rejected"), F.first("cutoffs").alias("cutoffs"))
    passed = tested.where(binomial_tail(F.col("rejected"), F.col("n"), max_false_rejection) <= error_level / max(tests, 1))
    return stored(spark, passed.groupBy("stratum").agg(F.max_by("cutoffs", "rung").alias("cutoffs")), "cutoffs")


def verdicts(judged: DataFrame, chosen: DataFrame, stratum: str = "lang") -> DataFrame:
    """``judged`` with ``kept``: false where the base rule failed or a measure exceeds its stratum's cutoff."""
    limits = chosen.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    joined = judged.join(limits, judged[stratum].eqNullSafe(limits["_stratum"]), "left")
    good = lambda q: ~q["base_failed"] & ~F.coalesce(_exceeds(q["measures"], F.col("_cutoffs")), F.lit(False))
    return joined.withColumn("kept", _with(F.col("quality"), good)).drop("_stratum", "_cutoffs")
