"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each document gets signals of junk, joined into one badness.  Documents that
people labelled good are a holdout: for each stratum and each cutoff, an exact
binomial test says whether the share of good documents above the cutoff is
within the allowed risk.  The strictest cutoff that passes is used; a stratum
in which none passes rejects nothing by badness.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm.storage import join_measured, read_table, stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
CUTOFFS = [round(0.05 * k, 2) for k in range(1, 20)]
WINDOW = 5


def _signal_columns(text: str) -> list[dict[str, Column]]:
    """Native expressions over a text, in steps of which each may use the one before."""
    c = F.col
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    at = lambda i, k: F.get(c("_hashes"), i + k)
    windows = F.when(c("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), c("n_words").cast("int") - WINDOW),
        lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))
    # Windows found twice, by sorting (hash, position); only texts that have any are sorted.
    ordered = F.array_sort(F.transform(c("_windows"), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda i, j: F.get(c("_ordered"), i)["h"].eqNullSafe(F.get(c("_ordered"), j)["h"])
    starts = F.array_sort(F.transform(F.filter(
        F.transform(c("_ordered"), lambda x, j: F.struct(x["i"].alias("i"), ((j > 0) & same(j - 1, j) | same(j, j + 1)).alias("twice"))),
        lambda x: x["twice"]), lambda x: x["i"]))
    covered = F.aggregate(
        c("_starts"), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")))["n"]
    none = F.array()
    return [
        {"_words": F.filter(F.split(spaced, " "), lambda w: w != ""), "_lines": lines},
        {"n_words": F.size("_words").cast("long"), "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
         "word_chars": F.length(F.array_join("_words", "")).cast("long"),
         "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
         "n_capitals": F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")),
         "n_lines": F.size("_lines").cast("long"),
         "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")},
        {"_windows": windows},
        {"_ordered": F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered)},
        {"_starts": F.when(c("_ordered").isNotNull(), starts).otherwise(none.cast("array<int>"))},
        {"n_repeat_words": covered.cast("long"),
         "n_symbols": F.coalesce("n_symbols", F.lit(0)).cast("long"),
         "n_capitals": F.coalesce("n_capitals", F.lit(0)).cast("long")},
    ]


def quality_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over the whole text and a ``badness`` from 0.

    Added columns: n_words, word_chars, n_symbols, n_capitals, n_lines,
    n_dup_lines, n_repeat_words (words inside five-word windows that the text
    holds twice or more), base_failed and badness (replacing columns of those
    names).  A null text counts as empty.
    """
    steps = _signal_columns(text)
    out = docs
    for step in steps:
        out = out.withColumns(step)
    share = lambda part, whole, times=1.0: F.col(part) * times / F.greatest(F.col(whole), F.lit(1))
    badness = F.greatest(share("n_symbols", "word_chars", 4.0), share("n_capitals", "word_chars"),
                         share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (out.withColumns({"base_failed": failed, "badness": badness})
            .drop("_words", "_lines", "_hashes", "_windows", "_ordered", "_starts"))


def _log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1: Stirling's series at x + 8, then back by the recurrence."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5))
    product = x
    for k in range(1, 8):
        product = product * (x + k)
    return series - F.log(product)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), exact to double precision while k is below n * p; else 1.

    The terms fall off from k downwards; those beyond ten standard deviations are zero in a double.
    """
    k, n = k.cast("double"), n.cast("double")
    top = _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    terms = F.least(k, F.ceil(10 * F.sqrt(n * p)) + 50).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), terms), F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda s, j: F.struct((s["sum"] + s["term"]).alias("sum"),
                              (s["term"] * (k - j) / (n - k + j + 1) * ((1 - p) / p)).alias("term")))["sum"]
    return F.when(k < n * p, F.least(F.exp(top) * total, F.lit(1.0))).otherwise(1.0)


def controlled_cutoffs(signals: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang",
                       risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, cutoff): the strictest cutoff on badness proven to reject at most ``risk`` of the good documents.

    ``labels`` holds ``key``, ``quality`` and ``toxic``; a document counts as
    good if it has a label and every label of it says quality 1.  With
    probability 1 - ``error`` all returned cutoffs keep the promise at once:
    each of the tests (strata times cutoffs) runs at its share of ``error``.
    Strata without a proven cutoff have no row.
    """
    good = labels.groupBy(key).agg(F.min("quality").alias("_quality")).where("_quality = 1").select(key)
    above = [F.count_if(F.col("badness") > c).alias(f"_{i}") for i, c in enumerate(CUTOFFS)]
    counts = (signals.where(~F.col("base_failed")).select(key, F.coalesce(stratum, F.lit("")).alias("_stratum"), "badness")
              .join(good, key).groupBy("_stratum").agg(F.count(F.lit(1)).alias("_n"), *above))
    counts = stored(counts)
    tests = max(1, counts.count() * len(CUTOFFS))
    tried = counts.select("_stratum", "_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("cutoff"), F.col(f"_{i}").alias("k")) for i, c in enumerate(CUTOFFS)])).alias("_t"))
    return (tried.where(binomial_tail(F.col("_t.k"), F.col("_n"), risk) <= error / tests)
            .groupBy("_stratum").agg(F.min("_t.cutoff").alias("cutoff")))


def apply_cutoffs(signals: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``signals`` with ``cutoff`` and ``kept``: false if the base rules fail or badness exceeds the stratum's cutoff."""
    out = join_measured(signals.withColumn("_stratum", F.coalesce(stratum, F.lit(""))), cutoffs, "_stratum", "left")
    over = F.coalesce(F.col("badness") > F.col("cutoff"), F.lit(False))
    return out.withColumn("kept", ~F.col("base_failed") & ~over).drop("_stratum")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    signals = stored(quality_signals(docs).drop("text"))
    judged = apply_cutoffs(signals, stored(controlled_cutoffs(signals, read_table(spark, data_dir, "labels"))))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lang", "badness", "cutoff")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns only."""
    names = docs.columns
    # Stored with their signals, so that the filter below reads results and does not work them out again.
    signals = stored(quality_signals(docs.select(F.struct(*names).alias("_doc"), "doc_id", "lang", "text")).drop("text"))
    judged = apply_cutoffs(signals, stored(controlled_cutoffs(signals, labels)))
    return judged.where("kept").select("_doc.*")
