"""Quality rules for documents, made stricter for the hosts that keep breaking them.

Every document is measured once.  Hard rules reject a document outright.  Soft
rules reject it only where its host breaks the same rule unusually often: the
failures of each host are counted, and the failure rate is shrunk towards the
rate of all hosts by a beta prior fitted to the hosts themselves, so a host
with few documents is not judged by chance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import table
from .common import BLANKS, let, stage, without, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Shrunk failure rate from which a host's documents must keep a soft rule.
MAX_HOST_RATE = 0.05

SOFT_RULES = {
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


def windows(hashes: Column, window: int = WINDOW) -> Column:
    """A hash for the ``window`` words from each position on.  The last ones are shorter, so they equal no other."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, window))))


def repeated_words(hashes: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows, given by hash, that the text has twice or more."""
    step = lambda acc, i: F.struct(
        (acc["n"] + window - F.greatest(acc["end"] - i, F.lit(0))).alias("n"), (i + window).alias("end"))

    def twins(s):
        return F.zip_with(
            F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s) - 1),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.sort_array(F.array_distinct(F.flatten(let(placed, twins))))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts over each whole text: one row per document, a null text counting as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    # Each step reads the arrays of the one before several times, so Spark keeps the steps apart.
    split = docs.select("doc_id", F.col(host).alias("host"), words(F.col("text")).alias("words"), lines.alias("lines"),
                        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    counted = split.select(
        "doc_id", "host", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    hashed = counted.withColumn("hashes", windows(F.col("hashes")))
    return hashed.withColumn("n_repeat_words", repeated_words(F.col("hashes")).cast("long")).drop("hashes")


def host_rates(measured: DataFrame, rules: dict[str, str] = SOFT_RULES) -> DataFrame:
    """Per host: documents, and each rule's failure rate shrunk by a beta prior fitted by moments.

    Rates of small hosts scatter by chance.  Only scatter beyond that tells how
    much hosts differ; if there is none, they all share one rate.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n_docs"), *(F.count_if(F.expr(r)).alias(f"{k}_fails") for k, r in rules.items()))
    total = F.sum("n_docs")
    fit = hosts.agg(
        F.count("*").alias("hosts"), F.coalesce(total, F.lit(0)).alias("docs"), F.coalesce(F.sum(1 / F.col("n_docs")), F.lit(0.0)).alias("inverse"),
        *(F.coalesce(F.sum(f"{k}_fails") / total, F.lit(0.0)).alias(f"{k}_mean") for k in rules),
        *(F.coalesce(F.sum(F.pow(F.col(f"{k}_fails"), 2) / F.col("n_docs")) / total
                     - F.pow(F.sum(f"{k}_fails") / total, 2), F.lit(0.0)).alias(f"{k}_var") for k in rules),
    ).first()
    rates = []
    for k in rules:
        mean, chance = fit[f"{k}_mean"], fit[f"{k}_mean"] * (1 - fit[f"{k}_mean"])
        # The squared scatter that is left once binomial chance is taken off, and the standard error of that chance.
        excess = fit["docs"] * fit[f"{k}_var"] - fit["hosts"] * chance
        error = math.sqrt(max(2 * fit["hosts"] * chance ** 2 + chance * (1 - 6 * chance) * fit["inverse"], 0.0))
        # Weight of the prior in documents.
        differ = excess > max(3 * error, 1e-9) and fit["docs"] > fit["hosts"]
        weight = min(max(chance * (fit["docs"] - fit["hosts"]) / excess - 1, 1.0), 1e6) if differ else 1e6
        rates.append(((F.col(f"{k}_fails") + weight * mean) / (F.col("n_docs") + weight)).alias(f"{k}_rate"))
    return hosts.select("host", "n_docs", *rates)


def judge(docs: DataFrame, host: str = "source", rules: dict[str, str] = SOFT_RULES,
          max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One verdict per row of ``docs`` (columns ``doc_id``, ``text`` and the host column; others are ignored).

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    eight-word sequences.  ``broken_rules``: soft rules that the document and
    its host break.  ``kept``: neither.  Null or empty texts fail; documents
    without a host form one group; repeated rows are judged one by one.
    """
    measured = stage(measure(docs, host), "quality")
    hosts = host_rates(measured, rules).select(
        F.col("host").alias("_host"), *(F.expr(f"{k}_rate > {max_rate}").alias(f"_{k}") for k in rules))
    broken = F.array_compact(F.array(*(F.when(F.col(f"_{k}") & F.expr(r), F.lit(k)) for k, r in rules.items())))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), broken.alias("broken_rules"), "host")
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without the rejected ones."""
    return without(docs, judge(docs, host).where("not kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all documents, by the source that served them."""
    return judge(table(spark, data_dir, "documents"))
