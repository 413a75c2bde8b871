"""Ordered scans over topic partitions, split into offset blocks.

A topic partition can hold a large share of all messages, so a window over a
whole partition would put it in one task.  Instead offsets are cut into blocks
of ``block`` offsets: windows run per block, and the few facts that cross a
block boundary (the last row of each block, the running maximum) come from a
small per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16
PART = ["topic", "partition"]


def with_previous(df: DataFrame, cols, block: int = BLOCK) -> DataFrame:
    """Adds ``prev_offset`` and ``prev_<c>``: the message at the next smaller offset present."""
    b = df.withColumn("_block", F.floor(F.col("offset") / block))
    w = Window.partitionBy(*PART, "_block").orderBy("offset")
    inner = b.withColumn("prev_offset", F.lag("offset").over(w))
    for c in cols:
        inner = inner.withColumn(f"prev_{c}", F.lag(c).over(w))
    last = b.groupBy(*PART, "_block").agg(
        F.max_by(F.struct(F.col("offset").alias("offset"), *[F.col(c) for c in cols]), F.col("offset")).alias("_last")
    )
    wb = Window.partitionBy(*PART).orderBy("_block")
    carry = last.select(*PART, "_block", F.lag("_last").over(wb).alias("_carry"))
    out = inner.join(carry, PART + ["_block"], "left").withColumn("_first", F.col("prev_offset").isNull())
    first = F.col("_first")
    out = out.withColumn("prev_offset", F.when(first, F.col("_carry.offset")).otherwise(F.col("prev_offset")))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop("_block", "_carry", "_first")


def with_prior_max(df: DataFrame, col: str, name: str, block: int = BLOCK) -> DataFrame:
    """Adds ``name``: the greatest ``col`` among messages with a smaller offset."""
    b = df.withColumn("_block", F.floor(F.col("offset") / block))
    w = Window.partitionBy(*PART, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_in", F.max(col).over(w))
    per_block = b.groupBy(*PART, "_block").agg(F.max(col).alias("_bmax"))
    wb = Window.partitionBy(*PART).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*PART, "_block", F.max("_bmax").over(wb).alias("_carry"))
    out = inner.join(carry, PART + ["_block"], "left")
    return out.withColumn(name, F.greatest("_in", "_carry")).drop("_block", "_in", "_carry")


def range_blocks(ranges: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per range and offset block it touches (``start_offset`` .. ``end_offset``, half-open)."""
    first = F.floor(F.col("start_offset") / block)
    last = F.floor((F.col("end_offset") - 1) / block)
    return ranges.filter(F.col("end_offset") > F.col("start_offset")).withColumn(
        "_block", F.explode(F.sequence(first, last))
    )


def covered_by(messages: DataFrame, ranges: DataFrame, range_keys, block: int = BLOCK) -> DataFrame:
    """Messages joined to the half-open offset ranges that cover them.

    The join is an equi-join on (topic, partition, block) followed by the range
    test, so no message meets ranges of other blocks.
    """
    m = messages.withColumn("_block", F.floor(F.col("offset") / block))
    r = range_blocks(ranges, block).select(*range_keys, *PART, "_block", "start_offset", "end_offset")
    j = m.join(r, PART + ["_block"])
    return j.filter((F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))).drop(
        "_block"
    )


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int, block_seconds: int = 86_400) -> DataFrame:
    """Sessions per key: maximal runs of timestamps less than ``gap_seconds`` apart.

    Returns ``key``, ``session_start``, ``session_end`` (last timestamp plus the
    gap) and ``messages``.  Timestamps are cut into blocks of ``block_seconds``
    so a hot key is spread over many tasks: each block finds its session breaks
    with a window, and only the last timestamp and the break count of each block
    cross block boundaries, through a small per-block table.
    """
    gap = gap_seconds * 1_000_000
    b = events.select(F.col(key).alias("_k"), F.unix_micros(ts).alias("_t")).withColumn(
        "_block", F.floor(F.col("_t") / (block_seconds * 1_000_000))
    )
    w = Window.partitionBy("_k", "_block").orderBy("_t")
    inner = b.withColumn("_prev", F.lag("_t").over(w))
    per_block = b.groupBy("_k", "_block").agg(F.max("_t").alias("_last"))
    wb = Window.partitionBy("_k").orderBy("_block")
    carry = per_block.select("_k", "_block", F.lag("_last").over(wb).alias("_carry"))
    j = inner.join(carry, ["_k", "_block"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    flagged = j.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev >= gap), 1).otherwise(0))
    flagged = flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    breaks = flagged.groupBy("_k", "_block").agg(F.sum("_new").alias("_n"))
    offsets = breaks.select("_k", "_block", (F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_off"))
    numbered = flagged.join(offsets, ["_k", "_block"]).withColumn("_session", F.col("_off") + F.col("_run"))
    s = numbered.groupBy("_k", "_session").agg(F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count("*").alias("messages"))
    return s.select(F.col("_k").alias(key), F.timestamp_micros("_s").alias("session_start"),
                    F.timestamp_micros(F.col("_e") + gap).alias("session_end"), "messages")
