"""Helpers that the corpus operators share."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

# Blank, tab, line feed, vertical tab, form feed, carriage return: what separates words.
BLANKS = " \t\n\x0b\f\r"
# Words of lower-case UTF-8: ASCII letters and digits, and everything beyond ASCII.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: Column) -> Column:
    """The words of a text: longest stretches without ``BLANKS``.  Null has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where a lambda inside reads it again and again."""
    return F.transform(F.array(value), use)[0]


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared working folder and read them back: later steps neither repeat nor lose the work."""
    path = f"{run_dir(df.sparkSession, name)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not among ``rejected``; rows with a null key stay."""
    return docs.join(rejected.select(key).distinct(), key, "left_anti").select(*docs.columns)


def per_batch(df: DataFrame, make, schema: str, *args) -> DataFrame:
    """Run ``make(*args)`` once in each task, and the function that it returns on each Arrow batch of the task."""

    def run(batches):
        work = make(*args)
        for batch in batches:
            yield work(batch)

    return df.mapInArrow(run, schema)


def join_small(big: DataFrame, small: DataFrame, key, how: str = "inner", broadcast_rows: int = 1_000_000) -> DataFrame:
    """Join with ``small``, already written to disk: sent to every task only if it has few rows, else shuffled."""
    return big.join(F.broadcast(small) if small.count() <= broadcast_rows else small, key, how)
