"""How many records of each patient every stage of the flow holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stages in the order of the flow, with the column that counts their records.
STAGES = {"source": "source_rows", "api": "served", "topic": "messages", "landed": "landed_rows"}


def patient_flow(records: dict[str, DataFrame]) -> DataFrame:
    """One row per ``ID`` found in any stage: its records in each, and the stages that miss it.

    ``records`` has a DataFrame with an ``ID`` for each of ``STAGES``.  All are
    counted in one aggregation, so an ID with very many records is one row per
    task before the shuffle.  Null IDs are left out.
    """
    tagged = [df.select(F.col("ID").cast("long"), F.lit(stage).alias("stage")) for stage, df in records.items()]
    counts = reduce(DataFrame.union, tagged).where("ID is not null").groupBy("ID").agg(
        *(F.count_if(F.col("stage") == stage).alias(name) for stage, name in STAGES.items()))
    missing = F.array_compact(F.array(*(F.when(F.col(STAGES[s]) == 0, F.lit(s)) for s in sorted(STAGES))))
    return counts.withColumn("missing_from", missing)
