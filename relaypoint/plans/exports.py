"""Source files as CSV, tables and JSON pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casts import cast_text
from ..operators.catalog import quote_literal, temp_view
from ..operators.project import preview
from ..session import run_dir, unique_name
from ..sinks.landing import insert_overwrite, save_as_table
from ..sources.files import LOSSLESS_CSV_WRITING, csv_scan, csv_scan_typed
from ..streaming.runner import overlaps
from .common import table

log = logging.getLogger(__name__)

# Declared columns of the typed health table loaded from a CSV export.
HEALTH_TABLE_COLUMNS = [
    ("Age", "int"), ("BMI", "float"), ("BloodGlucose_Level", "int"), ("Diabetes", "int"), ("Gender", "string"),
    ("HbA1c_Level", "float"), ("Heart_Disease", "int"), ("Hypertension", "int"), ("ID", "bigint"),
    ("Name", "string"), ("Smoking_History", "string"),
]


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headered CSV that reads back losslessly with ``csv_scan``."""
    out = df.coalesce(1) if single_file else df
    out.write.option("header", "true").options(**LOSSLESS_CSV_WRITING).csv(path)


def csv_roundtrip(spark: SparkSession, csv_path: str) -> DataFrame:
    """Headered CSV read back with every column as text."""
    return csv_scan(spark, csv_path)


def csv_inferred(spark: SparkSession, csv_path: str) -> DataFrame:
    """Headered CSV read back with numeric types inferred from the text."""
    return csv_scan_typed(spark, csv_path)


def csv_to_table(spark: SparkSession, csv_path: str, table_name: str, location: str, columns=None,
                 view: str | None = None) -> DataFrame:
    """Load a headered CSV file into a typed table, replacing its rows.

    The file is read with every field as text and registered as a temporary
    view; the table is created if absent and overwritten column by column, with
    explicit casts (decimal text truncates toward zero in integer columns).  A
    table location that overlaps the source file is refused, since the overwrite
    would delete the input.  Logs ten rows of the loaded table, and returns all of it.
    """
    if overlaps(csv_path, location):
        raise ValueError(f"table location {location} overlaps the source {csv_path}")
    columns = columns or HEALTH_TABLE_COLUMNS
    src = csv_scan(spark, csv_path)
    temp_view(src, view or unique_name("csv_source"))
    cols = ", ".join(f"`{c}` {t}" for c, t in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({cols}) USING parquet LOCATION {quote_literal(location)}")
    typed = src.select(*[cast_text(F.col(f"`{c}`"), t).alias(c) for c, t in columns])
    insert_overwrite(spark, table_name, typed)
    loaded = spark.table(table_name)
    log.info("loaded %s, for example %s", table_name, preview(spark, loaded, 10).collect())
    return loaded


def save_source_as_table(spark: SparkSession, data_dir: str, name: str = "health_source") -> DataFrame:
    """Create or replace the catalog table ``name`` with the health source rows."""
    save_as_table(table(spark, data_dir, "health_records"), name, run_dir(spark, name))
    return spark.table(name)


def ranked(df: DataFrame, order) -> DataFrame:
    """Adds a 0-based ``rank`` in ``order`` without a single-task window.

    Rows are range-partitioned and sorted within partitions; each row's rank is
    its partition's offset plus its position in the partition.  Offsets come
    from a table with one row per partition.
    """
    srt = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint()
    pos = srt.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    )
    sizes = pos.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return pos.join(F.broadcast(offsets), "_pid").withColumn("rank", F.col("_off") + F.col("_local")).drop(
        "_mid", "_pid", "_local", "_off"
    )


def json_pages(df: DataFrame, order, page_size: int = 1000) -> DataFrame:
    """The rows as JSON arrays of records, ``page_size`` rows per page in rank order."""
    r = ranked(df, order)
    cols = [c for c in df.columns]
    rec = r.select(F.floor(F.col("rank") / page_size).alias("page"), F.struct(F.col("rank"), F.struct(*cols).alias("row")).alias("_r"))
    pages = rec.groupBy("page").agg(F.array_sort(F.collect_list("_r")).alias("_rows"))
    return pages.select(F.col("page").cast("bigint"), F.to_json(F.transform("_rows", lambda x: x["row"])).alias("body"))


def records_to_json_pages(spark: SparkSession, data_dir: str, page_size: int = 1000) -> DataFrame:
    """The health source as JSON arrays of records, in pages of ``page_size``."""
    h = table(spark, data_dir, "health_records")
    order = [F.col("ID").asc()] + [F.col(c).asc_nulls_first() for c in h.columns if c != "ID"]
    return json_pages(h, order, page_size)
