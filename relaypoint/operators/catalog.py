"""Catalog steps: views, external tables over landed files, refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ddl
from ..sources.files import LANDED_CSV_OPTIONS, LOSSLESS_CSV_OPTIONS


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return df


def quote_literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _options_sql(options: dict) -> str:
    return ", ".join(f"{quote_literal(k)} {quote_literal(str(v))}" for k, v in options.items())


def external_table_ddl(name: str, columns, location: str, dialect: str = "csv",
                       if_not_exists: bool = True, file_suffix: str | None = None) -> str:
    """DDL of a table over existing files; the location is quoted and escaped.

    ``dialect`` ``csv`` reads landed files quote-aware; ``lossless`` reads files
    written with the lossless options; ``text`` declares a one-column text
    table whose lines are split by ``text_table_view``.
    """
    if dialect == "csv":
        options = dict(LANDED_CSV_OPTIONS)
        fmt, cols = "csv", ddl(columns)
    elif dialect == "lossless":
        options = dict(LOSSLESS_CSV_OPTIONS, multiLine="true")
        fmt, cols = "csv", ddl(columns)
    elif dialect == "text":
        options = {"lineSep": "\n"}
        fmt, cols = "text", "`value` string"
    else:
        raise ValueError(f"unknown dialect {dialect}")
    if file_suffix:
        options["pathGlobFilter"] = f"*{file_suffix}"
    guard = "IF NOT EXISTS " if if_not_exists else ""
    return (
        f"CREATE TABLE {guard}{name} ({cols}) USING {fmt} "
        f"OPTIONS ({_options_sql(options)}) LOCATION {quote_literal(location)}"
    )


def create_external_table(spark: SparkSession, name: str, columns, location: str,
                          dialect: str = "csv", if_not_exists: bool = True,
                          file_suffix: str | None = None) -> DataFrame:
    """Declare a table over a folder and return it as a DataFrame."""
    spark.sql(external_table_ddl(name, columns, location, dialect, if_not_exists, file_suffix))
    return spark.table(name)


def refresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Make files landed since the last read visible to readers of ``name``."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a named table."""
    return spark.table(name)
