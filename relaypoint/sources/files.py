"""File scans: headered CSV, and headerless delimited text read by position.

Two dialects read landed, headerless files:

* ``csv``: quote-aware.  A field that starts with a double quote may hold
  commas and newlines; inside it backslash escapes quotes and backslashes.  An
  unquoted empty field is null and ``""`` is empty text.  A field that does not
  parse as its column's type is null.  Reading a sink folder honours the sink's
  commit log, so files of failed attempts are skipped.
* ``text``: what a delimited-text table does.  Each physical line is a row and
  is split on every comma with no quote handling; integer columns truncate
  decimal text; every file matching the filter is read, committed or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import cast_text
from ..schemas import ddl

# A null marker that cannot occur in text, so "" and an empty field stay apart.
_NO_NULL_MARKER = "\u0000"

# Options of the quote-aware landed-file dialect (Spark's default CSV writer).
LANDED_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "nullValue": _NO_NULL_MARKER,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "ignoreMissingFiles": "true",
}

# Options that read CSV with nothing lost: quotes are doubled, an empty field is
# null and "" is empty text, and blanks are kept.
LOSSLESS_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": _NO_NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The same for writing, where null becomes an empty field.
LOSSLESS_CSV_WRITING = {**LOSSLESS_CSV_OPTIONS, "nullValue": ""}


def csv_scan(spark: SparkSession, path: str, lossless: bool = True) -> DataFrame:
    """Headered CSV, every column as text."""
    r = spark.read.option("header", "true")
    if lossless:
        r = r.options(**LOSSLESS_CSV_OPTIONS).option("multiLine", "true")
    return r.csv(path)


def csv_scan_typed(spark: SparkSession, path: str, lossless: bool = True) -> DataFrame:
    """Headered CSV with numeric column types inferred from all the text.

    Only integer literals give ``bigint``, any decimal gives ``double``, and
    anything else stays text.
    """
    r = spark.read.option("header", "true").option("inferSchema", "true")
    r = r.option("preferDate", "false").option("timestampFormat", "\u0001").option("timestampNTZFormat", "\u0001")
    if lossless:
        r = r.options(**LOSSLESS_CSV_OPTIONS).option("multiLine", "true")
    df = r.csv(path)
    return df.select(
        *[F.col(f"`{c}`").cast("bigint").alias(c) if t == "int" else F.col(f"`{c}`") for c, t in df.dtypes]
    )


def delimited_scan(
    spark: SparkSession,
    location: str,
    columns,
    dialect: str = "csv",
    file_suffix: str | None = None,
) -> DataFrame:
    """Headerless delimited files by position, with declared column types.

    ``columns`` is a list of ``(name, type)``.  ``location`` is a folder or one
    file.  ``file_suffix`` keeps only files ending in it (``.csv``).
    """
    if dialect == "csv":
        r = spark.read.schema(ddl(columns)).options(**LANDED_CSV_OPTIONS)
        if file_suffix:
            r = r.option("pathGlobFilter", f"*{file_suffix}")
        return r.csv(location)
    if dialect == "text":
        return text_table(spark, location, columns, file_suffix)
    raise ValueError(f"unknown dialect {dialect}")


def text_lines(spark: SparkSession, location: str, file_suffix: str | None = None) -> DataFrame:
    """Physical lines of every file under ``location``, committed or not.

    Lines end at a newline only; nothing follows a final newline.  The folder is
    listed directly (not through a sink's commit log), as a plain text table
    would list it.
    """
    pattern = location.rstrip("/") + "/*" + (file_suffix or "")
    return spark.read.option("lineSep", "\n").text(pattern)


def split_fields(line, n: int):
    """The first ``n`` comma-separated fields of a line; missing ones are null."""
    parts = F.split(line, ",", -1)
    return [F.get(parts, i) for i in range(n)]


def text_table(spark: SparkSession, location: str, columns, file_suffix: str | None = None) -> DataFrame:
    lines = text_lines(spark, location, file_suffix)
    fields = split_fields(F.col("value"), len(columns))
    return lines.select(*[cast_text(f, typ).alias(name) for f, (name, typ) in zip(fields, columns)])
