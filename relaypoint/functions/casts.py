"""Numeric casts with explicit, non-throwing semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?$"


def truncate_to_int(value: Column) -> Column:
    """Drop the fraction toward zero (6.6 to 6, -6.6 to -6).

    NaN, infinities and values outside the int range give null rather than an
    error, so one bad number never stops a stream.
    """
    return value.try_cast("int")


def integer_from_text(text: Column, typ: str = "int") -> Column:
    """Integer from decimal text, truncating toward zero (62.7 to 62).

    This is how delimited-text tables read integer columns.  Text that is not a
    plain decimal number, or is empty, gives null.
    """
    whole = F.regexp_extract(text, _DECIMAL_TEXT, 1)
    return F.when(text.rlike(_DECIMAL_TEXT), whole.try_cast(typ))


def float_from_text(text: Column, typ: str = "float") -> Column:
    """Nearest float to the text; text that is not a number gives null."""
    return F.when(F.trim(text) != "", text.try_cast(typ))


def cast_text(text: Column, typ: str) -> Column:
    """Cast text the way a delimited-text table reads a column of ``typ``."""
    if typ in ("int", "bigint", "smallint", "tinyint"):
        return integer_from_text(text, typ)
    if typ in ("float", "double"):
        return float_from_text(text, typ)
    return text


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of a timestamp's UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000)
