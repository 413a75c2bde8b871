"""One typed feed of the health records in all topics, in whatever form they were published."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..schemas import HEALTH_FIELDS, HEALTH_TYPES
from ..session import apply_json_settings, run_dir
from ..sinks.landing import parquet_stream_sink
from ..sources.topic import Topics
from ..streaming.runner import await_all
from .common import recorded_topics

# A health record has one of these members, and none of a staff record's.
HEALTH_MARKS = ["Age", "BMI", "BloodGlucose_Level", "HbA1c_Level", "Smoking_History"]
STAFF_MARKS = ["DOB", "dept", "email", "jobtitle", "salary"]
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
FIELDS = {f: HEALTH_TYPES[f] for f in ["ID"] + [f for f in HEALTH_FIELDS if f != "ID"]}

_health, _staff = ({m.lower() for m in marks} for marks in (HEALTH_MARKS, STAFF_MARKS))
_number = re.compile(JSON_NUMBER[1:-1])


class Written(str):
    """A JSON number with a fraction or exponent, as written."""


# Objects come as tuples of (name, value) in order, arrays as lists.
_decoder = json.JSONDecoder(object_pairs_hook=tuple, parse_float=Written)


def objects_of(value: bytes | None):
    """The objects of a document as (element_no, members): itself, or the objects in its array."""
    try:
        root = _decoder.decode((value or b"").decode(errors="replace"))
    except (ValueError, RecursionError):
        return
    for i, e in enumerate(root if type(root) is list else [root]):
        if type(e) is tuple:
            # One whose only member is ``response``, holding an object, stands for that object.
            yield i, e[0][1] if len(e) == 1 and e[0][0] == "response" and type(e[0][1]) is tuple else e


def double(value) -> float | None:
    if type(value) is int or isinstance(value, str) and _number.fullmatch(value):
        try:
            number = float(value)
        except OverflowError:
            return None
        return number if abs(number) < float("inf") else None
    return None


def bigint(value) -> int | None:
    if isinstance(value, str) and _number.fullmatch(value):
        value = Decimal(value)
    elif type(value) is not int:
        return None
    return int(value) if -2 ** 63 <= value < 2 ** 63 and value == int(value) else None


def string(value) -> str | None:
    # Half of a surrogate pair has no UTF-8.
    return value.encode(errors="replace").decode() if type(value) is str else None


# Text that is written as a number counts as one; what does not fit is null.
_repairs = [(f, f.lower(), {"double": double, "bigint": bigint, "string": string}[t]) for f, t in FIELDS.items()]


def health_record(members: tuple) -> list | None:
    """The typed fields of a health record; None for any other object.

    A member counts by its exact name first, else the earliest that differs only in case.
    """
    alike = {name.lower(): value for name, value in reversed(members)}
    if _health.isdisjoint(alike) or not _staff.isdisjoint(alike):
        return None
    exact = dict(reversed(members))
    record = [repair(exact[name] if name in exact else alike.get(lower)) for name, lower, repair in _repairs]
    return None if record[0] is None else record


def _records(batches):
    arrow = {"double": pa.float64(), "bigint": pa.int64(), "string": pa.string()}
    for batch in batches:
        rows, numbers, records = [], [], []
        for row, value in enumerate(batch.column("value").to_pylist()):
            for i, members in objects_of(value):
                record = health_record(members)
                if record:
                    rows.append(row)
                    numbers.append(i)
                    records.append(record)
        place = batch.select(["topic", "partition", "offset"]).take(pa.array(rows, pa.int64()))
        columns = zip(*records) if records else [()] * len(FIELDS)
        fields = [pa.array(c, arrow[t]) for c, t in zip(columns, FIELDS.values())]
        yield pa.RecordBatch.from_arrays(
            [*place.columns, pa.array(numbers, pa.int32()), *fields], [*place.schema.names, "element_no", *FIELDS])


def health_feed(messages: DataFrame) -> DataFrame:
    """One row per health record in ``messages``, repeats included."""
    place = messages.select("topic", "partition", "offset").schema
    columns = [f"{c.name} {c.dataType.simpleString()}" for c in place] + ["element_no int"] + [f"{f} {t}" for f, t in FIELDS.items()]
    return messages.select("topic", "partition", "offset", "value").mapInArrow(_records, ", ".join(columns))


def unify_health_records_all_topics(spark: SparkSession, data_dir: str, topics: Topics | None = None,
                                    base: str | None = None) -> DataFrame:
    """Health records of all topics, repaired into one typed feed.

    All topics are one stream, appended to one table under a checkpoint.  With
    the same ``base``, a restart goes on after the last committed batch.
    """
    apply_json_settings(spark)
    base = base or run_dir(spark, "health_feed")
    feed = health_feed((topics or recorded_topics(data_dir)).stream(spark))
    await_all(parquet_stream_sink(feed, f"{base}/data", f"{base}/checkpoint"))
    return spark.read.schema(feed.schema).parquet(f"{base}/data")
