"""Record types and table shapes.

Two record types flow through the engine: health records (ten fields plus a
``Diabetes`` label that producers drop) and staff records (eight fields).
"""

from __future__ import annotations

# Health fields in alphabetical order, the usual message and CSV order.
HEALTH_FIELDS = [
    "Age", "BMI", "BloodGlucose_Level", "Gender", "HbA1c_Level",
    "Heart_Disease", "Hypertension", "ID", "Name", "Smoking_History",
]

# Health fields in ID-first order, as one producer and one consumer use them.
HEALTH_FIELDS_ID_FIRST = [
    "ID", "Name", "Age", "Gender", "Hypertension", "Heart_Disease",
    "Smoking_History", "BMI", "HbA1c_Level", "BloodGlucose_Level",
]

# Staff fields in alphabetical order.
STAFF_FIELDS = ["DOB", "ID", "dept", "email", "gender", "jobtitle", "name", "salary"]

# The three health measures that the truncating consumer turns into integers.
TRUNCATED_MEASURES = ["Age", "BMI", "HbA1c_Level"]

# JSON types of health members when records are typed (label included).
HEALTH_TYPES = {
    "Age": "double", "BMI": "double", "BloodGlucose_Level": "bigint",
    "Diabetes": "bigint", "Gender": "string", "HbA1c_Level": "double",
    "Heart_Disease": "bigint", "Hypertension": "bigint", "ID": "bigint",
    "Name": "string", "Smoking_History": "string",
}

# JSON types of staff members when records are typed.
STAFF_TYPES = {
    "DOB": "string", "ID": "bigint", "dept": "string", "email": "string",
    "gender": "string", "jobtitle": "string", "name": "string", "salary": "bigint",
}

# Column order of the health source file.
HEALTH_SOURCE_COLUMNS = [
    "ID", "Name", "Age", "Gender", "Hypertension", "Heart_Disease",
    "Smoking_History", "BMI", "HbA1c_Level", "BloodGlucose_Level", "Diabetes",
]

# Column order of the staff source file.
STAFF_SOURCE_COLUMNS = ["ID", "name", "gender", "dept", "jobtitle", "email", "DOB", "salary"]

# Table shapes declared over landed health CSV (alphabetical order, by position).
TEXT_COLUMNS = {"Gender", "Name", "Smoking_History"}


def landed_shape(age: str, measures: str, others: str = "int", id_type: str = "bigint"):
    """(name, type) pairs of a ten-column landed health table."""
    types = {
        "Age": age, "BMI": measures, "HbA1c_Level": measures,
        "BloodGlucose_Level": others, "Heart_Disease": others, "Hypertension": others,
        "ID": id_type, "Gender": "string", "Name": "string", "Smoking_History": "string",
    }
    return [(f, types[f]) for f in HEALTH_FIELDS]


ALL_STRINGS_TABLE = [(f, "string") for f in HEALTH_FIELDS]
FLOAT_AGE_TABLE = landed_shape("float", "float")
INTEGER_AGE_TABLE = landed_shape("int", "float")
TRUNCATED_TABLE = landed_shape("int", "int")

# Message columns as a topic source returns them.
MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def ddl(columns) -> str:
    return ", ".join(f"`{name}` {typ}" for name, typ in columns)
