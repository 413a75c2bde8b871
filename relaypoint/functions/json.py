"""JSON Column functions.

Everything here builds Catalyst expressions, so it runs JVM-side inside the
query plan for batch and streaming DataFrames alike.

Two parsers are used on purpose:

* ``from_json`` with a struct schema decodes the fields a consumer needs in one
  pass.  String fields keep numbers "as written" (``62.0`` stays ``62.0``).
* ``from_json`` into a ``VARIANT`` keeps the whole document, which lets the
  engine ask for the JSON kind of any member.  Bare ``NaN`` and ``Infinity``
  are accepted as numbers; text that is not JSON gives null.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["array", "boolean", "decimal", "integer", "nan", "null", "object", "string"]

_NON_FINITE_TEXT = ['"NaN"', '"Infinity"', '"-Infinity"']


# Single quotes are not JSON.  Naming an option also makes Spark keep one parse
# for all fields of a document; without options it splits the parse by field.
PARSE_ONCE = {"allowSingleQuotes": "false"}


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def within_document(text: Column, typ: str, again: str, use) -> Column:
    """``use(documents, again)`` for text decoded as an array of one ``typ``, and as ``again``.

    Null unless the text is exactly one valid JSON document.  Spark's parser
    stops at the end of the first document, so the text is read as a part of a
    larger one.  It stands there twice, once in an object and once in an array.
    Text that closes one of them early breaks the other.  Its hash at the end,
    which no text can hold itself, tells that all of it was read.
    """
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit('{"again":{"d":'), text, F.lit('},"documents":['), text, F.lit('],"mark":'), mark.cast("string"), F.lit("}"))
    other = f"again: struct<d: {again}>, " if again else ""
    decoded = F.from_json(wrapped, f"struct<{other}documents: array<{typ}>, mark: bigint>", PARSE_ONCE)
    return once(decoded, lambda d: F.when(
        (F.size(d["documents"]) == 1) & (d["mark"] == mark), use(F.get(d["documents"], 0), d["again"]["d"] if again else None)))


def one_document(text: Column, typ: str) -> Column:
    """Text decoded as ``typ``; null unless it is exactly one valid JSON document."""
    return within_document(text, typ, "", lambda document, _: document)


def payload_text(binary: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return binary.cast("string")


def parse_json(text: Column) -> Column:
    """The whole document as a VARIANT; null for text that is not JSON."""
    return one_document(text, "variant")


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def member(doc: Column, name: str) -> Column:
    """A top-level member of a VARIANT object, matched by exact name."""
    return F.try_variant_get(doc, _path(name), "variant")


def kind_of_type(v: Column, typ: Column) -> Column:
    """JSON kind of a VARIANT value whose type name is ``typ``."""
    size = F.abs(F.try_variant_get(v, "$", "double"))
    return (
        F.when(typ == "STRING", "string").when(typ == "BIGINT", "integer")
        # Whole numbers beyond 64 bits come as decimals.
        .when(typ.startswith("DECIMAL"), F.when(size >= 2.0 ** 63, "integer").otherwise("decimal"))
        .when(typ == "DOUBLE", F.when(F.isnan(size) | (size == float("inf")), "nan").otherwise("decimal"))
        .when(typ == "VOID", "null").when(typ == "BOOLEAN", "boolean")
        .when(typ.startswith("OBJECT"), "object").when(typ.startswith("ARRAY"), "array")
    )


def json_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: one of ``KINDS``, null when absent.

    A number with a fraction or exponent is ``decimal``; bare NaN and
    infinities are ``nan``.  The variant's type is looked up once.
    """
    return once(F.schema_of_variant(v), lambda typ: kind_of_type(v, typ))


def opening(text: Column) -> Column:
    """The first character of a JSON document: a brace for an object, a bracket for an array."""
    return F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)


def document_kind(text: Column, doc: Column) -> Column:
    """``json_kind`` of a whole parsed text, without a look at what an object or array holds."""
    first = opening(text)
    return F.when(doc.isNotNull(), F.when(first == "{", "object").when(first == "[", "array").otherwise(json_kind(doc)))


def canonical_text(doc: Column) -> Column:
    """A VARIANT as JSON text that is equal for equal documents: members by name, ``1e3`` and ``1000.0`` as ``1000``."""
    # Quoted text is matched first and kept.  It never backtracks, so it can be of any length.
    return F.regexp_replace(doc.cast("string"), r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<=[0-9])\.0(?![0-9E])', "$1")


def parsed(df: DataFrame, text: Column, name: str = "doc") -> DataFrame:
    """Adds the parsed document as column ``name``, parsed once per row.

    The parse sits behind a one-element ``inline``, which Catalyst does not
    push filters through, so a later filter on the document never repeats
    the parse.
    """
    return df.select("*", F.inline(F.array(F.struct(parse_json(text).alias(name)))))


def with_members(df: DataFrame, doc: str, names, prefix: str = "_m_") -> DataFrame:
    """Adds each named member of ``doc`` and its JSON kind as columns.

    Members become ``<prefix><name>`` and kinds ``<prefix><name>_kind``; each
    is computed once per row.
    """
    out = df.select("*", *[member(F.col(doc), n).alias(f"{prefix}{n}") for n in names])
    return out.select("*", *[json_kind(F.col(f"{prefix}{n}")).alias(f"{prefix}{n}_kind") for n in names])


def typed_value(v: Column, kind: Column, typ: str) -> Column:
    """A member typed strictly by its precomputed JSON kind (see ``typed_member``)."""
    if typ == "double":
        return F.when(kind.isin("integer", "decimal"), F.try_variant_get(v, "$", "double"))
    if typ == "bigint":
        return F.when(kind == "integer", F.try_variant_get(v, "$", "bigint"))
    if typ == "string":
        return F.when(kind == "string", F.try_variant_get(v, "$", "string"))
    raise ValueError(f"unsupported type {typ}")


def root_kind(text: Column) -> Column:
    """JSON kind of a whole document; null when the text is not JSON."""
    return json_kind(parse_json(text))


def typed_member(doc: Column, name: str, typ: str) -> Column:
    """A member typed strictly by its JSON kind.

    ``double`` takes finite numbers, ``bigint`` integer literals that fit,
    ``string`` JSON strings.  Anything else (absent, null, NaN, wrong kind, a
    fraction for an integer) is null.
    """
    m = member(doc, name)
    kind = json_kind(m)
    if typ == "double":
        return F.when(kind.isin("integer", "decimal"), F.try_variant_get(m, "$", "double"))
    if typ == "bigint":
        return F.when(kind == "integer", F.try_variant_get(m, "$", "bigint"))
    if typ == "string":
        return F.when(kind == "string", F.try_variant_get(m, "$", "string"))
    raise ValueError(f"unsupported type {typ}")


def integer_member_text(doc: Column, name: str) -> Column:
    """A member as text: integers as written, strings as they are, else null."""
    m = member(doc, name)
    kind = json_kind(m)
    return (
        F.when(kind == "integer", F.try_variant_get(m, "$", "decimal(38,0)").cast("string"))
        .when(kind == "string", F.try_variant_get(m, "$", "string"))
    )


def _fix_non_finite(value: Column, text: Column, name: str) -> Column:
    # A bare NaN or infinity comes back from the string decode as quoted text.  A string can hold the
    # same quotes itself, so the document is looked at: inside strings, no name ends in a plain quote.
    key = re.escape(json.dumps(name, ensure_ascii=False))
    bare = text.rlike(key + r"\s*:\s*[-+]?(NaN|INF|Infinity)")
    return F.when(value.isin(*_NON_FINITE_TEXT) & bare, F.regexp_replace(value, '"', "")).otherwise(value)


def decode_json_strings(text: Column, fields) -> Column:
    """Decode a JSON object with every field as text.

    Members match by exact, case-sensitive name; strings come out as they are,
    integers as written, decimals as the shortest text of the double, nested
    values as their JSON text.  Text that is not a JSON object gives a struct
    of nulls, which is kept.
    """
    schema = "struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">"
    return once(one_document(text, schema), lambda d: F.struct(*[_fix_non_finite(d[f], text, f).alias(f) for f in fields]))


def decode_json_typed(text: Column, types: dict) -> Column:
    """Decode a JSON object into typed fields in one parse.

    ``types`` maps field names to ``double``, ``float``, ``bigint``, ``int`` or
    ``string``.  Numbers are taken only from JSON numbers (NaN and infinities
    give null for ``double``); ``string`` fields only from JSON strings.
    """
    parts = []
    for name, typ in types.items():
        parts.append(f"`{name}`: {'variant' if typ == 'string' else typ}")

    def typed(c: Column, typ: str) -> Column:
        if typ == "string":
            return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))
        if typ in ("double", "float"):
            return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
        return c

    decoded = one_document(text, "struct<" + ", ".join(parts) + ">")
    return once(decoded, lambda d: F.struct(*[typed(d[name], typ).alias(name) for name, typ in types.items()]))


def decode_json_floats(text: Column, float_fields, text_fields, order) -> Column:
    """Decode with some fields as 32-bit floats and the rest as text.

    Floats come only from JSON numbers; a quoted number gives null for that
    field alone, and NaN stays NaN.
    """
    parts = [f"`{f}`: {'float' if f in float_fields else 'string'}" for f in order]
    field = lambda d, f: (d[f] if f in float_fields else _fix_non_finite(d[f], text, f)).alias(f)
    return once(one_document(text, "struct<" + ", ".join(parts) + ">"), lambda d: F.struct(*[field(d, f) for f in order]))


def encode_json(*columns) -> Column:
    """A row as a JSON object in column order; null fields are omitted."""
    return F.to_json(F.struct(*columns))


def wrap_field(column: Column, name: str) -> Column:
    """``{"<name>": value}``; ``{}`` when the value is null."""
    return F.to_json(F.struct(column.alias(name)))


def json_members(doc: Column) -> Column:
    """Top-level members of a VARIANT object as a map; null for non-objects."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def json_elements(doc: Column) -> Column:
    """Elements of a VARIANT array as an array; null for non-arrays."""
    return F.try_variant_get(doc, "$", "array<variant>")


def member_for_encoding(doc: Column, name: str) -> Column:
    """A member ready to re-encode: null, NaN and infinities become absent."""
    m = member(doc, name)
    return F.when(~json_kind(m).isin("null", "nan"), m)
