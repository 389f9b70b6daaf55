"""Typing rules for JSON values that are held as Spark variants.

Feed lines and API responses are parsed once into variants, so that every
value keeps its JSON type.  The helpers below turn a variant into the typed
column of the bronze schema, following one rule set:

* text columns take a JSON string, or the text of a JSON number;
* double columns take any JSON number; the string ``"NaN"`` (and a bare
  ``NaN`` token) gives NaN; every other string is refused;
* int columns take JSON integers within the 32-bit range only.

A refused value becomes null and the rest of the record is kept.  A key
that is absent gives SQL null; a JSON ``null`` gives a variant null, which
types to null as well but is reported as ``"null"`` by :func:`json_type`.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TEXT = "text"
DOUBLE = "double"
INT = "int"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Keys around a text that is parsed as the only element of an array.  A text
# that is not exactly one value breaks the array or gives it more elements.
_WRAPPED = "one_json_value"
_END = "end_of_one_json_value"
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}

JSON_SPACE = " \t\r\n"
# Spark reads these words as numbers; NaN is the only one that feeds may hold.
_INFINITY = "INF|Infinity"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def outside_strings(text: Column) -> Column:
    """A JSON text without its strings; an open string stays, with its quote."""
    return F.regexp_replace(text, _STRING, "")


def _has_infinity(text: Column) -> Column:
    """True if a number of a JSON text is infinite."""
    return F.when(text.rlike(_INFINITY), outside_strings(text).rlike(_INFINITY)).otherwise(False)


def parse_object(spark: SparkSession, text: Column, schema: str) -> Column:
    """``text`` as a struct of ``schema`` if it is exactly one JSON object,
    else null.  An object may repeat a key; the last value counts.  Only JSON
    white space may surround it, and no number may be infinite."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.concat(F.lit(f'{{"{_WRAPPED}":['), text, F.lit(f'],"{_END}":true}}'))
    parsed = F.from_json(
        F.when(F.ltrim(text, F.lit(JSON_SPACE)).startswith("{") & ~_has_infinity(text), wrapped),
        f"{_WRAPPED} array<struct<{schema}>>, {_END} boolean, _corrupt string", _PARSE_OPTIONS,
    )
    return F.get(F.filter(F.array(parsed), lambda p: (
        p["_corrupt"].isNull() & p[_END] & (F.size(p[_WRAPPED]) == 1)
    )), F.lit(0))[_WRAPPED][0]


def needs_literal(v: Column) -> Column:
    """True for a number whose text the parser may have changed, such as 1.50
    or -0."""
    t = _type_name(v)
    zero = t.isin(*_INTEGER_TYPES) & (F.try_variant_get(v, "$", "bigint") == 0)
    return F.coalesce(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT") | zero, F.lit(False))


def number_literals(text: Column, keys: dict[str, str], array_key: str | None = None) -> Column:
    """The numbers of a JSON object as they are written, by column name.

    ``keys`` maps column names to keys of the object, or of every element of
    its array ``array_key``; the result is then an array.  A null text gives
    null, so callers pass only the texts that need it.  So does a text that
    Python's parser refuses although Spark's reads it.
    """
    fields = ", ".join(f"{name}: string" for name in keys)
    kind = pa.struct([(name, pa.string()) for name in keys])

    class Literal(str):
        pass

    def written(item) -> dict:
        found = item if isinstance(item, dict) else {}
        return {n: str(v) if isinstance(v := found.get(k), Literal) else None for n, k in keys.items()}

    def read(value: str | None):
        if value is None:
            return None
        try:
            parsed = json.loads(value, strict=False, parse_int=Literal, parse_float=Literal, parse_constant=Literal)
        except (ValueError, RecursionError):
            return None
        return written(parsed) if array_key is None else [written(i) for i in parsed.get(array_key) or []]

    @F.arrow_udf(f"struct<{fields}>" if array_key is None else f"array<struct<{fields}>>")
    def literals(values: pa.Array) -> pa.Array:
        return pa.array([read(v) for v in values.to_pylist()], kind if array_key is None else pa.list_(kind))

    return literals(text)


def _type_name(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_type(v: Column) -> Column:
    """JSON type of a variant: string, integer, fractional, boolean, null,
    object or array; SQL null when the value is absent.

    A decimal with scale 0 and fewer than 19 digits was written with a
    fraction or exponent (``1.0``), so it counts as fractional; wider
    scale-0 decimals are integers too large for a long.
    """
    t = _type_name(v)
    scale0 = t.rlike(r"^DECIMAL\(\d+,0\)$")
    precision = F.regexp_extract(t, r"^DECIMAL\((\d+),", 1)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", F.lit("string"))
        .when(t.isin(*_INTEGER_TYPES), F.lit("integer"))
        .when(scale0 & (precision.cast("int") >= 19), F.lit("integer"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("fractional"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lower(t))
    )


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def as_text(v: Column) -> Column:
    """String value, or the text of a number; null for any other type."""
    t = _type_name(v)
    return (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(_is_number(t), F.try_variant_get(v, "$", "string"))
    )


def as_double(v: Column) -> Column:
    """Any number as a double; the string "NaN" as NaN; null otherwise."""
    t = _type_name(v)
    return (
        F.when(_is_number(t), F.try_variant_get(v, "$", "double"))
        .when((t == "STRING") & (F.try_variant_get(v, "$", "string") == "NaN"),
              F.lit(float("nan")))
    )


def as_int(v: Column) -> Column:
    """A JSON integer within the 32-bit range; null otherwise."""
    t = _type_name(v)
    return F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


_CONVERTERS = {TEXT: as_text, DOUBLE: as_double, INT: as_int}


def typed(v: Column, kind: str) -> Column:
    """Typed value of ``v`` for a column of ``kind`` (text, double or int)."""
    return _CONVERTERS[kind](v)


def refused(v: Column, kind: str) -> Column:
    """True when ``v`` is present, not JSON null, and its type is refused."""
    return (v.isNotNull() & ~F.is_variant_null(v) & typed(v, kind).isNull())
