"""Bronze feed lines: typed reading, framing audit, type audit, quarantine.

A landed feed file is a JSON array written one record per line.  It is read
line by line: every line is parsed on its own with a trailing comma
ignored, so bracket lines, appended exports and truncated tails cost only
their own lines.  A line that is not one complete JSON object yields a row
of nulls; a value of the wrong JSON type yields a null field while the rest
of the record stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions import json_values as jv
from listing_lake.functions.schemas import BRONZE_FIELDS, BRONZE_SCHEMA
from listing_lake.functions.text import strip_ws
from listing_lake.operators.computed import with_computed

# Lines that only frame the exported array.
FRAMING_LINES = ("", "[", "]", "][")

# Every bronze field parsed as a variant, so that each value keeps its JSON
# type.
_RECORD_SCHEMA = ", ".join(f"{name}: variant" for name, _ in BRONZE_FIELDS)
_TEXT_FIELDS = [name for name, kind in BRONZE_FIELDS if kind == jv.TEXT]


def normalized_line(line: Column) -> Column:
    """The line trimmed, with one trailing comma removed."""
    return F.regexp_replace(strip_ws(line), ",$", "")


def with_parsed_line(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_text`` (normalized line), ``_rec`` (variant fields) and
    ``_is_record`` (complete JSON object) to a frame of lines."""
    text = normalized_line(F.col(line_col))
    parsed = with_computed(df, {
        "_text": text, "_rec": jv.parse_object(df.sparkSession, text, _RECORD_SCHEMA)
    })
    return parsed.withColumn("_is_record", F.col("_rec").isNotNull())


def typed_fields() -> list[Column]:
    """The nine bronze columns typed from the parsed record; all null when the
    line is not a complete object."""
    return [
        F.coalesce(F.col("_literal")[name], jv.typed(F.col("_rec")[name], kind)).alias(name)
        if kind == jv.TEXT else jv.typed(F.col("_rec")[name], kind).alias(name)
        for name, kind in BRONZE_FIELDS
    ]


def _typed_lines(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the typed bronze fields of parsed lines."""
    changed = F.exists(F.array(*[jv.needs_literal(F.col("_rec")[n]) for n in _TEXT_FIELDS]), lambda x: x)
    literal = jv.number_literals(F.when(changed, F.col("_text")), {n: n for n in _TEXT_FIELDS})
    return with_computed(parsed.select(*keep, "_rec", literal.alias("_literal")), {
        f.name: c for f, c in zip(BRONZE_SCHEMA.fields, typed_fields())
    }).select(*keep, *BRONZE_SCHEMA.fieldNames())


def read_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed bronze rows from a frame with a ``line`` column.

    Blank lines give no row; other lines give one row each.  ``keep`` names
    input columns to carry along (such as ``line_no``).
    """
    return _typed_lines(with_parsed_line(lines.where(strip_ws(F.col("line")) != "")), keep or [])


def read_records(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Like :func:`read_lines`, but only of lines that are complete records."""
    return _typed_lines(with_parsed_line(lines).where("_is_record"), keep)


def read_bronze_batch(feed_lines: DataFrame, object_name: str) -> DataFrame:
    """One landed file's rows, keyed by line number."""
    one_file = feed_lines.where(F.col("object_name") == F.lit(object_name))
    return read_lines(one_file.select("line_no", "line"), keep=["line_no"])


def _classified(feed_lines: DataFrame) -> DataFrame:
    parsed = with_parsed_line(feed_lines)
    return parsed.withColumn(
        "_kind",
        F.when(F.col("_text").isin(*FRAMING_LINES), F.lit("framing"))
        .when(F.col("_is_record"), F.lit("record"))
        .otherwise(F.lit("corrupt")),
    )


def feed_framing_audit(feed_lines: DataFrame) -> DataFrame:
    """How each file is framed: records, framing and corrupt lines, the
    number of arrays (appended exports give two) and truncation."""
    c = _classified(feed_lines.select("object_name", "line_no", "line"))
    last_line = F.max_by(F.col("_text"), F.col("line_no"))
    return c.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_kind") == "record").alias("record_lines"),
        F.count_if(F.col("_kind") == "framing").alias("framing_lines"),
        F.count_if(F.col("_kind") == "corrupt").alias("corrupt_lines"),
        F.count_if(F.col("_text").isin("[", "][")).cast("int").alias("arrays"),
        (F.coalesce(last_line, F.lit("")) != "]").alias("truncated"),
    )


def _mismatch_flags() -> list[Column]:
    return [
        F.when(jv.refused(F.col("_rec")[name], kind), F.lit(name))
        for name, kind in BRONZE_FIELDS
    ]


def type_mismatch_audit(feed_lines: DataFrame) -> DataFrame:
    """Per file and field, values whose JSON type the bronze schema refuses."""
    c = _classified(feed_lines.select("object_name", "line"))
    records = c.where(F.col("_kind") == "record")
    fields = records.select(
        "object_name", F.explode(F.array_compact(F.array(*_mismatch_flags()))).alias("field")
    )
    return fields.groupBy("object_name", "field").agg(
        F.count(F.lit(1)).alias("mismatches")
    )


def quarantine_bad_lines(feed_lines: DataFrame) -> DataFrame:
    """Lines that cannot become a usable record, with the first reason that
    applies: unparsable, missing_id or bad_type.  Framing lines are skipped."""
    c = _classified(feed_lines.select("line_id", "object_name", "line_no", "line"))
    bad_type = F.size(F.array_compact(F.array(*_mismatch_flags()))) > 0
    pid = F.col("_rec")["product_id"]
    reason = (
        F.when(F.col("_kind") == "framing", F.lit(None).cast("string"))
        .when(F.col("_kind") == "corrupt", F.lit("unparsable"))
        .when(pid.isNull() | F.is_variant_null(pid), F.lit("missing_id"))
        .when(bad_type, F.lit("bad_type"))
    )
    return (
        c.select("line_id", "object_name", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
