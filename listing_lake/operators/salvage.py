"""Records of feed files that span several lines.

Read line by line, a pretty-printed record is lost.  A record here is a run of
lines that are exactly one JSON object together.

1. Every line is summed up by how many brackets it opens and leaves open.  The
   sum over all earlier lines of the file is the line's level.  Sums are taken
   within chunks of lines and then over chunks, so a large file is not read by
   one task.
2. A line that begins with a brace and leaves it open may begin a record.  The
   record can only end on the first later line that returns to the same level.
3. The lines between are put together and parsed, which decides.

Cut-off records leave the level raised, but the records around them still begin
and end on a level of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.json_values import outside_strings
from listing_lake.functions.text import strip_ws
from listing_lake.operators.feed import read_records

CHUNK_LINES = 10_000
# No record holds a line that ends within a string or has brackets that close
# and open side by side.  Such a line lifts the level for good.
_BROKEN = r'"|[\]}]\s*[\[{]'
_BARRIER = 1 << 40


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _line_summaries(feed_lines: DataFrame) -> DataFrame:
    """Per line the brackets it leaves open and whether a record may begin or
    end with it."""
    text = strip_ws(F.col("line"))
    bare = feed_lines.select(
        "object_name", "line_no", F.floor(F.col("line_no") / CHUNK_LINES).alias("chunk"),
        text.startswith("{").alias("begins"), text.rlike("[}],?$").alias("ends"), outside_strings(text).alias("_bare"),
    )
    opened = (_count(F.col("_bare"), "{[") - _count(F.col("_bare"), "}]")).cast("long")
    return bare.withColumn("opened", F.when(F.col("_bare").rlike(_BROKEN), F.lit(_BARRIER)).otherwise(opened)).drop("_bare")


def _with_levels(lines: DataFrame) -> DataFrame:
    """Adds ``level``: the brackets left open by earlier lines of the file."""
    earlier = Window.partitionBy("object_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = lines.groupBy("object_name", "chunk").agg(F.sum("opened").alias("_sum")).select(
        "object_name", "chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("object_name", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    return lines.join(chunks, ["object_name", "chunk"]).withColumn(
        "level", F.col("_before") + F.coalesce(F.sum("opened").over(inside), F.lit(0))
    ).drop("_before")


def _runs(feed_lines: DataFrame) -> DataFrame:
    """Runs of several lines that may be records: ``first`` and ``last``."""
    placed = _with_levels(_line_summaries(feed_lines)).where("opened != 0 AND (begins OR ends)")
    turns = placed.select("object_name", "chunk", "line_no", F.inline(F.array_compact(F.array(
        F.when(F.col("begins") & (F.col("opened") > 0), F.struct(F.col("level").alias("at"), F.lit(None).cast("int").alias("end"))),
        F.when(F.col("ends"), F.struct((F.col("level") + F.col("opened")).alias("at"), F.col("line_no").alias("end"))),
    ))))
    key = ["object_name", "at"]
    inside = Window.partitionBy(*key, "chunk").orderBy("line_no").rowsBetween(1, Window.unboundedFollowing)
    later = Window.partitionBy(*key).orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
    chunks = turns.groupBy(*key, "chunk").agg(F.min("end").alias("_end")).select(
        *key, "chunk", F.first("_end", ignorenulls=True).over(later).alias("_later")
    )
    begun = turns.withColumn("_next", F.first("end", ignorenulls=True).over(inside)).where("end IS NULL")
    return begun.join(chunks, [*key, "chunk"]).select(
        "object_name", F.col("line_no").alias("first"), F.coalesce("_next", "_later").alias("last")
    ).where("last IS NOT NULL")


def salvage_records(feed_lines: DataFrame) -> DataFrame:
    """Every complete record of all files, with its first and last line.  A
    record inside another one is no record of its own."""
    keep = ["object_name", "first_line_no", "last_line_no"]
    lines = feed_lines.select("object_name", "line_no", "line")
    text = strip_ws(F.col("line"))
    single = lines.where(text.startswith("{") & text.rlike("[}],?$")).select(
        "object_name", F.col("line_no").alias("first_line_no"), F.col("line_no").alias("last_line_no"), "line"
    )
    # A group is one run of lines, as long as the record that it may be.
    covered = _runs(lines).withColumn("line_no", F.explode(F.sequence("first", "last")))
    joined = covered.join(lines, ["object_name", "line_no"]).groupBy("object_name", "first", "last").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n").alias("line")
    ).select("object_name", F.col("first").alias("first_line_no"), F.col("last").alias("last_line_no"), "line")
    several = read_records(joined, keep)
    found = read_records(single, keep).union(several)
    inner = several.select("object_name", F.explode(
        F.sequence(F.col("first_line_no") + 1, F.col("last_line_no"))).alias("first_line_no"))
    return found.join(inner, ["object_name", "first_line_no"], "left_anti").select(found.columns)
