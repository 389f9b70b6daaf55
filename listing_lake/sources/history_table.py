"""The silver history as a catalog table that can be compacted in place.

The stored table holds the cleaned rows of all loads by ``ingestion_date``, each
marked with its load, and one row without a date per object and load, written
last.  The published view shows of each object only the rows of its newest
finished load.  So a load that stopped part-way is never seen, and an object that
is loaded again replaces only its own rows.

Every load adds small files.  :func:`compact` writes the shown rows to a new
table with full-size files, points the view at it in one step, and drops the old
table with its files.  Until that step readers see the old table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from listing_lake.functions.schemas import HISTORY_COLUMNS
from listing_lake.sources.catalog import VERSION, new_version_name, view_property
from listing_lake.sources.history import HISTORY_SCHEMA

ROWS_PER_FILE = 100_000
DATE = "ingestion_date"
# The date comes last, as in every table stored by it.
_COLUMNS = [c for c in HISTORY_COLUMNS if c != DATE] + ["load_id", DATE]
_SCHEMA = StructType([StructField("load_id", StringType()), *HISTORY_SCHEMA.fields])


def _publish(spark: SparkSession, name: str, stored: str) -> None:
    shown = ", ".join(f"rows.{c}" for c in HISTORY_COLUMNS)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{VERSION}' = '{stored}') AS
        SELECT {shown} FROM {stored} AS rows
        LEFT SEMI JOIN (SELECT object_name, max(load_id) AS load_id FROM {stored} WHERE {DATE} IS NULL GROUP BY object_name) AS newest
        ON rows.object_name = newest.object_name AND rows.load_id = newest.load_id
        WHERE rows.{DATE} IS NOT NULL""")


def create_history(spark: SparkSession, name: str) -> None:
    """An empty history under ``name`` (``namespace.table``)."""
    stored = new_version_name(name)
    spark.createDataFrame([], _SCHEMA).select(_COLUMNS).write.partitionBy(DATE).saveAsTable(stored)
    _publish(spark, name, stored)


def load_objects(rows: DataFrame, objects: DataFrame, name: str) -> None:
    """Replaces the rows of every object named in ``objects`` by ``rows``.  Each
    object's rows are written to files of their own."""
    spark = rows.sparkSession
    stored = view_property(spark, name, VERSION)
    load_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    marked = rows.select(*HISTORY_COLUMNS, F.lit(load_id).alias("load_id")).select(_COLUMNS)
    count = objects.select("object_name").distinct().count()
    marked.repartition(max(1, count), "object_name").write.insertInto(stored)
    _finished(objects.select("object_name").distinct(), F.lit(load_id)).write.insertInto(stored)


def _finished(objects: DataFrame, load_id: Column) -> DataFrame:
    """The rows that end the loads of objects."""
    types = {f.name: f.dataType for f in _SCHEMA.fields}
    known = {"object_name": F.col("object_name"), "load_id": load_id}
    return objects.select([known.get(c, F.lit(None)).cast(types[c]).alias(c) for c in _COLUMNS])


def stored_dates(spark: SparkSession, name: str) -> DataFrame:
    """Rows and data files of each date as stored."""
    stored = spark.table(view_property(spark, name, VERSION)).where(F.col(DATE).isNotNull())
    return stored.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_metadata.file_path").alias("files")
    )


def _shown(table: DataFrame, newest: DataFrame) -> DataFrame:
    """The rows of the newest loads, numbered as scanned, so that equal rows are
    dealt to all files alike.  ``newest`` has one row per object and goes to every
    task, so the history itself stays in place."""
    return table.where(F.col(DATE).isNotNull()).withColumn("_row", F.monotonically_increasing_id()).join(
        F.broadcast(newest), ["object_name", "load_id"], "left_semi"
    )


def compact(spark: SparkSession, name: str, rows_per_file: int = ROWS_PER_FILE) -> bool:
    """Rewrites the history so that a date has one file per full
    ``rows_per_file`` rows, and one at least.  Returns whether it had to."""
    stored = view_property(spark, name, VERSION)
    table = spark.table(stored)
    newest = table.where(F.col(DATE).isNull()).groupBy("object_name").agg(F.max("load_id").alias("load_id"))
    shown = _shown(table, newest)
    wanted = F.greatest(F.lit(1), F.floor(F.col("rows") / rows_per_file)).cast("int")
    dates = shown.groupBy(DATE).agg(F.count(F.lit(1)).alias("rows")).select(DATE, "rows", wanted.alias("_files"))
    found = stored_dates(spark, name).withColumnsRenamed({"rows": "_rows", "files": "_found"})
    state = dates.join(found, DATE, "full").agg(
        F.count_if(~F.col("rows").eqNullSafe(F.col("_rows")) | ~F.col("_files").eqNullSafe(F.col("_found"))),
        F.max("_files"), F.sum("_files"),
    ).first()
    if not state[0]:
        return False
    # A task writes one file for each date it has rows of.  The files of a date
    # have neighbouring numbers and so go to different tasks.
    tasks = max(state[1] or 1, min(state[2] or 1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    place = F.pmod(F.datediff(DATE, F.lit("1970-01-01").cast("date")) * 7919 + F.pmod("_row", "_files"), F.lit(tasks)).cast("int")
    dealt = shown.join(F.broadcast(dates.select(DATE, "_files")), DATE).select(*_COLUMNS, place.alias("_task"))
    ends = _finished(newest, F.col("load_id")).withColumn("_task", F.lit(0))
    target = new_version_name(name)
    dealt.union(ends).repartitionById(tasks, "_task").drop("_task").write.option("maxRecordsPerFile", 0).partitionBy(DATE).saveAsTable(target)
    _publish(spark, name, target)
    spark.sql(f"DROP TABLE {stored}")
    return True
