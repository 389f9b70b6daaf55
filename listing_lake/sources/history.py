"""The silver history: every batch's cleaned rows, partitioned by date.

The table has two Parquet folders.  ``rows`` holds the cleaned rows by
``ingestion_date``, each marked with the load that wrote it.  ``loads`` lists
the objects of every finished load, also those without a kept row.  Readers
take of each object only the rows of its newest load, so a reload replaces an
object even if it now has no rows or another date, and a load that stopped
part-way is never seen and can simply be run again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from listing_lake.functions.schemas import HISTORY_COLUMNS, SILVER_SCHEMA

HISTORY_SCHEMA = StructType(
    [StructField("object_name", StringType()), StructField("batch_ts", TimestampType())]
    + list(SILVER_SCHEMA.fields)
)
_ROWS_SCHEMA = StructType(HISTORY_SCHEMA.fields + [StructField("load_id", StringType())])
_LOADS_SCHEMA = "object_name string, load_id string"


def write_history(rows: DataFrame, objects: DataFrame, path: str) -> str:
    """Replaces the rows of every object named in ``objects`` by ``rows`` and
    leaves the rest.  Returns the load's id; later ids are larger."""
    load_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (
        rows.select(*HISTORY_COLUMNS, F.lit(load_id).alias("load_id"))
        # Few full-size files per date; adaptive execution splits large dates.
        .hint("rebalance", "ingestion_date")
        .write.mode("append").partitionBy("ingestion_date").parquet(f"{path}/rows")
    )
    names = objects.select("object_name").distinct().withColumn("load_id", F.lit(load_id))
    names.write.mode("append").parquet(f"{path}/loads")
    return load_id


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The newest rows of every object, in history column order."""
    newest = spark.read.schema(_LOADS_SCHEMA).parquet(f"{path}/loads").groupBy("object_name").agg(
        F.max("load_id").alias("load_id")
    )
    rows = spark.read.schema(_ROWS_SCHEMA).parquet(f"{path}/rows")
    return rows.join(newest, ["object_name", "load_id"], "left_semi").select(*HISTORY_COLUMNS)


def compact_history(spark: SparkSession, path: str, target: str) -> None:
    """Writes the current rows to a new history at ``target``, without
    replaced rows and with few files per date.  ``path`` stays for readers."""
    current = read_history(spark, path)
    write_history(current, spark.read.schema(_LOADS_SCHEMA).parquet(f"{path}/loads"), target)
