"""Bronze batches on any Hadoop file system.

A batch is a folder of JSON Lines files named by the second-resolution
crawl time, ``<root>/batch_ts=yyyyMMdd_HHmmss``.  Landing never overwrites
or appends to an existing batch, and writes null fields explicitly so that
every record carries all nine keys.  Reading is line by line with the
bronze typing rules, so a malformed line costs only itself.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.schemas import BRONZE_SCHEMA
from listing_lake.operators.feed import read_lines

BATCH_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class LandedBatch:
    path: str
    records: int


def batch_name(batch_ts: dt.datetime) -> str:
    return f"batch_ts={batch_ts.strftime(BATCH_FORMAT)}"


def write_json_feed(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Serializes records as JSON Lines, nulls written as ``null``."""
    (
        records.select(*BRONZE_SCHEMA.fieldNames())
        .write.mode(mode)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def land_bronze_batch(
    records: DataFrame, bronze_root: str, batch_ts: dt.datetime | None = None
) -> LandedBatch:
    """Lands records as a new batch and returns its path and record count.

    The count is observed while writing, so landing is one pass.  Landing
    into an existing batch name fails.
    """
    batch_ts = batch_ts or dt.datetime.now(dt.timezone.utc)
    path = f"{bronze_root.rstrip('/')}/{batch_name(batch_ts)}"
    seen = Observation("landed")
    observed = records.observe(seen, F.count(F.lit(1)).alias("records"))
    write_json_feed(observed, path)
    return LandedBatch(path, int(seen.get["records"]))


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of a landed batch (or of any JSON feed file), one row per
    non-blank line, with the nine bronze fields."""
    return read_lines(spark.read.text(path).withColumnRenamed("value", "line"))
