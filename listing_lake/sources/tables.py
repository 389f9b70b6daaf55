"""Scans of the stored tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Scans are lazy
and typed by the files; column pruning and filter pushdown happen when the
callers select and filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

API_PAGES = "api_pages"
FEED_LINES = "feed_lines"
LISTINGS = "listings"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored API responses, one row per fetch attempt."""
    return read_table(spark, root, API_PAGES)


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed files, one row per text line."""
    return read_table(spark, root, FEED_LINES)


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Typed feed records of daily batches."""
    return read_table(spark, root, LISTINGS)
