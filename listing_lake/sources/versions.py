"""Dated versions of a table and their end.

All versions lie in one stored table, a partition each, so that dropping one is a
step of the catalog that touches no other.  The published view shows the newest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.sources.catalog import VERSION, new_version_name, view_property

DATE = "version_date"
AGE_DAYS = 30


def _partition(date: dt.date) -> str:
    return f"PARTITION ({DATE} = DATE'{date}')"


def publish_versions(rows: DataFrame, dates: list[dt.date], name: str) -> None:
    """Stores ``rows`` as one version per ``version_date`` and publishes the
    newest under ``name``.  ``dates`` names all versions, also those without rows."""
    spark = rows.sparkSession
    stored = new_version_name(name)
    rows.hint("rebalance", DATE).write.partitionBy(DATE).saveAsTable(stored)
    if dates:
        spark.sql(f"ALTER TABLE {stored} ADD IF NOT EXISTS {' '.join(map(_partition, dates))}")
    publish_version(spark, name, stored, max(dates, default=dt.date.min))


def publish_version(spark: SparkSession, name: str, stored: str, date: dt.date) -> None:
    columns = ", ".join(c for c in spark.table(stored).columns if c != DATE)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{VERSION}' = '{stored}', '{DATE}' = '{date}') AS "
              f"SELECT {columns} FROM {stored} WHERE {DATE} = DATE'{date}'")


def version_dates(spark: SparkSession, name: str) -> list[dt.date]:
    stored = view_property(spark, name, VERSION)
    return sorted(dt.date.fromisoformat(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {stored}").collect())


def expire_versions(spark: SparkSession, name: str, age_days: int = AGE_DAYS, today: dt.date | None = None) -> DataFrame:
    """Drops the versions of ``name`` that are more than ``age_days`` older than
    ``today`` (the newest version's date by default), with their data, but never
    the published one.  Returns all versions with their rows, as they were."""
    stored = view_property(spark, name, VERSION)
    published = dt.date.fromisoformat(view_property(spark, name, DATE))
    dates = version_dates(spark, name)
    newest = today or max(dates, default=published)
    versions = [(date, date == published, (newest - date).days > age_days and date != published) for date in dates]
    counts = {r[0]: r[1] for r in spark.table(stored).groupBy(DATE).count().collect()}
    if old := [_partition(date) for date, _, dropped in versions if dropped]:
        spark.sql(f"ALTER TABLE {stored} DROP IF EXISTS {', '.join(old)}")
    return spark.createDataFrame(
        [(date, counts.get(date, 0), shown, dropped) for date, shown, dropped in versions],
        f"{DATE} date, rows long, published boolean, dropped boolean",
    )
