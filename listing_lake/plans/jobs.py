"""Composed jobs of the daily catalog run.

``crawl_to_bronze``   stored responses of one crawl -> a new bronze batch
``bronze_to_silver``  one bronze batch -> checked silver products
``daily_catalog_run`` both of the above, then the gold models
``load_history`` / ``backfill_history``  cleaned batches -> silver history
``merge_current_catalog``  batches -> keyed current catalog
``publish_catalog_changes``  batches -> what changed per landing day
``guarded_silver_load``  batches -> silver, unless a batch looks broken

A load costs two actions: one aggregation computes both quality checks and
the row count, and one write stores the result.  The cleaned rows are
persisted between them so the feed is parsed once.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.dates import utc_date
from listing_lake.functions.schemas import FACT_PRODUCT_COLUMNS, ROWS_PER_PARTITION
from listing_lake.operators import gold, guard
from listing_lake.operators.clean import clean_products
from listing_lake.operators.current import CATALOG_STATE_COLUMNS, catalog_changes, cleaned_rows, merge_catalog
from listing_lake.operators.gold import GOLD_MODELS
from listing_lake.operators.quality import QualityCheckError, enforce_quality
from listing_lake.operators.responses import crawl_records
from listing_lake.sources import catalog
from listing_lake.sources.bronze import LandedBatch, land_bronze_batch, read_bronze
from listing_lake.sources.history import read_history, write_history


def output_partitions(rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions of a load: one per full ``rows_per_partition`` rows, at
    least one (199,999 rows give one)."""
    return max(1, rows // rows_per_partition)


def size_partitions(df: DataFrame, rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Round-robin repartition of ``df`` (of ``rows`` rows) for writing."""
    return df.repartition(output_partitions(rows, rows_per_partition))


@dataclass(frozen=True)
class SilverLoad:
    table: str
    version: str
    rows: int


def bronze_to_silver(
    spark: SparkSession,
    bronze: DataFrame,
    as_of: dt.date | str | None = None,
    silver_table: str = f"{catalog.SILVER}.{catalog.PRODUCTS}",
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> SilverLoad:
    """Cleans typed bronze rows, checks them and replaces silver.

    A failed check raises before anything is written; a failed write leaves
    the previous silver version published.  Returns the loaded row count.
    """
    cleaned = clean_products(bronze, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gate = enforce_quality(cleaned)
        sized = size_partitions(cleaned, gate.rows, rows_per_partition)
        version = catalog.replace_table(sized, silver_table, partition_by=("ingestion_date",))
    finally:
        cleaned.unpersist()
    return SilverLoad(silver_table, version, gate.rows)


def bronze_file_to_silver(
    spark: SparkSession, path: str, as_of: dt.date | str | None = None, **kwargs
) -> SilverLoad:
    """:func:`bronze_to_silver` for a landed batch or feed file path."""
    return bronze_to_silver(spark, read_bronze(spark, path), as_of, **kwargs)


def crawl_to_bronze(
    pages: DataFrame, crawl_id: str, bronze_root: str, batch_ts: dt.datetime | None = None
) -> LandedBatch:
    """Extracts every record of one crawl and lands it as a new batch."""
    return land_bronze_batch(crawl_records(pages, crawl_id), bronze_root, batch_ts)


@dataclass(frozen=True)
class DailyRun:
    batch: LandedBatch
    silver: SilverLoad
    gold: dict[str, str]


def daily_catalog_run(
    spark: SparkSession,
    pages: DataFrame,
    crawl_id: str,
    lake_root: str,
    as_of: dt.date | str | None = None,
    batch_ts: dt.datetime | None = None,
) -> DailyRun:
    """The whole chain for one crawl, stopping at the first failing step:
    extract and land a batch, read it back, clean and check it, replace
    silver, rebuild both gold tables."""
    catalog.create_namespaces(spark, [catalog.SILVER, catalog.GOLD], f"{lake_root}/warehouse")
    silver_table = f"{catalog.SILVER}.{catalog.PRODUCTS}"
    catalog.create_partitioned_table(spark, silver_table)
    batch = crawl_to_bronze(pages, crawl_id, f"{lake_root}/bronze", batch_ts)
    silver = bronze_file_to_silver(spark, batch.path, as_of, silver_table=silver_table)
    gold = catalog.materialize_models(spark, silver_table, GOLD_MODELS, catalog.GOLD)
    return DailyRun(batch, silver, gold)


# ---------------------------------------------------------------------------
# Silver history.


def history_rows(listings: DataFrame) -> DataFrame:
    """Cleaned rows of every object, stamped with the UTC date of its batch."""
    return clean_products(
        listings, utc_date(F.col("batch_ts")), keep=("object_name", "batch_ts")
    )


def load_history(listings: DataFrame, history_path: str) -> None:
    """Loads (or reloads) every object in ``listings`` into the history;
    the objects' previous rows are replaced and all others kept."""
    write_history(history_rows(listings), listings, history_path)


def backfill_history(
    listings: DataFrame, history_path: str, first_date: dt.date | str, last_date: dt.date | str
) -> DataFrame:
    """Rebuilds the history of objects whose batch date lies in
    ``[first_date, last_date]``; other dates are not touched.  Running it
    again, or after a stop part-way, gives the same table.  Returns the
    rebuilt range as stored."""
    d = utc_date(F.col("batch_ts"))
    lo, hi = F.lit(first_date).cast("date"), F.lit(last_date).cast("date")
    in_range = listings.where(d.between(lo, hi))
    write_history(history_rows(in_range), in_range, history_path)
    stored = read_history(listings.sparkSession, history_path)
    return stored.where(F.col("ingestion_date").between(lo, hi))


# ---------------------------------------------------------------------------
# Keyed current catalog.

# View property that names the log of applied objects, so that the catalog and
# its log are published in one step.
APPLIED = "listing_lake.applied_objects"


def merge_current_catalog(
    spark: SparkSession, listings: DataFrame, catalog_table: str
) -> DataFrame:
    """Upserts every batch in ``listings`` not applied before into the
    keyed catalog ``catalog_table`` and returns the published catalog.

    The catalog and its log of applied objects are both replaced by new
    versions, which one view publishes together; objects already in the log
    are skipped, so rerunning a batch, also after a stop at any point, changes
    nothing more.
    """
    has_state = spark.catalog.tableExists(catalog_table)
    incoming = cleaned_rows(listings)
    state = None
    if has_state:
        applied = spark.table(catalog.view_property(spark, catalog_table, APPLIED))
        incoming = incoming.join(applied, "object_name", "left_anti")
        state = spark.table(catalog_table)
    merged = merge_catalog(state, incoming)
    new_objects = incoming.select("object_name").distinct()
    log = new_objects if not has_state else new_objects.unionByName(applied)
    catalog_version = catalog.new_version_name(catalog_table)
    applied_version = catalog.new_version_name(f"{catalog_table}__applied")
    merged.write.format("parquet").saveAsTable(catalog_version)
    log.distinct().write.format("parquet").saveAsTable(applied_version)
    catalog.publish(spark, catalog_table, catalog_version, {APPLIED: applied_version})
    return spark.table(catalog_table).select(*CATALOG_STATE_COLUMNS)


# ---------------------------------------------------------------------------
# Change feed of the current catalog.


def publish_catalog_changes(listings: DataFrame, path: str) -> DataFrame:
    """Appends the catalog changes of every landing day not published before
    to the feed at ``path`` and returns the whole feed.

    Rows count once their day is listed as published, which is the last step;
    a run that stopped part-way leaves rows that no reader sees.  Pass only
    listings of days on which everything has landed.
    """
    spark = listings.sparkSession
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    days = listings.select(utc_date(F.col("landed_at")).alias("change_date")).distinct()
    changes = catalog_changes(listings)
    spark.createDataFrame([], "change_date date, run_id string").write.mode("append").parquet(f"{path}/days")
    published = spark.read.parquet(f"{path}/days").select("change_date")
    days = days.join(published, "change_date", "left_anti")
    changes = changes.join(published, "change_date", "left_anti")
    changes.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{path}/changes")
    days.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{path}/days")
    finished = spark.read.parquet(f"{path}/days").groupBy("change_date").agg(F.min("run_id").alias("run_id"))
    return spark.read.parquet(f"{path}/changes").join(finished, ["change_date", "run_id"], "left_semi").select(
        changes.columns
    )


# ---------------------------------------------------------------------------
# Keyed gold.


def build_keyed_gold(listings: DataFrame, dimension: str, fact: str) -> DataFrame:
    """Writes the product dimension and the daily fact as new versions, checks
    that they join, publishes both and returns the fact with names and brands.
    A failed check leaves the earlier tables readable."""
    spark = listings.sparkSession
    written = {}
    for name, rows in ((dimension, gold.keyed_dimension(listings)), (fact, gold.keyed_fact(listings))):
        written[name] = catalog.new_version_name(name)
        rows.write.format("parquet").saveAsTable(written[name])
    products, numbers = spark.table(written[dimension]), spark.table(written[fact])
    repeated = products.groupBy("product_id").count().where("count > 1").count()
    orphans = numbers.join(products, "product_id", "left_anti").count()
    for check, violations in (("unique_product_ids", repeated), ("facts_have_a_product", orphans)):
        if violations:
            raise QualityCheckError(check, violations)
    for name, version in written.items():
        catalog.publish(spark, name, version)
    return numbers.join(products, "product_id").select(
        "product_id", "batch_date", "name", "brand_name", *FACT_PRODUCT_COLUMNS
    )


# ---------------------------------------------------------------------------
# Silver behind a guard.

# View property that names the log of decisions, so that silver and its log are
# published in one step.
DECISIONS = "listing_lake.decisions"


def guarded_silver_load(listings: DataFrame, silver_table: str, min_share: float = guard.MIN_SHARE) -> DataFrame:
    """Replaces silver with each batch not judged before, in order of landing,
    unless the guard rejects it.  Returns the decisions on all batches so far.

    Only the last batch to be published is written, as the earlier ones would
    be replaced at once.  Silver and the log change together, so readers never
    see a rejected or half-written batch, and a run that stopped can be repeated.
    """
    spark = listings.sparkSession
    log, base = None, None
    if spark.catalog.tableExists(silver_table):
        version = catalog.view_property(spark, silver_table, catalog.VERSION)
        log = spark.table(catalog.view_property(spark, silver_table, DECISIONS))
        listings = listings.join(log.select("object_name"), "object_name", "left_anti")
        base = _last_published(log)
    else:
        version = None
    decisions = guard.judge_batches(guard.batch_summaries(listings), base, min_share)
    log_version = catalog.new_version_name(f"{silver_table}__decisions")
    (decisions if log is None else log.unionByName(decisions)).write.format("parquet").saveAsTable(log_version)
    log = spark.table(log_version)
    newest = _last_published(log)
    if version is None or newest != base:
        batch = listings.where(F.col("object_name") == F.lit(newest.object_name if newest else None))
        version = catalog.new_version_name(silver_table)
        clean_products(batch, utc_date(F.col("landed_at"))).hint("rebalance").write.format("parquet").saveAsTable(version)
    catalog.publish(spark, silver_table, version, {DECISIONS: log_version})
    return log.select(
        "object_name", F.timestamp_micros("landed_us").alias("landed_at"), "products", "base_object", "decision"
    )


def _last_published(log: DataFrame):
    """Summary of the batch that silver holds, or None."""
    published = log.where(F.col("decision") == guard.PUBLISHED)
    return published.orderBy(F.desc("landed_us"), F.desc("object_name")).first()
