"""Structured Streaming jobs over landing folders.

Feed lines and listings records land as files in a folder; each job reads
that folder as a stream, keeps its progress in a checkpoint folder and
writes to a sink that tolerates replays:

* ``ingest_feed_stream``     feed lines -> appended silver history (file
  sink: each landed file exactly once across stops and restarts);
* ``quarantine_stream``      feed lines -> append-only quarantine table;
* ``latest_state_stream``    listings -> keyed current-state upserts (a
  streaming aggregation keeps the best row per product; changed rows are
  appended to an upsert log, and the current table is the first row per
  product of that log, so replaying a batch or receiving a late one gives
  the same table);
* ``brand_counts_stream``    listings -> rows per brand and crawl day in
  streaming state, with a watermark that drops rows more than two days
  older than the newest crawl time that had landed before them;
* ``price_drop_stream``      listings -> per product and batch price
  points, and an append-only log of price-drop alerts.

Every ``*_stream`` function starts the query and returns it; callers pick
the trigger (``available_now`` processes what has landed and stops).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from listing_lake.functions.dates import utc_date
from listing_lake.functions.schemas import SILVER_COLUMNS
from listing_lake.functions.text import brand_key
from listing_lake.operators.clean import clean_products
from listing_lake.operators.current import (
    CURRENT_COLUMNS,
    cleaned_rows,
    first_by,
)
from listing_lake.operators.feed import quarantine_bad_lines, read_lines

FEED_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("object_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

# Rows older than this behind the newest crawl time seen are dropped.
BRAND_COUNT_WATERMARK = "2 days"
# A price drop of at least this fraction raises an alert.
PRICE_DROP = 0.2
ALERT_SCHEMA = "product_id string, batch_ts timestamp, old_price double, new_price double, drop_pct double"


def read_landing(
    spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``path``, oldest first.
    With one file per trigger, each landed file is its own micro-batch, which
    only jobs that depend on the order of arrival need."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------------------
# Feed lines.


def ingest_feed_stream(
    lines: DataFrame,
    history_path: str,
    checkpoint: str,
    as_of: dt.date | str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Cleans every landed file's lines and appends them, with the file's
    object name, to the silver history at ``history_path``."""
    typed = read_lines(lines.select("object_name", "line"), keep=["object_name"])
    cleaned = clean_products(typed, as_of, keep=("object_name",))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", history_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now)


def read_ingested(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).select("object_name", *SILVER_COLUMNS)


def quarantine_stream(
    lines: DataFrame, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Appends every bad feed line, with its reason, to the quarantine table."""
    bad = quarantine_bad_lines(lines)
    writer = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select("line_id", "object_name", "line_no", "reason")


# ---------------------------------------------------------------------------
# Keyed upserts: current product state.


def _append_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)

    return write


def latest_state_stream(
    listings: DataFrame, upsert_log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the first row by R of every product in streaming state and
    appends the rows that changed in each micro-batch to ``upsert_log``."""
    rows = cleaned_rows(listings).select(*CURRENT_COLUMNS)
    writer = (
        first_by(rows, ["product_id"]).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batch(upsert_log))
    )
    return _start(writer, available_now)


def read_current_state(spark: SparkSession, upsert_log: str) -> DataFrame:
    """The current table: the first row by R of each product in the log."""
    log = spark.read.parquet(upsert_log).select(*CURRENT_COLUMNS)
    return first_by(log, ["product_id"]).select(*CURRENT_COLUMNS)


def compact_upsert_log(spark: SparkSession, upsert_log: str, compacted_log: str) -> str:
    """Writes the current table as a new, compact upsert log (one row per
    product) and returns its path.  New micro-batches can append to it in
    place of the old log; the old log is left for the caller to retire."""
    read_current_state(spark, upsert_log).withColumn("batch_id", F.lit(-1)).write.mode(
        "errorifexists"
    ).parquet(compacted_log)
    return compacted_log


# ---------------------------------------------------------------------------
# Watermarked counts per brand and day.


def brand_counts_stream(
    listings: DataFrame, counts_log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Counts listed rows per brand, crawl time and time of landing in
    checkpointed streaming state.  Running totals of the groups that changed are
    appended to ``counts_log``.

    The watermark on the crawl time drops rows behind earlier micro-batches and
    frees their state.  A micro-batch may hold many landings, so which of its own
    rows came too late is told by :func:`read_brand_counts`.  The files of one
    landing belong in one micro-batch, or in two that follow each other.
    """
    counts = (
        listings.withWatermark("batch_ts", f"{BRAND_COUNT_WATERMARK} 1 millisecond")  # rows at the watermark itself count
        .groupBy(brand_key(F.col("brand_name")).alias("brand_key"), "batch_ts", "landed_at")
        .agg(F.count("product_id").alias("rows"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batch(counts_log))
    )
    return _start(writer, available_now)


def read_brand_counts(spark: SparkSession, counts_log: str) -> DataFrame:
    """Rows per brand and crawl day: the last running total of every group in the
    log, summed per UTC day, without groups more than two days older than the
    newest crawl time that had landed before them."""
    last = spark.read.parquet(counts_log).groupBy("brand_key", "batch_ts", "landed_at").agg(
        F.max("rows").alias("rows"), F.min("batch_id").alias("batch_id")
    )
    earlier = Window.orderBy("arrived", "landed_at").rowsBetween(Window.unboundedPreceding, -1)
    # One row per landing, in order of micro-batches and of landing within them.
    landings = last.groupBy("landed_at").agg(F.max("batch_ts").alias("newest"), F.min("batch_id").alias("arrived")).select(
        "landed_at", F.max("newest").over(earlier).alias("seen")
    )
    late = F.col("batch_ts") < F.col("seen") - F.expr(f"INTERVAL {BRAND_COUNT_WATERMARK}")
    return last.where(F.col("rows") > 0).join(landings, "landed_at").where(~F.coalesce(late, F.lit(False))).groupBy(
        "brand_key", utc_date(F.col("batch_ts")).alias("batch_date")
    ).agg(F.sum("rows").cast("bigint").alias("rows"))


# ---------------------------------------------------------------------------
# Price points and drop alerts.


def price_drop_stream(
    listings: DataFrame, points_log: str, alerts_log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Appends each product's price point per landed batch (its first row by
    R within the object) to ``points_log``, with the columns that rank it, as
    an object may arrive in several files; then appends the price drops that
    the new points reveal to ``alerts_log``.

    An alert is appended once, also when a micro-batch is replayed, and never
    withdrawn.  A late batch may replace the pair of batches that raised one,
    so :func:`read_price_drops` gives the drops over all points instead.
    """
    spark = listings.sparkSession
    spark.createDataFrame([], ALERT_SCHEMA).write.mode("append").parquet(alerts_log)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = cleaned_rows(batch).select(*CURRENT_COLUMNS)
        points = first_by(rows, ["product_id", "object_name"], small_groups=True)
        points.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(points_log)
        log = spark.read.parquet(points_log)
        arrived = log.where(F.col("batch_id") == batch_id).select("product_id").distinct()
        drops = _price_drops(log.join(arrived, "product_id", "left_semi"))
        emitted = read_emitted_alerts(spark, alerts_log)
        fresh = drops.join(emitted, ["product_id", "batch_ts", "old_price", "new_price"], "left_anti")
        fresh.select(*emitted.columns).write.mode("append").parquet(alerts_log)

    writer = listings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now)


def read_emitted_alerts(spark: SparkSession, alerts_log: str) -> DataFrame:
    """Every alert as it was emitted."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_log)


def read_price_drops(spark: SparkSession, points_log: str) -> DataFrame:
    """Price drops of at least 20% between consecutive batches listing a
    product, over all price points received."""
    return _price_drops(spark.read.parquet(points_log))


def _price_drops(log: DataFrame) -> DataFrame:
    """Drops between consecutive price points, placed by crawl time and not by
    arrival.  The log has few rows per product and batch, so one shuffle by product
    serves every step."""
    points = first_by(log.select(*CURRENT_COLUMNS).repartition("product_id"), ["product_id", "object_name"])
    w = Window.partitionBy("product_id").orderBy("batch_ts", "object_name")
    old = F.lag("price").over(w)
    pairs = points.select(
        "product_id", "batch_ts", "object_name", old.alias("old_price"), F.col("price").alias("new_price")
    ).where(F.col("old_price").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    latest = pairs.groupBy("product_id", "batch_ts").agg(
        F.max_by(F.struct("old_price", "new_price"), F.col("object_name")).alias("e")
    )
    o, n = F.col("e.old_price"), F.col("e.new_price")
    drop = (o > 0) & (n > 0) & ~F.isnan(o) & ~F.isnan(n) & (n <= F.lit(1 - PRICE_DROP) * o)
    return latest.where(drop).select(
        "product_id",
        "batch_ts",
        o.alias("old_price"),
        n.alias("new_price"),
        (F.lit(-100.0) * (n - o) / o).alias("drop_pct"),
    )
