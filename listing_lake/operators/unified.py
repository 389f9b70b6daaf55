"""One current catalog from daily batches, landed feed files and responses.

Each source is first reduced to its latest observation per product, so only
one row per product and source meets the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.clean import clean_products
from listing_lake.operators.current import first_by, latest_product_state
from listing_lake.operators.feed import read_lines
from listing_lake.operators.responses import document_items, latest_documents

VALUE_COLUMNS = [
    "name", "brand_name", "price", "original_price", "rating_average", "review_count", "quantity_sold", "available",
]


def object_time(object_name: Column) -> Column:
    """The UTC time in the name of a landed file, null without a valid one."""
    digits = F.regexp_extract(object_name, r"(?<!\d)\d{8}_\d{6}(?!\d)", 0)
    return F.try_to_timestamp(F.concat(digits, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))


def _latest(rows: DataFrame, *ties: str) -> DataFrame:
    cleaned = clean_products(rows, keep=("seen_at", *ties)).select("product_id", "seen_at", *ties, *VALUE_COLUMNS)
    return first_by(cleaned, ["product_id"], [("seen_at", True), *[(c, False) for c in ties]])


def unified_catalog(listings: DataFrame, feed_lines: DataFrame, pages: DataFrame) -> DataFrame:
    """The latest cleaned values of every product, where they come from and
    how many of the three sources hold the product.  Of observations at the
    same time, batches come before feed files and these before responses."""
    batches = latest_product_state(listings).withColumnRenamed("batch_ts", "seen_at")

    records = read_lines(feed_lines, keep=["object_name", "line_no", "landed_at"])
    seen_at = F.coalesce(object_time(F.col("object_name")), F.col("landed_at"))
    feed = _latest(records.withColumn("seen_at", seen_at), "object_name", "line_no")

    documents = latest_documents(pages.withColumn("fetch", F.col("fetch_id")), ["fetch", "fetched_at"])
    items = document_items(documents, ["fetch", "fetched_at"]).withColumnsRenamed({"fetched_at": "seen_at", "_place": "place"})
    responses = _latest(items, "fetch", "place")

    named = [
        rows.select("product_id", "seen_at", F.lit(place).alias("place"), F.lit(name).alias("source"), *VALUE_COLUMNS)
        for place, (name, rows) in enumerate((("batch", batches), ("feed", feed), ("response", responses)))
    ]
    observed = named[0].unionByName(named[1]).unionByName(named[2])
    latest = F.min(F.struct(-F.unix_micros("seen_at"), "place", "source", "seen_at", *VALUE_COLUMNS))
    return observed.groupBy("product_id").agg(
        latest.alias("_latest"), F.count(F.lit(1)).cast("int").alias("sources")
    ).select("product_id", *[F.col("_latest")[c].alias(c) for c in ("source", "seen_at", *VALUE_COLUMNS)], "sources")
