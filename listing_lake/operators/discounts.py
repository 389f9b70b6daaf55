"""Discounts checked against what the product cost before.

A seller can raise the list price and call the usual price a discount.  The
lowest price asked in the days before the current price began shows how much of
the claimed discount is real.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.dates import SECONDS_PER_DAY
from listing_lake.operators.current import (
    CLEANED_LISTINGS_SQL, CURRENT_COLUMNS, ORDER_AFTER_BATCH, ORDER_AFTER_BATCH_SQL, cleaned_rows, first_by,
)

LOOK_BACK_DAYS = 30


def real_discounts(listings: DataFrame, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Products now sold below their list price: since when at this price, the
    discount claimed, and the discount from the lowest price of the ``days``
    before, null if the product had no price then.

    Rows become one price point per product and batch time before a product's
    points are put in order.
    """
    asked = cleaned_rows(listings).select(*CURRENT_COLUMNS).where((F.col("price") > 0) & ~F.isnan("price"))
    points = first_by(asked, ["product_id", "batch_ts"], ORDER_AFTER_BATCH, small_groups=True)
    newest_first = Window.partitionBy("product_id").orderBy(F.desc("batch_ts"))
    newest = F.first(F.struct("price", "original_price")).over(newest_first)
    points = points.select("product_id", "batch_ts", F.col("price").alias("asked"), newest.alias("now")).select(
        "product_id", "batch_ts", "asked", "now.*",
        F.max(F.col("asked") != F.col("now.price")).over(newest_first).alias("earlier"),
    ).where((F.col("original_price") > F.col("price")) & ~F.isnan("original_price"))
    since = F.min(F.when(~F.col("earlier"), F.col("batch_ts"))).over(Window.partitionBy("product_id"))
    age = F.unix_micros("since") - F.unix_micros("batch_ts")
    recent = F.col("earlier") & (age <= days * SECONDS_PER_DAY * 1_000_000)
    found = points.withColumn("since", since).groupBy("product_id", "since", "price", "original_price").agg(
        F.min(F.when(recent, F.col("asked"))).alias("lowest_before")
    )
    price, listed, lowest = F.col("price"), F.col("original_price"), F.col("lowest_before")
    return found.select(
        "product_id", "since", "price", "original_price",
        (F.lit(100.0) * (listed - price) / listed).alias("claimed_pct"),
        "lowest_before",
        (F.lit(100.0) * (lowest - price) / lowest).alias("real_pct"),
    )


REAL_DISCOUNTS_SQL = f"""
WITH p AS (
  SELECT product_id, batch_ts, price, original_price FROM ({CLEANED_LISTINGS_SQL}) WHERE price > 0 AND NOT isnan(price)
  QUALIFY row_number() OVER (PARTITION BY product_id, batch_ts ORDER BY {ORDER_AFTER_BATCH_SQL}) = 1),
n AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_ts DESC) = 1),
s AS (SELECT n.*, (SELECT min(r.batch_ts) FROM p r WHERE r.product_id = n.product_id AND r.batch_ts > coalesce(
          (SELECT max(o.batch_ts) FROM p o WHERE o.product_id = n.product_id AND o.price <> n.price),
          TIMESTAMPTZ '0001-01-01 00:00:00+00')) AS since
      FROM n WHERE original_price > price AND NOT isnan(original_price)),
l AS (SELECT s.*, (SELECT min(b.price) FROM p b WHERE b.product_id = s.product_id AND b.batch_ts < s.since
          AND epoch_us(s.since) - epoch_us(b.batch_ts) <= {LOOK_BACK_DAYS} * 86400000000) AS lowest_before
      FROM s)
SELECT product_id, since, price, original_price, 100.0::DOUBLE * (original_price - price) / original_price AS claimed_pct,
  lowest_before, 100.0::DOUBLE * (lowest_before - price) / lowest_before AS real_pct
FROM l
"""
