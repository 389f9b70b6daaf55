"""Per-batch audits of the listings table.

Every report here is one grouped aggregation per landed object (or two,
for repetition), with map-side partial aggregation, so the shuffle carries
one row per object and map task rather than the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.schemas import LISTINGS_SCHEMA
from listing_lake.operators.current import cleaned_rows

LISTING_COLUMNS = LISTINGS_SCHEMA.fieldNames()


def _count(cond) -> F.Column:
    return F.count_if(cond)


def batch_profile(listings: DataFrame) -> DataFrame:
    """Row counts, distinct products and how many values each repair rule
    will touch, per landed object."""
    has_id = F.col("product_id").isNotNull()
    price, op, rating = F.col("price"), F.col("original_price"), F.col("rating_average")
    return listings.groupBy("object_name").agg(
        F.min("batch_ts").alias("batch_ts"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        _count(has_id).alias("id_rows"),
        F.count_distinct("product_id").alias("products"),
        _count(has_id & F.col("name").isNull()).alias("null_name"),
        _count(has_id & F.col("brand_name").isNull()).alias("null_brand"),
        _count(has_id & (price.isNull() | (price < 0))).alias("bad_price"),
        _count(has_id & (op.isNull() | (op < 0))).alias("bad_original_price"),
        _count(has_id & rating.isNotNull() & ~rating.between(0.0, 5.0)).alias(
            "rating_out_of_range"
        ),
        _count(has_id & F.col("available").isNull()).alias("null_available"),
        _count(has_id & F.col("quantity_sold").isNull()).alias("null_quantity_sold"),
        _count(has_id & F.col("review_count").isNull()).alias("null_review_count"),
    )


def price_consistency_flags(listings: DataFrame) -> DataFrame:
    """Cleaned rows per object whose list price is below the selling price,
    and rows whose prices were zeroed."""
    rows = cleaned_rows(listings)
    price, op = F.col("price"), F.col("original_price")
    comparable = ~F.isnan(price) & ~F.isnan(op)
    return rows.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("rows"),
        _count(comparable & (op < price)).alias("original_below_price"),
        _count(price == 0).alias("zero_price"),
        _count((price == 0) & (op == 0)).alias("zero_both"),
    )


def late_batch_report(listings: DataFrame) -> DataFrame:
    """Landing delay of each object and whether a newer batch landed
    before it.  Windows run within a crawl day, and over one row per day."""
    objects = listings.groupBy("object_name").agg(
        F.min("batch_ts").alias("batch_ts"), F.min("landed_at").alias("landed_at")
    )
    day = F.floor(F.unix_micros("batch_ts") / F.lit(86_400_000_000)).alias("_day")
    objects = objects.withColumn("_day", day)
    later_days = Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = objects.groupBy("_day").agg(F.min("landed_at").alias("_landed")).select(
        "_day", F.min("_landed").over(later_days).alias("_later")
    )
    objects = objects.join(days, "_day")
    same_day = Window.partitionBy("_day").orderBy(-F.unix_micros("batch_ts")).rangeBetween(Window.unboundedPreceding, -1)
    earliest_newer = F.least(F.min("landed_at").over(same_day), F.col("_later"))
    delay = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros("batch_ts")) / F.lit(1_000_000)
    ).cast("bigint")
    return objects.select(
        "object_name",
        "batch_ts",
        "landed_at",
        delay.alias("delay_seconds"),
        (delay > 86_400).alias("late"),
        F.coalesce(earliest_newer < F.col("landed_at"), F.lit(False)).alias("out_of_order"),
    )


def availability_by_batch(listings: DataFrame) -> DataFrame:
    """Share of listed products in stock per object, and whether the export
    dropped availability and sold counts entirely."""
    has_id = F.col("product_id").isNotNull()
    any_field = F.col("available").isNotNull() | F.col("quantity_sold").isNotNull()
    agg = listings.groupBy("object_name").agg(
        _count(has_id).alias("id_rows"),
        _count(has_id & (F.col("available") == 1)).alias("in_stock"),
        _count(has_id & any_field).alias("_filled"),
    )
    return agg.select(
        "object_name",
        "id_rows",
        "in_stock",
        F.when(F.col("id_rows") > 0, F.col("in_stock") / F.col("id_rows")).alias("in_stock_share"),
        (F.col("_filled") == 0).alias("fields_missing"),
    )


def duplicate_record_report(listings: DataFrame) -> DataFrame:
    """Exact repeated rows and repeated products inside each object."""
    rows = listings.where(F.col("product_id").isNotNull()).select(*LISTING_COLUMNS)
    copies = rows.groupBy(*LISTING_COLUMNS).count()
    per_object = copies.groupBy("object_name").agg(
        F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per_product = (
        rows.groupBy("object_name", "product_id").count()
        .groupBy("object_name")
        .agg(
            _count(F.col("count") > 1).alias("repeated_products"),
            F.max("count").alias("max_rows_per_product"),
        )
    )
    return per_object.join(per_product, "object_name").select(
        "object_name",
        F.col("rows").cast("bigint").alias("rows"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        "repeated_products",
        F.col("max_rows_per_product").cast("bigint").alias("max_rows_per_product"),
    )


def dedup_batch_records(listings: DataFrame) -> DataFrame:
    """Distinct rows over all columns (nulls equal, NaN equal to NaN)."""
    return listings.select(*LISTING_COLUMNS).distinct()


# Reference SQL (DuckDB dialect) over a ``listings`` view, used to test the
# reports above against an independent engine.

BATCH_PROFILE_SQL = """
SELECT object_name, min(batch_ts) AS batch_ts, min(landed_at) AS landed_at,
  count(*) AS rows,
  count(*) FILTER (WHERE product_id IS NOT NULL) AS id_rows,
  count(DISTINCT product_id) AS products,
  count(*) FILTER (WHERE product_id IS NOT NULL AND name IS NULL) AS null_name,
  count(*) FILTER (WHERE product_id IS NOT NULL AND brand_name IS NULL) AS null_brand,
  count(*) FILTER (WHERE product_id IS NOT NULL AND (price IS NULL OR price < 0)) AS bad_price,
  count(*) FILTER (WHERE product_id IS NOT NULL
                     AND (original_price IS NULL OR original_price < 0)) AS bad_original_price,
  count(*) FILTER (WHERE product_id IS NOT NULL AND rating_average IS NOT NULL
                     AND NOT (rating_average BETWEEN 0 AND 5)) AS rating_out_of_range,
  count(*) FILTER (WHERE product_id IS NOT NULL AND available IS NULL) AS null_available,
  count(*) FILTER (WHERE product_id IS NOT NULL AND quantity_sold IS NULL) AS null_quantity_sold,
  count(*) FILTER (WHERE product_id IS NOT NULL AND review_count IS NULL) AS null_review_count
FROM listings GROUP BY object_name
"""

PRICE_CONSISTENCY_FLAGS_SQL = """
WITH c AS (
  SELECT object_name,
    CASE WHEN price >= 0 THEN price ELSE CAST(0 AS DOUBLE) END AS price,
    CASE WHEN original_price >= 0 THEN original_price
         WHEN price >= 0 THEN price ELSE CAST(0 AS DOUBLE) END AS original_price
  FROM listings WHERE product_id IS NOT NULL)
SELECT object_name, count(*) AS rows,
  count(*) FILTER (WHERE NOT isnan(price) AND NOT isnan(original_price)
                     AND original_price < price) AS original_below_price,
  count(*) FILTER (WHERE price = 0) AS zero_price,
  count(*) FILTER (WHERE price = 0 AND original_price = 0) AS zero_both
FROM c GROUP BY object_name
"""

LATE_BATCH_REPORT_SQL = """
WITH o AS (SELECT object_name, min(batch_ts) AS batch_ts, min(landed_at) AS landed_at
           FROM listings GROUP BY object_name)
SELECT a.object_name, a.batch_ts, a.landed_at,
  CAST(floor((epoch_us(a.landed_at) - epoch_us(a.batch_ts)) / 1000000) AS BIGINT) AS delay_seconds,
  floor((epoch_us(a.landed_at) - epoch_us(a.batch_ts)) / 1000000) > 86400 AS late,
  EXISTS (SELECT 1 FROM o b WHERE b.batch_ts > a.batch_ts AND b.landed_at < a.landed_at)
    AS out_of_order
FROM o a
"""

AVAILABILITY_BY_BATCH_SQL = """
SELECT object_name,
  count(*) FILTER (WHERE product_id IS NOT NULL) AS id_rows,
  count(*) FILTER (WHERE product_id IS NOT NULL AND available = 1) AS in_stock,
  CASE WHEN count(*) FILTER (WHERE product_id IS NOT NULL) > 0 THEN
    CAST(count(*) FILTER (WHERE product_id IS NOT NULL AND available = 1) AS DOUBLE)
    / count(*) FILTER (WHERE product_id IS NOT NULL) END AS in_stock_share,
  count(*) FILTER (WHERE product_id IS NOT NULL
                     AND (available IS NOT NULL OR quantity_sold IS NOT NULL)) = 0
    AS fields_missing
FROM listings GROUP BY object_name
"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH r AS (SELECT * FROM listings WHERE product_id IS NOT NULL),
d AS (SELECT object_name, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM r) GROUP BY object_name),
p AS (SELECT object_name, product_id, count(*) AS n FROM r GROUP BY ALL)
SELECT r.object_name, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS duplicate_rows,
  q.repeated_products, q.max_rows_per_product
FROM (SELECT object_name, count(*) AS rows FROM r GROUP BY object_name) r
JOIN d USING (object_name)
JOIN (SELECT object_name, count(*) FILTER (WHERE n > 1) AS repeated_products,
             max(n) AS max_rows_per_product FROM p GROUP BY object_name) q USING (object_name)
"""

DEDUP_BATCH_RECORDS_SQL = """
SELECT DISTINCT batch_ts, object_name, landed_at, slot, product_id, name, brand_name, price,
  original_price, available, rating_average, review_count, quantity_sold
FROM listings
"""


def repair_rule_trend(listings: DataFrame) -> DataFrame:
    """Per crawl day, how many keyed rows each silver repair rule changes and
    the share of rows that needed any repair, to spot exporter regressions."""
    from listing_lake.functions.dates import utc_date

    rows = listings.where(F.col("product_id").isNotNull())
    price, op, rating = F.col("price"), F.col("original_price"), F.col("rating_average")
    rules = {
        "name_filled": F.col("name").isNull(),
        "brand_filled": F.col("brand_name").isNull(),
        "price_repaired": price.isNull() | (price < 0),
        "original_price_repaired": op.isNull() | (op < 0),
        "rating_nulled": rating.isNotNull() & ~rating.between(0.0, 5.0),
        "review_count_filled": F.col("review_count").isNull(),
        "quantity_sold_filled": F.col("quantity_sold").isNull(),
        "available_filled": F.col("available").isNull(),
    }
    touched = None
    for cond in rules.values():
        touched = cond if touched is None else touched | cond
    agg = rows.groupBy(utc_date(F.col("batch_ts")).alias("batch_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(cond).alias(name) for name, cond in rules.items()],
        F.count_if(touched).alias("repaired_rows"),
    )
    return agg.withColumn("repaired_share", F.col("repaired_rows") / F.col("rows"))


REPAIR_RULE_TREND_SQL = """
SELECT CAST(timezone('UTC', batch_ts) AS DATE) AS batch_date, count(*) AS rows,
  count(*) FILTER (WHERE name IS NULL) AS name_filled,
  count(*) FILTER (WHERE brand_name IS NULL) AS brand_filled,
  count(*) FILTER (WHERE price IS NULL OR price < 0) AS price_repaired,
  count(*) FILTER (WHERE original_price IS NULL OR original_price < 0) AS original_price_repaired,
  count(*) FILTER (WHERE rating_average IS NOT NULL
                     AND NOT (rating_average BETWEEN 0 AND 5)) AS rating_nulled,
  count(*) FILTER (WHERE review_count IS NULL) AS review_count_filled,
  count(*) FILTER (WHERE quantity_sold IS NULL) AS quantity_sold_filled,
  count(*) FILTER (WHERE available IS NULL) AS available_filled,
  count(*) FILTER (WHERE name IS NULL OR brand_name IS NULL OR price IS NULL OR price < 0
                     OR original_price IS NULL OR original_price < 0
                     OR (rating_average IS NOT NULL AND NOT (rating_average BETWEEN 0 AND 5))
                     OR review_count IS NULL OR quantity_sold IS NULL OR available IS NULL)
    AS repaired_rows,
  CAST(count(*) FILTER (WHERE name IS NULL OR brand_name IS NULL OR price IS NULL OR price < 0
                     OR original_price IS NULL OR original_price < 0
                     OR (rating_average IS NOT NULL AND NOT (rating_average BETWEEN 0 AND 5))
                     OR review_count IS NULL OR quantity_sold IS NULL OR available IS NULL)
       AS DOUBLE) / count(*) AS repaired_share
FROM listings WHERE product_id IS NOT NULL GROUP BY 1
"""
