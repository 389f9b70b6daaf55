"""Brand keys and catalog reports over the current product state.

Brand spellings differ in case, spacing and Unicode composition; the brand
key folds them together.  The Unicode step runs on distinct raw brands
where a report needs the display name, so Python sees each spelling once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.dates import utc_date
from listing_lake.functions.text import brand_key, display_form
from listing_lake.operators.computed import with_computed
from listing_lake.operators.current import (
    CLEANED_LISTINGS_SQL,
    LATEST_PRODUCT_STATE_SQL,
    cleaned_rows,
    latest_product_state,
)

UNKNOWN_KEY = "unknown"
UNKNOWN_DISPLAY = "Unknown"


def brand_canonical_map(listings: DataFrame) -> DataFrame:
    """Every raw brand spelling (null included) with its brand key, display
    name and the number of listed rows that carry it."""
    raw = listings.groupBy(F.col("brand_name").alias("raw_brand")).agg(
        F.count_if(F.col("product_id").isNotNull()).alias("rows")
    )
    keyed = raw.select(
        "raw_brand",
        brand_key(F.col("raw_brand")).alias("brand_key"),
        display_form(F.col("raw_brand")).alias("_form"),
        "rows",
    )
    forms = keyed.groupBy("brand_key", "_form").agg(F.sum("rows").alias("_form_rows"))
    display = forms.groupBy("brand_key").agg(
        F.min(F.struct(-F.col("_form_rows"), F.col("_form")))["_form"].alias("_display")
    )
    return keyed.join(display, "brand_key", "left").select(
        "raw_brand",
        "brand_key",
        F.when(F.col("brand_key") == UNKNOWN_KEY, F.lit(UNKNOWN_DISPLAY))
        .otherwise(F.col("_display"))
        .alias("display_brand"),
        "rows",
    )


def with_brand_key(df: DataFrame, column: str = "brand_name") -> DataFrame:
    """``df`` with the ``brand_key`` of its brand column.

    The key is added row by row, without a shuffle; within a batch of rows it
    is computed once per distinct spelling.  A null brand and an empty one
    both map to 'unknown'.
    """
    return with_computed(df, {"brand_key": brand_key(F.coalesce(F.col(column), F.lit("")))})


def _valid_price():
    p = F.col("price")
    return (p > 0) & ~F.isnan(p)


def current_with_brand(listings: DataFrame) -> DataFrame:
    """Current product state with the brand key of its chosen row."""
    return with_brand_key(latest_product_state(listings))


def brand_summary(listings: DataFrame) -> DataFrame:
    """Per brand of the current catalog: products, average valid price,
    average rating, units sold and in-stock share."""
    cur = current_with_brand(listings)
    return cur.groupBy("brand_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(F.when(_valid_price(), F.col("price"))).alias("avg_price"),
        F.avg("rating_average").alias("avg_rating"),
        F.sum("quantity_sold").cast("bigint").alias("total_sold"),
        (F.count_if(F.col("available") == 1) / F.count(F.lit(1))).alias("in_stock_share"),
    )


def top_sellers_per_brand(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling current products of each brand.

    The rank filter lets Spark keep only the top ``k`` per brand in each
    map task before the shuffle, so a brand with a third of all products
    does not reach one reducer whole.
    """
    cur = current_with_brand(listings)
    w = Window.partitionBy("brand_key").orderBy(F.desc("quantity_sold"), F.asc("product_id"))
    ranked = cur.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "brand_key", F.col("rank").cast("int"), "product_id", "quantity_sold", "name"
    )


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rated_products(listings: DataFrame, min_reviews: int = 50, n: int = 100) -> DataFrame:
    """The best-rated current products with at least ``min_reviews``."""
    cur = latest_product_state(listings).where(
        F.col("rating_average").isNotNull() & (F.col("review_count") >= min_reviews)
    )
    order = [F.desc("rating_average"), F.desc("review_count"), F.asc("product_id")]
    return _ranked(cur, order, n).select(
        "rank", "product_id", "rating_average", "review_count", "brand_name"
    )


def discount_leaders(listings: DataFrame, n: int = 100) -> DataFrame:
    """Current products with the deepest discount below list price."""
    p, op = F.col("price"), F.col("original_price")
    cur = latest_product_state(listings).where(
        (p > 0) & (op > p) & ~F.isnan(p) & ~F.isnan(op)
    ).withColumn("discount_pct", F.lit(100.0) * (op - p) / op)
    order = [F.desc("discount_pct"), F.asc("product_id")]
    return _ranked(cur, order, n).select(
        "rank", "product_id", "price", "original_price", "discount_pct"
    )


# Price bands in currency units: (name, upper bound, exclusive).
PRICE_BANDS = [
    ("under_100k", 100_000),
    ("100k_200k", 200_000),
    ("200k_500k", 500_000),
    ("500k_1m", 1_000_000),
]
TOP_BAND = "1m_plus"


def price_band(price) -> F.Column:
    band = F.when(F.isnan(price), F.lit("nan")).when(price == 0, F.lit("zero"))
    for name, upper in PRICE_BANDS:
        band = band.when(price < upper, F.lit(name))
    return band.otherwise(F.lit(TOP_BAND))


def price_band_distribution(listings: DataFrame) -> DataFrame:
    """Current products per fixed price band, with their share."""
    cur = latest_product_state(listings)
    counts = cur.groupBy(price_band(F.col("price")).alias("band")).agg(
        F.count(F.lit(1)).alias("products")
    )
    total = counts.agg(F.sum("products")).scalar()
    return counts.select("band", "products", (F.col("products") / total).alias("share"))


def rating_distribution(listings: DataFrame) -> DataFrame:
    """Current products per half-star bucket; null for no valid rating."""
    cur = latest_product_state(listings)
    bucket = (F.floor(F.col("rating_average") * 2) / 2).cast("double")
    return cur.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("products"))


def sponsored_slot_share(listings: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` products that fill the most result slots overall."""
    rows = listings.where(F.col("product_id").isNotNull())
    per_product = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("slots"), F.count_distinct("object_name").alias("batches")
    )
    total = per_product.agg(F.sum("slots")).scalar()
    order = [F.desc("slots"), F.asc("product_id")]
    return _ranked(per_product, order, n).select(
        "rank", "product_id", "slots", (F.col("slots") / total).alias("share"), "batches"
    )


def unknown_brand_share(listings: DataFrame) -> DataFrame:
    """Per crawl day: listed rows, rows without a brand, and their share."""
    rows = listings.where(F.col("product_id").isNotNull())
    agg = rows.groupBy(utc_date(F.col("batch_ts")).alias("batch_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("brand_name").isNull()).alias("missing_brand"),
    )
    return agg.withColumn("share", F.col("missing_brand") / F.col("rows"))


def brand_daily_summary(listings: DataFrame) -> DataFrame:
    """Per brand and crawl day: result slots, distinct products and the
    average valid selling price."""
    rows = with_brand_key(cleaned_rows(listings))
    return rows.groupBy(
        "brand_key",
        utc_date(F.col("batch_ts")).alias("batch_date"),
    ).agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_distinct("product_id").alias("products"),
        F.avg(F.when(_valid_price(), F.col("price"))).alias("avg_price"),
    )


# Reference SQL (DuckDB dialect) over a ``listings`` view.

TOP_RATED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating_average DESC, review_count DESC, product_id)
         AS INTEGER) AS rank,
  product_id, rating_average, review_count, brand_name
FROM ({LATEST_PRODUCT_STATE_SQL})
WHERE rating_average IS NOT NULL AND review_count >= 50
ORDER BY rating_average DESC, review_count DESC, product_id LIMIT 100
"""

DISCOUNT_LEADERS_SQL = f"""
WITH c AS (SELECT product_id, price, original_price,
             CAST(100 AS DOUBLE) * (original_price - price) / original_price AS discount_pct
           FROM ({LATEST_PRODUCT_STATE_SQL})
           WHERE price > 0 AND original_price > price
             AND NOT isnan(price) AND NOT isnan(original_price))
SELECT CAST(row_number() OVER (ORDER BY discount_pct DESC, product_id) AS INTEGER) AS rank,
  product_id, price, original_price, discount_pct
FROM c ORDER BY discount_pct DESC, product_id LIMIT 100
"""

PRICE_BAND_DISTRIBUTION_SQL = f"""
WITH b AS (SELECT CASE WHEN isnan(price) THEN 'nan' WHEN price = 0 THEN 'zero'
    WHEN price < 100000 THEN 'under_100k' WHEN price < 200000 THEN '100k_200k'
    WHEN price < 500000 THEN '200k_500k' WHEN price < 1000000 THEN '500k_1m'
    ELSE '1m_plus' END AS band FROM ({LATEST_PRODUCT_STATE_SQL}))
SELECT band, count(*) AS products,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM b) AS share
FROM b GROUP BY band
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(rating_average * 2) / 2 AS DOUBLE) AS bucket, count(*) AS products
FROM ({LATEST_PRODUCT_STATE_SQL}) GROUP BY 1
"""

SPONSORED_SLOT_SHARE_SQL = """
WITH p AS (SELECT product_id, count(*) AS slots, count(DISTINCT object_name) AS batches
           FROM listings WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY slots DESC, product_id) AS INTEGER) AS rank,
  product_id, slots, CAST(slots AS DOUBLE) / (SELECT sum(slots) FROM p) AS share, batches
FROM p ORDER BY slots DESC, product_id LIMIT 50
"""

UNKNOWN_BRAND_SHARE_SQL = """
SELECT CAST(timezone('UTC', batch_ts) AS DATE) AS batch_date, count(*) AS rows,
  count(*) FILTER (WHERE brand_name IS NULL) AS missing_brand,
  CAST(count(*) FILTER (WHERE brand_name IS NULL) AS DOUBLE) / count(*) AS share
FROM listings WHERE product_id IS NOT NULL GROUP BY 1
"""


def brand_key_sql(col: str) -> str:
    """The brand key in DuckDB SQL (for brands that use plain spaces)."""
    k = f"lower(regexp_replace(trim(nfc_normalize({col})), '\\s+', ' ', 'g'))"
    return f"CASE WHEN {col} IS NULL OR {k} = '' THEN 'unknown' ELSE {k} END"


_CURRENT_WITH_BRAND_SQL = f"""
SELECT *, {brand_key_sql('brand_name')} AS brand_key FROM ({LATEST_PRODUCT_STATE_SQL})
"""

BRAND_SUMMARY_SQL = f"""
SELECT brand_key, count(*) AS products,
  avg(price) FILTER (WHERE price > 0 AND NOT isnan(price)) AS avg_price,
  avg(rating_average) AS avg_rating,
  CAST(sum(quantity_sold) AS BIGINT) AS total_sold,
  CAST(count(*) FILTER (WHERE available = 1) AS DOUBLE) / count(*) AS in_stock_share
FROM ({_CURRENT_WITH_BRAND_SQL}) GROUP BY brand_key
"""

TOP_SELLERS_PER_BRAND_SQL = f"""
SELECT brand_key, CAST(rank AS INTEGER) AS rank, product_id, quantity_sold, name
FROM (SELECT *, row_number() OVER (PARTITION BY brand_key
        ORDER BY quantity_sold DESC, product_id) AS rank
      FROM ({_CURRENT_WITH_BRAND_SQL}))
WHERE rank <= 10
"""

BRAND_DAILY_SUMMARY_SQL = f"""
SELECT {brand_key_sql('brand_name')} AS brand_key,
  CAST(timezone('UTC', batch_ts) AS DATE) AS batch_date,
  count(*) AS slots, count(DISTINCT product_id) AS products,
  avg(price) FILTER (WHERE price > 0 AND NOT isnan(price)) AS avg_price
FROM ({CLEANED_LISTINGS_SQL}) GROUP BY 1, 2
"""

BRAND_CANONICAL_MAP_SQL = f"""
WITH raw AS (SELECT brand_name AS raw_brand,
               count(*) FILTER (WHERE product_id IS NOT NULL) AS rows
             FROM listings GROUP BY brand_name),
k AS (SELECT raw_brand, {brand_key_sql('raw_brand')} AS brand_key,
        trim(nfc_normalize(raw_brand)) AS form, rows FROM raw),
f AS (SELECT brand_key, form, sum(rows) AS form_rows FROM k GROUP BY ALL),
d AS (SELECT brand_key, first(form ORDER BY form_rows DESC, form ASC) AS display
      FROM f GROUP BY brand_key)
SELECT raw_brand, brand_key,
  CASE WHEN brand_key = 'unknown' THEN 'Unknown' ELSE display END AS display_brand, rows
FROM k JOIN d USING (brand_key)
"""
