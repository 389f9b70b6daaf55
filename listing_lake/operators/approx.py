"""Approximate answers with stated error, for reports that must stay cheap
at any scale.

* Distinct products per day: a theta sketch per day.  It is exact while a
  day has fewer distinct ids than its nominal size, and its relative
  standard error beyond that is about ``1 / sqrt(2 ** lg_nom_entries)``.
* Price quantiles per brand: ``percentile_approx`` with a rank error of
  ``1 / accuracy`` of the brand's row count.
* Heavy products: exact counts, since partial counts per task are as cheap.
* Stratified sample: each row is kept when a seeded hash of the row falls
  below the fraction, so a seed always selects the same rows whatever the
  partitioning; a brand with no kept row keeps its row of smallest hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.dates import utc_date
from listing_lake.functions.schemas import LISTINGS_SCHEMA
from listing_lake.operators.brands import with_brand_key
from listing_lake.operators.current import latest_product_state


def approx_distinct_products_by_day(listings: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct listed products per crawl day."""
    rows = listings.where(F.col("product_id").isNotNull())
    sketch = F.theta_sketch_agg(F.col("product_id"), lg_nom_entries)
    per_day = rows.groupBy(utc_date(F.col("batch_ts")).alias("batch_date")).agg(
        sketch.alias("_sketch")
    )
    return per_day.select(
        "batch_date", F.theta_sketch_estimate("_sketch").cast("bigint").alias("approx_products")
    )


def approx_price_quantiles_by_brand(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile current selling price per brand."""
    cur = with_brand_key(latest_product_state(listings).where((F.col("price") > 0) & ~F.isnan("price")))
    q = F.percentile_approx(F.col("price"), [0.5, 0.9], accuracy)
    agg = cur.groupBy("brand_key").agg(
        F.count(F.lit(1)).alias("products"), q.alias("_q")
    )
    return agg.select("brand_key", "products", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_products(listings: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding more than ``share`` of all listed result slots, with
    their slot counts.  A plain grouped count sends one row per product and
    task, so the counts are exact."""
    counts = listings.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("approx_slots")
    )
    total = listings.agg(F.count("product_id")).scalar()
    return counts.where(F.col("approx_slots") > F.lit(share) * total)


def _unit_hash(seed: int, cols: list[str]):
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


SAMPLE_COLUMNS = ["brand_key", "object_name", "slot", "product_id", "name", "price"]


def stratified_sample_by_brand(listings: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the listed rows of each
    brand, with at least one row per brand."""
    cols = LISTINGS_SCHEMA.fieldNames()
    rows = with_brand_key(listings.where(F.col("product_id").isNotNull()).select(*cols))
    rows = rows.withColumn("_u", _unit_hash(seed, cols))
    kept = rows.where(F.col("_u") < fraction)
    best = F.min(F.struct("_u", *[F.col(c) for c in SAMPLE_COLUMNS if c != "brand_key"]))
    per_brand = rows.groupBy("brand_key").agg(
        F.count_if(F.col("_u") < fraction).alias("_kept"), best.alias("_b")
    )
    fallback = per_brand.where(F.col("_kept") == 0).select(
        "brand_key", *[F.col("_b")[c].alias(c) for c in SAMPLE_COLUMNS if c != "brand_key"]
    )
    return kept.select(*SAMPLE_COLUMNS).unionByName(fallback.select(*SAMPLE_COLUMNS))
