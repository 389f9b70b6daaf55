"""Sales estimated from sold counters: revenue, price response and gaps.

Listings carry a cumulative sold counter, not sales.  Its growth between two
crawl days is taken as units sold; a day's price is that of the product's
first row by the row order of ``operators.current``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.dates import utc_date
from listing_lake.operators.brands import brand_key_sql, with_brand_key
from listing_lake.operators.current import (
    CLEANED_LISTINGS_SQL,
    CURRENT_COLUMNS,
    LATEST_PRODUCT_STATE_SQL,
    ORDER_AFTER_BATCH_SQL,
    cleaned_rows,
    first_by,
    latest_product_state,
)
from listing_lake.operators.trends import DAILY_SALES_ESTIMATE_SQL, daily_sales_estimate

# Revenue classes per doubling: products of a class differ by about 1%.
CLASSES_PER_DOUBLING = 64


def _priced_sales(listings: DataFrame, priced_on: str) -> DataFrame:
    """Positive sales with the price of the day named by ``priced_on``; those
    without a usable price are left out."""
    rows = cleaned_rows(listings).select(*CURRENT_COLUMNS).withColumn(priced_on, utc_date(F.col("batch_ts")))
    prices = first_by(rows, ["product_id", priced_on], small_groups=True).select("product_id", priced_on, "price")
    return (
        daily_sales_estimate(listings).where(F.col("sold_since_prev") > 0)
        .join(prices, ["product_id", priced_on])
        .where((F.col("price") > 0) & ~F.isnan("price"))
    )


def revenue_pareto(listings: DataFrame) -> DataFrame:
    """Products ranked by estimated revenue, with running shares.

    Ranks and running sums are taken within narrow classes of revenue and
    shifted by the totals of all higher classes, so that no task sorts the
    whole catalog.
    """
    products = (
        _priced_sales(listings, "batch_date").groupBy("product_id")
        .agg(F.sum("sold_since_prev").alias("units"), F.sum(F.col("sold_since_prev") * F.col("price")).alias("revenue"))
        .withColumn("class", F.floor(F.log2("revenue") * CLASSES_PER_DOUBLING))
    )
    higher = Window.orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    classes = products.groupBy("class").agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_sum")).select(
        "class",
        F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_ranks"),
        F.coalesce(F.sum("_sum").over(higher), F.lit(0.0)).alias("_revenue"),
        F.sum("_sum").over(Window.orderBy(F.desc("class")).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    inside = Window.partitionBy("class").orderBy(F.desc("revenue"), "product_id")
    running = F.sum("revenue").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (
        products.withColumns({"_place": F.row_number().over(inside), "_running": running})
        .join(classes, "class")
        .select(
            (F.col("_ranks") + F.col("_place")).cast("bigint").alias("rank"),
            "product_id",
            "units",
            "revenue",
            (F.col("revenue") / F.col("_total")).alias("revenue_share"),
            ((F.col("_revenue") + F.col("_running")) / F.col("_total")).alias("cumulative_share"),
        )
    )


def price_elasticity_by_brand(listings: DataFrame) -> DataFrame:
    """Slope of log units per day on log price over the products of a brand
    whose price changed, each product measured against its own means."""
    units = F.log(F.col("sold_since_prev") / F.col("days_since_prev"))
    per_product = (
        _priced_sales(listings, "prev_date").withColumns({"_x": F.log("price"), "_y": units})
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop("_x", "_y").alias("xy"),
            F.var_pop("_x").alias("xx"),
            F.min("price").alias("_low"),
            F.max("price").alias("_high"),
        )
        .where(F.col("_low") < F.col("_high"))
    )
    brands = with_brand_key(latest_product_state(listings).select("product_id", "brand_name"))
    return per_product.join(brands, "product_id").groupBy("brand_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("n").alias("observations"),
        (F.sum(F.col("xy") * F.col("n")) / F.sum(F.col("xx") * F.col("n"))).alias("elasticity"),
    )


def fill_sold_count_gaps(listings: DataFrame) -> DataFrame:
    """An estimate for every batch time at which a product is listed without a
    sold counter: the line in time between its nearest known counters."""
    points = listings.where(F.col("product_id").isNotNull()).groupBy("product_id", "batch_ts").agg(
        F.max("quantity_sold").alias("sold")
    )
    known = F.when(F.col("sold").isNotNull(), F.struct("sold", F.unix_micros("batch_ts").alias("at")))
    # Both windows grow from their start; one that shrinks is recomputed per row.
    nearest = lambda order: F.last(known, ignorenulls=True).over(
        Window.partitionBy("product_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = points.withColumns({"_prev": nearest(F.asc("batch_ts")), "_next": nearest(F.desc("batch_ts"))}).where(
        F.col("sold").isNull()
    )
    before, after = F.col("_prev.sold").cast("double"), F.col("_next.sold").cast("double")
    passed = (F.unix_micros("batch_ts") - F.col("_prev.at")) / (F.col("_next.at") - F.col("_prev.at"))
    return gaps.select(
        "product_id",
        "batch_ts",
        F.col("_prev.sold").alias("prev_sold"),
        F.col("_next.sold").alias("next_sold"),
        F.coalesce(before + (after - before) * passed, before, after).alias("filled_sold"),
    )


# Reference SQL (DuckDB dialect) over a ``listings`` view.

_DAY_PRICES_SQL = f"""
SELECT product_id, day, price
FROM (SELECT *, CAST(timezone('UTC', batch_ts) AS DATE) AS day, row_number() OVER (
        PARTITION BY product_id, CAST(timezone('UTC', batch_ts) AS DATE)
        ORDER BY batch_ts DESC NULLS LAST, {ORDER_AFTER_BATCH_SQL}) AS rn
      FROM ({CLEANED_LISTINGS_SQL}))
WHERE rn = 1 AND price > 0 AND NOT isnan(price)
"""

REVENUE_PARETO_SQL = f"""
WITH p AS (
  SELECT s.product_id, CAST(sum(sold_since_prev) AS BIGINT) AS units, sum(sold_since_prev * price) AS revenue
  FROM ({DAILY_SALES_ESTIMATE_SQL}) s JOIN ({_DAY_PRICES_SQL}) d ON d.product_id = s.product_id AND d.day = s.batch_date
  WHERE sold_since_prev > 0 GROUP BY 1)
SELECT row_number() OVER w AS rank, product_id, units, revenue,
  revenue / sum(revenue) OVER () AS revenue_share,
  sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) / sum(revenue) OVER () AS cumulative_share
FROM p WINDOW w AS (ORDER BY revenue DESC, product_id)
"""

PRICE_ELASTICITY_BY_BRAND_SQL = f"""
WITH o AS (
  SELECT s.product_id, price, ln(price) AS x, ln(sold_since_prev / days_since_prev) AS y
  FROM ({DAILY_SALES_ESTIMATE_SQL}) s JOIN ({_DAY_PRICES_SQL}) d ON d.product_id = s.product_id AND d.day = s.prev_date
  WHERE sold_since_prev > 0),
c AS (
  SELECT product_id, x - avg(x) OVER w AS x, y - avg(y) OVER w AS y,
    min(price) OVER w < max(price) OVER w AS varies
  FROM o WINDOW w AS (PARTITION BY product_id)),
b AS (SELECT product_id, {brand_key_sql('brand_name')} AS brand_key FROM ({LATEST_PRODUCT_STATE_SQL}))
SELECT brand_key, count(DISTINCT product_id) AS products, count(*) AS observations,
  sum(x * y) / sum(x * x) AS elasticity
FROM c JOIN b USING (product_id) WHERE varies GROUP BY 1
"""

FILL_SOLD_COUNT_GAPS_SQL = """
WITH p AS (SELECT product_id, batch_ts, max(quantity_sold) AS sold FROM listings
           WHERE product_id IS NOT NULL GROUP BY ALL),
g AS (
  SELECT g.product_id, g.batch_ts,
    (SELECT max_by(k.sold, k.batch_ts) FROM p k WHERE k.product_id = g.product_id
       AND k.batch_ts < g.batch_ts AND k.sold IS NOT NULL) AS prev_sold,
    (SELECT min_by(k.sold, k.batch_ts) FROM p k WHERE k.product_id = g.product_id
       AND k.batch_ts > g.batch_ts AND k.sold IS NOT NULL) AS next_sold,
    (SELECT epoch_us(max(k.batch_ts)) FROM p k WHERE k.product_id = g.product_id
       AND k.batch_ts < g.batch_ts AND k.sold IS NOT NULL) AS a,
    (SELECT epoch_us(min(k.batch_ts)) FROM p k WHERE k.product_id = g.product_id
       AND k.batch_ts > g.batch_ts AND k.sold IS NOT NULL) AS b
  FROM p g WHERE g.sold IS NULL)
SELECT product_id, batch_ts, prev_sold, next_sold,
  coalesce(prev_sold + (next_sold - prev_sold) * ((epoch_us(batch_ts) - a) / (b - a)),
           prev_sold, next_sold) AS filled_sold
FROM g
"""
