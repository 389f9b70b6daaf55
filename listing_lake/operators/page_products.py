"""What result pages tell about products: prices against the batches, and
products that are listed together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.dates import utc_date
from listing_lake.operators.current import (
    CLEANED_LISTINGS_SQL, ORDER_AFTER_BATCH, ORDER_AFTER_BATCH_SQL, cleaned_rows, first_by,
)
from listing_lake.operators.responses import (
    EXTRACT_LISTING_RECORDS_SQL, LATEST_RESPONSE_PER_PAGE_SQL, document_items, fields, latest_documents,
)


def _valid(price: str) -> Column:
    return (F.col(price) > 0) & ~F.isnan(price)


def _day(time: str) -> Column:
    return F.unix_date(utc_date(F.col(time))).alias("day")


def _batch_prices(listings: DataFrame) -> DataFrame:
    """One price per product and crawl time."""
    rows = cleaned_rows(listings).where(_valid("price"))
    return first_by(rows, ["product_id", "batch_ts"], ORDER_AFTER_BATCH, small_groups=True).select("product_id", "batch_ts", "price")


def response_price_drift(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Every crawled price with the batch price that held when it was fetched.

    A product's prices are gathered per day on which it was crawled: the last one
    before that day and those of the day.  A crawled price picks from that short
    list, so a product on every page is joined by day and not gathered in one task.
    The days asked for are put among the prices, which one sort by day then serves.
    """
    documents = latest_documents(pages.withColumn("_fetch", F.col("fetch_id")), ["_fetch", "fetched_at"], fields("product_id", "price"))
    crawled = document_items(documents, ["_fetch", "fetched_at"]).where(F.col("product_id").isNotNull() & _valid("price")).select(
        F.col("_fetch").alias("fetch_id"), F.col("_place").cast("int").alias("item_index"), "product_id", "price", "fetched_at", _day("fetched_at")
    )
    prices = _batch_prices(listings).select(
        "product_id", _day("batch_ts"), F.struct("batch_ts", F.col("price").alias("batch_price")).alias("point")
    )
    asked = crawled.select("product_id", "day").distinct()
    earlier = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    known = prices.unionByName(asked, allowMissingColumns=True).repartition("product_id").select(
        "product_id", "day", "point", F.max("point").over(earlier).alias("before"),
        F.collect_list("point").over(Window.partitionBy("product_id", "day")).alias("points"),
    ).where(F.col("point").isNull()).select(
        "product_id", "day", F.array_compact(F.concat(F.array("before"), F.sort_array("points"))).alias("points")
    )
    return crawled.join(known, ["product_id", "day"]).withColumn("held", F.when(F.size("points") > 0, F.try_element_at(
        F.filter("points", lambda point: point["batch_ts"] <= F.col("fetched_at")), F.lit(-1)))).select(
        "fetch_id", "item_index", "product_id", "price", "held.batch_ts", "held.batch_price",
        (F.lit(100.0) * (F.col("price") - F.col("held.batch_price")) / F.col("held.batch_price")).alias("drift_pct"),
    )


def products_listed_together(pages: DataFrame, least: int = 3) -> DataFrame:
    """Pairs of products that share at least ``least`` result pages, with how
    much more often they meet than by chance.

    Products on fewer pages can't be in such a pair and are left out before
    pairing.  A page sends each of its products once, with those to pair it with,
    and every pair is counted where its rarer product is: one that is on every
    page has no more common ones to be paired with.
    """
    found = document_items(latest_documents(pages, [], fields("product_id")), ["crawl_id", "page"]).drop("_place")
    listed = found.where(F.col("product_id").isNotNull()).distinct()
    number = listed.select("crawl_id", "page").distinct().agg(F.count(F.lit(1)).alias("_all"))
    counts = listed.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    kept = listed.join(counts, "product_id").groupBy("crawl_id", "page").agg(
        F.sort_array(F.collect_list(F.struct("n", "product_id"))).alias("products")
    )
    commoner = F.slice("products.product_id", F.col("place") + 2, F.size("products"))
    rarer = kept.select("products", F.posexplode("products").alias("place", "rarer")).select(
        F.col("rarer.product_id").alias("rarer"), F.col("rarer.n").alias("_rarer"), commoner.alias("commoner"))
    # Each row grows into many pairs, so small partitions are not to be merged.
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (
        rarer.repartition(partitions, "rarer").select("rarer", "_rarer", F.explode("commoner").alias("commoner"))
        .groupBy("rarer", "_rarer", "commoner").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least)
    )
    other = counts.select(F.col("product_id").alias("commoner"), F.col("n").alias("_commoner"))
    return met.join(other, "commoner").crossJoin(number).select(
        F.least("rarer", "commoner").alias("product_a"), F.greatest("rarer", "commoner").alias("product_b"), "pages",
        (F.col("pages") * F.col("_all") / (F.col("_rarer") * F.col("_commoner"))).alias("lift"),
    )


# Reference SQL (DuckDB dialect) over views named after the tables.

RESPONSE_PRICE_DRIFT_SQL = f"""
WITH crawled AS (SELECT r.fetch_id, r.item_index, r.product_id, r.price, c.fetched_at
                 FROM ({EXTRACT_LISTING_RECORDS_SQL}) r JOIN ({LATEST_RESPONSE_PER_PAGE_SQL}) c USING (fetch_id)
                 WHERE r.product_id IS NOT NULL AND r.price > 0 AND NOT isnan(r.price)),
ranked AS (SELECT product_id, batch_ts, price, row_number() OVER (PARTITION BY product_id, batch_ts ORDER BY
             {ORDER_AFTER_BATCH_SQL}) AS place
           FROM ({CLEANED_LISTINGS_SQL}) WHERE price > 0 AND NOT isnan(price)),
points AS (SELECT product_id, batch_ts, price AS batch_price FROM ranked WHERE place = 1)
SELECT c.fetch_id, c.item_index, c.product_id, c.price, p.batch_ts, p.batch_price,
  100.0 * (c.price - p.batch_price) / p.batch_price AS drift_pct
FROM crawled c ASOF LEFT JOIN points p ON c.product_id = p.product_id AND c.fetched_at >= p.batch_ts
"""

PRODUCTS_LISTED_TOGETHER_SQL = f"""
WITH listed AS (SELECT DISTINCT fetch_id, product_id FROM ({EXTRACT_LISTING_RECORDS_SQL}) JOIN ({LATEST_RESPONSE_PER_PAGE_SQL}) USING (fetch_id)
                WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM listed GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pages
          FROM listed a JOIN listed b ON a.fetch_id = b.fetch_id AND a.product_id < b.product_id
          GROUP BY ALL HAVING count(*) >= 3)
SELECT p.product_a, p.product_b, p.pages,
  p.pages * (SELECT count(DISTINCT fetch_id) FROM listed) / (a.n * b.n) AS lift
FROM pairs p JOIN n a ON a.product_id = p.product_a JOIN n b ON b.product_id = p.product_b
"""
