"""How many products of one crawl day are still listed on later days.

A day is stored as a sketch of its product ids, of bounded size.  Days are
compared from the sketches alone, and a late batch is added to the sketch of its
own day.  A sketch of 2**14 ids is exact below that number; beyond it the counts
differ by about one percent of the products of both days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.dates import utc_date

SKETCH_BITS = 14
SCHEMA = "sketch binary, day date"


def store_day_sketches(listings: DataFrame, path: str) -> None:
    """Adds the products of ``listings`` to the stored sketches of their days.
    Other days stay as they are, and repeating a load changes nothing."""
    spark = listings.sparkSession
    found = listings.where(F.col("product_id").isNotNull()).groupBy(utc_date(F.col("batch_ts")).alias("day")).agg(
        # Sketches skip empty texts, but an empty id is an id.
        F.theta_sketch_agg(F.concat(F.lit("p"), "product_id"), SKETCH_BITS).alias("sketch")
    ).select("sketch", "day").checkpoint()
    spark.createDataFrame([], SCHEMA).write.mode("append").parquet(path)
    stored = read_day_sketches(spark, path).join(found.select("day"), "day", "left_semi").select("sketch", "day")
    merged = found.union(stored).groupBy("day").agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch")).checkpoint()
    merged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_day_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def product_retention_by_day(sketches: DataFrame) -> DataFrame:
    """Per pair of days the estimated products of the earlier one, and how
    many of them the later one lists.  There is one sketch per calendar day."""
    earlier = sketches.select(F.col("day").alias("from_date"), F.col("sketch").alias("_from"))
    later = sketches.select(F.col("day").alias("to_date"), F.col("sketch").alias("_to"))
    return earlier.join(later, F.col("from_date") < F.col("to_date")).select(
        "from_date", "to_date", F.theta_sketch_estimate("_from").alias("approx_products"),
        F.theta_sketch_estimate(F.theta_intersection("_from", "_to")).alias("approx_retained"),
    )


# Exact counts (DuckDB dialect) over a ``listings`` view.
PRODUCT_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', batch_ts) AS DATE) AS day, product_id FROM listings
           WHERE product_id IS NOT NULL),
n AS (SELECT day, count(*) AS n FROM d GROUP BY day),
kept AS (SELECT a.day AS from_date, b.day AS to_date, count(*) AS kept
         FROM d a JOIN d b ON a.product_id = b.product_id AND a.day < b.day GROUP BY ALL)
SELECT a.day AS from_date, b.day AS to_date, a.n AS products, coalesce(k.kept, 0) AS retained, b.n AS later_products
FROM n a JOIN n b ON a.day < b.day LEFT JOIN kept k ON k.from_date = a.day AND k.to_date = b.day
"""
