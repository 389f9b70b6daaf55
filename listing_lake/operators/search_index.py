"""Ranked search over current products from a stored index of title words.

The index has one row per product and word, sorted into buckets by word, and the
titles with their lengths.  A search reads only the buckets of its words.  A rare
word counts for more than a common one, and repeating a word or writing a long
title brings little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.text import folded_tokens
from listing_lake.operators.current import latest_product_state

WORDS_SCHEMA = "word string, product_id string, length int, times long, bucket int"
BUCKETS = 64
# How fast repeated words stop counting, and how far length is made up for.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def _bucket(word: str):
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int").alias("bucket")


def build_index(listings: DataFrame, path: str) -> None:
    """Stores the title words of every current product under ``path``."""
    spark = listings.sparkSession
    latest_product_state(listings).select(
        "product_id", "name", folded_tokens(F.col("name")).alias("words")
    ).withColumn("length", F.size("words")).write.parquet(f"{path}/titles")
    words = spark.read.parquet(f"{path}/titles").select("product_id", "length", F.explode("words").alias("word"))
    counted = words.groupBy("word", "product_id", "length").agg(F.count(F.lit(1)).alias("times"))
    # A common word may fill a bucket; the hint splits it over tasks.
    counted.withColumn("bucket", _bucket("word")).hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "word"
    ).write.partitionBy("bucket").parquet(f"{path}/words")


def search(spark: SparkSession, path: str, text: str, k: int = 40) -> DataFrame:
    """The ``k`` products whose titles match ``text`` best, ranked from 1.
    Case, diacritics, order and repetition of its words do not matter."""
    titles = spark.read.parquet(f"{path}/titles")
    asked = spark.range(1).select(F.explode(F.array_distinct(folded_tokens(F.lit(text)))).alias("word"))
    wanted = [(row["word"], row["bucket"]) for row in asked.select("word", _bucket("word")).collect()]
    found = spark.read.schema(WORDS_SCHEMA).parquet(f"{path}/words").where(
        F.col("bucket").isin([b for _, b in wanted]) & F.col("word").isin([w for w, _ in wanted])
    )
    size = titles.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("length")).first()
    total, mean_length = F.lit(size["n"]), F.lit(size["length"])
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (total - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean_length)
    part = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
    best = found.join(F.broadcast(holding), "word").groupBy("product_id").agg(
        F.round(F.sum(part), 6).alias("score")
    ).orderBy(F.desc("score"), "product_id").limit(k)
    order = F.struct((-F.col("score")).alias("score"), F.col("product_id").alias("product_id"))
    # The k rows fit one row, which numbers them without a further sort.
    ranked = best.agg(F.sort_array(F.collect_list(order)).alias("best")).select(F.posexplode("best").alias("place", "hit")).select(
        (F.col("place") + 1).alias("rank"), F.col("hit.product_id").alias("product_id"), (-F.col("hit.score")).alias("score")
    )
    return titles.join(F.broadcast(ranked), "product_id").select("rank", "product_id", "name", "score")
