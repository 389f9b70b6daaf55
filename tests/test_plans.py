"""Physical plans: parse once, prune columns and partitions, reduce before
shuffles."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from listing_lake.operators import brands, current, feed, gold, page_products, responses
from listing_lake.operators.clean import clean_products
from listing_lake.plans import jobs
from listing_lake.sources import tables
from listing_lake.sources.history import read_history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_lines_are_parsed_once(spark, sf001):
    lines = tables.feed_lines(spark, sf001)
    bronze = feed.read_lines(lines.select("line"))
    silver = clean_products(bronze, "2025-07-01")
    assert _plan(silver).count("from_json(") == 1


def test_fact_reads_only_its_columns(spark, sf001, scratch):
    path = f"{scratch}/silver"
    clean_products(tables.listings(spark, sf001), "2025-07-01").write.parquet(path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(gold.fact_product(spark.read.parquet(path)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    for col in ("price", "original_price", "rating_average", "review_count", "quantity_sold", "available"):
        assert col in read
    for col in ("product_id", "name", "brand_name", "ingestion_date"):
        assert f"{col}:" not in read


def test_history_date_filter_prunes_partitions(spark, sf001, scratch):
    path = f"{scratch}/history"
    jobs.load_history(tables.listings(spark, sf001), path)
    one_day = read_history(spark, path).where(F.col("ingestion_date") == F.lit("2025-05-14").cast("date"))
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan
    assert one_day.select("object_name").distinct().count() == 1


def test_first_row_per_product_aggregates_before_shuffle(spark, sf001):
    plan = _plan(current.latest_product_state(tables.listings(spark, sf001)))
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(product_id")


def test_days_of_a_product_are_put_in_order_where_its_rows_meet(spark, sf001):
    plan = _plan(current.catalog_changes(tables.listings(spark, sf001)))
    exchange = re.search(r"Exchange hashpartitioning\(([^)]*)", plan[plan.index("Window"):])
    assert re.fullmatch(r"product_id#\d+, \d+", exchange[1])
    assert "partial_min" in plan[plan.index("Window"):plan.index(exchange[0])]


def test_rows_per_product_and_batch_are_shuffled_before_sorting(spark, sf001):
    pages, listings = tables.api_pages(spark, sf001), tables.listings(spark, sf001)
    plan = _plan(page_products.response_price_drift(pages, listings))
    below = re.split(r"Exchange hashpartitioning\(product_id#\d+, batch_ts#\d+", plan)
    assert len(below) == 2
    assert "Sort" not in below[1][:below[1].index("FileScan")]


def test_pages_are_compared_without_their_documents(spark, sf001):
    documents = responses.latest_documents(tables.api_pages(spark, sf001), ["fetched_at"])
    assert "variant" not in documents.schema.simpleString()


def test_products_are_sent_to_be_paired_and_not_their_pairs(spark, sf001):
    plan = _plan(page_products.products_listed_together(tables.api_pages(spark, sf001)))
    assert re.search(r"Exchange hashpartitioning\(rarer#\d+, \d+\), REPARTITION", plan)
    assert not re.search(r"Exchange hashpartitioning\((rarer|product_a)#\d+, [^)]*#", plan)


def test_top_k_per_brand_limits_before_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(brands.top_sellers_per_brand(tables.listings(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") == 2


def test_hot_product_over_many_partitions(spark):
    # Listings made up for the test: product "hot" holds a third of all rows.
    import datetime as dt

    base = dt.datetime(2025, 6, 1, 8, 0)
    rows = []
    for i in range(3000):
        pid = "hot" if i % 3 == 0 else f"p{i % 97}"
        ts = base + dt.timedelta(days=i % 30)
        rows.append((ts, f"o{i % 30:02d}", ts, i % 40 + 1, pid, "n", "b", float(i), float(i), 1, 4.0, i, i))
    listings = spark.createDataFrame(
        rows,
        "batch_ts timestamp, object_name string, landed_at timestamp, slot int, product_id string, "
        "name string, brand_name string, price double, original_price double, available int, "
        "rating_average double, review_count int, quantity_sold int",
    ).repartition(16)
    got = {r["product_id"]: r for r in current.latest_product_state(listings).collect()}
    hot = [r for r in rows if r[4] == "hot"]
    newest = max(r[0] for r in hot)
    best = min((r for r in hot if r[0] == newest), key=lambda r: (r[1], r[3], -r[11]))
    assert got["hot"]["price"] == best[7] and got["hot"]["slot"] == best[3]
    assert len(got) == 98
