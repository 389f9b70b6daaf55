"""Keyed gold tables and the yield of crawled pages against plain Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from listing_lake.operators.current import latest_product_state
from listing_lake.operators.responses import extract_records, latest_response_per_page
from listing_lake.plans import runs
from listing_lake.sources import tables


def test_keyed_gold(spark, sf001):
    listings = tables.listings(spark, sf001)
    rows = runs.run_build_keyed_gold(spark, sf001).collect()
    keys = {(r["product_id"], r["batch_date"]) for r in rows}
    wanted = listings.where("product_id IS NOT NULL").select("product_id", F.to_date("batch_ts")).distinct().collect()
    assert len(keys) == len(rows) and keys == {tuple(r) for r in wanted}
    newest = {}
    for r in sorted(rows, key=lambda r: r["batch_date"]):
        newest[r["product_id"]] = r
    for r in latest_product_state(listings).collect():
        fact = newest[r["product_id"]]
        assert all(str(fact[c]) == str(r[c]) for c in ("name", "brand_name", "price", "review_count", "available"))


def test_crawl_yield(spark, sf001):
    pages = tables.api_pages(spark, sf001)
    products = {}
    for r in extract_records(pages).where("product_id IS NOT NULL").collect():
        products.setdefault(r["fetch_id"], set()).add(r["product_id"])
    starts = {r[0]: r[1] for r in pages.groupBy("crawl_id").agg(F.min("fetched_at")).collect()}
    chosen = sorted(latest_response_per_page(pages).collect(), key=lambda r: (starts[r["crawl_id"]], r["crawl_id"], r["page"]))
    seen, expected = set(), {}
    for r in chosen:
        own = products.get(r["fetch_id"], set())
        expected[r["crawl_id"], r["page"]] = (len(own), len(own - seen))
        seen |= own
    found = runs.run_crawl_yield_by_page(spark, sf001).collect()
    assert {(r["crawl_id"], r["page"]): (r["products"], r["new_products"]) for r in found} == expected
    assert len(found) == len(expected)
