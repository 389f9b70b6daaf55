"""Jobs that take the newest batch, file or crawl return nothing on empty tables."""

from __future__ import annotations

import pytest
from listing_lake.plans import runs
from listing_lake.sources import tables


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    from tests.conftest import data_dir

    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("api_pages", "feed_lines", "listings"):
        tables.read_table(spark, data_dir("sf0.001"), name).limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("run", [
    runs.run_build_dim_products, runs.run_build_fact_product, runs.run_read_bronze_batch, runs.run_daily_catalog_run,
    runs.run_bronze_to_silver, runs.run_crawl_to_bronze, runs.run_clean_listings, runs.run_product_segments,
    runs.run_sales_forecast_next_day, runs.run_salvage_feed_records, runs.run_response_price_drift, runs.run_products_listed_together,
    runs.run_product_retention_by_day, runs.run_sales_change_points, runs.run_compact_silver_history, runs.run_expire_table_versions,
], ids=lambda run: run.__name__)
def test_empty_result(spark, empty, run):
    assert run(spark, empty).count() == 0
