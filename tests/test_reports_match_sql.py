"""Reports equal their reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import pytest

from listing_lake.operators import (
    batches, brands, current, discounts, drift, page_products, quality, responses, restatements, sales, trends,
)
from listing_lake.plans import runs
from tests.compare import assert_same_rows

CASES = {
    "clean_listings": (runs.run_clean_listings, runs.CLEAN_LISTINGS_SQL),
    "build_dim_products": (runs.run_build_dim_products, runs.DIM_PRODUCTS_OF_NEWEST_BATCH_SQL),
    "build_fact_product": (runs.run_build_fact_product, runs.FACT_PRODUCT_OF_NEWEST_BATCH_SQL),
    "silver_daily_history": (runs.run_silver_daily_history, runs.SILVER_DAILY_HISTORY_SQL),
    "quality_gate": (runs.run_quality_gate, quality.QUALITY_REPORT_BY_OBJECT_SQL),
    "batch_profile": (runs.run_batch_profile, batches.BATCH_PROFILE_SQL),
    "price_consistency_flags": (runs.run_price_consistency_flags, batches.PRICE_CONSISTENCY_FLAGS_SQL),
    "late_batch_report": (runs.run_late_batch_report, batches.LATE_BATCH_REPORT_SQL),
    "availability_by_batch": (runs.run_availability_by_batch, batches.AVAILABILITY_BY_BATCH_SQL),
    "duplicate_record_report": (runs.run_duplicate_record_report, batches.DUPLICATE_RECORD_REPORT_SQL),
    "dedup_batch_records": (runs.run_dedup_batch_records, batches.DEDUP_BATCH_RECORDS_SQL),
    "latest_product_state": (runs.run_latest_product_state, current.LATEST_PRODUCT_STATE_SQL),
    "new_product_launches": (runs.run_new_product_launches, current.NEW_PRODUCT_LAUNCHES_SQL),
    "daily_sales_estimate": (runs.run_daily_sales_estimate, trends.DAILY_SALES_ESTIMATE_SQL),
    "slot_movement": (runs.run_slot_movement, trends.SLOT_MOVEMENT_SQL),
    "product_churn_by_day": (runs.run_product_churn_by_day, trends.PRODUCT_CHURN_BY_DAY_SQL),
    "stockout_streaks": (runs.run_stockout_streaks, trends.STOCKOUT_STREAKS_SQL),
    "review_velocity": (runs.run_review_velocity, trends.REVIEW_VELOCITY_SQL),
    "price_change_events": (runs.run_price_change_events, trends.PRICE_CHANGE_EVENTS_SQL),
    "top_rated_products": (runs.run_top_rated_products, brands.TOP_RATED_PRODUCTS_SQL),
    "discount_leaders": (runs.run_discount_leaders, brands.DISCOUNT_LEADERS_SQL),
    "price_band_distribution": (runs.run_price_band_distribution, brands.PRICE_BAND_DISTRIBUTION_SQL),
    "rating_distribution": (runs.run_rating_distribution, brands.RATING_DISTRIBUTION_SQL),
    "sponsored_slot_share": (runs.run_sponsored_slot_share, brands.SPONSORED_SLOT_SHARE_SQL),
    "unknown_brand_share": (runs.run_unknown_brand_share, brands.UNKNOWN_BRAND_SHARE_SQL),
    "price_history_scd2": (runs.run_price_history_scd2, trends.PRICE_HISTORY_SCD2_SQL),
    "brand_price_index": (runs.run_brand_price_index, trends.BRAND_PRICE_INDEX_SQL),
    "weekly_brand_sales_trend": (runs.run_weekly_brand_sales_trend, trends.WEEKLY_BRAND_SALES_TREND_SQL),
    "brand_summary": (runs.run_brand_summary, brands.BRAND_SUMMARY_SQL),
    "top_sellers_per_brand": (runs.run_top_sellers_per_brand, brands.TOP_SELLERS_PER_BRAND_SQL),
    "brand_daily_summary": (runs.run_brand_daily_summary, brands.BRAND_DAILY_SUMMARY_SQL),
    "brand_canonical_map": (runs.run_brand_canonical_map, brands.BRAND_CANONICAL_MAP_SQL),
    "parse_response_pages": (runs.run_parse_response_pages, responses.PARSE_RESPONSE_PAGES_SQL),
    "page_count_per_response": (runs.run_page_count_per_response, responses.PAGE_COUNT_PER_RESPONSE_SQL),
    "next_page_requests": (runs.run_next_page_requests, runs.NEXT_PAGE_REQUESTS_SQL),
    "latest_response_per_page": (runs.run_latest_response_per_page, responses.LATEST_RESPONSE_PER_PAGE_SQL),
    "fetch_status_summary": (runs.run_fetch_status_summary, responses.FETCH_STATUS_SUMMARY_SQL),
    "crawl_completeness": (runs.run_crawl_completeness, responses.CRAWL_COMPLETENESS_SQL),
    "extract_listing_records": (runs.run_extract_listing_records, responses.EXTRACT_LISTING_RECORDS_SQL),
    "extract_records_literal_keys": (
        runs.run_extract_records_literal_keys, responses.EXTRACT_RECORDS_LITERAL_KEYS_SQL),
    "search_term_summary": (runs.run_search_term_summary, responses.SEARCH_TERM_SUMMARY_SQL),
    "brand_share_of_search": (runs.run_brand_share_of_search, responses.BRAND_SHARE_OF_SEARCH_SQL),
    "repair_rule_trend": (runs.run_repair_rule_trend, batches.REPAIR_RULE_TREND_SQL),
    "crawl_latency_report": (runs.run_crawl_latency_report, responses.CRAWL_LATENCY_REPORT_SQL),
    "price_drop_digest": (runs.run_price_drop_digest, trends.PRICE_DROP_DIGEST_SQL),
    "listing_gap_report": (runs.run_listing_gap_report, trends.LISTING_GAP_REPORT_SQL),
    "catalog_change_feed": (runs.run_catalog_change_feed, current.CATALOG_CHANGES_SQL),
    "revenue_pareto": (runs.run_revenue_pareto, sales.REVENUE_PARETO_SQL),
    "price_elasticity_by_brand": (runs.run_price_elasticity_by_brand, sales.PRICE_ELASTICITY_BY_BRAND_SQL),
    "fill_sold_count_gaps": (runs.run_fill_sold_count_gaps, sales.FILL_SOLD_COUNT_GAPS_SQL),
    "response_price_drift": (runs.run_response_price_drift, page_products.RESPONSE_PRICE_DRIFT_SQL),
    "products_listed_together": (runs.run_products_listed_together, page_products.PRODUCTS_LISTED_TOGETHER_SQL),
    "batch_value_drift": (runs.run_batch_value_drift, drift.BATCH_VALUE_DRIFT_SQL),
    "real_discounts": (runs.run_real_discounts, discounts.REAL_DISCOUNTS_SQL),
    "weekly_sales_restatements": (
        runs.run_weekly_sales_restatements, restatements.WEEKLY_SALES_RESTATEMENTS_SQL),
    "merge_current_catalog": (runs.run_merge_current_catalog, current.CURRENT_CATALOG_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_dir

    run, sql = CASES[name]
    root = data_dir(scale)
    assert_same_rows(run(spark, root), root, sql)
