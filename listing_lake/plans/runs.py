"""Runnable reports and jobs over a folder of stored tables.

Every function here takes a session and the folder that holds
``api_pages``, ``feed_lines`` and ``listings`` and returns a DataFrame.
Jobs that need a parameter (a crawl, a landed file, a date) pick the newest
one in the data by default, so that a run is reproducible; pass the
parameter explicitly for a scheduled run.  Jobs that write tables write
under a new folder of the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.dates import utc_date
from listing_lake.functions.schemas import BRONZE_SCHEMA, LITERAL_FIELD_MAP
from listing_lake.operators.current import CLEANED_LISTINGS_SQL
from listing_lake.operators.responses import PAGE_COUNTS_SQL
from listing_lake.operators import (
    approx,
    batches,
    brands,
    change_points,
    clean,
    current,
    discounts,
    drift,
    feed,
    gold,
    identity,
    models,
    page_products,
    quality,
    responses,
    restatements,
    retention,
    rivals,
    sales,
    salvage,
    search_index,
    titles,
    trends,
    unified,
)
from listing_lake.plans import jobs
from listing_lake.session import work_dir
from listing_lake.sources import catalog, history_table, tables, versions
from listing_lake.sources.bronze import read_bronze
from listing_lake.sources.history import read_history

# The search API's paging address; the page number is appended verbatim.
SEARCH_URL_PREFIX = "https://search.example.invalid/listings?term=gi%C3%A0y%20da&page="

# ---------------------------------------------------------------------------
# Default parameters, read from the data.  An empty table has no newest object,
# which then has no name, and dates from the day the calendar starts.

NOTHING = ("", dt.date(1970, 1, 1))


def newest_crawl(pages: DataFrame) -> str:
    """The crawl that started last (crawl ids begin with their start time)."""
    return pages.agg(F.max("crawl_id")).first()[0] or NOTHING[0]


def newest_feed_object(lines: DataFrame) -> str:
    """The feed file that landed last."""
    return newest_feed_object_and_date(lines)[0]


def newest_feed_object_and_date(lines: DataFrame) -> tuple[str, dt.date]:
    """The feed file that landed last and the UTC date it landed, in one
    aggregation."""
    newest = F.max(F.struct("landed_at", "object_name", utc_date(F.col("landed_at")).alias("day")))
    row = lines.agg(newest).first()[0]
    return (row["object_name"], row["day"]) if row else NOTHING


def newest_listings_object(listings: DataFrame) -> str:
    """The batch with the newest crawl time."""
    return newest_listings_object_and_date(listings)[0]


def newest_listings_object_and_date(listings: DataFrame) -> tuple[str, dt.date]:
    """The batch with the newest crawl time and the UTC date it landed, in
    one aggregation."""
    newest = F.max(
        F.struct("batch_ts", "object_name", utc_date(F.col("landed_at")).alias("day"))
    )
    row = listings.agg(newest).first()[0]
    return (row["object_name"], row["day"]) if row else NOTHING


def landing_date(df: DataFrame, column: str) -> dt.date:
    """UTC date of the newest value of a time column: the day the data was
    there to process."""
    return df.agg(F.max(utc_date(F.col(column)))).first()[0] or NOTHING[1]


def _one_object(listings: DataFrame, object_name: str) -> DataFrame:
    return listings.where(F.col("object_name") == F.lit(object_name))


# ---------------------------------------------------------------------------
# Extraction from stored responses.


def run_parse_response_pages(spark: SparkSession, root: str) -> DataFrame:
    return responses.parse_response_pages(tables.api_pages(spark, root))


def run_extract_listing_records(spark: SparkSession, root: str) -> DataFrame:
    return responses.extract_records(tables.api_pages(spark, root))


def run_extract_records_literal_keys(spark: SparkSession, root: str) -> DataFrame:
    return responses.extract_records(tables.api_pages(spark, root), LITERAL_FIELD_MAP)


def run_page_count_per_response(spark: SparkSession, root: str) -> DataFrame:
    return responses.page_counts(tables.api_pages(spark, root)).drop("crawl_id")


def run_next_page_requests(spark: SparkSession, root: str) -> DataFrame:
    return responses.next_page_requests(tables.api_pages(spark, root), SEARCH_URL_PREFIX)


def run_crawl_completeness(spark: SparkSession, root: str) -> DataFrame:
    return responses.crawl_completeness(tables.api_pages(spark, root))


def run_latest_response_per_page(spark: SparkSession, root: str) -> DataFrame:
    return responses.latest_response_per_page(tables.api_pages(spark, root))


def run_fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return responses.fetch_status_summary(tables.api_pages(spark, root))


def run_response_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return responses.response_key_profile(tables.api_pages(spark, root))


def run_search_term_summary(spark: SparkSession, root: str) -> DataFrame:
    return responses.search_term_summary(tables.api_pages(spark, root))


def run_brand_share_of_search(spark: SparkSession, root: str) -> DataFrame:
    return responses.brand_share_of_search(tables.api_pages(spark, root))


# ---------------------------------------------------------------------------
# Bronze feed files.


def run_read_bronze_batch(spark: SparkSession, root: str) -> DataFrame:
    lines = tables.feed_lines(spark, root)
    return feed.read_bronze_batch(lines, newest_feed_object(lines))


def run_compact_silver_history(spark: SparkSession, root: str) -> DataFrame:
    """Loads every batch into a silver history and compacts that; returns the
    rows and files of each date."""
    listings, name = tables.listings(spark, root), f"{catalog.SILVER}.products_history"
    catalog.create_namespaces(spark, [catalog.SILVER], f"{work_dir(spark, 'lake')}/warehouse")
    history_table.create_history(spark, name)
    history_table.load_objects(current.cleaned_rows(listings), listings, name)
    history_table.compact(spark, name)
    return history_table.stored_dates(spark, name)


def run_expire_table_versions(spark: SparkSession, root: str) -> DataFrame:
    """Publishes one version of silver per landing date and drops old ones."""
    listings, name = tables.listings(spark, root), f"{catalog.SILVER}.dated_products"
    catalog.create_namespaces(spark, [catalog.SILVER], f"{work_dir(spark, 'lake')}/warehouse")
    landed = utc_date(F.col("landed_at"))
    rows = clean.clean_products(listings, landed, keep=("landed_at",)).withColumn(versions.DATE, landed).drop("landed_at")
    dates = [row[0] for row in listings.select(landed).distinct().collect()]
    versions.publish_versions(rows, dates, name)
    return versions.expire_versions(spark, name)


def run_salvage_feed_records(spark: SparkSession, root: str) -> DataFrame:
    return salvage.salvage_records(tables.feed_lines(spark, root))


def run_feed_framing_audit(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_framing_audit(tables.feed_lines(spark, root))


def run_type_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    return feed.type_mismatch_audit(tables.feed_lines(spark, root))


def run_quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantine table beside the bronze read and returns it."""
    out = work_dir(spark, "quarantine")
    feed.quarantine_bad_lines(tables.feed_lines(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Silver and gold.


def run_clean_listings(spark: SparkSession, root: str) -> DataFrame:
    listings = tables.listings(spark, root)
    return clean.clean_listings(listings, landing_date(listings, "landed_at"))


def run_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(tables.listings(spark, root), by=["object_name"])


def _silver_of_newest_batch(spark: SparkSession, root: str) -> DataFrame:
    listings = tables.listings(spark, root)
    obj, landed = newest_listings_object_and_date(listings)
    return clean.clean_products(_one_object(listings, obj), landed)


def run_build_dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of gold.dim_products from the newest batch's silver."""
    silver = _silver_of_newest_batch(spark, root)
    catalog.create_namespaces(spark, [catalog.GOLD], f"{work_dir(spark, 'lake')}/warehouse")
    version = catalog.replace_table(gold.dim_products(silver), f"{catalog.GOLD}.dim_products")
    return spark.table(version)


def run_build_fact_product(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of gold.fact_product from the newest batch's silver."""
    silver = _silver_of_newest_batch(spark, root)
    catalog.create_namespaces(spark, [catalog.GOLD], f"{work_dir(spark, 'lake')}/warehouse")
    version = catalog.replace_table(gold.fact_product(silver), f"{catalog.GOLD}.fact_product")
    return spark.table(version)


def run_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Loads the newest landed feed file into silver and returns silver."""
    lines = tables.feed_lines(spark, root)
    obj, landed = newest_feed_object_and_date(lines)
    one = lines.where(F.col("object_name") == F.lit(obj))
    bronze = feed.read_lines(one.select("line"))
    catalog.create_namespaces(
        spark, [catalog.SILVER], f"{work_dir(spark, 'lake')}/warehouse"
    )
    load = jobs.bronze_to_silver(spark, bronze, landed)
    return spark.table(load.version)


def _crawl_defaults(pages: DataFrame) -> tuple[str, dt.datetime, dt.date]:
    """The newest crawl with its last fetch time and date in UTC, whatever the
    time zones of the session and of this machine."""
    crawl = newest_crawl(pages)
    seconds = pages.where(F.col("crawl_id") == F.lit(crawl)).agg(F.unix_seconds(F.max("fetched_at"))).first()[0]
    last = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds or 0)
    return crawl, last, last.date()


def run_crawl_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Lands the newest crawl as a bronze batch and reads it back."""
    pages = tables.api_pages(spark, root)
    crawl, batch_ts, _ = _crawl_defaults(pages)
    landed = jobs.crawl_to_bronze(pages, crawl, f"{work_dir(spark, 'lake')}/bronze", batch_ts)
    return read_bronze(spark, landed.path).select(*BRONZE_SCHEMA.fieldNames())


def run_daily_catalog_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily chain for the newest crawl; returns gold dim_products."""
    pages = tables.api_pages(spark, root)
    crawl, batch_ts, as_of = _crawl_defaults(pages)
    run = jobs.daily_catalog_run(
        spark, pages, crawl, work_dir(spark, "lake"), as_of=as_of, batch_ts=batch_ts
    )
    return spark.table(run.gold["dim_products"])


def run_silver_daily_history(spark: SparkSession, root: str) -> DataFrame:
    path = f"{work_dir(spark, 'history')}/silver_history"
    jobs.load_history(tables.listings(spark, root), path)
    return read_history(spark, path)


def run_backfill_silver_history(spark: SparkSession, root: str) -> DataFrame:
    """Backfills the whole span of crawl dates into a fresh history."""
    listings = tables.listings(spark, root)
    d = utc_date(F.col("batch_ts"))
    first, last = listings.agg(F.min(d), F.max(d)).first()
    path = f"{work_dir(spark, 'history')}/silver_history"
    return jobs.backfill_history(listings, path, first, last)


def run_build_keyed_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds the gold tables that join on the product id."""
    catalog.create_namespaces(spark, [catalog.GOLD], f"{work_dir(spark, 'lake')}/warehouse")
    return jobs.build_keyed_gold(
        tables.listings(spark, root), f"{catalog.GOLD}.products_by_id", f"{catalog.GOLD}.daily_product_facts"
    )


def run_crawl_yield_by_page(spark: SparkSession, root: str) -> DataFrame:
    return responses.crawl_yield_by_page(tables.api_pages(spark, root))


def run_merge_current_catalog(spark: SparkSession, root: str) -> DataFrame:
    listings = tables.listings(spark, root)
    catalog.create_namespaces(spark, [catalog.SILVER], f"{work_dir(spark, 'lake')}/warehouse")
    table = f"{catalog.SILVER}.current_catalog_{uuid.uuid4().hex[:12]}"
    merged = jobs.merge_current_catalog(spark, listings, table)
    return merged.select(*current.CATALOG_COLUMNS)


def run_guarded_silver_load(spark: SparkSession, root: str) -> DataFrame:
    catalog.create_namespaces(spark, [catalog.SILVER], f"{work_dir(spark, 'lake')}/warehouse")
    table = f"{catalog.SILVER}.guarded_products_{uuid.uuid4().hex[:12]}"
    return jobs.guarded_silver_load(tables.listings(spark, root), table)


def run_batch_value_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.batch_value_drift(tables.listings(spark, root))


def run_real_discounts(spark: SparkSession, root: str) -> DataFrame:
    return discounts.real_discounts(tables.listings(spark, root))


def run_weekly_sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    return restatements.weekly_sales_restatements(tables.listings(spark, root))


def run_catalog_change_feed(spark: SparkSession, root: str) -> DataFrame:
    changes = jobs.publish_catalog_changes(tables.listings(spark, root), work_dir(spark, "catalog-changes"))
    return changes.select("product_id", "change_date", *[c for c in changes.columns if c not in ("product_id", "change_date")])


def run_unified_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the unified catalog table and returns it; a failed build leaves
    the earlier table published."""
    catalog.create_namespaces(spark, [catalog.GOLD], f"{work_dir(spark, 'lake')}/warehouse")
    table = f"{catalog.GOLD}.unified_catalog"
    catalog.replace_table(unified.unified_catalog(
        tables.listings(spark, root), tables.feed_lines(spark, root), tables.api_pages(spark, root)), table)
    return spark.table(table)


def run_revenue_pareto(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_pareto(tables.listings(spark, root))


def run_price_elasticity_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_elasticity_by_brand(tables.listings(spark, root))


def run_fill_sold_count_gaps(spark: SparkSession, root: str) -> DataFrame:
    return sales.fill_sold_count_gaps(tables.listings(spark, root))


# ---------------------------------------------------------------------------
# Batch audits.


def run_batch_profile(spark: SparkSession, root: str) -> DataFrame:
    return batches.batch_profile(tables.listings(spark, root))


def run_price_consistency_flags(spark: SparkSession, root: str) -> DataFrame:
    return batches.price_consistency_flags(tables.listings(spark, root))


def run_late_batch_report(spark: SparkSession, root: str) -> DataFrame:
    return batches.late_batch_report(tables.listings(spark, root))


def run_repair_rule_trend(spark: SparkSession, root: str) -> DataFrame:
    return batches.repair_rule_trend(tables.listings(spark, root))


def run_crawl_latency_report(spark: SparkSession, root: str) -> DataFrame:
    return responses.crawl_latency_report(tables.api_pages(spark, root))


def run_availability_by_batch(spark: SparkSession, root: str) -> DataFrame:
    return batches.availability_by_batch(tables.listings(spark, root))


def run_duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    return batches.duplicate_record_report(tables.listings(spark, root))


def run_dedup_batch_records(spark: SparkSession, root: str) -> DataFrame:
    return batches.dedup_batch_records(tables.listings(spark, root))


# ---------------------------------------------------------------------------
# Current state and brands.


def run_latest_product_state(spark: SparkSession, root: str) -> DataFrame:
    return current.latest_product_state(tables.listings(spark, root))


def run_new_product_launches(spark: SparkSession, root: str) -> DataFrame:
    return current.new_product_launches(tables.listings(spark, root))


def run_brand_canonical_map(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_canonical_map(tables.listings(spark, root))


def run_brand_summary(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_summary(tables.listings(spark, root))


def run_brand_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_daily_summary(tables.listings(spark, root))


def run_top_sellers_per_brand(spark: SparkSession, root: str) -> DataFrame:
    return brands.top_sellers_per_brand(tables.listings(spark, root))


def run_top_rated_products(spark: SparkSession, root: str) -> DataFrame:
    return brands.top_rated_products(tables.listings(spark, root))


def run_discount_leaders(spark: SparkSession, root: str) -> DataFrame:
    return brands.discount_leaders(tables.listings(spark, root))


def run_price_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return brands.price_band_distribution(tables.listings(spark, root))


def run_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return brands.rating_distribution(tables.listings(spark, root))


def run_sponsored_slot_share(spark: SparkSession, root: str) -> DataFrame:
    return brands.sponsored_slot_share(tables.listings(spark, root))


def run_unknown_brand_share(spark: SparkSession, root: str) -> DataFrame:
    return brands.unknown_brand_share(tables.listings(spark, root))


def run_competing_products(spark: SparkSession, root: str) -> DataFrame:
    return rivals.competing_products(tables.listings(spark, root))


def run_ranked_product_search(spark: SparkSession, root: str, text: str = "giày thể thao nam", k: int = 40) -> DataFrame:
    """Stores the index of current titles and answers one search from it."""
    index = work_dir(spark, "search-index")
    search_index.build_index(tables.listings(spark, root), index)
    return search_index.search(spark, index, text, k)


# ---------------------------------------------------------------------------
# Result pages against batches and each other.


def run_response_price_drift(spark: SparkSession, root: str) -> DataFrame:
    return page_products.response_price_drift(tables.api_pages(spark, root), tables.listings(spark, root))


def run_products_listed_together(spark: SparkSession, root: str) -> DataFrame:
    return page_products.products_listed_together(tables.api_pages(spark, root))


# ---------------------------------------------------------------------------
# Trends.


def run_product_retention_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Stores one sketch per crawl day and compares the days from these."""
    sketches = work_dir(spark, "day-sketches")
    retention.store_day_sketches(tables.listings(spark, root), sketches)
    return retention.product_retention_by_day(retention.read_day_sketches(spark, sketches))


def run_sales_change_points(spark: SparkSession, root: str) -> DataFrame:
    return change_points.sales_change_points(tables.listings(spark, root))


def run_price_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return trends.price_history_scd2(tables.listings(spark, root))


def run_price_change_events(spark: SparkSession, root: str) -> DataFrame:
    return trends.price_change_events(tables.listings(spark, root))


def run_product_churn_by_day(spark: SparkSession, root: str) -> DataFrame:
    return trends.product_churn_by_day(tables.listings(spark, root))


def run_daily_sales_estimate(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_sales_estimate(tables.listings(spark, root))


def run_slot_movement(spark: SparkSession, root: str) -> DataFrame:
    return trends.slot_movement(tables.listings(spark, root))


def run_stockout_streaks(spark: SparkSession, root: str) -> DataFrame:
    return trends.stockout_streaks(tables.listings(spark, root))


def run_review_velocity(spark: SparkSession, root: str) -> DataFrame:
    return trends.review_velocity(tables.listings(spark, root))


def run_weekly_brand_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekly_brand_sales_trend(tables.listings(spark, root))


def run_price_drop_digest(spark: SparkSession, root: str) -> DataFrame:
    return trends.price_drop_digest(tables.listings(spark, root))


def run_listing_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return trends.listing_gap_report(tables.listings(spark, root))


def run_brand_price_index(spark: SparkSession, root: str) -> DataFrame:
    return trends.brand_price_index(tables.listings(spark, root))


# ---------------------------------------------------------------------------
# Titles, identity and approximate reports.

# A shopper's search used by the registered search report.
DEFAULT_SEARCH_TERM = "Giày chạy bộ"
# Seed of the registered stratified sample.
DEFAULT_SAMPLE_SEED = 20250701


def run_name_keyword_frequency(spark: SparkSession, root: str) -> DataFrame:
    return titles.name_keyword_frequency(tables.listings(spark, root))


def run_search_listings_by_term(spark: SparkSession, root: str) -> DataFrame:
    return titles.search_listings_by_term(tables.listings(spark, root), DEFAULT_SEARCH_TERM)


def run_near_duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    return titles.near_duplicate_listings(tables.listings(spark, root))


def run_resolve_product_identity(spark: SparkSession, root: str) -> DataFrame:
    return identity.resolve_product_identity(tables.listings(spark, root))


def run_approx_distinct_products_by_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_products_by_day(tables.listings(spark, root))


def run_approx_price_quantiles_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_price_quantiles_by_brand(tables.listings(spark, root))


def run_approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_products(tables.listings(spark, root))


def run_stratified_sample_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return approx.stratified_sample_by_brand(tables.listings(spark, root), DEFAULT_SAMPLE_SEED)


# ---------------------------------------------------------------------------
# Models.


def run_rating_imputation_model(spark: SparkSession, root: str) -> DataFrame:
    return models.rating_imputation_model(tables.listings(spark, root))


def run_sales_forecast_next_day(spark: SparkSession, root: str) -> DataFrame:
    return models.sales_forecast_next_day(tables.listings(spark, root))


def run_price_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return models.price_anomaly_scores(tables.listings(spark, root))


def run_product_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.product_segments(tables.listings(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the runs above that have one, over views
# named after the tables.  They pin the same default parameters.

CLEAN_LISTINGS_SQL = f"""
SELECT object_name, slot, product_id, name, brand_name, price, original_price, rating_average,
  review_count, quantity_sold, available,
  (SELECT max(CAST(timezone('UTC', landed_at) AS DATE)) FROM listings) AS ingestion_date
FROM ({CLEANED_LISTINGS_SQL})
"""

_NEWEST_OBJECT_SQL = """(SELECT object_name FROM listings
  ORDER BY batch_ts DESC, object_name DESC LIMIT 1)"""

DIM_PRODUCTS_OF_NEWEST_BATCH_SQL = f"""
SELECT product_id, name, brand_name, price, original_price, rating_average, review_count,
  quantity_sold, available
FROM ({CLEANED_LISTINGS_SQL}) WHERE object_name = {_NEWEST_OBJECT_SQL}
"""

FACT_PRODUCT_OF_NEWEST_BATCH_SQL = f"""
SELECT price, original_price, rating_average, review_count, quantity_sold, available
FROM ({CLEANED_LISTINGS_SQL}) WHERE object_name = {_NEWEST_OBJECT_SQL}
"""

SILVER_DAILY_HISTORY_SQL = f"""
SELECT object_name, batch_ts, product_id, name, brand_name, price, original_price,
  rating_average, review_count, quantity_sold, available,
  CAST(timezone('UTC', batch_ts) AS DATE) AS ingestion_date
FROM ({CLEANED_LISTINGS_SQL})
"""

NEXT_PAGE_REQUESTS_SQL = f"""
SELECT fetch_id, crawl_id, current_page + 1 AS next_page,
  '{SEARCH_URL_PREFIX}' || CAST(current_page + 1 AS VARCHAR) AS url
FROM ({PAGE_COUNTS_SQL}) WHERE current_page < pages
"""
