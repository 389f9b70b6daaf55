"""Gold tables.

``dim_products`` and ``fact_product`` are plain projections of silver: no
deduplication, so the product id is not a key of the dimension, and the fact
table carries no id or date.  Column pruning lets a scan of silver read only
the projected columns.  The keyed pair below can be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.dates import utc_date
from listing_lake.functions.schemas import DIM_PRODUCTS_COLUMNS, FACT_PRODUCT_COLUMNS
from listing_lake.operators.current import CURRENT_COLUMNS, cleaned_rows, first_by, latest_product_state


def dim_products(silver: DataFrame) -> DataFrame:
    """Every silver column but the ingestion date."""
    return silver.select(*DIM_PRODUCTS_COLUMNS)


def fact_product(silver: DataFrame) -> DataFrame:
    """The six numeric silver columns."""
    return silver.select(*FACT_PRODUCT_COLUMNS)


GOLD_MODELS = {"dim_products": dim_products, "fact_product": fact_product}


def keyed_dimension(listings: DataFrame) -> DataFrame:
    """One row per product with its current name and brand."""
    return latest_product_state(listings).select("product_id", "name", "brand_name")


def keyed_fact(listings: DataFrame) -> DataFrame:
    """One row per product and crawl day: the numbers of its first row of that
    day by the order of the current state."""
    rows = cleaned_rows(listings).select(*CURRENT_COLUMNS, utc_date(F.col("batch_ts")).alias("batch_date"))
    return first_by(rows, ["product_id", "batch_date"], small_groups=True).select("product_id", "batch_date", *FACT_PRODUCT_COLUMNS)
