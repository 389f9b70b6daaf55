"""Column layouts of the catalog layers and the two item field maps."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from listing_lake.functions.json_values import DOUBLE, INT, TEXT

# The nine bronze fields in feed order, with their column kind.
BRONZE_FIELDS = [
    ("product_id", TEXT),
    ("name", TEXT),
    ("brand_name", TEXT),
    ("price", DOUBLE),
    ("original_price", DOUBLE),
    ("available", INT),
    ("rating_average", DOUBLE),
    ("review_count", INT),
    ("quantity_sold", INT),
]

_SPARK_TYPES = {TEXT: StringType(), DOUBLE: DoubleType(), INT: IntegerType()}

BRONZE_SCHEMA = StructType(
    [StructField(name, _SPARK_TYPES[kind]) for name, kind in BRONZE_FIELDS]
)

# Silver order: the repaired fields, then the stamp of the load.
SILVER_COLUMNS = [
    "product_id",
    "name",
    "brand_name",
    "price",
    "original_price",
    "rating_average",
    "review_count",
    "quantity_sold",
    "available",
    "ingestion_date",
]

SILVER_SCHEMA = StructType(
    [StructField(name, BRONZE_SCHEMA[name].dataType) for name in SILVER_COLUMNS[:-1]]
    + [StructField("ingestion_date", DateType())]
)

DIM_PRODUCTS_COLUMNS = SILVER_COLUMNS[:-1]

FACT_PRODUCT_COLUMNS = [
    "price",
    "original_price",
    "rating_average",
    "review_count",
    "quantity_sold",
    "available",
]

# Typed records of landed batches, as stored in the listings table.
LISTINGS_SCHEMA = StructType(
    [
        StructField("batch_ts", TimestampType()),
        StructField("object_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("slot", IntegerType()),
    ]
    + list(BRONZE_SCHEMA.fields)
)

# History tables keep the object and batch time beside the silver columns.
HISTORY_COLUMNS = ["object_name", "batch_ts"] + SILVER_COLUMNS

# Field maps: bronze field -> JSON path inside one response item.
# The intended map reads availability and the nested sold counter.
INTENDED_FIELD_MAP = {
    "product_id": "$.id",
    "name": "$.name",
    "brand_name": "$.brand_name",
    "price": "$.price",
    "original_price": "$.original_price",
    "available": "$.availability",
    "rating_average": "$.rating_average",
    "review_count": "$.review_count",
    "quantity_sold": "$.quantity_sold.value",
}

# The crawler's literal lookups: a key with a trailing space and one flat
# key that contains a dot.
LITERAL_FIELD_MAP = dict(
    INTENDED_FIELD_MAP,
    available="$['availability ']",
    quantity_sold="$['quantity_sold.value']",
)

# Result pages of the search API hold this many items.
PAGE_SIZE = 40

# Rows per silver output partition when sizing a load.
ROWS_PER_PARTITION = 100_000
