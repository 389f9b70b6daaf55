"""Column repair rules of the silver layer.

Each rule maps raw columns to a repaired column.  The original price falls
back to the *repaired* price, so the price rule is passed into it rather
than the raw price.  NaN compares above every number in Spark, so a NaN
price passes the ``>= 0`` test and stays NaN, and a NaN rating fails the
``<= 5`` bound and becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
RATING_MIN = 0.0
RATING_MAX = 5.0


def has_key(product_id: Column) -> Column:
    """Rows keep only when the product id is present; '' counts as present."""
    return product_id.isNotNull()


def fill_text(c: Column) -> Column:
    """Null text becomes 'Unknown'; empty and blank text stay."""
    return F.coalesce(c, F.lit(UNKNOWN))


def repair_price(price: Column) -> Column:
    """Null or negative price becomes 0.0."""
    return F.when(price >= 0, price).otherwise(F.lit(0.0))


def repair_original_price(original_price: Column, repaired_price: Column) -> Column:
    """Null or negative list price becomes the repaired price; 0 stays."""
    return F.when(original_price >= 0, original_price).otherwise(repaired_price)


def bound_rating(rating: Column) -> Column:
    """A rating outside [0, 5] (or NaN) becomes null; it is not clamped."""
    return F.when(rating.between(RATING_MIN, RATING_MAX), rating)


def fill_count(c: Column) -> Column:
    """Null counts and flags become 0; negatives and other values stay."""
    return F.coalesce(c, F.lit(0))


def repaired_columns(as_of: Column) -> dict[str, Column]:
    """The nine repaired silver values plus the ingestion date, by name."""
    price = repair_price(F.col("price"))
    return {
        "product_id": F.col("product_id"),
        "name": fill_text(F.col("name")),
        "brand_name": fill_text(F.col("brand_name")),
        "price": price,
        "original_price": repair_original_price(F.col("original_price"), price),
        "rating_average": bound_rating(F.col("rating_average")),
        "review_count": fill_count(F.col("review_count")),
        "quantity_sold": fill_count(F.col("quantity_sold")),
        "available": fill_count(F.col("available")),
        "ingestion_date": as_of,
    }
