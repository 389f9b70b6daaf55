"""Silver cleaning: drop keyless rows, repair eight columns, stamp the date.

The whole cleaning is one filter and one projection, so it fuses into the
scan's whole-stage code and never shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.repair import has_key, repaired_columns
from listing_lake.functions.schemas import SILVER_COLUMNS


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    """The ingestion date: a given date, or today's date when none is given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(as_of).cast("date")


def clean_products(
    df: DataFrame,
    as_of: dt.date | str | Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Cleaned silver rows in silver column order.

    ``keep`` names extra input columns carried in front of the silver
    columns (such as ``object_name`` and ``batch_ts`` for history tables).
    """
    cols = repaired_columns(as_of_column(as_of))
    return df.where(has_key(F.col("product_id"))).select(
        *[F.col(c) for c in keep], *[cols[name].alias(name) for name in SILVER_COLUMNS]
    )


def clean_listings(listings: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Every listings row cleaned, with its object and slot."""
    return clean_products(listings, as_of, keep=("object_name", "slot"))
