"""Deciding which landed batches may replace silver.

Every batch is judged against the one published last before it, so decisions
follow one another.  The batches are summed up in parallel first; what is
judged in order is one small row per landed object, streamed through one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_FIELDS = (
    "name", "brand_name", "price", "original_price", "available", "rating_average", "review_count", "quantity_sold",
)
# A batch with a smaller share of its predecessor's products is broken.
MIN_SHARE = 0.5
PUBLISHED = "published"
SUMMARY = "landed_us bigint, object_name string, batch_us bigint, products bigint, fields array<string>"
DECISIONS = f"{SUMMARY}, base_object string, decision string"


def batch_summaries(listings: DataFrame) -> DataFrame:
    """Per object its times in microseconds, its distinct products and the
    fields with any value, both over rows with a product id."""
    filled = [F.max(F.col("product_id").isNotNull() & F.col(f).isNotNull()).alias(f) for f in VALUE_FIELDS]
    products = listings.groupBy("object_name", "product_id").agg(
        F.min("landed_at").alias("landed_at"), F.min("batch_ts").alias("batch_ts"), *filled
    )
    fields = F.array_compact(F.array(*[F.when(F.max(f), F.lit(f)) for f in VALUE_FIELDS]))
    return products.groupBy("object_name").agg(
        F.min(F.unix_micros("landed_at")).alias("landed_us"), F.min(F.unix_micros("batch_ts")).alias("batch_us"),
        F.count("product_id").alias("products"), fields.alias("fields"),
    ).select("landed_us", "object_name", "batch_us", "products", "fields")


def decide(batch, base, min_share: float = MIN_SHARE) -> str:
    """The first reason against ``batch``, or that it is to be published.
    ``base`` is the summary of the batch published last, or None."""
    if not batch.products:
        return "empty"
    if base is None:
        return PUBLISHED
    if batch.batch_us < base.batch_us:
        return "older"
    if batch.products < min_share * base.products:
        return "smaller"
    return PUBLISHED if set(base.fields) <= set(batch.fields) else "field_lost"


def judge_batches(summaries: DataFrame, base=None, min_share: float = MIN_SHARE) -> DataFrame:
    """The summaries with ``base_object`` and ``decision``, taken in the order
    of landing after ``base``."""

    def judged(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = base
        for frame in frames:
            bases, decisions = [], []
            for batch in frame.itertuples(index=False):
                bases.append(last and last.object_name)
                decisions.append(decide(batch, last, min_share))
                if decisions[-1] == PUBLISHED:
                    last = batch
            yield frame.assign(base_object=bases, decision=decisions)

    in_order = summaries.repartition(1).sortWithinPartitions("landed_us", "object_name")
    return in_order.mapInPandas(judged, DECISIONS)
