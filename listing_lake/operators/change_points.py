"""Periods of steady sales per brand.

A brand's daily sales are cut into runs so that the squared differences from each
run's mean, plus a price for every further run, are smallest.  The price follows
from the differences between neighbouring days, so it suits brands of any size.

Sales are summed per brand and day first.  What one task gets of a brand is one
value per day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.brands import with_brand_key
from listing_lake.operators.current import latest_product_state
from listing_lake.operators.trends import daily_sales_estimate

# Costs that differ by less, relative to the series, are equal.
ROUNDING = 1e-9


def best_split(values: np.ndarray) -> list[int]:
    """First places of the runs of the cheapest split.  Of equally cheap ones it
    has the fewest runs, then the earlier first difference."""
    n = len(values)
    centred = values - values.mean()
    sums, squares = np.concatenate([[0.0], np.cumsum(centred)]), np.concatenate([[0.0], np.cumsum(centred ** 2)])
    price = float(np.mean(np.diff(values) ** 2)) * np.log(n) if n > 1 else 0.0
    close = ROUNDING * (squares[-1] + price)
    # The cheapest split from each place to the end: cost, runs, next run.
    cost, runs, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        own = np.maximum(squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start), 0)
        total = own + cost[ends] + np.where(ends < n, price, 0.0)
        cheap = np.flatnonzero(total <= total.min() + close)
        best = cheap[np.argmin(runs[ends[cheap]])]
        cost[start], runs[start], following[start] = total[best], runs[ends[best]] + 1, ends[best]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def _periods(table: pa.Table) -> pa.Table:
    table = table.sort_by("batch_date")
    values, days = table.column("units").to_numpy(), table.column("batch_date")
    starts = np.array(best_split(values))
    ends = np.append(starts[1:], len(values))
    return pa.table({
        "brand_key": table.column("brand_key").take(starts), "period_start": days.take(starts), "period_end": days.take(ends - 1),
        "days": ends - starts, "mean_units": np.add.reduceat(values, starts) / (ends - starts),
    })


def sales_change_points(listings: DataFrame) -> DataFrame:
    """Each brand's periods with their first and last day of sales, number of
    days with sales and mean units a day."""
    sales = daily_sales_estimate(listings).where(F.col("sold_since_prev") >= 0).select(
        "product_id", "batch_date", (F.col("sold_since_prev") / F.col("days_since_prev")).alias("units")
    )
    brands = with_brand_key(latest_product_state(listings).select("product_id", "brand_name")).select("product_id", "brand_key")
    daily = sales.join(brands, "product_id").groupBy("brand_key", "batch_date").agg(F.sum("units").alias("units"))
    return daily.groupBy("brand_key").applyInArrow(
        _periods, "brand_key string, period_start date, period_end date, days long, mean_units double"
    )
