"""How estimated sales of a week change while batches still land.

Sales are the growth of a product's sold counter between crawl days.  A late
batch splits a growth in two, which can move units to another week, so a week's
figure stands only once no more batches arrive for it.

Recomputing the estimate for every landing day would multiply the table by its
age.  Instead each product's crawl days are taken in the order they became
known, and every one yields only the change it makes to its own growth and to
the next day's.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from listing_lake.functions.dates import utc_date, week_start

CHANGES = ArrayType(StructType().add("known", IntegerType()).add("day", IntegerType()).add("change", LongType()))


def growth_changes(seen: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(known, day, change of the growth up to that day) for the counter values
    (known, day, sold) of one product, which come in the order they got known.
    A day counts with its largest value; only positive growth counts."""
    days: list[int] = []
    sold: dict[int, int] = {}
    changes = []

    def growth(place: int) -> int:
        return max(0, sold[days[place]] - sold[days[place - 1]]) if 0 < place < len(days) else 0

    for known, day, value in seen:
        at = bisect_left(days, day)
        is_new = at == len(days) or days[at] != day
        if not is_new and value <= sold[day]:
            continue
        # Before a new day is in place, the next one grows from the one before.
        own, following = (0, growth(at)) if is_new else (growth(at), growth(at + 1))
        if is_new:
            days.insert(at, day)
        sold[day] = value
        for place, before in ((at, own), (at + 1, following)):
            if change := growth(place) - before:
                changes.append((known, days[place], change))
    return changes


@F.arrow_udf(CHANGES)
def _growth_changes(seen: pa.Array) -> pa.Array:
    rows = list(zip(*(field.to_pylist() for field in seen.flatten().flatten())))
    changes, ends, start = [], [0], 0
    for length in pc.list_value_length(seen).to_pylist():
        changes += growth_changes(rows[start:start + length])
        start += length
        ends.append(len(changes))
    known, day, change = zip(*changes) if changes else ((), (), ())
    fields = [pa.array(known, pa.int32()), pa.array(day, pa.int32()), pa.array(change, pa.int64())]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["known", "day", "change"]))


def weekly_sales_restatements(listings: DataFrame) -> DataFrame:
    """One row per week and landing day that changed the week's estimated
    units: the units known then and the change."""
    rows = listings.where(F.col("product_id").isNotNull() & F.col("quantity_sold").isNotNull())
    daily = rows.groupBy(
        "product_id", F.unix_date(utc_date(F.col("landed_at"))).alias("known"), F.unix_date(utc_date(F.col("batch_ts"))).alias("day")
    ).agg(F.max("quantity_sold").cast("bigint").alias("sold"))
    seen = daily.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("known", "day", "sold"))).alias("seen"))
    changes = seen.select(_growth_changes("seen").alias("changes")).select(F.inline("changes")).groupBy(
        week_start(F.date_from_unix_date("day")).cast("date").alias("week_start"),
        F.date_from_unix_date("known").alias("known_on"),
    ).agg(F.sum("change").alias("change")).where("change != 0")
    so_far = Window.partitionBy("week_start").orderBy("known_on")
    return changes.select("week_start", "known_on", F.sum("change").over(so_far).alias("units"), "change")


WEEKLY_SALES_RESTATEMENTS_SQL = """
WITH k AS (
  SELECT product_id, CAST(timezone('UTC', landed_at) AS DATE) AS known,
    CAST(timezone('UTC', batch_ts) AS DATE) AS day, max(quantity_sold) AS sold
  FROM listings WHERE product_id IS NOT NULL AND quantity_sold IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT known AS known_on FROM k),
s AS (SELECT d.known_on, k.product_id, k.day, max(k.sold) AS sold FROM d JOIN k ON k.known <= d.known_on GROUP BY ALL),
g AS (SELECT known_on, day, CAST(sold AS BIGINT) - lag(sold) OVER (PARTITION BY known_on, product_id ORDER BY day) AS growth
      FROM s),
u AS (SELECT known_on, CAST(date_trunc('week', day) AS DATE) AS week_start, sum(growth) AS units
      FROM g WHERE growth > 0 GROUP BY ALL),
w AS (SELECT w.week_start, d.known_on, coalesce(u.units, 0) AS units
      FROM (SELECT DISTINCT week_start FROM u) w CROSS JOIN d LEFT JOIN u USING (week_start, known_on)),
c AS (SELECT *, units - coalesce(lag(units) OVER (PARTITION BY week_start ORDER BY known_on), 0) AS change FROM w)
SELECT week_start, known_on, CAST(units AS BIGINT) AS units, CAST(change AS BIGINT) AS change FROM c WHERE change <> 0
"""
