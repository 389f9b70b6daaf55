"""How far the values of each field moved from one batch to the next.

An exporter fault can keep every value within range, such as prices in another
unit.  It shows in the distribution: the distance of two batches is the largest
difference between their shares of values up to any number (the
Kolmogorov-Smirnov distance).

Values are counted before they are ordered, and running counts are sums within
cells of close values plus sums of whole cells, so one huge batch is not sorted
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMBER_FIELDS = ("price", "original_price", "available", "rating_average", "review_count", "quantity_sold")
# A cell spans about 1/64 of the size of its values.
CELLS_PER_FACTOR_E = 64


def _objects(rows: DataFrame) -> DataFrame:
    """Per object and field with values: their number and the objects next to it in time."""
    value = lambda f: F.when(~F.isnan(F.col(f).cast("double")), F.col(f))
    summed = rows.groupBy("object_name").agg(*[
        F.struct(F.lit(f).alias("field"), F.min(F.when(value(f).isNotNull(), F.col("batch_ts"))).alias("batch_ts"),
                 F.count(value(f)).alias("value_count")).alias(f) for f in NUMBER_FIELDS
    ])
    in_time = Window.partitionBy("field").orderBy("batch_ts", "object_name")
    return summed.select("object_name", F.inline(F.array(*NUMBER_FIELDS))).where(F.col("value_count") > 0).select(
        "object_name", "field", "value_count",
        F.lag("object_name").over(in_time).alias("prev_object"),
        F.lag("value_count").over(in_time).alias("prev_count"),
        F.lead("object_name").over(in_time).alias("next_object"),
        F.lead("value_count").over(in_time).alias("next_count"),
    )


def batch_value_drift(listings: DataFrame) -> DataFrame:
    """Per object and field with values: their number, the nearest earlier
    object with values in the field, and the distance between the two.

    Counted values are shuffled by cell, where those of every object meet.  A cell
    then passes on only its two totals and the values at which the shares within it
    are furthest apart either way: whatever lies below it moves all of them alike.
    """
    rows = listings.where(F.col("product_id").isNotNull())
    objects = _objects(rows)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in NUMBER_FIELDS])
    counts = rows.select("object_name", F.inline(fields)).where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(
        "object_name", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    cell = F.floor(F.signum("value") * F.log1p(F.abs("value")) * CELLS_PER_FACTOR_E)
    # Every count stands for its own object and for the one compared with it.
    nothing = F.lit(0).cast("long")
    side = lambda judged, own, prev, own_count, prev_count: F.struct(
        F.col(judged).alias("judged"), own.alias("own"), prev.alias("prev"),
        F.col(own_count).alias("own_count"), F.col(prev_count).alias("prev_count"))
    sides = F.array(
        side("object_name", F.col("n"), nothing, "value_count", "prev_count"),
        side("next_object", nothing, F.col("n"), "next_count", "value_count"),
    )
    both = counts.withColumn("cell", cell).repartition("field", "cell").join(
        objects.drop("prev_object"), ["object_name", "field"]
    ).select("field", "cell", "value", F.inline(sides)).where(F.col("judged").isNotNull())
    up_to = Window.partitionBy("judged", "field", "cell").orderBy("value").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = both.select(
        "judged", "field", "cell", "own_count", "prev_count",
        F.sum("own").over(up_to).alias("own"), F.sum("prev").over(up_to).alias("prev"),
    )
    place = F.struct((F.col("own") / F.col("own_count") - F.col("prev") / F.col("prev_count")).alias("gap"), "own", "prev")
    # The window leaves the rows in the order of these groups.
    cells = inside.groupBy("judged", "field", "cell").agg(
        *[F.max(c).alias(c) for c in ("own", "prev", "own_count", "prev_count")],
        F.min(place).alias("least"), F.max(place).alias("most"),
    )
    below = Window.partitionBy("judged", "field").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name: F.coalesce(F.sum(name).over(below), nothing).alias(f"{name}_below")
    gap = lambda at: F.abs((F.col("own_below") + F.col(f"{at}.own")) / F.col("own_count")
                           - (F.col("prev_below") + F.col(f"{at}.prev")) / F.col("prev_count"))
    distances = cells.select("*", total("own"), total("prev")).groupBy(F.col("judged").alias("object_name"), "field").agg(
        F.max(F.greatest(gap("least"), gap("most"))).alias("distance"))
    return objects.join(distances, ["object_name", "field"]).select(
        "object_name", "field", "value_count", "prev_object", "distance"
    )


BATCH_VALUE_DRIFT_SQL = f"""
WITH v AS ({" UNION ALL ".join(
    f"SELECT object_name, batch_ts, '{f}' AS field, CAST({f} AS DOUBLE) AS value FROM listings WHERE product_id IS NOT NULL"
    for f in NUMBER_FIELDS)}),
x AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
o AS (SELECT object_name, field, count(*) AS value_count,
        lag(object_name) OVER (PARTITION BY field ORDER BY min(batch_ts), object_name) AS prev_object
      FROM x GROUP BY object_name, field),
b AS (SELECT o.object_name, o.field, x.value, x.object_name = o.object_name AS own
      FROM o JOIN x ON x.field = o.field AND x.object_name IN (o.object_name, o.prev_object)),
r AS (SELECT object_name, field,
        count(*) FILTER (WHERE own) OVER up / count(*) FILTER (WHERE own) OVER every
        - count(*) FILTER (WHERE NOT own) OVER up / nullif(count(*) FILTER (WHERE NOT own) OVER every, 0) AS gap
      FROM b WINDOW up AS (PARTITION BY object_name, field ORDER BY value),
        every AS (PARTITION BY object_name, field))
SELECT o.object_name, o.field, o.value_count, o.prev_object, max(abs(r.gap)) AS distance
FROM o JOIN r USING (object_name, field) GROUP BY ALL
"""
