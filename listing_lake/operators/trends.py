"""Changes over time: price history, churn, sales, positions and streaks.

Every report first reduces the rows to one per product and batch (or per
product and day) with a map-side aggregation, and only then orders a
product's batches with a window.  A window partition therefore holds one
row per batch or day of a product, however many result slots the product
fills in each batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.dates import SECONDS_PER_DAY, month_start, seconds_between, utc_date, week_start
from listing_lake.operators.brands import brand_key_sql, with_brand_key
from listing_lake.operators.current import (
    CLEANED_LISTINGS_SQL,
    CURRENT_COLUMNS,
    LATEST_PRODUCT_STATE_SQL,
    ORDER_AFTER_BATCH_SQL,
    cleaned_rows,
    first_by,
    latest_product_state,
)


def _per_object(listings: DataFrame) -> DataFrame:
    """Each product's first cleaned row by R within each object."""
    rows = cleaned_rows(listings).select(*CURRENT_COLUMNS)
    return first_by(rows, ["product_id", "object_name"], small_groups=True)


def _batch_order() -> Window:
    return Window.partitionBy("product_id").orderBy("batch_ts", "object_name")


def _same(a: Column, b: Column) -> Column:
    # Null-safe equality; Spark compares NaN equal to NaN.
    return a.eqNullSafe(b)


def price_history_scd2(listings: DataFrame) -> DataFrame:
    """Type-2 history of selling and list prices: one validity interval per
    run of unchanged prices over a product's batches."""
    objs = _per_object(listings)
    w = _batch_order()
    changed = ~(
        _same(F.col("price"), F.lag("price").over(w))
        & _same(F.col("original_price"), F.lag("original_price").over(w))
    ) | F.lag("batch_ts").over(w).isNull()
    starts = objs.withColumn("_changed", changed).where(F.col("_changed"))
    # Two intervals starting at the same batch time: keep the later object's.
    starts = starts.groupBy("product_id", "batch_ts").agg(
        F.max_by(F.struct("price", "original_price"), F.col("object_name")).alias("p")
    )
    w2 = Window.partitionBy("product_id").orderBy("batch_ts")
    valid_to = F.lead("batch_ts").over(w2)
    return starts.select(
        "product_id",
        F.col("batch_ts").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.col("p.price").alias("price"),
        F.col("p.original_price").alias("original_price"),
        valid_to.isNull().alias("is_current"),
    )


def price_change_events(listings: DataFrame) -> DataFrame:
    """Every change of a product's selling price between consecutive batches
    that list it, with the relative change in percent."""
    objs = _per_object(listings)
    w = _batch_order()
    old = F.lag("price").over(w)
    events = objs.select(
        "product_id",
        "batch_ts",
        "object_name",
        old.alias("old_price"),
        F.col("price").alias("new_price"),
        F.lag("batch_ts").over(w).isNotNull().alias("_has_prev"),
    ).where(F.col("_has_prev") & ~_same(F.col("old_price"), F.col("new_price")))
    events = events.groupBy("product_id", "batch_ts").agg(
        F.max_by(F.struct("old_price", "new_price"), F.col("object_name")).alias("e")
    )
    o, n = F.col("e.old_price"), F.col("e.new_price")
    pct = F.when((o != 0) & ~F.isnan(o), F.lit(100.0) * (n - o) / o)
    return events.select(
        "product_id", "batch_ts", o.alias("old_price"), n.alias("new_price"), pct.alias("change_pct")
    )


def product_churn_by_day(listings: DataFrame) -> DataFrame:
    """Per crawl day: products listed, new, dropped and kept compared with
    the previous day that has data."""
    present = (
        listings.where(F.col("product_id").isNotNull())
        .select("product_id", utc_date(F.col("batch_ts")).alias("batch_date"))
        .distinct()
    )
    dates = present.select("batch_date").distinct()
    prev = dates.withColumn("prev_date", F.lag("batch_date").over(Window.orderBy("batch_date")))
    with_prev = present.join(prev, "batch_date")
    before = present.select(
        "product_id", F.col("batch_date").alias("prev_date"), F.lit(True).alias("_kept")
    )
    marked = with_prev.join(before, ["product_id", "prev_date"], "left")
    per_day = marked.groupBy("batch_date", "prev_date").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("_kept").isNull()).alias("new_products"),
        F.count_if(F.col("_kept")).alias("kept_products"),
    )
    sizes = per_day.select(F.col("batch_date").alias("prev_date"), F.col("products").alias("_prev_products"))
    out = per_day.join(sizes, "prev_date", "left")
    return out.select(
        "batch_date",
        "products",
        "new_products",
        F.coalesce(F.col("_prev_products") - F.col("kept_products"), F.lit(0)).cast("bigint").alias(
            "dropped_products"
        ),
        "kept_products",
    )


def daily_sales_estimate(listings: DataFrame) -> DataFrame:
    """Units sold per product between crawl days, from the growth of its
    cumulative sold counter."""
    rows = listings.where(F.col("product_id").isNotNull() & F.col("quantity_sold").isNotNull())
    daily = rows.groupBy("product_id", utc_date(F.col("batch_ts")).alias("batch_date")).agg(
        F.max("quantity_sold").alias("quantity_sold")
    )
    w = Window.partitionBy("product_id").orderBy("batch_date")
    prev_date = F.lag("batch_date").over(w)
    prev_q = F.lag("quantity_sold").over(w)
    return daily.select(
        "product_id",
        "batch_date",
        "quantity_sold",
        prev_date.alias("prev_date"),
        prev_q.alias("prev_quantity_sold"),
        (F.col("quantity_sold").cast("bigint") - prev_q.cast("bigint")).alias("sold_since_prev"),
        F.datediff(F.col("batch_date"), prev_date).alias("days_since_prev"),
    )


def slot_movement(listings: DataFrame) -> DataFrame:
    """Each product's best result position per crawl day and how far it
    moved since its previous listed day (positive means it rose)."""
    rows = listings.where(F.col("product_id").isNotNull() & F.col("slot").isNotNull())
    daily = rows.groupBy("product_id", utc_date(F.col("batch_ts")).alias("batch_date")).agg(
        F.min("slot").alias("best_slot")
    )
    w = Window.partitionBy("product_id").orderBy("batch_date")
    prev = F.lag("best_slot").over(w)
    return daily.select(
        "product_id", "batch_date", "best_slot", prev.alias("prev_best_slot"),
        (prev - F.col("best_slot")).alias("moved"),
    )


def stockout_streaks(listings: DataFrame) -> DataFrame:
    """Runs of consecutive listed batches in which a product was out of
    stock.  Batches where its availability is unknown are skipped."""
    rows = listings.where(F.col("product_id").isNotNull() & F.col("available").isNotNull())
    objs = rows.groupBy("product_id", "object_name").agg(
        F.min("batch_ts").alias("batch_ts"),
        F.max(F.col("available") == 1).alias("in_stock"),
    )
    order = ["batch_ts", "object_name"]
    run = F.row_number().over(Window.partitionBy("product_id").orderBy(*order)) - F.row_number().over(
        Window.partitionBy("product_id", "in_stock").orderBy(*order)
    )
    out = objs.withColumn("_run", run).where(~F.col("in_stock"))
    return out.groupBy("product_id", "_run").agg(
        F.min("batch_ts").alias("start_ts"),
        F.max("batch_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("batches"),
    ).drop("_run")


def review_velocity(listings: DataFrame) -> DataFrame:
    """Reviews gathered per day between a product's first and last listing
    with a valid review count."""
    rows = listings.where(F.col("product_id").isNotNull() & (F.col("review_count") >= 0))
    rc = F.col("review_count")
    agg = rows.groupBy("product_id").agg(
        F.min(F.struct(F.col("batch_ts"), (-rc.cast("bigint")).alias("neg"), rc.alias("rc"))).alias("f"),
        F.max(F.struct(F.col("batch_ts"), rc.alias("rc"))).alias("l"),
    )
    span = seconds_between(F.col("l.batch_ts"), F.col("f.batch_ts")) / F.lit(float(SECONDS_PER_DAY))
    return agg.select(
        "product_id",
        F.col("f.rc").alias("first_reviews"),
        F.col("l.rc").alias("last_reviews"),
        span.alias("span_days"),
        F.when(span != 0, (F.col("l.rc") - F.col("f.rc")) / span).alias("reviews_per_day"),
    )


def weekly_brand_sales_trend(listings: DataFrame) -> DataFrame:
    """Units sold per brand and ISO week from counter growth, with the change
    against the brand's previous week."""
    sales = daily_sales_estimate(listings).where(F.col("sold_since_prev") > 0)
    brands = with_brand_key(latest_product_state(listings).select("product_id", "brand_name")).select(
        "product_id", "brand_key"
    )
    weekly = (
        sales.join(brands, "product_id")
        .groupBy("brand_key", week_start(F.col("batch_date")).alias("week_start"))
        .agg(F.sum("sold_since_prev").cast("bigint").alias("units"))
    )
    prev = weekly.select(
        "brand_key",
        F.date_add(F.col("week_start"), 7).alias("week_start"),
        F.col("units").alias("prev_units"),
    )
    out = weekly.join(prev, ["brand_key", "week_start"], "left")
    return out.select(
        "brand_key",
        "week_start",
        "units",
        "prev_units",
        (F.lit(100.0) * (F.col("units") - F.col("prev_units")) / F.col("prev_units")).alias("change_pct"),
    )


def exact_median(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values
    for even counts).  Values are first counted per group, so a group's
    window holds one row per distinct value, not one per row."""
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("_c").over(Window.partitionBy(*by))
    ranked = counts.select(*by, value, F.sum("_c").over(w).alias("_cum"), n.alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    agg = ranked.groupBy(*by).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"),
        F.first("_n").alias("_n"),
    )
    return agg.select(*by, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"), F.col("_n").alias("n"))


def brand_price_index(listings: DataFrame) -> DataFrame:
    """Each brand's monthly median selling price, indexed to 100 in the
    brand's first month with data."""
    rows = with_brand_key(cleaned_rows(listings).where((F.col("price") > 0) & ~F.isnan("price")))
    rows = rows.select(
        "brand_key",
        month_start(utc_date(F.col("batch_ts"))).alias("month"),
        *CURRENT_COLUMNS,
    )
    per_product = first_by(rows, ["brand_key", "month", "product_id"]).select(
        "brand_key", "month", "product_id", "price"
    )
    med = exact_median(per_product, ["brand_key", "month"], "price")
    base = F.first("median").over(Window.partitionBy("brand_key").orderBy("month"))
    return med.select(
        "brand_key",
        "month",
        F.col("n").cast("bigint").alias("products"),
        F.col("median").alias("median_price"),
        (F.lit(100.0) * F.col("median") / base).alias("price_index"),
    )


# Reference SQL (DuckDB dialect) over a ``listings`` view.

def _utc_date_sql(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


DAILY_SALES_ESTIMATE_SQL = f"""
WITH d AS (
  SELECT product_id, {_utc_date_sql('batch_ts')} AS batch_date, max(quantity_sold) AS quantity_sold
  FROM listings WHERE product_id IS NOT NULL AND quantity_sold IS NOT NULL GROUP BY ALL)
SELECT product_id, batch_date, quantity_sold,
  lag(batch_date) OVER w AS prev_date,
  lag(quantity_sold) OVER w AS prev_quantity_sold,
  CAST(quantity_sold AS BIGINT) - lag(quantity_sold) OVER w AS sold_since_prev,
  CAST(datediff('day', lag(batch_date) OVER w, batch_date) AS INTEGER) AS days_since_prev
FROM d WINDOW w AS (PARTITION BY product_id ORDER BY batch_date)
"""

SLOT_MOVEMENT_SQL = f"""
WITH d AS (
  SELECT product_id, {_utc_date_sql('batch_ts')} AS batch_date, min(slot) AS best_slot
  FROM listings WHERE product_id IS NOT NULL AND slot IS NOT NULL GROUP BY ALL)
SELECT product_id, batch_date, best_slot,
  lag(best_slot) OVER w AS prev_best_slot,
  lag(best_slot) OVER w - best_slot AS moved
FROM d WINDOW w AS (PARTITION BY product_id ORDER BY batch_date)
"""

PRODUCT_CHURN_BY_DAY_SQL = f"""
WITH p AS (SELECT DISTINCT product_id, {_utc_date_sql('batch_ts')} AS d
           FROM listings WHERE product_id IS NOT NULL),
ds AS (SELECT d, lag(d) OVER (ORDER BY d) AS pd FROM (SELECT DISTINCT d FROM p)),
x AS (SELECT ds.d, ds.pd, count(*) AS products,
        count(*) FILTER (WHERE q.product_id IS NULL) AS new_products,
        count(q.product_id) AS kept_products
      FROM ds JOIN p ON p.d = ds.d
      LEFT JOIN p q ON q.product_id = p.product_id AND q.d = ds.pd
      GROUP BY ds.d, ds.pd)
SELECT x.d AS batch_date, x.products, x.new_products,
  coalesce(y.products - x.kept_products, 0) AS dropped_products, x.kept_products
FROM x LEFT JOIN x y ON y.d = x.pd
"""

STOCKOUT_STREAKS_SQL = """
WITH o AS (
  SELECT product_id, object_name, min(batch_ts) AS batch_ts, bool_or(available = 1) AS in_stock
  FROM listings WHERE product_id IS NOT NULL AND available IS NOT NULL GROUP BY ALL),
r AS (SELECT *,
  row_number() OVER (PARTITION BY product_id ORDER BY batch_ts, object_name)
  - row_number() OVER (PARTITION BY product_id, in_stock ORDER BY batch_ts, object_name) AS g
  FROM o)
SELECT product_id, min(batch_ts) AS start_ts, max(batch_ts) AS end_ts, count(*) AS batches
FROM r WHERE NOT in_stock GROUP BY product_id, g
"""

REVIEW_VELOCITY_SQL = """
WITH r AS (SELECT product_id, batch_ts, review_count FROM listings
           WHERE product_id IS NOT NULL AND review_count >= 0),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY batch_ts ASC, review_count DESC) AS rn FROM r) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY batch_ts DESC, review_count DESC) AS rn FROM r) WHERE rn = 1)
SELECT f.product_id, f.review_count AS first_reviews, l.review_count AS last_reviews,
  (epoch_us(l.batch_ts) - epoch_us(f.batch_ts)) / 1000000.0 / 86400 AS span_days,
  CASE WHEN l.batch_ts <> f.batch_ts THEN (l.review_count - f.review_count)
    / ((epoch_us(l.batch_ts) - epoch_us(f.batch_ts)) / 1000000.0 / 86400) END AS reviews_per_day
FROM f JOIN l USING (product_id)
"""

PRICE_CHANGE_EVENTS_SQL = f"""
WITH per_obj AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, object_name
      ORDER BY batch_ts DESC NULLS LAST, {ORDER_AFTER_BATCH_SQL}) AS rn
    FROM ({CLEANED_LISTINGS_SQL})) WHERE rn = 1),
ev AS (SELECT product_id, batch_ts, object_name,
         lag(price) OVER w AS old_price, price AS new_price, lag(batch_ts) OVER w AS prev_ts
       FROM per_obj WINDOW w AS (PARTITION BY product_id ORDER BY batch_ts, object_name)),
ch AS (SELECT *, row_number() OVER (PARTITION BY product_id, batch_ts ORDER BY object_name DESC) AS k
       FROM ev WHERE prev_ts IS NOT NULL AND old_price IS DISTINCT FROM new_price)
SELECT product_id, batch_ts, old_price, new_price,
  CASE WHEN old_price <> 0 AND NOT isnan(old_price)
       THEN CAST(100 AS DOUBLE) * (new_price - old_price) / old_price END AS change_pct
FROM ch WHERE k = 1
"""

PRICE_HISTORY_SCD2_SQL = f"""
WITH per_obj AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, object_name
      ORDER BY batch_ts DESC NULLS LAST, {ORDER_AFTER_BATCH_SQL}) AS rn
    FROM ({CLEANED_LISTINGS_SQL})) WHERE rn = 1),
s AS (SELECT product_id, batch_ts, object_name, price, original_price,
        lag(batch_ts) OVER w IS NULL
        OR price IS DISTINCT FROM lag(price) OVER w
        OR original_price IS DISTINCT FROM lag(original_price) OVER w AS changed
      FROM per_obj WINDOW w AS (PARTITION BY product_id ORDER BY batch_ts, object_name)),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, batch_ts
        ORDER BY object_name DESC) AS k FROM s WHERE changed) WHERE k = 1)
SELECT product_id, batch_ts AS valid_from,
  lead(batch_ts) OVER (PARTITION BY product_id ORDER BY batch_ts) AS valid_to,
  price, original_price,
  lead(batch_ts) OVER (PARTITION BY product_id ORDER BY batch_ts) IS NULL AS is_current
FROM st
"""

BRAND_PRICE_INDEX_SQL = f"""
WITH r AS (SELECT *, {brand_key_sql('brand_name')} AS brand_key,
             CAST(date_trunc('month', {_utc_date_sql('batch_ts')}) AS DATE) AS month
           FROM ({CLEANED_LISTINGS_SQL}) WHERE price > 0 AND NOT isnan(price)),
p AS (SELECT brand_key, month, product_id, price FROM (
        SELECT *, row_number() OVER (PARTITION BY brand_key, month, product_id
          ORDER BY batch_ts DESC NULLS LAST, {ORDER_AFTER_BATCH_SQL}) AS rn FROM r)
      WHERE rn = 1),
m AS (SELECT brand_key, month, count(*) AS products, median(price) AS median_price
      FROM p GROUP BY ALL)
SELECT brand_key, month, products, median_price,
  CAST(100 AS DOUBLE) * median_price
    / first(median_price) OVER (PARTITION BY brand_key ORDER BY month) AS price_index
FROM m
"""

WEEKLY_BRAND_SALES_TREND_SQL = f"""
WITH d AS ({DAILY_SALES_ESTIMATE_SQL}),
b AS (SELECT product_id, {brand_key_sql('brand_name')} AS brand_key
      FROM ({LATEST_PRODUCT_STATE_SQL})),
w AS (SELECT b.brand_key, CAST(date_trunc('week', d.batch_date) AS DATE) AS week_start,
        CAST(sum(d.sold_since_prev) AS BIGINT) AS units
      FROM d JOIN b USING (product_id) WHERE d.sold_since_prev > 0 GROUP BY ALL)
SELECT w.brand_key, w.week_start, w.units, p.units AS prev_units,
  CAST(100 AS DOUBLE) * (w.units - p.units) / p.units AS change_pct
FROM w LEFT JOIN w p ON p.brand_key = w.brand_key AND p.week_start + 7 = w.week_start
"""


PRICE_DROP_SHARE = 0.2


def price_drop_digest(listings: DataFrame, drop: float = PRICE_DROP_SHARE) -> DataFrame:
    """Per brand and ISO week: price drops of at least ``drop`` between
    consecutive batches, the products affected and the mean and largest
    drop in percent, for merchandising reviews in bulk."""
    events = price_change_events(listings)
    o, n = F.col("old_price"), F.col("new_price")
    drops = events.where(
        (o > 0) & (n > 0) & ~F.isnan(o) & ~F.isnan(n) & (n <= F.lit(1 - drop) * o)
    ).withColumn("drop_pct", -F.col("change_pct"))
    brands = with_brand_key(latest_product_state(listings).select("product_id", "brand_name")).select(
        "product_id", "brand_key"
    )
    return (
        drops.join(brands, "product_id")
        .groupBy("brand_key", week_start(utc_date(F.col("batch_ts"))).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("drops"),
            F.count_distinct("product_id").alias("products"),
            F.avg("drop_pct").alias("avg_drop_pct"),
            F.max("drop_pct").alias("max_drop_pct"),
        )
    )


PRICE_DROP_DIGEST_SQL = f"""
WITH e AS ({PRICE_CHANGE_EVENTS_SQL}),
d AS (SELECT product_id, batch_ts, -change_pct AS drop_pct FROM e
      WHERE old_price > 0 AND new_price > 0 AND NOT isnan(old_price) AND NOT isnan(new_price)
        AND new_price <= 0.8 * old_price),
b AS (SELECT product_id, {brand_key_sql('brand_name')} AS brand_key
      FROM ({LATEST_PRODUCT_STATE_SQL}))
SELECT b.brand_key, CAST(date_trunc('week', {_utc_date_sql('d.batch_ts')}) AS DATE) AS week_start,
  count(*) AS drops, count(DISTINCT d.product_id) AS products,
  avg(d.drop_pct) AS avg_drop_pct, max(d.drop_pct) AS max_drop_pct
FROM d JOIN b USING (product_id) GROUP BY 1, 2
"""


def listing_gap_report(listings: DataFrame) -> DataFrame:
    """Per product: first and last crawl day listing it, the crawl days in
    between, and how many of those it was missing from, to tell a delisting
    from gaps in crawling.

    Crawl days (days with any listed row) are numbered once; a product's span
    then takes two equi-joins on its first and last day, never a join of
    every product with every day.
    """
    present = (
        listings.where(F.col("product_id").isNotNull())
        .select("product_id", utc_date(F.col("batch_ts")).alias("day"))
        .distinct()
    )
    days = present.select("day").distinct()
    numbered = days.withColumn("n", F.row_number().over(Window.orderBy("day")))
    spans = present.groupBy("product_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("listed_days"),
    )
    first = numbered.select(F.col("day").alias("first_day"), F.col("n").alias("_n0"))
    last = numbered.select(F.col("day").alias("last_day"), F.col("n").alias("_n1"))
    out = spans.join(first, "first_day").join(last, "last_day")
    crawl_days = (F.col("_n1") - F.col("_n0") + 1).cast("bigint")
    return out.select(
        "product_id",
        "first_day",
        "last_day",
        "listed_days",
        crawl_days.alias("crawl_days"),
        (crawl_days - F.col("listed_days")).alias("missing_days"),
    )


LISTING_GAP_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT product_id, {_utc_date_sql('batch_ts')} AS day
           FROM listings WHERE product_id IS NOT NULL),
d AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM p)),
s AS (SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*) AS listed_days
      FROM p GROUP BY product_id)
SELECT s.product_id, s.first_day, s.last_day, s.listed_days,
  d1.n - d0.n + 1 AS crawl_days, d1.n - d0.n + 1 - s.listed_days AS missing_days
FROM s JOIN d d0 ON d0.day = s.first_day JOIN d d1 ON d1.day = s.last_day
"""
