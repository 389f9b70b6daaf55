"""The current state of every product, picked by a fixed row order.

Row order R ranks the cleaned rows of a product: the newest batch first,
then the smallest object name and slot, the largest review and sold
counts, then name, brand, price, list price, rating and availability
ascending, with nulls last everywhere.  The later keys matter because a
stale export appended to a file can repeat a slot within one object.

Picking the first row per key is an aggregation (``min`` over a struct
whose leading fields encode R), not a window: the partial aggregation runs
before the shuffle, so a product that fills a tenth of all result slots
still reaches the reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.dates import utc_date
from listing_lake.operators.clean import clean_products

# Row order R after the batch time: (column, descending).
ORDER_AFTER_BATCH = [
    ("object_name", False),
    ("slot", False),
    ("review_count", True),
    ("quantity_sold", True),
    ("name", False),
    ("brand_name", False),
    ("price", False),
    ("original_price", False),
    ("rating_average", False),
    ("available", False),
]

ORDER_R = [("batch_ts", True)] + ORDER_AFTER_BATCH
# First appearance: the oldest batch, then R from the object name on.
ORDER_FIRST_SEEN = [("batch_ts", False)] + ORDER_AFTER_BATCH

CURRENT_COLUMNS = [
    "product_id",
    "batch_ts",
    "object_name",
    "slot",
    "name",
    "brand_name",
    "price",
    "original_price",
    "rating_average",
    "review_count",
    "quantity_sold",
    "available",
]


def _descending(c: Column, name: str, dtype: str) -> Column:
    if dtype == "timestamp":
        return -F.unix_micros(c)
    return -(c.cast("long")) if dtype in ("int", "bigint") else -c


def order_key(df: DataFrame, order: list[tuple[str, bool]]) -> list[Column]:
    """Struct fields that sort ascending in the given order, nulls last.
    Columns the schema declares non-nullable need no null flag."""
    types = dict(df.dtypes)
    nullable = {f.name: f.nullable for f in df.schema.fields}
    fields = []
    for i, (name, desc) in enumerate(order):
        c = F.col(name)
        if nullable[name]:
            fields.append(c.isNull().alias(f"_null{i}"))
        fields.append((_descending(c, name, types[name]) if desc else c).alias(f"_key{i}"))
    return fields


def first_by(
    df: DataFrame, by: list[str], order: list[tuple[str, bool]] = ORDER_R, small_groups: bool = False
) -> DataFrame:
    """One row per ``by`` group: the first row in ``order``, all columns.

    Groups of a few rows, such as a product's within one batch, leave a partial
    aggregation almost as many rows as it gets.  With ``small_groups`` the rows
    are shuffled first, so that no task sorts all that it scans.
    """
    # Columns that rank ascending are read back from their keys.
    keys = {name: f"_key{i}" for i, (name, desc) in enumerate(order) if not desc}
    others = [c for c in df.columns if c not in by and c not in keys]
    best = F.min(F.struct(*order_key(df, order), *[F.col(c) for c in others]))
    rows = df.repartition(*by) if small_groups else df
    return rows.groupBy(*by).agg(best.alias("_first")).select(
        *by, *[F.col("_first")[keys.get(c, c)].alias(c) for c in df.columns if c not in by]
    )


def cleaned_rows(listings: DataFrame) -> DataFrame:
    """Cleaned listings rows with their batch time, object and slot.  The
    ingestion date is the batch's UTC date."""
    return clean_products(
        listings,
        utc_date(F.col("batch_ts")),
        keep=("batch_ts", "object_name", "slot"),
    )


def latest_product_state(listings: DataFrame) -> DataFrame:
    """One current row per product, from the newest batch that lists it."""
    rows = cleaned_rows(listings).select(*CURRENT_COLUMNS)
    return first_by(rows, ["product_id"]).select(*CURRENT_COLUMNS)


def new_product_launches(listings: DataFrame) -> DataFrame:
    """Each product's first listing: when, where and at which prices."""
    rows = cleaned_rows(listings).select(*CURRENT_COLUMNS)
    first = first_by(rows, ["product_id"], ORDER_FIRST_SEEN)
    return first.select(
        "product_id",
        F.col("batch_ts").alias("first_seen"),
        "slot",
        "brand_name",
        "price",
        "original_price",
    )


# ---------------------------------------------------------------------------
# Keyed current catalog, merged batch by batch.

CATALOG_COLUMNS = [
    "product_id",
    "name",
    "brand_name",
    "price",
    "original_price",
    "rating_average",
    "review_count",
    "quantity_sold",
    "available",
    "first_seen",
    "last_seen",
    "batches_seen",
]

# The persisted catalog also keeps the ranking fields of its chosen row, so
# that a later merge can compare an incoming row against it.
CATALOG_STATE_COLUMNS = CATALOG_COLUMNS + ["batch_ts", "object_name", "slot"]

_VALUE_COLUMNS = [c for c in CURRENT_COLUMNS if c != "product_id"]


def _catalog_candidates(rows: DataFrame) -> DataFrame:
    """Per product of incoming cleaned rows: the best row by R and the
    batch span and count it contributes."""
    best = F.min(F.struct(*order_key(rows, ORDER_R), *[F.col(c) for c in _VALUE_COLUMNS]))
    agg = rows.groupBy("product_id").agg(
        best.alias("_first"),
        F.min("batch_ts").alias("first_seen"),
        F.max("batch_ts").alias("last_seen"),
        F.count_distinct("object_name").alias("batches_seen"),
    )
    return agg.select(
        "product_id",
        *[F.col("_first")[c].alias(c) for c in _VALUE_COLUMNS],
        "first_seen",
        "last_seen",
        "batches_seen",
    )


def merge_catalog(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The catalog after applying cleaned batch rows to ``state``.

    New products are inserted, listed products take the values of their
    first row by R over old and new rows, and unlisted products keep theirs.
    Callers pass only rows of objects not applied before, which makes a
    rerun a no-op; since R ranks by batch time, a late batch changes a
    product only where it ranks first.
    """
    incoming = _catalog_candidates(rows.select(*CURRENT_COLUMNS))
    if state is not None:
        incoming = incoming.unionByName(state.select(*incoming.columns))
    best = F.min(F.struct(*order_key(incoming, ORDER_R), *[F.col(c) for c in _VALUE_COLUMNS]))
    merged = incoming.groupBy("product_id").agg(
        best.alias("_first"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("batches_seen").cast("bigint").alias("batches_seen"),
    )
    return merged.select(
        "product_id",
        *[F.col("_first")[c].alias(c) for c in _VALUE_COLUMNS],
        "first_seen",
        "last_seen",
        "batches_seen",
    ).select(*CATALOG_STATE_COLUMNS)


# ---------------------------------------------------------------------------
# What changed in the current catalog per landing day.

COMPARED_COLUMNS = [
    "available", "brand_name", "name", "original_price", "price", "quantity_sold", "rating_average", "review_count",
]


# Share of all rows from which a product counts as frequent.  However large the
# table is, fewer than 1,000 products are.
FREQUENT_SHARE = 0.001


def _rows_by_product(rows: DataFrame, day: str) -> DataFrame:
    """``rows`` shuffled by product, once for all its days.

    Most products have few rows a day, which are sent as they are.  Frequent ones,
    such as a promoted product on every page, are first reduced to a row per day.
    """
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    limit = FREQUENT_SHARE * counts.agg(F.sum("n")).scalar()
    frequent = F.broadcast(counts.where(F.col("n") > limit).select("product_id"))
    reduced = first_by(rows.join(frequent, "product_id", "left_semi"), ["product_id", day])
    return rows.join(frequent, "product_id", "left_anti").unionByName(reduced).repartition("product_id")


def catalog_changes(listings: DataFrame) -> DataFrame:
    """Products added to the current state, or changed in it, by the rows that
    landed on each UTC day, with the names of the changed fields.

    A product's rows are reduced to its first one by R per landing day before
    its days are put in order.
    """
    rows = _rows_by_product(clean_products(
        listings, utc_date(F.col("batch_ts")), keep=("batch_ts", "object_name", "slot", "landed_at")
    ).select(utc_date(F.col("landed_at")).alias("change_date"), *CURRENT_COLUMNS), "change_date")
    # As in first_by, columns that rank ascending are read back from their keys.
    keys = {name: f"_key{i}" for i, (name, desc) in enumerate(ORDER_R) if not desc}
    best = F.min(F.struct(*order_key(rows, ORDER_R), *[F.col(c) for c in COMPARED_COLUMNS if c not in keys]))
    days = Window.partitionBy("product_id").orderBy("change_date")
    states = rows.groupBy("product_id", "change_date").agg(best.alias("_best")).select(
        "product_id", "change_date",
        F.min("_best").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("_now"),
        F.min("_best").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    now, before = ({c: F.col(state)[keys.get(c, c)] for c in COMPARED_COLUMNS} for state in ("_now", "_before"))
    added = F.col("_before").isNull()
    differing = F.array_compact(F.array(*[
        F.when(added | ~now[c].eqNullSafe(before[c]), F.lit(c)) for c in COMPARED_COLUMNS
    ]))
    values = [c for c in CATALOG_COLUMNS if c in COMPARED_COLUMNS]
    return states.select(
        "product_id",
        "change_date",
        F.when(added, "added").otherwise("changed").alias("change_type"),
        differing.alias("changed_fields"),
        *[now[c].alias(c) for c in values],
    ).where(F.size("changed_fields") > 0)


# Reference SQL (DuckDB dialect) over a ``listings`` view.

CLEANED_LISTINGS_SQL = """
SELECT batch_ts, object_name, slot, product_id,
  coalesce(name, 'Unknown') AS name,
  coalesce(brand_name, 'Unknown') AS brand_name,
  CASE WHEN price >= 0 THEN price ELSE CAST(0 AS DOUBLE) END AS price,
  CASE WHEN original_price >= 0 THEN original_price
       WHEN price >= 0 THEN price ELSE CAST(0 AS DOUBLE) END AS original_price,
  CASE WHEN rating_average BETWEEN 0 AND 5 THEN rating_average END AS rating_average,
  coalesce(review_count, 0) AS review_count,
  coalesce(quantity_sold, 0) AS quantity_sold,
  coalesce(available, 0) AS available
FROM listings WHERE product_id IS NOT NULL
"""

ORDER_AFTER_BATCH_SQL = """object_name ASC NULLS LAST, slot ASC NULLS LAST,
  review_count DESC NULLS LAST, quantity_sold DESC NULLS LAST, name ASC NULLS LAST,
  brand_name ASC NULLS LAST, price ASC NULLS LAST, original_price ASC NULLS LAST,
  rating_average ASC NULLS LAST, available ASC NULLS LAST"""

LATEST_PRODUCT_STATE_SQL = f"""
SELECT product_id, batch_ts, object_name, slot, name, brand_name, price, original_price,
  rating_average, review_count, quantity_sold, available
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY batch_ts DESC NULLS LAST, {ORDER_AFTER_BATCH_SQL}) AS rn
      FROM ({CLEANED_LISTINGS_SQL}))
WHERE rn = 1
"""

NEW_PRODUCT_LAUNCHES_SQL = f"""
SELECT product_id, batch_ts AS first_seen, slot, brand_name, price, original_price
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY batch_ts ASC NULLS LAST, {ORDER_AFTER_BATCH_SQL}) AS rn
      FROM ({CLEANED_LISTINGS_SQL}))
WHERE rn = 1
"""

CURRENT_CATALOG_SQL = f"""
WITH l AS ({LATEST_PRODUCT_STATE_SQL}),
s AS (SELECT product_id, min(batch_ts) AS first_seen, max(batch_ts) AS last_seen,
        count(DISTINCT object_name) AS batches_seen
      FROM listings WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT l.product_id, l.name, l.brand_name, l.price, l.original_price, l.rating_average,
  l.review_count, l.quantity_sold, l.available, s.first_seen, s.last_seen, s.batches_seen
FROM l JOIN s USING (product_id)
"""

_COMPARED_SQL = "name, brand_name, price, original_price, rating_average, review_count, quantity_sold, available"

CATALOG_CHANGES_SQL = f"""
WITH landed AS (SELECT DISTINCT object_name, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM listings),
r AS (SELECT c.*, day FROM ({CLEANED_LISTINGS_SQL}) c JOIN landed USING (object_name)),
s AS (SELECT d.product_id, d.day, {_COMPARED_SQL}
      FROM (SELECT DISTINCT product_id, day FROM r) d
      JOIN r ON r.product_id = d.product_id AND r.day <= d.day
      QUALIFY row_number() OVER (PARTITION BY d.product_id, d.day
        ORDER BY batch_ts DESC NULLS LAST, {ORDER_AFTER_BATCH_SQL}) = 1),
n AS (SELECT *, list_filter([{", ".join(
        f"CASE WHEN lag(day) OVER w IS NULL OR {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
        for c in COMPARED_COLUMNS)}], lambda c: c IS NOT NULL) AS changed_fields,
        lag(day) OVER w IS NULL AS added
      FROM s WINDOW w AS (PARTITION BY product_id ORDER BY day))
SELECT product_id, day AS change_date, CASE WHEN added THEN 'added' ELSE 'changed' END AS change_type,
  changed_fields, {_COMPARED_SQL}
FROM n WHERE len(changed_fields) > 0
"""
