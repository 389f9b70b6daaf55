"""Broken batches never reach silver.  All listings are made up."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from listing_lake.functions.schemas import LISTINGS_SCHEMA
from listing_lake.operators.clean import clean_products
from listing_lake.functions.dates import utc_date
from listing_lake.plans.jobs import guarded_silver_load
from listing_lake.sources import catalog
from tests.compare import normalized

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def batch(object_name, landed, crawled, products, **changed):
    """Rows of one object; a row number stands for the product."""
    row = {
        "object_name": object_name, "landed_at": START + dt.timedelta(hours=landed), "batch_ts": START + dt.timedelta(hours=crawled),
        "name": "shoe", "brand_name": "own", "price": 5.0, "original_price": 6.0, "available": 1, "rating_average": 4.0,
        "review_count": 3, "quantity_sold": 2, **changed,
    }
    return [{**row, "slot": i, "product_id": p} for i, p in enumerate(products)]


BATCHES = [
    batch("a", 1, 1, [None, None]),
    batch("b", 2, 2, ["1", "2", "3", "4", "4", None]),
    batch("c", 3, 1, ["1", "2", "3", "4"]),
    batch("d", 4, 4, ["1", "1", "1"]),
    batch("e", 5, 5, ["1", "2"], rating_average=None),
    batch("f", 6, 2, ["1", "2"], price=-1.0),
    batch("g", 6, 7, ["1"], name=None),
    batch("h", 8, 8, []),
    batch("i", 9, 9, ["1"]),
    batch("j", 10, 9, [None]),
]
EXPECTED = {
    "a": (0, None, "empty"), "b": (4, None, "published"), "c": (4, "b", "older"), "d": (1, "b", "smaller"),
    "e": (2, "b", "field_lost"), "f": (2, "b", "published"), "g": (1, "f", "field_lost"), "i": (1, "f", "published"),
    "j": (0, "i", "empty"),
}


def listings_of(spark, batches):
    names = LISTINGS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row[n] for n in names) for rows in batches for row in rows], LISTINGS_SCHEMA)


def new_table(spark, scratch):
    catalog.create_namespaces(spark, [catalog.SILVER], f"{scratch}/warehouse")
    return f"{catalog.SILVER}.guarded_{uuid.uuid4().hex[:8]}"


def decisions(log):
    return {r.object_name: (r.products, r.base_object, r.decision) for r in log.collect()}


def silver_rows(spark, table):
    return normalized(tuple(r) for r in spark.table(table).collect())


def test_decisions_and_silver(spark, scratch):
    listings, table = listings_of(spark, BATCHES), new_table(spark, scratch)
    assert decisions(guarded_silver_load(listings, table)) == EXPECTED
    last = clean_products(listings.where("object_name = 'i'"), utc_date(F.col("landed_at")))
    expected = normalized(tuple(r) for r in last.collect())
    assert silver_rows(spark, table) == expected
    # The same objects again change nothing, nor do repeated rows.
    assert decisions(guarded_silver_load(listings, table)) == EXPECTED
    assert silver_rows(spark, table) == expected
    assert decisions(guarded_silver_load(listings.union(listings), new_table(spark, scratch))) == EXPECTED


def test_batches_one_by_one(spark, scratch):
    table, held = new_table(spark, scratch), []
    for last in (1, 2, 5, len(BATCHES)):
        log = decisions(guarded_silver_load(listings_of(spark, BATCHES[:last]), table))
        assert log == {name: EXPECTED[name] for name in log} and len(log) == min(last, len(EXPECTED))
        held.append(len(silver_rows(spark, table)))
    assert held == [0, 5, 5, 1]


def test_no_batches(spark, scratch):
    table = new_table(spark, scratch)
    assert guarded_silver_load(listings_of(spark, []), table).count() == 0
    assert spark.table(table).count() == 0
