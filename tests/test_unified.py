"""The unified catalog against its three sources, row by row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listing_lake.operators.clean import clean_products
from listing_lake.operators.current import latest_product_state
from listing_lake.operators.feed import read_lines
from listing_lake.operators.responses import extract_records, latest_pages
from listing_lake.operators.unified import VALUE_COLUMNS, object_time, unified_catalog
from listing_lake.sources import tables
from tests.compare import normalized
from tests.conftest import data_dir

UTC = dt.timezone.utc


def _time(value):
    return value.replace(tzinfo=None)


def _name_time(name, landed_at):
    for part in name.replace(".", "_").split("raw_data/products_")[-1:]:
        try:
            return dt.datetime.strptime(part[:15], "%Y%m%d_%H%M%S")
        except ValueError:
            return _time(landed_at)


@pytest.mark.parametrize("scale, sources", [("sf0.001", {"batch", "feed", "response"}), ("odd", {"batch", "feed"})])
def test_latest_observation_wins(spark, scale, sources):
    root = data_dir(scale)
    # Newer sources would hide the others if they held all their rows.
    listings = tables.listings(spark, root).where("batch_ts < '2025-08-01' OR slot % 5 = 0")
    lines, pages = tables.feed_lines(spark, root).where("line_no % 3 = 0"), tables.api_pages(spark, root)
    seen: dict[str, list] = {}
    values = lambda r: tuple(r[c] for c in VALUE_COLUMNS)
    for r in latest_product_state(listings).collect():
        seen.setdefault(r["product_id"], []).append((_time(r["batch_ts"]), 0, (), "batch", values(r)))
    feed = clean_products(read_lines(lines, keep=["object_name", "line_no", "landed_at"]),
                          keep=("object_name", "line_no", "landed_at"))
    for r in feed.collect():
        at = _name_time(r["object_name"], r["landed_at"])
        seen.setdefault(r["product_id"], []).append((at, 1, (r["object_name"], r["line_no"]), "feed", values(r)))
    items = clean_products(extract_records(latest_pages(pages), keep=("fetch_id", "fetched_at")),
                           keep=("fetch_id", "fetched_at", "item_index"))
    for r in items.collect():
        seen.setdefault(r["product_id"], []).append(
            (_time(r["fetched_at"]), 2, (r["fetch_id"], r["item_index"]), "response", values(r)))
    want = []
    for product, found in seen.items():
        newest = max(f[0] for f in found)
        best = min((f for f in found if f[0] == newest), key=lambda f: f[1:3])
        want.append((product, best[3], newest, *best[4], len({f[3] for f in found})))
    got = unified_catalog(listings, lines, pages).collect()
    assert {r["source"] for r in got} == sources
    assert normalized(tuple(r) for r in got) == normalized(want)


def test_time_in_a_file_name(spark):
    names = ["raw_data/products_20250701_080702_w1.json", "products_20251301_080702.json", "x", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    found = [r[0] for r in rows.select(F.date_format(object_time(F.col("name")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert found == ["2025-07-01 08:07:02", None, None, None]
