"""Retention against exact counts, and change points against all splits.  Sales
series are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from listing_lake.operators import retention
from listing_lake.operators.change_points import best_split
from listing_lake.plans import runs
from listing_lake.sources import tables
from tests.compare import duck_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_stays_within_its_error(spark, scale):
    root = data_dir(scale)
    exact = {tuple(row[:2]): row[2:] for row in duck_rows(root, retention.PRODUCT_RETENTION_SQL)[1]}
    found = runs.run_product_retention_by_day(spark, root).collect()
    assert len(found) == len(exact)
    for row in found:
        products, retained, later = exact[row["from_date"], row["to_date"]]
        both = products + later - retained
        allowed = 0.05 * both if both >= 1000 else 0
        assert abs(row["approx_products"] - products) <= allowed and abs(row["approx_retained"] - retained) <= allowed


def test_late_batches_touch_their_own_day(spark, sf0001, scratch):
    listings = tables.listings(spark, sf0001)
    late = listings.where("crc32(cast(object_name as binary)) % 3 = 0")
    rest = listings.where("crc32(cast(object_name as binary)) % 3 != 0")
    retention.store_day_sketches(rest, f"{scratch}/days")
    retention.store_day_sketches(late, f"{scratch}/days")
    retention.store_day_sketches(late, f"{scratch}/days")
    retention.store_day_sketches(listings, f"{scratch}/at-once")
    read = lambda name: sorted(retention.product_retention_by_day(retention.read_day_sketches(spark, f"{scratch}/{name}")).collect())
    assert read("days") == read("at-once")
    assert retention.read_day_sketches(spark, f"{scratch}/days").groupBy("day").count().where("count > 1").count() == 0


def _expected(values):
    n = len(values)
    price = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0
    best = []
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            runs_ = np.split(np.array(values, float), cuts)
            cost = sum(((r - r.mean()) ** 2).sum() for r in runs_) + price * count
            best.append((round(cost, 6), count, (0, *cuts)))
    return list(min(best)[2])


def test_equals_all_splits():
    draw = random.Random(1)
    series = [[draw.choice([0, 0, 1, 5, 6, 20]) * 1.0 for _ in range(draw.randrange(1, 11))] for _ in range(150)]
    for values in series + [[3.0] * 9, [0, 0, 0, 9, 9, 9], [1.0]]:
        assert best_split(np.array(values, float)) == _expected(values), values
        assert best_split(np.array(values, float) * 1e7) == _expected(values), values


def test_periods_cover_each_brand_once(spark, sf001):
    found = runs.run_sales_change_points(spark, sf001).orderBy("brand_key", "period_start").collect()
    assert found and all(r["period_start"] <= r["period_end"] and r["days"] >= 1 for r in found)
    assert all(a["brand_key"] != b["brand_key"] or a["period_end"] < b["period_start"] for a, b in zip(found, found[1:]))
