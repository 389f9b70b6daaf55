"""Distances between batches against plain Python.  The listings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from listing_lake.functions.schemas import LISTINGS_SCHEMA
from listing_lake.operators.drift import batch_value_drift


def _listings(spark, prices_by_object):
    rows = []
    for day, (name, prices) in enumerate(prices_by_object, 1):
        at = dt.datetime(2025, 5, day, tzinfo=dt.timezone.utc)
        rows += [(at, name, at, 1, "p", "n", "b", price, None, None, None, None, None) for price in prices]
    return spark.createDataFrame(rows, LISTINGS_SCHEMA)


def _distance(one, other):
    share = lambda values, most: sum(v <= most for v in values) / len(values)
    return max(abs(share(one, v) - share(other, v)) for v in {*one, *other})


def _by_object(listings):
    found = batch_value_drift(listings).collect()
    assert {r["field"] for r in found} == {"price"}
    return {r["object_name"]: (r["value_count"], r["prev_object"], r["distance"]) for r in found}


def test_distances_equal_those_over_all_values(spark):
    draw = random.Random(4)
    objects = [(f"o{n}", [draw.choice([-3.0, 0.0, -0.0, 7.5, draw.uniform(0, 10 ** (n % 4))]) for _ in range(40 + 9 * n)])
               for n in range(7)]
    objects.append(("o7", objects[6][1] * 2))
    want = {name: (len(values), objects[n - 1][0] if n else None, _distance(values, objects[n - 1][1]) if n else None)
            for n, (name, values) in enumerate(objects)}
    assert _by_object(_listings(spark, objects)) == {
        k: (n, prev, d if d is None else pytest.approx(d, abs=1e-12)) for k, (n, prev, d) in want.items()}


def test_objects_without_values_or_name(spark):
    nan = float("nan")
    found = _by_object(_listings(spark, [
        ("a", [1.0, 2.0, None]), ("b", [None, nan]), ("c", [2.0, 1.0, nan]), (None, [1.0]), ("d", [1.0]), ("e", [5.0])]))
    # Nothing is compared with an object that has no name, so all of "d" counts as moved.
    assert found == {"a": (2, None, None), "c": (2, "a", 0.0), "d": (1, None, 1.0), "e": (1, "d", 1.0)}


def test_counted_values_meet_in_one_shuffle(spark):
    plan = batch_value_drift(_listings(spark, [("a", [1.0])]))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(field#\d+, cell#\d+L?, ", plan)
    assert len(set(re.findall(r"Exchange hashpartitioning\([^)]*value#[^)]*", plan))) == 1
