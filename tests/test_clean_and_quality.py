"""Cleaning rules and quality checks on rows built here, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from listing_lake.functions.schemas import BRONZE_SCHEMA
from listing_lake.operators.clean import clean_products
from listing_lake.operators.quality import (
    NEGATIVE_PRICE,
    NULL_PRODUCT_ID,
    QualityCheckError,
    enforce_quality,
    quality_report,
)

NAN = float("nan")

# Inputs in silver order: id, name, brand, price, list price, rating,
# reviews, sold, available; with the expected cleaned row (None = dropped).
GOLDEN = [
    (("1", "a", "b", 10.0, 12.0, 4.5, 3, 7, 1), ("1", "a", "b", 10.0, 12.0, 4.5, 3, 7, 1)),
    (("1", "a", "b", 10.0, 12.0, 4.5, 3, 7, 1), ("1", "a", "b", 10.0, 12.0, 4.5, 3, 7, 1)),
    ((None, "a", "b", 10.0, 12.0, 4.5, 3, 7, 1), None),
    (("2", None, None, None, None, None, None, None, None), ("2", "Unknown", "Unknown", 0.0, 0.0, None, 0, 0, 0)),
    (("3", "a", "b", -5.0, None, 0.0, 1, 1, 1), ("3", "a", "b", 0.0, 0.0, 0.0, 1, 1, 1)),
    (("4", "a", "b", 8.0, -1.0, 5.0, 1, 1, 1), ("4", "a", "b", 8.0, 8.0, 5.0, 1, 1, 1)),
    (("5", "a", "b", -2.0, -3.0, 5.01, 1, 1, 1), ("5", "a", "b", 0.0, 0.0, None, 1, 1, 1)),
    (("6", "a", "b", 9.0, 0.0, -0.01, 1, 1, 1), ("6", "a", "b", 9.0, 0.0, None, 1, 1, 1)),
    (("", "", " ", 1.0, 1.0, 3.0, -4, -9, 7), ("", "", " ", 1.0, 1.0, 3.0, -4, -9, 7)),
    (("7", "a", "b", NAN, None, NAN, 1, 1, 1), ("7", "a", "b", NAN, NAN, None, 1, 1, 1)),
]

SILVER_ORDER = ["product_id", "name", "brand_name", "price", "original_price",
                "rating_average", "review_count", "quantity_sold", "available"]


def _frame(spark, rows):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_SCHEMA.fields)
    by_name = [dict(zip(SILVER_ORDER, r)) for r in rows]
    ordered = [tuple(d[f.name] for f in BRONZE_SCHEMA.fields) for d in by_name]
    return spark.createDataFrame(ordered, schema)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else str(v) for v in row)


def test_golden_rows(spark):
    raw = _frame(spark, [r for r, _ in GOLDEN])
    got = clean_products(raw, "2025-07-01").collect()
    expected = [e for _, e in GOLDEN if e is not None]
    assert len(got) == len(expected)
    got_rows = sorted((tuple(r[c] for c in SILVER_ORDER) for r in got), key=_key)
    for g, e in zip(got_rows, sorted(expected, key=_key)):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
    assert {r["ingestion_date"].isoformat() for r in got} == {"2025-07-01"}


def test_cleaning_is_idempotent_and_passes_checks(spark):
    raw = _frame(spark, [r for r, _ in GOLDEN])
    once = clean_products(raw, "2025-07-01")
    twice = clean_products(once.drop("ingestion_date"), "2025-07-01")
    assert sorted(map(_key, once.collect())) == sorted(map(_key, twice.collect()))
    assert enforce_quality(once).rows == 9


def test_quality_counts_on_raw_rows(spark):
    raw = _frame(spark, [r for r, _ in GOLDEN])
    report = quality_report(raw).first()
    assert (report["null_ids"], report["negative_price_rows"]) == (1, 3)
    assert report["failed_check"] == NULL_PRODUCT_ID and report["violations"] == 1
    with pytest.raises(QualityCheckError) as err:
        enforce_quality(raw)
    assert err.value.check == NULL_PRODUCT_ID and err.value.violations == 1


def test_negative_price_check_runs_second(spark):
    raw = _frame(spark, [r for r, _ in GOLDEN if r[0] is not None])
    with pytest.raises(QualityCheckError) as err:
        enforce_quality(raw)
    assert err.value.check == NEGATIVE_PRICE and err.value.violations == 3


def test_empty_input_passes(spark):
    empty = _frame(spark, []).where(F.lit(False))
    assert enforce_quality(clean_products(empty, "2025-07-01")).rows == 0
    assert quality_report(empty).first()["failed_check"] == "passed"


def test_cleaning_plan_is_one_stage_without_python(spark):
    raw = _frame(spark, [r for r, _ in GOLDEN])
    plan = clean_products(raw, "2025-07-01")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan
