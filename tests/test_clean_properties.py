"""Properties of cleaning on generated bronze rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from listing_lake.functions.schemas import BRONZE_SCHEMA
from listing_lake.operators.clean import clean_products
from listing_lake.operators.gold import dim_products, fact_product
from listing_lake.operators.quality import negative_price_count, null_id_count

texts = st.one_of(st.none(), st.sampled_from(["", " ", "a", "Giày", "x y"]))
doubles = st.one_of(st.none(), st.sampled_from([-5.0, -0.01, 0.0, 3.0, 5.0, 5.01, 250000.0, math.nan]))
ints = st.one_of(st.none(), st.sampled_from([-9, 0, 1, 7, 2**31 - 1]))
rows = st.lists(st.tuples(texts, texts, texts, doubles, doubles, ints, doubles, ints, ints), max_size=12)


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in row)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_cleaning_properties(spark, data):
    bronze = spark.createDataFrame(data, BRONZE_SCHEMA)
    silver = clean_products(bronze, "2025-07-01")
    keyed = sum(1 for r in data if r[0] is not None)
    counts = silver.agg(null_id_count(), negative_price_count()).first()
    assert tuple(counts) == (0, 0)
    again = clean_products(silver.drop("ingestion_date"), "2025-07-01")
    assert sorted(map(_key, silver.collect())) == sorted(map(_key, again.collect()))
    assert silver.count() == dim_products(silver).count() == fact_product(silver).count() == keyed
