"""Only a text that is exactly one JSON object is a record.  The malformed and
odd lines are made up for these tests."""

from __future__ import annotations

import pytest

from listing_lake.operators import approx, feed, responses

ONE = '{"product_id":1}'


@pytest.mark.parametrize("line, product_id", [
    (ONE, "1"), (f"{ONE},", "1"), (f"{ONE} {ONE}", None), (f"{ONE},{ONE}", None), (ONE + "}", None),
    ("{'product_id':1}", None), ('{"product_id":', None), ("5", None), ('["a"]', None),
    ('{"product_id":1,"product_id":2}', "2"), ('{"product_id":1.50}', "1.50"), ('{"product_id":1e5}', "1e5"),
    ('{"product_id":' + "7" * 41 + "}", "7" * 41), ('{"product_id":true}', None),
    ('{"product_id":-0}', "-0"), ('{"product_id":0}', "0"), ('{"product_id":7,"price":-INF}', None),
    ('{"product_id":1.50,"price":Infinity}', None), ('{"product_id":"INF","name":"a \\" Infinity"}', "INF"),
    ('{"product_id":"' + "x\\n" * 9000 + 'INF"}', "x\n" * 9000 + "INF"), ('{"product_id":1.50,"price":NaN}', "1.50"),
    ("\u00a0" + ONE, "1"),
])
def test_lines(spark, line, product_id):
    lines = spark.createDataFrame([(line,)], "line string")
    assert [r["product_id"] for r in feed.read_lines(lines).collect()] == [product_id]


def test_bodies(spark):
    bodies = [
        '{"data":[{"id":1,"id":2.50,"name":"a"},{"id":3},4],"paging":{"total":-1}}', '{"data":[{"id":9}]} {}',
    ]
    pages = spark.createDataFrame(
        [(i, f"c{i}", 1, 200, b) for i, b in enumerate(bodies)],
        "fetch_id long, crawl_id string, page long, http_status int, body string",
    )
    assert [r["product_id"] for r in responses.extract_records(pages).orderBy("item_index").collect()] == ["2.50", "3", None]
    assert [r["product_id"] for r in responses.crawl_records(pages, "c0").collect()] == ["2.50", "3", None]
    found = {r["crawl_id"]: r for r in responses.crawl_completeness(pages).collect()}
    assert (found["c0"]["expected_pages"], found["c0"]["missing_pages"]) == (0, [])


def test_odd_bodies_leave_others_alone(spark):
    bodies = [
        '\u00a0{"data":[{"id":1.5}]}', '\n {"data":[{"id":1.5},{"id":-0}],"paging":{"total":999999999999999}}\t',
        '{"data":[{"id":1.5}],"paging":{"total":INF}}', '{"data":[{"id":2}],"paging":{"total":90}}',
    ]
    pages = spark.createDataFrame(
        [(i, f"c{i}", 2, 200, b) for i, b in enumerate(bodies)],
        "fetch_id long, crawl_id string, page long, http_status int, body string",
    )
    records = responses.extract_records(pages).select("fetch_id", "product_id").collect()
    assert sorted(map(tuple, records)) == [(1, "-0"), (1, "1.5"), (3, "2")]
    found = {r["crawl_id"]: (r["expected_pages"], r["missing_pages"], r["complete"]) for r in responses.crawl_completeness(pages).collect()}
    assert found == {
        "c0": (None, [], False), "c1": (25 * 10**12, [(1, 1), (3, 25 * 10**12)], False),
        "c2": (None, [], False), "c3": (3, [(1, 1), (3, 3)], False),
    }


def test_building_a_report_starts_no_job(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/api_pages.parquet")
    joined = pages.join(pages.select("fetch_id").distinct(), "fetch_id")
    spark.sparkContext.setJobGroup("building", "plan only")
    responses.brand_share_of_search(joined)
    responses.search_term_summary(joined)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_products_just_above_the_share_are_reported(spark):
    rows = spark.range(99_010).selectExpr("if(id < 1010, 'hot', cast(id % 2000 as string)) as product_id")
    assert [tuple(r) for r in approx.approx_heavy_products(rows).collect()] == [("hot", 1010)]


def test_distinct_products_stay_within_the_stated_error(spark):
    days = spark.range(200 * 20_000).selectExpr(
        "timestamp'2025-03-01 00:00:00' + make_dt_interval(cast(id div 20000 as int)) as batch_ts", "cast(id as string) as product_id"
    )
    found = approx.approx_distinct_products_by_day(days).collect()
    assert len(found) == 200 and all(abs(r["approx_products"] - 20_000) < 0.03 * 20_000 for r in found)
