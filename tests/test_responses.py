"""Response parsing, item extraction and paging on bodies built here (the
responses are made up for the tests)."""

from __future__ import annotations

import json

from listing_lake.functions.schemas import LITERAL_FIELD_MAP
from listing_lake.operators.responses import (
    crawl_completeness,
    extract_records,
    latest_response_per_page,
    next_page_requests,
    page_counts,
    parse_response_pages,
    response_key_profile,
)

ITEM = {"id": 101, "name": "giày chạy bộ", "brand_name": "Acme", "price": 250000,
        "original_price": 300000, "availability": 1, "quantity_sold": {"value": 12},
        "rating_average": 4.5, "review_count": 8, "ignored": True}
OLD_ITEM = {"id": "102", "availability ": 0, "quantity_sold.value": 5, "price": "9"}


def _pages(spark, bodies, crawl="c1", status=200):
    rows = [(i + 1, crawl, "giày", i + 1, None, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "fetch_id bigint, crawl_id string, search_term string, page bigint, "
              "fetched_at timestamp, http_status int, body string")


def _body(items, paging):
    doc = {"data": items}
    if paging is not None:
        doc["paging"] = paging
    return json.dumps(doc, ensure_ascii=False)


def test_both_field_maps(spark):
    pages = _pages(spark, [_body([ITEM, OLD_ITEM], {"current_page": 1, "total": 81})])
    intended = {r["item_index"]: r for r in extract_records(pages).collect()}
    assert intended[0]["available"] == 1 and intended[0]["quantity_sold"] == 12
    assert intended[0]["product_id"] == "101" and intended[0]["price"] == 250000.0
    assert intended[1]["available"] is None and intended[1]["price"] is None
    literal = {r["item_index"]: r for r in extract_records(pages, LITERAL_FIELD_MAP).collect()}
    assert literal[0]["available"] is None and literal[0]["quantity_sold"] is None
    assert literal[1]["available"] == 0 and literal[1]["quantity_sold"] == 5


def test_parse_flags(spark):
    bodies = [_body([ITEM], {"total": 3}), '{"data": [', "<html>oops</html>", None,
              '{"data": null}', "[1, 2]", _body([], None),
              '{"data": [], "paging": {"total": 81.0, "current_page": "2"}}']
    got = {r["fetch_id"]: r for r in parse_response_pages(_pages(spark, bodies)).collect()}
    assert [got[i]["parsed"] for i in range(1, 9)] == [True, False, False, False, True, False, True, True]
    assert got[1]["n_items"] == 1 and got[1]["total"] == 3 and got[1]["current_page"] is None
    assert got[5]["n_items"] is None and got[7]["n_items"] == 0
    assert got[8]["total"] == 81 and got[8]["current_page"] is None


PAGING = [  # (total, current_page, pages, next page or None)
    (None, None, 1, None), (39, 1, 1, None), (40, 1, 2, 2),
    (80, 2, 3, 3), (80, 3, 3, None), (81, 2, 3, 3),
]


def test_paging(spark):
    bodies = []
    for total, current, _, _ in PAGING:
        paging = {k: v for k, v in (("total", total), ("current_page", current)) if v is not None}
        bodies.append(_body([], paging or None))
    pages = _pages(spark, bodies)
    counts = {r["fetch_id"]: r["pages"] for r in page_counts(pages).collect()}
    assert [counts[i + 1] for i in range(len(PAGING))] == [p for _, _, p, _ in PAGING]
    prefix = "https://x.invalid/q=gi%C3%A0y&page="
    nxt = {r["fetch_id"]: r for r in next_page_requests(pages, prefix).collect()}
    for i, (_, _, _, want) in enumerate(PAGING):
        if want is None:
            assert i + 1 not in nxt
        else:
            assert nxt[i + 1]["next_page"] == want and nxt[i + 1]["url"] == prefix + str(want)


def test_latest_response_and_completeness(spark):
    rows = [
        (1, "c", "t", 1, None, 200, _body([ITEM], {"total": 81, "current_page": 1})),
        (2, "c", "t", 2, None, 503, "<html/>"),
        (3, "c", "t", 2, None, 200, '{"data": [{"id": 1}'),
        (4, "c", "t", 1, None, 200, _body([ITEM], {"total": 81, "current_page": 1})),
        (5, "d", "t", 1, None, 500, "<html/>"),
    ]
    pages = spark.createDataFrame(rows, "fetch_id bigint, crawl_id string, search_term string, "
                                        "page bigint, fetched_at timestamp, http_status int, body string")
    latest = {(r["crawl_id"], r["page"]): r["fetch_id"] for r in latest_response_per_page(pages).collect()}
    assert latest == {("c", 1): 4}
    comp = {r["crawl_id"]: r for r in crawl_completeness(pages).collect()}
    assert comp["c"]["expected_pages"] == 3 and comp["c"]["missing_pages"] == [(2, 3)]
    assert comp["c"]["complete"] is False and comp["c"]["fetched_pages"] == 1
    assert comp["d"]["expected_pages"] is None and comp["d"]["complete"] is False


def test_key_profile(spark):
    pages = _pages(spark, [_body([ITEM, OLD_ITEM], None)])
    prof = {(r["key_name"], r["json_type"]): r["items"] for r in response_key_profile(pages).collect()}
    assert prof[("id", "integer")] == 1 and prof[("id", "string")] == 1
    assert prof[("availability ", "integer")] == 1 and prof[("quantity_sold", "object")] == 1
    assert prof[("rating_average", "fractional")] == 1 and prof[("ignored", "boolean")] == 1


def _json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fractional"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def test_key_profile_matches_python_reading(spark, sf001):
    from listing_lake.sources import tables

    pages = tables.api_pages(spark, sf001)
    want = {}
    for r in pages.select("body").collect():
        try:
            doc = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            continue
        for item in doc["data"]:
            if isinstance(item, dict):
                for k, v in item.items():
                    key = (k, _json_type(v))
                    want[key] = want.get(key, 0) + 1
    got = {(r["key_name"], r["json_type"]): r["items"] for r in response_key_profile(pages).collect()}
    assert got == want


def test_crawl_records_equal_records_of_latest_fetches(spark):
    from listing_lake.operators.responses import crawl_records, latest_pages
    from listing_lake.plans.runs import newest_crawl
    from listing_lake.sources import tables
    from tests.compare import normalized
    from tests.conftest import data_dir

    for scale in ("sf0.01", "odd", "sf0.1"):
        pages = tables.api_pages(spark, data_dir(scale))
        crawl = newest_crawl(pages)
        one = pages.where(pages.crawl_id == crawl)
        want = extract_records(latest_pages(one)).drop("fetch_id", "item_index")
        got = crawl_records(pages, crawl)
        assert normalized(map(tuple, got.collect())) == normalized(map(tuple, want.collect()))


def test_pairs_of_products_on_result_pages(spark):
    from itertools import combinations

    from listing_lake.operators.page_products import products_listed_together

    # "hot" is on every page with products; "c" and "m" meet too rarely, "x" is listed once.
    listed = [["hot", "a", "b", "b"], ["b", "hot", "a", None], ["a", "b", "hot", "c"], ["hot", "c", "m"], ["m", "hot", "c", "b"],
              ["hot", "m", "b", "x"], [], [None]]
    pages = _pages(spark, [_body([{**ITEM, "id": i} for i in ids], None) for ids in listed])
    on = {p: {n for n, ids in enumerate(listed) if p in ids} for ids in listed for p in ids if p}
    want = {(a, b): (len(on[a] & on[b]), len(on[a] & on[b]) * 6 / (len(on[a]) * len(on[b])))
            for a, b in combinations(sorted(on), 2) if len(on[a] & on[b]) >= 3}
    assert len(want) == 5
    for given in (pages, pages.withColumn("fetch_id", pages.fetch_id + 100).union(pages)):
        got = products_listed_together(given).collect()
        assert {(r["product_a"], r["product_b"]): (r["pages"], r["lift"]) for r in got} == want and len(got) == 5
