"""Line-by-line reading of feed files, framing, type audit and quarantine,
on lines built here (the records are made up for the tests)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from listing_lake.operators.feed import (
    feed_framing_audit,
    quarantine_bad_lines,
    read_bronze_batch,
    read_lines,
    type_mismatch_audit,
)
from listing_lake.sources.bronze import read_bronze


def _lines(spark, obj, texts):
    rows = [(i + 1, obj, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, object_name string, line_no int, line string")


def _ids(df):
    return sorted(r["product_id"] for r in df.where(F.col("product_id").isNotNull()).collect())


R1, R2, R3 = '{"product_id":1}', '{"product_id":2}', '{"product_id":3}'

FRAMINGS = {
    "array": (["[", R1 + ",", R2, "]"], 2),
    "two arrays": (["[", R1 + ",", R2, "][", R1 + ",", R3, "]"], 4),
    "truncated": (["[", R1 + ",", R2 + ",", '{"product_id":'], 2),
    "array on one line": (["[" + R1 + "," + R2 + "]"], 0),
    "empty array": (["[", "", "]"], 0),
    "pretty printed": (["[", "{", '"product_id":1', "}", "]"], 0),
}


def test_framing_cases(spark):
    for name, (texts, kept) in FRAMINGS.items():
        rows = read_lines(_lines(spark, "o", texts).select("line"))
        assert len(_ids(rows)) == kept, name


def test_one_row_per_non_blank_line(spark):
    texts = ["[", R1 + ",", "   ", "", R2, "]"]
    out = read_bronze_batch(_lines(spark, "o", texts), "o").collect()
    assert sorted(r["line_no"] for r in out) == [1, 2, 5, 6]
    nulls = [r for r in out if r["line_no"] in (1, 6)]
    assert all(all(r[c] is None for c in r.asDict() if c != "line_no") for r in nulls)


def test_type_coercion(spark):
    line = ('{"product_id": 12, "name": "x", "brand_name": 5, "price": 2, "original_price": "12.5", '
            '"available": true, "rating_average": "NaN", "review_count": 1.5, "quantity_sold": "7"}')
    r = read_lines(_lines(spark, "o", [line]).select("line")).first()
    assert r["product_id"] == "12" and r["brand_name"] == "5"
    assert r["price"] == 2.0 and r["original_price"] is None
    assert math.isnan(r["rating_average"])
    assert r["available"] is None and r["review_count"] is None and r["quantity_sold"] is None
    big = read_lines(_lines(spark, "o", ['{"product_id":"a","quantity_sold":3000000000,'
                                         '"available":{"value":3},"price":NaN}']).select("line")).first()
    assert big["product_id"] == "a" and big["quantity_sold"] is None and big["available"] is None
    assert math.isnan(big["price"])


def test_object_and_boolean_are_not_text(spark):
    r = read_lines(_lines(spark, "o", ['{"product_id":"1","name":true,"brand_name":{"a":1}}'])
                   .select("line")).first()
    assert r["name"] is None and r["brand_name"] is None and r["product_id"] == "1"


def test_framing_audit(spark):
    texts = ["[", R1 + ",", "garbage", R2, "][", R3, "]"]
    a = feed_framing_audit(_lines(spark, "o", texts)).first()
    assert (a["lines"], a["record_lines"], a["framing_lines"], a["corrupt_lines"]) == (7, 3, 2 + 1, 1)
    assert a["arrays"] == 2 and a["truncated"] is False
    t = feed_framing_audit(_lines(spark, "p", ["[", R1 + ",", '{"product_id": 2, "na'])).first()
    assert t["truncated"] is True and t["corrupt_lines"] == 1


def test_type_mismatch_audit_and_quarantine(spark):
    texts = [
        "[",
        '{"product_id": 1, "price": "12.5", "quantity_sold": true},',
        '{"product_id": null, "price": 1},',
        '{"name": "no id"},',
        '{"product_id": 4, "price": "NaN", "rating_average": NaN},',
        '{"product_id": 5, "name": "cut',
        "]",
    ]
    lines = _lines(spark, "o", texts)
    audit = {(r["field"]): r["mismatches"] for r in type_mismatch_audit(lines).collect()}
    assert audit == {"price": 1, "quantity_sold": 1}
    reasons = {r["line_no"]: r["reason"] for r in quarantine_bad_lines(lines).collect()}
    assert reasons == {2: "bad_type", 3: "missing_id", 4: "missing_id", 6: "unparsable"}


def test_read_landed_file(spark, scratch):
    path = f"{scratch}/feed.json"
    with open(path, "w") as f:
        f.write("[\n" + R1 + ",\n" + R2 + "\n][\n" + R1 + ",\n" + R3 + "\n]\n")
    assert _ids(read_bronze(spark, path)) == ["1", "1", "2", "3"]
