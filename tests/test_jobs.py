"""Landing, replacement, sizing, history and catalog merge."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from listing_lake.functions.schemas import BRONZE_SCHEMA, LISTINGS_SCHEMA
from listing_lake.operators import current
from listing_lake.operators.current import latest_product_state
from listing_lake.operators.quality import QualityCheckError
from listing_lake.plans import jobs
from listing_lake.sources import catalog, tables
from listing_lake.sources.bronze import land_bronze_batch, read_bronze
from listing_lake.sources.catalog import drop_old_versions, replace_table
from listing_lake.sources.history import compact_history, read_history


def _records(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _rec(pid, price=1.0):
    return (pid, "n", "b", price, price, 1, 4.0, 1, 1)


def test_landing_round_trip_and_no_overwrite(spark, scratch):
    recs = _records(spark, [_rec("1"), _rec(None), ("3", None, None, None, None, None, None, None, None)])
    ts = dt.datetime(2025, 7, 1, 8, 7, 2)
    landed = land_bronze_batch(recs, f"{scratch}/bronze", ts)
    assert landed.path.endswith("batch_ts=20250701_080702") and landed.records == 3
    back = read_bronze(spark, landed.path)
    assert sorted(r["product_id"] or "" for r in back.collect()) == ["", "1", "3"]
    with pytest.raises(Exception):
        land_bronze_batch(recs, f"{scratch}/bronze", ts)
    land_bronze_batch(recs, f"{scratch}/bronze", ts + dt.timedelta(seconds=1))
    assert read_bronze(spark, landed.path).count() == 3


@pytest.mark.parametrize("rows, parts", [(0, 1), (99_999, 1), (100_000, 1), (199_999, 1), (200_000, 2)])
def test_output_partitions(rows, parts):
    assert jobs.output_partitions(rows) == parts


def _ns(spark, scratch):
    name = f"t{uuid.uuid4().hex[:8]}"
    catalog.create_namespaces(spark, [name], f"{scratch}/warehouse")
    return name


def test_replace_semantics(spark, scratch):
    ns = _ns(spark, scratch)
    table = f"{ns}.products"
    catalog.create_partitioned_table(spark, table)
    assert spark.table(table).count() == 0
    a = _records(spark, [_rec("a1"), _rec("a2")])
    b = _records(spark, [_rec("b1")])
    jobs.bronze_to_silver(spark, a, "2025-07-01", silver_table=table)
    load = jobs.bronze_to_silver(spark, b, "2025-07-02", silver_table=table)
    assert load.rows == 1 and [r["product_id"] for r in spark.table(table).collect()] == ["b1"]
    jobs.bronze_to_silver(spark, b, "2025-07-02", silver_table=table)
    assert spark.table(table).count() == 1
    # A failing check raises and leaves the previous rows readable.
    bad = _records(spark, [_rec(None)])
    cleaned_away = jobs.bronze_to_silver(spark, bad, "2025-07-03", silver_table=table)
    assert cleaned_away.rows == 0 and spark.table(table).count() == 0
    jobs.bronze_to_silver(spark, b, "2025-07-02", silver_table=table)
    failing = _records(spark, [_rec("x")]).withColumn(
        "price", F.when(F.col("product_id") == "x", F.raise_error(F.lit("disk full"))).otherwise(1.0))
    with pytest.raises(Exception):
        jobs.bronze_to_silver(spark, failing, "2025-07-04", silver_table=table)
    assert [r["product_id"] for r in spark.table(table).collect()] == ["b1"]
    assert spark.table(table).schema["ingestion_date"].dataType.simpleString() == "date"


def test_gate_blocks_write(spark, scratch, monkeypatch):
    ns = _ns(spark, scratch)
    table = f"{ns}.products"
    jobs.bronze_to_silver(spark, _records(spark, [_rec("a")]), "2025-07-01", silver_table=table)
    # Cleaning removes what the checks look for, so feed the gate raw rows.
    monkeypatch.setattr(jobs, "clean_products", lambda df, as_of: df.withColumn(
        "ingestion_date", F.lit(as_of).cast("date")))
    with pytest.raises(QualityCheckError):
        jobs.bronze_to_silver(spark, _records(spark, [_rec("z", -1.0)]), "2025-07-02", silver_table=table)
    assert [r["product_id"] for r in spark.table(table).collect()] == ["a"]


def test_history_reload_and_backfill(spark, sf001, scratch):
    listings = tables.listings(spark, sf001)
    path = f"{scratch}/history"
    jobs.load_history(listings, path)
    full = read_history(spark, path)
    n_full = full.count()
    objects = [r[0] for r in listings.select("object_name").distinct().orderBy("object_name").collect()]
    one = listings.where(F.col("object_name") == objects[0])
    jobs.load_history(one, path)
    assert read_history(spark, path).count() == n_full
    d = listings.where(F.col("object_name") == objects[0]).select(
        F.to_date("batch_ts").alias("d")).first()["d"]
    back = jobs.backfill_history(listings, path, d, d)
    assert back.count() == jobs.history_rows(one).count()
    jobs.backfill_history(listings, path, d, d)
    assert read_history(spark, path).count() == n_full


def test_merge_is_idempotent_and_order_free(spark, sf001, scratch):
    ns = _ns(spark, scratch)
    listings = tables.listings(spark, sf001)
    objects = [r[0] for r in listings.select("object_name", "batch_ts").distinct()
               .orderBy(F.desc("batch_ts")).collect()]
    table = f"{ns}.catalog"
    for obj in objects + objects[:1]:  # newest first, then a rerun
        out = jobs.merge_current_catalog(spark, listings.where(F.col("object_name") == obj), table)
    got = {r["product_id"]: r for r in out.collect()}
    want = {r["product_id"]: r for r in latest_product_state(listings).collect()}
    assert got.keys() == want.keys()
    for pid, w in want.items():
        g = got[pid]
        assert (g["price"], g["name"], g["batch_ts"]) == (w["price"], w["name"], w["batch_ts"]) or (
            g["price"] != g["price"] and w["price"] != w["price"])
    seen = listings.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_distinct("object_name").alias("n")).collect()
    assert all(got[r["product_id"]]["batches_seen"] == r["n"] for r in seen)


def test_crawl_lands_and_reads_back_every_field(spark, sf001, scratch):
    from listing_lake.operators.responses import crawl_records
    from listing_lake.plans.runs import newest_crawl
    from tests.compare import normalized

    pages = tables.api_pages(spark, sf001)
    crawl = newest_crawl(pages)
    landed = jobs.crawl_to_bronze(pages, crawl, f"{scratch}/bronze", dt.datetime(2025, 9, 13, 7, 6, 47))
    cols = BRONZE_SCHEMA.fieldNames()
    want = crawl_records(pages, crawl).select(*cols).collect()
    got = read_bronze(spark, landed.path).select(*cols).collect()
    assert landed.records == len(want)
    assert normalized(map(tuple, got)) == normalized(map(tuple, want))


def test_namespaces_and_partitioned_table(spark, scratch):
    ns = f"t{uuid.uuid4().hex[:8]}"
    assert catalog.create_namespaces(spark, [ns], f"{scratch}/warehouse") == [ns]
    version = catalog.create_partitioned_table(spark, f"{ns}.products")
    detail = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {version}").collect()}
    assert "ingestion_date" in detail.get("# Partition Information", "") or any(
        r[0] == "ingestion_date" for r in spark.sql(f"DESCRIBE TABLE {version}").collect()
    )
    cols = [f.name for f in spark.table(f"{ns}.products").schema.fields]
    assert cols[-1] == "ingestion_date" and len(cols) == 10
    assert catalog.create_partitioned_table(spark, f"{ns}.products") == f"{ns}.products"


def test_daily_run_stops_at_a_failed_check(spark, sf001, scratch, monkeypatch):
    from listing_lake.plans.runs import newest_crawl

    pages = tables.api_pages(spark, sf001)
    crawl = newest_crawl(pages)
    first = jobs.daily_catalog_run(spark, pages, crawl, f"{scratch}/lake", as_of="2025-09-13",
                                   batch_ts=dt.datetime(2025, 9, 13, 8, 0, 0))
    dim_before = spark.table(first.gold["dim_products"]).count()
    silver_before = spark.table(first.silver.table).count()
    # Let keyless rows through cleaning so that the null-id check fails.
    monkeypatch.setattr(jobs, "clean_products", lambda df, as_of: df.withColumn(
        "ingestion_date", F.lit(as_of).cast("date")).withColumn("product_id", F.lit(None).cast("string")))
    with pytest.raises(QualityCheckError):
        jobs.daily_catalog_run(spark, pages, crawl, f"{scratch}/lake", as_of="2025-09-14",
                               batch_ts=dt.datetime(2025, 9, 14, 8, 0, 0))
    assert spark.table(first.silver.table).count() == silver_before
    assert spark.table(first.gold["dim_products"]).count() == dim_before


def _listing(obj, day, product_id, price=5.0):
    ts = dt.datetime(2025, 7, day, 8)
    return (ts, obj, ts, 1, product_id, "n", "b", price, price, 1, 4.0, 1, 1)


def test_reload_that_empties_an_object_or_moves_its_date(spark, scratch):
    # Listings made up for the test.
    frame = lambda rows: spark.createDataFrame(rows, LISTINGS_SCHEMA)
    first = frame([_listing("a", 1, "1"), _listing("b", 1, "2"), _listing("c", 2, "3")])
    again = frame([_listing("a", 1, None), _listing("b", 5, "2", 7.0)])
    path = f"{scratch}/history"
    jobs.load_history(first, path)
    # A load that stopped before it listed its objects is not seen.
    jobs.history_rows(again).withColumn("load_id", F.lit("9")).write.mode("append").partitionBy(
        "ingestion_date").parquet(f"{path}/rows")
    assert read_history(spark, path).count() == 3
    jobs.load_history(again, path)
    expected = [("b", dt.date(2025, 7, 5), 7.0), ("c", dt.date(2025, 7, 2), 5.0)]
    found = lambda where: sorted((r["object_name"], r["ingestion_date"], r["price"]) for r in read_history(spark, where).collect())
    assert found(path) == expected
    compact_history(spark, path, f"{scratch}/compact")
    assert found(f"{scratch}/compact") == expected


def test_merge_stopped_before_publishing_can_be_rerun(spark, scratch, monkeypatch):
    # Listings made up for the test.
    table = f"{_ns(spark, scratch)}.catalog"
    batches = [spark.createDataFrame([_listing(o, d, "1")], LISTINGS_SCHEMA) for o, d in (("a", 1), ("b", 2))]
    jobs.merge_current_catalog(spark, batches[0], table)
    with monkeypatch.context() as broken:
        broken.setattr(jobs.catalog, "publish", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            jobs.merge_current_catalog(spark, batches[1], table)
    for _ in range(2):
        merged = jobs.merge_current_catalog(spark, batches[1], table).collect()
    assert [r["batches_seen"] for r in merged] == [2]


def test_old_versions_are_dropped_but_never_the_published_one(spark, scratch):
    name = f"{_ns(spark, scratch)}.products"
    versions = [replace_table(spark.range(n), name) for n in (1, 2, 3)]
    replace_table(spark.range(9), name + "_other")
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=31)
    assert drop_old_versions(spark, name, dt.timedelta(days=40), later) == []
    assert drop_old_versions(spark, name, dt.timedelta(days=30), later) == sorted(versions[:2])
    assert drop_old_versions(spark, name, dt.timedelta(days=30), later) == []
    assert spark.table(name).count() == 3 and spark.table(name + "_other").count() == 9


def test_change_feed_appends_each_landing_day_once(spark, scratch):
    # Listings made up for the test.
    first = spark.createDataFrame([_listing("a", 1, "1"), _listing("a", 1, "2")], LISTINGS_SCHEMA)
    both = first.union(spark.createDataFrame([_listing("b", 2, "1"), _listing("b", 2, "3")], LISTINGS_SCHEMA))
    found = lambda feed: sorted((r["product_id"], r["change_date"].day, r["change_type"]) for r in feed.collect())
    added = [("1", 1, "added"), ("2", 1, "added")]
    assert found(jobs.publish_catalog_changes(first, f"{scratch}/feed")) == added
    for _ in range(2):
        assert found(jobs.publish_catalog_changes(both, f"{scratch}/feed")) == sorted(added + [("3", 2, "added")])


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_changes_of_frequent_and_other_products(spark, monkeypatch, share):
    # Listings made up for the test: "hot" fills most slots, "b" lands late, and "c" repeats earlier values.
    monkeypatch.setattr(current, "FREQUENT_SHARE", share)
    row = lambda day, landed, slot, product_id, price, rating=4.0: (
        dt.datetime(2025, 7, day, 8), f"o{day}", dt.datetime(2025, 7, landed, 9), slot, product_id, "n", None, price, price, 1, rating, 1, 1)
    rows = [row(day, day, slot, "hot", 10.0 * day + slot) for day in (1, 2, 4) for slot in range(30, 0, -1)]
    rows += [row(2, 2, 31, "b", 5.0), row(1, 5, 31, "b", 9.0), row(1, 1, 32, "c", 7.0), row(2, 2, 32, "c", 7.0),
             row(4, 4, 32, "c", 7.0, None), row(4, 4, 32, "c", 7.0, None), row(4, 4, 33, None, 1.0), row(4, 4, 34, "", float("nan"))]
    changes = current.catalog_changes(spark.createDataFrame(rows, LISTINGS_SCHEMA).repartition(5)).collect()
    assert all(len(r["changed_fields"]) == 8 and r["brand_name"] == "Unknown" for r in changes if r["change_type"] == "added")
    assert sorted((r["product_id"], r["change_date"].day, str(r["price"]), r["change_type"]) for r in changes) == [
        ("", 4, "nan", "added"), ("b", 2, "5.0", "added"), ("c", 1, "7.0", "added"), ("c", 4, "7.0", "changed"),
        ("hot", 1, "11.0", "added"), ("hot", 2, "21.0", "changed"), ("hot", 4, "41.0", "changed")]
    assert {(r["product_id"], *r["changed_fields"]) for r in changes if r["change_type"] == "changed"} == {
        ("c", "rating_average"), ("hot", "original_price", "price")}
