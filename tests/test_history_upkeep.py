"""Compacting the silver history and expiring table versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listing_lake.operators.current import cleaned_rows
from listing_lake.plans import runs
from listing_lake.sources import catalog, history_table, tables, versions


@pytest.fixture()
def name(spark, scratch):
    catalog.create_namespaces(spark, ["upkeep"], scratch)
    return f"upkeep.t{scratch.rpartition('-')[2].lower()}"


def _rows(frame):
    return Counter(map(str, frame.collect()))


def test_compaction_keeps_rows_and_counts_files(spark, sf0001, name):
    listings = tables.listings(spark, sf0001)
    rows = cleaned_rows(listings)
    history_table.create_history(spark, name)
    history_table.load_objects(rows, listings, name)
    history_table.load_objects(rows, listings, name)  # the same objects again
    before = _rows(spark.table(name))
    assert sum(before.values()) == rows.count()
    old = catalog.view_property(spark, name, catalog.VERSION)
    assert history_table.compact(spark, name, 100)
    assert _rows(spark.table(name)) == before and not spark.catalog.tableExists(old)
    for date in history_table.stored_dates(spark, name).collect():
        assert date["files"] == max(1, date["rows"] // 100)
    assert not history_table.compact(spark, name, 100) and _rows(spark.table(name)) == before

    one = listings.agg(F.min("object_name")).first()[0]
    fewer = rows.where((F.col("object_name") == one) & (F.col("slot") % 2 == 0))
    history_table.load_objects(fewer, listings.where(F.col("object_name") == one), name)
    others = _rows(spark.table(name).where(F.col("object_name") != one))
    assert others == Counter({r: n for r, n in before.items() if f"object_name='{one}'" not in r})
    assert spark.table(name).where(F.col("object_name") == one).count() == fewer.count()


def test_equal_rows_fill_all_files(spark, name):
    rows = spark.range(1000).selectExpr(
        "'o' object_name", "timestamp'2025-04-01' batch_ts", "'1' product_id", "'n' name", "'b' brand_name", "1D price",
        "1D original_price", "1D rating_average", "1 review_count", "1 quantity_sold", "1 available", "date'2025-04-01' ingestion_date")
    history_table.create_history(spark, name)
    history_table.load_objects(rows, rows, name)
    history_table.compact(spark, name, 90)
    assert [tuple(r)[1:] for r in history_table.stored_dates(spark, name).collect()] == [(1000, 11)]


def test_a_stopped_load_is_not_seen(spark, sf0001, name, monkeypatch):
    listings = tables.listings(spark, sf0001)
    history_table.create_history(spark, name)
    history_table.load_objects(cleaned_rows(listings), listings, name)
    before = _rows(spark.table(name))

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(history_table, "_finished", stop)
    for run in (lambda: history_table.load_objects(cleaned_rows(listings), listings, name), lambda: history_table.compact(spark, name, 7)):
        with pytest.raises(RuntimeError):
            run()
        assert _rows(spark.table(name)) == before


def test_old_versions_go_and_the_published_one_stays(spark, name):
    days = [dt.date(2025, 6, 1) + dt.timedelta(days=n) for n in (0, 10, 39, 40, 70)]
    rows = spark.createDataFrame([(f"p{n}", day) for n, day in enumerate(days) if n != 1], "product_id string, version_date date")
    versions.publish_versions(rows, days, name)
    found = [tuple(r) for r in versions.expire_versions(spark, name).orderBy("version_date").collect()]
    assert found == [(d, int(n != 1), n == 4, n < 3) for n, d in enumerate(days)]
    assert versions.version_dates(spark, name) == days[3:] and [r[0] for r in spark.table(name).collect()] == ["p4"]
    stored = catalog.view_property(spark, name, catalog.VERSION)
    files = spark.table(stored).inputFiles()
    assert len(files) == 2
    assert versions.expire_versions(spark, name).where("dropped").count() == 0
    late = versions.expire_versions(spark, name, today=dt.date(2027, 1, 1)).orderBy("version_date").collect()
    assert [r["dropped"] for r in late] == [True, False] and spark.table(name).count() == 1


def test_registered_runs(spark, sf0001):
    dates = runs.run_compact_silver_history(spark, sf0001).collect()
    assert sum(r["rows"] for r in dates) == cleaned_rows(tables.listings(spark, sf0001)).count()
    assert runs.run_expire_table_versions(spark, sf0001).where("published").count() == 1


def test_compaction_leaves_the_history_in_place_to_find_newest_loads(spark):
    loads = "object_name string, load_id string"
    table = spark.createDataFrame([("a", "1", None), ("a", "2", None)], f"{loads}, ingestion_date date")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shown = history_table._shown(table, spark.createDataFrame([("a", "2")], loads))
        plan = shown._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
