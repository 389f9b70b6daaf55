"""Stream jobs over small landing folders built here (rows made up for the
tests): exactly-once ingest across restarts, watermark drops and keyed
upserts that late batches cannot spoil."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from listing_lake.functions.schemas import LISTINGS_SCHEMA
from listing_lake.operators.current import latest_product_state
from listing_lake.streaming import streams

UTC = dt.timezone.utc
LISTING_TYPES = pa.schema([
    ("batch_ts", pa.timestamp("us", tz="UTC")), ("object_name", pa.string()),
    ("landed_at", pa.timestamp("us", tz="UTC")), ("slot", pa.int32()),
    ("product_id", pa.string()), ("name", pa.string()), ("brand_name", pa.string()),
    ("price", pa.float64()), ("original_price", pa.float64()), ("available", pa.int32()),
    ("rating_average", pa.float64()), ("review_count", pa.int32()), ("quantity_sold", pa.int32()),
])


def _land(folder, seq, rows, schema):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{seq:04d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = time.time() - 1000 + seq
    os.utime(path, (stamp, stamp))


def _batch(day, obj, items, landed=None):
    ts = dt.datetime(2025, 5, day, 6, 0, tzinfo=UTC)
    landed = landed or ts + dt.timedelta(hours=1)
    return [dict(batch_ts=ts, object_name=obj, landed_at=landed, slot=i + 1, product_id=pid,
                 name=f"shoe {pid}", brand_name=brand, price=price, original_price=price,
                 available=1, rating_average=4.0, review_count=day, quantity_sold=day)
            for i, (pid, brand, price) in enumerate(items)]


def _run(query):
    query.awaitTermination()


def test_watermark_drops_batches_two_days_late(spark, scratch):
    landing, log, ck = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ck"
    _land(landing, 1, _batch(10, "a", [("1", "Acme", 10.0)]), LISTING_TYPES)
    _land(landing, 2, _batch(20, "b", [("1", "ACME ", 10.0), ("2", "Bolt", 5.0)]), LISTING_TYPES)
    _land(landing, 3, _batch(15, "c", [("1", "Acme", 9.0)]), LISTING_TYPES)   # 5 days late
    _land(landing, 4, _batch(19, "d", [("2", "Bolt", 5.0)]), LISTING_TYPES)   # 1 day late
    src = lambda: streams.read_landing(spark, landing, LISTINGS_SCHEMA, files_per_trigger=1)
    _run(streams.brand_counts_stream(src(), log, ck))
    _run(streams.brand_counts_stream(src(), log, ck))
    got = {(r["brand_key"], r["batch_date"].day): r["rows"]
           for r in streams.read_brand_counts(spark, log).collect()}
    assert got == {("acme", 10): 1, ("acme", 20): 1, ("bolt", 20): 1, ("bolt", 19): 1}


def test_watermark_holds_between_landings_of_one_micro_batch(spark, scratch):
    landing, log = f"{scratch}/in", f"{scratch}/counts"
    hour = lambda n: dt.datetime(2025, 5, 21, n, tzinfo=UTC)
    nobody = _batch(20, "b", [(None, "Acme", 1.0)], hour(2))  # rows without a product move the watermark too
    for n, rows in enumerate([
        _batch(10, "a", [("1", "Acme", 1.0)], hour(1)), nobody, _batch(17, "c", [("1", "Acme", 1.0)], hour(3)),
        _batch(18, "d", [("1", "Acme", 1.0), ("1", "acme", 1.0)], hour(4)),  # two days late to the second
    ]):
        _land(landing, n, rows, LISTING_TYPES)
    for _ in range(2):
        query = streams.brand_counts_stream(streams.read_landing(spark, landing, LISTINGS_SCHEMA), log, f"{scratch}/ck")
        _run(query)
    assert {r["batch_id"] for r in spark.read.parquet(log).where("rows > 0").collect()} == {0}
    got = {(r["brand_key"], r["batch_date"].day): r["rows"] for r in streams.read_brand_counts(spark, log).collect()}
    assert got == {("acme", 10): 1, ("acme", 18): 2}


def test_latest_state_ignores_late_older_batches(spark, scratch):
    landing, log, ck = f"{scratch}/in", f"{scratch}/upserts", f"{scratch}/ck"
    batches = [
        _batch(20, "b", [("1", "Acme", 10.0), ("2", "Bolt", 5.0)]),
        _batch(10, "a", [("1", "Acme", 99.0), ("3", "Cap", 1.0)]),  # older, lands later
        _batch(21, "c", [("2", "Bolt", 4.0)]),
    ]
    for i, rows in enumerate(batches[:2]):
        _land(landing, i + 1, rows, LISTING_TYPES)
    src = lambda: streams.read_landing(spark, landing, LISTINGS_SCHEMA)
    _run(streams.latest_state_stream(src(), log, ck))
    _land(landing, 3, batches[2], LISTING_TYPES)
    _run(streams.latest_state_stream(src(), log, ck))
    _run(streams.latest_state_stream(src(), log, ck))
    got = {r["product_id"]: r["price"] for r in streams.read_current_state(spark, log).collect()}
    assert got == {"1": 10.0, "2": 4.0, "3": 1.0}
    everything = spark.read.schema(LISTINGS_SCHEMA).parquet(landing)
    want = {r["product_id"]: r["price"] for r in latest_product_state(everything).collect()}
    assert got == want
    compact = streams.compact_upsert_log(spark, log, f"{scratch}/compact")
    assert spark.read.parquet(compact).count() == 3
    again = {r["product_id"]: r["price"] for r in streams.read_current_state(spark, compact).collect()}
    assert again == want


def test_price_drop_alerts_place_late_batches_by_time(spark, scratch):
    landing, log, ck = f"{scratch}/in", f"{scratch}/points", f"{scratch}/ck"
    _land(landing, 1, _batch(10, "a", [("1", "Acme", 100.0)]), LISTING_TYPES)
    _land(landing, 2, _batch(20, "c", [("1", "Acme", 70.0)]), LISTING_TYPES)
    _land(landing, 3, _batch(15, "b", [("1", "Acme", 90.0)]), LISTING_TYPES)
    alerts_log = f"{scratch}/alerts"
    _run(streams.price_drop_stream(streams.read_landing(spark, landing, LISTINGS_SCHEMA), log, alerts_log, ck))
    alerts = streams.read_price_drops(spark, log).collect()
    assert [(r["old_price"], r["new_price"]) for r in alerts] == [(90.0, 70.0)]
    assert abs(alerts[0]["drop_pct"] - 100 * 20 / 90) < 1e-9


def test_price_drop_of_an_object_in_two_files(spark, scratch):
    landing, log, ck = f"{scratch}/in", f"{scratch}/points", f"{scratch}/ck"
    _land(landing, 1, _batch(10, "a", [("1", "Acme", 100.0)]), LISTING_TYPES)
    first, second = _batch(20, "b", [("1", "Acme", 50.0)]), _batch(20, "b", [("1", "Acme", 99.0)])
    second[0]["slot"] = first[0]["slot"] + 1
    _land(landing, 2, second, LISTING_TYPES)
    _land(landing, 3, first, LISTING_TYPES)
    source = streams.read_landing(spark, landing, LISTINGS_SCHEMA, files_per_trigger=1)
    _run(streams.price_drop_stream(source, log, f"{scratch}/alerts", ck))
    assert [r["new_price"] for r in streams.read_price_drops(spark, log).collect()] == [50.0]


def test_price_drops_shuffle_the_log_once(spark, scratch):
    for seq, (day, price) in enumerate([(10, 100.0), (20, 60.0)]):
        _land(f"{scratch}/points", seq, _batch(day, str(day), [("1", "Acme", price)]), LISTING_TYPES)
    drops = streams.read_price_drops(spark, f"{scratch}/points")
    assert [(r["old_price"], r["new_price"]) for r in drops.collect()] == [(100.0, 60.0)]
    assert drops._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hash") == 1


def test_alerts_are_appended_once_and_stay(spark, scratch):
    landing, log, alerts_log = f"{scratch}/in", f"{scratch}/points", f"{scratch}/alerts"

    def emitted():
        source = streams.read_landing(spark, landing, LISTINGS_SCHEMA, files_per_trigger=1)
        _run(streams.price_drop_stream(source, log, alerts_log, f"{scratch}/ck"))
        return sorted((r["old_price"], r["new_price"]) for r in streams.read_emitted_alerts(spark, alerts_log).collect())

    _land(landing, 1, _batch(10, "a", [("1", "Acme", 100.0), ("2", "Acme", 10.0)]), LISTING_TYPES)
    assert emitted() == []
    _land(landing, 2, _batch(20, "c", [("1", "Acme", 60.0), ("2", "Acme", 9.0)]), LISTING_TYPES)
    assert emitted() == [(100.0, 60.0)] == emitted()
    # A late batch between the two: the first alert stays though its pair is gone.
    _land(landing, 3, _batch(15, "b", [("1", "Acme", 80.0)]), LISTING_TYPES)
    assert emitted() == [(80.0, 60.0), (100.0, 60.0), (100.0, 80.0)]
    assert len(streams.read_price_drops(spark, log).collect()) == 2


FEED_TYPES = pa.schema([("line_id", pa.int64()), ("object_name", pa.string()),
                        ("line_no", pa.int32()), ("line", pa.string()),
                        ("landed_at", pa.timestamp("us", tz="UTC"))])


def _feed_file(first_id, obj, records):
    landed = dt.datetime(2025, 5, 1, tzinfo=UTC)
    texts = ["["] + [r + "," for r in records[:-1]] + records[-1:] + ["]"]
    return [dict(line_id=first_id + i, object_name=obj, line_no=i + 1, line=t, landed_at=landed)
            for i, t in enumerate(texts)]


def test_ingest_and_quarantine_each_file_once(spark, scratch):
    landing = f"{scratch}/in"
    _land(landing, 1, _feed_file(1, "f1", ['{"product_id": 1, "price": 5}', '{"price": 2}']), FEED_TYPES)
    src = lambda: streams.read_landing(spark, landing, streams.FEED_LINE_SCHEMA)
    hist, qdir = f"{scratch}/hist", f"{scratch}/q"
    _run(streams.ingest_feed_stream(src(), hist, f"{scratch}/ck1", "2025-05-01"))
    _run(streams.quarantine_stream(src(), qdir, f"{scratch}/ck2"))
    _land(landing, 2, _feed_file(10, "f2", ['{"product_id": "2", "price": "x"}']), FEED_TYPES)
    for _ in range(2):
        _run(streams.ingest_feed_stream(src(), hist, f"{scratch}/ck1", "2025-05-01"))
        _run(streams.quarantine_stream(src(), qdir, f"{scratch}/ck2"))
    rows = sorted((r["object_name"], r["product_id"], r["price"])
                  for r in streams.read_ingested(spark, hist).collect())
    assert rows == [("f1", "1", 5.0), ("f2", "2", 0.0)]
    bad = sorted((r["line_id"], r["reason"]) for r in streams.read_quarantine(spark, qdir).collect())
    assert bad == [(3, "missing_id"), (11, "bad_type")]
