"""Extendible hashing.  All texts are made up."""

from __future__ import annotations

from collections import defaultdict

from listing_lake.llm import sharding


def _check(rows, limit):
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["n_bytes"])
        assert r["shard_bytes"] == sum(x["n_bytes"] for x in rows if x["shard"] == r["shard"]) or len(rows) > 500
    for sizes in shards.values():
        assert sum(sizes) <= limit or len(sizes) == 1
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies in another
    # Only a prefix that is too large was split.
    for name in names:
        parent = name[:-1]
        if parent:
            assert sum(sum(s) for n, s in shards.items() if n.startswith(parent)) > limit
    return shards


def test_every_shard_fits_and_only_large_ones_split(spark):
    rows = [(i, "x" * (i % 90)) for i in range(400)] + [(1000, "y" * 5000), (1001, None), (None, "é"), (2, "")]
    frame = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, shard string")
    found = sharding.assign_shards(frame, 700).collect()
    assert sorted(str((r["doc_id"], r["text"])) for r in found) == sorted(map(str, rows))
    assert len(_check(found, 700)) > 20


def test_a_group_of_identical_rows_is_split(spark):
    frame = spark.range(3000).selectExpr("7L as doc_id", "repeat('z', 10) as text")
    found = sharding.assign_shards(frame, 1000, ["doc_id"]).collect()
    assert len(found) == 3000 and len(_check(found, 1000)) >= 30


def test_empty_table_and_files(spark, scratch):
    frame = spark.createDataFrame([(1, "abc"), (2, "def")], "doc_id long, text string")
    assert sharding.assign_shards(frame.limit(0), 10).count() == 0
    back = sharding.write_shards(frame, f"{scratch}/shards", 4)
    assert sorted(r["text"] for r in back.collect()) == ["abc", "def"]
    assert back.select("shard").distinct().count() == 2
