"""Source mixing.  All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from listing_lake.llm import mixing
from listing_lake.llm.rows import stored_place


def _targets(sizes, weights, passes=3):
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(passes * sizes[s] for s in full)
        open_ = [s for s in sizes if s not in full]
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > passes * sizes[s]}
        if not above:
            return share | {s: passes * sizes[s] for s in full}
        full |= above


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    sources = ["a", "b", "é", "Z", None, "c", "empty"]
    rows = [(i, " \n".join(["w"] * rng.choice([1, 5, 40, 900])), rng.choice(["a", "a", "a", *sources[:6]])) for i in range(400)]
    rows += [(900, None, "empty"), (901, "  ", "empty"), (5, "x y", "a"), (None, "one two", "b"), (907, "w " * 30, "tiny")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, taken string")
    found = mixing.mix_sources(frame, block_words=16).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = _targets(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    by_id = {i: s for i, _, s in rows if i not in (5, None)}
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        if r["doc_id"] in by_id:
            source = by_id[r["doc_id"]]
            assert r["source_size"] == sizes[source]
            assert r["target"] == pytest.approx(expected[source])
        taken[r["target"], r["source_size"]] += r["taken"]
    assert all(abs(words - target) <= 1 for (target, _), words in taken.items())
    again = mixing.mix_sources(frame.repartition(7), block_words=16).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def _farthest(order, shares, stretch):
    """How far the share of a source in any stretch is off its own."""
    return max(
        abs(order[at:at + stretch].count(source) / stretch - share)
        for at in range(len(order) - stretch + 1) for source, share in shares.items()
    )


def test_every_stretch_of_the_schedule_is_mixed(spark):
    sources = spark.createDataFrame([(0, 100), (1, 300), (2, 600)], "number long, slots long")
    slots = mixing._schedule(sources).orderBy("slot", "number").collect()
    order = [r["number"] for r in slots]
    assert [order.count(n) for n in range(3)] == [100, 300, 600]
    assert _farthest(order[:990], {0: 0.1, 1: 0.3, 2: 0.6}, 50) < 0.06
    for number in range(3):
        assert [r["rank"] for r in slots if r["number"] == number] == list(range(order.count(number)))


def test_documents_are_stored_in_the_order_of_the_mix(spark, scratch):
    words = " ".join(["w"] * mixing.BLOCK_WORDS)
    frame = spark.range(900).selectExpr("id as doc_id", f"'{words}' as text", "if(id % 3 = 0, 'a', 'b') as source")
    mixing.mixed_documents(frame).write.parquet(f"{scratch}/mixed")
    stored = spark.read.parquet(f"{scratch}/mixed").withColumn("place", stored_place()).orderBy("place").collect()
    order = [r["source"] for r in stored]
    assert len(order) == 900
    assert _farthest(order[:880], {"a": order.count("a") / 900, "b": order.count("b") / 900}, 60) < 0.06


def test_rows_with_the_same_id_are_taken_by_themselves(spark):
    frame = spark.range(60).selectExpr("if(id % 2 = 0, 7L, null) as doc_id", "concat('word ', id) as text", "'s' as source")
    assert sorted(mixing.mixed_documents(frame).collect(), key=str) == sorted(frame.collect(), key=str)


def test_documents_repeat_whole(spark):
    rows = [(1, "a b c", "s"), (2, "d e f", "s"), (3, "g", "t")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows)
    assert mixing.mixed_documents(frame.limit(0)).count() == 0
