"""Ranked search and rival products against plain Python.  All titles are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from listing_lake.functions.schemas import LISTINGS_SCHEMA
from listing_lake.operators import search_index

WORDS = "giày thể thao nam nữ chạy bộ da trắng đen pro max air zoom đế cao cổ thấp".split()


def _listings(spark, products):
    at = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(at, "o", at, n, pid, name, brand, price, price, 1, 4.0, 1, 1) for n, (pid, name, brand, price) in enumerate(products)]
    return spark.createDataFrame(rows, LISTINGS_SCHEMA)


@pytest.fixture(scope="module")
def products():
    draw = random.Random(6)
    names = [" ".join(draw.choices(WORDS, weights=range(1, len(WORDS) + 1), k=draw.randrange(1, 7))) for _ in range(120)]
    return [(f"p{i:03}", names[i % 90], f"b{draw.randrange(4)}", draw.choice([10.0, 20.0, 0.0])) for i in range(120)] + [
        ("q1", "!!!", "b1", 5.0), ("q2", None, "b2", 5.0)]


def _fold(name):
    table = str.maketrans("àểểửếạộắđổấữ", "aeeueaoadoau")
    return (name or "unknown").translate(table).replace("!", "").split()


def test_search_scores(spark, products, scratch):
    search_index.build_index(_listings(spark, products), f"{scratch}/index")
    titles = {pid: _fold(name) for pid, name, *_ in products}
    mean = sum(map(len, titles.values())) / len(titles)
    held = Counter(word for words in titles.values() for word in set(words))
    scores = {}
    for pid, words in titles.items():
        for word in {"giay", "the", "nam"} & set(words):
            times, n = words.count(word), held[word]
            scores[pid] = scores.get(pid, 0) + math.log(1 + (len(titles) - n + 0.5) / (n + 0.5)) * 2.2 * times / (
                times + 1.2 * (0.25 + 0.75 * len(words) / mean))
    best = sorted(((-round(s, 6), pid) for pid, s in scores.items()))[:15]
    for text in ("giày thể nam", "NAM  the giay thể"):
        found = search_index.search(spark, f"{scratch}/index", text, 15).orderBy("rank").collect()
        assert [r["product_id"] for r in found] == [pid for _, pid in best]
        assert [r["score"] for r in found] == pytest.approx([-s for s, _ in best], abs=2e-6)
        assert [r["rank"] for r in found] == list(range(1, 16))
    assert search_index.search(spark, f"{scratch}/index", "?").count() == 0
