"""Title, identity and approximate reports against brute-force answers."""

from __future__ import annotations

import itertools
import math
import unicodedata
from collections import Counter, defaultdict

import regex
from pyspark.sql import functions as F

from listing_lake.operators import approx, identity
from listing_lake.operators.current import latest_product_state
from listing_lake.sources import tables


def _tokens(name):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFC", name).lower()))


def _brand_key(b):
    k = " ".join(unicodedata.normalize("NFC", b).split()).lower() if b is not None else ""
    return k or "unknown"


def test_identity_matches_union_find(spark, sf001):
    listings = tables.listings(spark, sf001)
    rows = listings.where(F.col("product_id").isNotNull()).select(
        "product_id", "name", "brand_name").collect()
    parent = {r["product_id"]: r["product_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        key = " ".join(unicodedata.normalize("NFC", r["name"]).split()).lower() if r["name"] else ""
        if not key:
            continue
        link = (key, _brand_key(r["brand_name"]))
        if link in first:
            a, b = find(first[link]), find(r["product_id"])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[link] = r["product_id"]
    groups = defaultdict(list)
    for pid in parent:
        groups[find(pid)].append(pid)
    want = {pid: (min(g), len(g)) for g in groups.values() for pid in g}
    got = {r["product_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity.resolve_product_identity(listings).collect()}
    assert got == want


def test_approx_distinct_is_exact_when_small(spark, sf001):
    listings = tables.listings(spark, sf001)
    exact = {r[0]: r[1] for r in listings.where(F.col("product_id").isNotNull())
             .groupBy(F.to_date("batch_ts")).agg(F.count_distinct("product_id")).collect()}
    got = {r["batch_date"]: r["approx_products"]
           for r in approx.approx_distinct_products_by_day(listings).collect()}
    assert got == exact


def test_heavy_products_within_bounds(spark, sf001):
    listings = tables.listings(spark, sf001)
    ids = [r[0] for r in listings.where(F.col("product_id").isNotNull()).select("product_id").collect()]
    n, counts = len(ids), Counter(ids)
    got = {r["product_id"]: r["approx_slots"] for r in approx.approx_heavy_products(listings).collect()}
    assert all(pid in got for pid, c in counts.items() if c > 0.01 * n)
    assert all(counts[pid] >= 0.009 * n and abs(got[pid] - counts[pid]) <= 0.001 * n for pid in got)


def test_quantiles_within_rank_error(spark, sf001):
    listings = tables.listings(spark, sf001)
    cur = latest_product_state(listings).where((F.col("price") > 0) & ~F.isnan("price")).collect()
    prices = defaultdict(list)
    for r in cur:
        prices[_brand_key(r["brand_name"])].append(r["price"])
    for r in approx.approx_price_quantiles_by_brand(listings).collect():
        xs = sorted(prices[r["brand_key"]])
        n = len(xs)
        assert r["products"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_stratified_sample(spark, sf001):
    listings = tables.listings(spark, sf001)
    a = approx.stratified_sample_by_brand(listings, seed=3)
    b = approx.stratified_sample_by_brand(listings, seed=3)
    rows_a = sorted(map(str, a.collect()))
    assert rows_a == sorted(map(str, b.collect()))
    sizes = Counter(_brand_key(r["brand_name"]) for r in
                    listings.where(F.col("product_id").isNotNull()).select("brand_name").collect())
    got = Counter(r["brand_key"] for r in a.collect())
    assert set(got) == set(sizes)
    for brand, n in sizes.items():
        k = got[brand]
        assert k == 1 or abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
