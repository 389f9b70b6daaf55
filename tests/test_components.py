"""Connected components against a union-find on small graphs."""

from __future__ import annotations

import random

from listing_lake.operators import identity
from listing_lake.operators.components import connected_components


def _expected(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_components_of_random_graphs_and_hubs(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000, 1001 + i) for i in range(200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = _expected([link for link in links if link[0] != link[1]])
    assert len(found) == len(expected)
    assert {r["id"]: r["component"] for r in found} == expected


def test_no_links_give_no_rows(spark):
    links = spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")
    assert connected_components(links).count() == 0


def test_long_chain_of_ids_is_one_group(spark):
    # Each id shares one title with the next, so only a chain joins them.
    rows = [(f"{i:04d}", f"title {i + k}", "brand") for i in range(1000) for k in (0, 1)]
    listings = spark.createDataFrame(rows, "product_id string, name string, brand_name string")
    found = identity.resolve_product_identity(listings).collect()
    assert len(found) == 1000
    assert {(r["cluster_id"], r["cluster_size"]) for r in found} == {("0000", 1000)}
