"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from listing_lake.llm import vectors


def _expected(rows, cosine=0.95):
    good = {k: np.array(v, float) for k, (_, v) in enumerate(rows)
            if v and None not in v and np.isfinite(v).all() and np.linalg.norm(v) > 0}
    links = {k: set() for k in range(len(rows))}
    for a in good:
        for b in good:
            if a != b and len(good[a]) == len(good[b]) and \
                    good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= cosine:
                links[a].add(b)
    label = {k: rows[k][0] for k in links}
    while True:
        after = {k: min([label[k], *(label[x] for x in links[k])]) for k in links}
        if after == label:
            break
        label = after
    return sorted((rows[k][0], len(links[k]), label[k], label[k] == rows[k][0]) for k in links)


@pytest.mark.parametrize("part_vectors", [8192, 20])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, part_vectors):
    monkeypatch.setattr(vectors, "PART_VECTORS", part_vectors)
    rng = np.random.default_rng(3)
    rows = []
    for group in range(40):
        base = rng.normal(size=20)
        for _ in range(rng.integers(1, 12)):
            spread = rng.choice([0.0, 0.1, 0.2, 0.3])
            rows.append((base + spread * rng.normal(size=20)) * rng.choice([1, 3]))
    rows = [[float(np.float32(x)) for x in v] for v in rows]
    rows += [None, [], [0.0] * 20, [float("nan")] + [1.0] * 19, [None] + [1.0] * 19, [float("inf")] * 20, [1.0, 0.0], [1.0, 0.1]]
    rows = [(i * 2, v) for i, v in enumerate(rows)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, kept int")
    found = sorted(map(tuple, vectors.near_vectors(frame).collect()))
    assert found == _expected(rows)


def test_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
