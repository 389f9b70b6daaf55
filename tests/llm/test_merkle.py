"""Manifests against trees built in plain Python.  All rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from listing_lake.llm import merkle

FIELDS = ["id", "part", "text"]


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root of a list of digests, and per node what lies beside its way."""
    beside = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, under = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for slot, leaves in enumerate(below[at:at + 8]):
                for leaf in leaves:
                    beside[leaf].append((run[:slot], run[slot + 1:]))
            above.append(_hash(*run))
            under.append(sum(below[at:at + 8], []))
        nodes, below = above, under
    return nodes[0], beside


def _expected(rows):
    order = lambda v: (v is not None, v if v is not None else 0)
    name = lambda v: (v is not None, (v or "").encode())
    groups = {g: sorted((r for r in rows if r[0][1] == g), key=lambda r: (order(r[0][0]), _leaf(r[0]), _leaf(r[1])))
              for g in sorted({r[0][1] for r in rows}, key=name)}
    trees = [_tree([_leaf(r[0]) for r in members]) for members in groups.values()]
    root, tops = _tree([subroot for subroot, _ in trees])
    out = []
    for members, (subroot, ways), top in zip(groups.values(), trees, tops):
        for (original, copy), way in zip(members, ways):
            folded = _leaf(copy)
            for before, after in way + top:
                folded = _hash(*before, folded, *after)
            proof = "".join("".join(before + after) for before, after in way + top)
            out.append((original[0], _leaf(original), subroot, root, proof, folded, folded == root))
    return out


def _frame(spark, rows):
    kind = "struct<id: long, part: string, text: string>"
    return spark.createDataFrame([(*pair, 1) for pair in rows], f"original {kind}, copy {kind}, number int")


def _rows(sizes, seed=4):
    draw, out = random.Random(seed), []
    for part, size in sizes.items():
        for i in range(size):
            text = draw.choice([None, "", "Some Text", "é" * i, "x" * 3000, f"Row {i}"])
            original = (draw.choice([None, i, i, i, 7]), part, text)
            copy = original if draw.random() < 0.7 else (*original[:2], text.lower() if text else text)
            out.append((original, copy))
    draw.shuffle(out)
    return out


@pytest.mark.parametrize("sizes", [
    {"en": 150, None: 9, "": 8, "fr": 1, "Ä": 65, "a": 2, "b": 1, "c": 1, "d": 1, "e": 3}, {"en": 1}, {"en": 9}, {"en": 3, "fr": 1},
])
def test_equals_trees_built_row_by_row(spark, sizes):
    rows = _rows(sizes)
    found = merkle.proofs(_frame(spark, rows).repartition(5), "part", "id", FIELDS).collect()
    key = lambda row: (row[0] or -1, *map(str, row[1:]))
    assert sorted(map(tuple, found), key=key) == sorted(_expected(rows), key=key)


def test_order_of_rows_does_not_matter_and_changes_show(spark):
    rows = _frame(spark, _rows({"en": 40, "fr": 5}))
    root = lambda frame: {r.root for r in merkle.proofs(frame, "part", "id", FIELDS).collect()}
    assert root(rows) == root(rows.orderBy(F.rand(1)).repartition(3))
    assert root(rows) != root(rows.limit(44))


def test_empty_table(spark):
    assert merkle.proofs(_frame(spark, []), "part", "id", FIELDS).collect() == []
