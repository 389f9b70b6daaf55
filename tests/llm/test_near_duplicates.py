"""Near duplicates against a comparison of all pairs.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from listing_lake.llm import near_duplicates as nd


def _set(text):
    words = (text or "").encode().lower().split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def _expected(rows, similarity=85):
    sets = {i: _set(t) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if both and 100 * both >= similarity * either and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in ids}


def _texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([5, 11, 30, 120, 600]))]
        for _ in range(14):
            words = list(base)
            for _ in range(rng.randrange(0, max(1, len(words) // 25) + 1)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    rows += ["", None, " \n\t", "one", "ONE", "one two", "a b c d", "a b c d e", "a b c d e f", "é É"]
    rng.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("part_shingles", [1_000_000, 4_000])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, part_shingles):
    monkeypatch.setattr(nd, "PART_SHINGLES", part_shingles)
    rows = _texts()
    # Columns named like those of the result must not get in the way.
    frame = spark.createDataFrame(
        [(i, t, 1, "x") for i, t in rows], "doc_id long, text string, component_id int, kept string"
    )
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
             for r in nd.near_duplicates(frame).collect()}
    assert found == _expected(rows)


def test_short_texts_that_differ_by_a_word_or_two_are_linked(spark):
    rows = []
    for pair in range(450):
        # 6 of 7, 12 of 14 and 17 of 20 shingles in common.
        words, added = ((10, 1), (16, 2), (21, 3))[pair % 3]
        text = [f"p{pair}w{i}" for i in range(words + added)]
        rows += [(2 * pair, " ".join(text[:words])), (2 * pair + 1, " ".join(text))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
             for r in nd.near_duplicates(frame).collect()}
    assert found == _expected(rows)
    assert sum(kept for _, _, kept in found.values()) == 450


def test_one_of_each_group_stays(spark):
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f"), (3, "other words here"), (4, None), (None, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = nd.keep_one_of_each(frame)
    assert kept.columns == ["doc_id", "text"]
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 4]
    assert nd.keep_one_of_each(frame.limit(0)).count() == 0
