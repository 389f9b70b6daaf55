"""Repeated passages against a lookup of every window.  All texts are made up."""

from __future__ import annotations

import hashlib
import random

from listing_lake.llm import repeats


def _expected(rows):
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for j in range(len(words) - 49):
            key = tuple(words[j:j + 50])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        words, gone = (text or "").split(), set()
        for j in range(len(words) - 49):
            if first[tuple(words[j:j + 50])] < i:
                gone |= set(range(j, j + 50))
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def test_equals_lookup_of_every_window(spark):
    rng = random.Random(2)
    some = lambda n: [f"v{rng.randrange(500)}" for _ in range(n)]
    passages = [some(n) for n in (49, 50, 51, 80, 200, 60)] + [["the"] * 70]
    rows = []
    for i in range(80):
        words = some(rng.randrange(150))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(90 + i, rows[i][1]) for i in range(10)]  # whole copies
    rows += [(5, rows[5][1]), (200, None), (201, ""), (202, "é")]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_removed int")
    found = repeats.repeated_passages(frame).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found) == _expected(rows)


def test_empty_table_and_rows_without_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([(None, text), (3, text)], "doc_id long, text string")
    assert {r["n_removed"] for r in repeats.repeated_passages(frame).collect()} == {0}
    assert repeats.repeated_passages(frame.limit(0)).count() == 0
