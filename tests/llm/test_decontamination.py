"""Decontamination against a search for every window.  All texts are made up."""

from __future__ import annotations

import random
import re

from listing_lake.llm import decontamination


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        w = _words(item)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == w[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_equals_search_for_every_window(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(30)] + ["É1", "Ünd"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([13, 14, 30, 60, 12, 5, 20, 13, 0])]
    items += [(20, items[2][1]), (21, None), (22, "Lone-word"), (2, items[2][1])]
    rows = []
    for i in range(60):
        words = some(rng.randrange(0, 120))
        for _ in range(rng.randrange(3)):
            part = rng.choice(items)[1] or ""
            cut = part.split()[rng.randrange(3):]
            at = rng.randrange(len(words) + 1)
            words[at:at] = cut
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(words).upper() if i % 3 else " ".join(words)))
    rows += [(100, None), (101, ""), (102, "a LONE word!"), (102, "no such thing"), (None, items[0][1])]
    found = decontamination.contamination(
        spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_hit string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    key = lambda r: str(r)
    assert sorted([(r["doc_id"], (r["n_words"], r["n_hit"], r["items"], r["contaminated"])) for r in found], key=key) \
        == sorted([(i, _expected(t, items)) for i, t in rows], key=key)


def test_empty_tables_and_removal(spark):
    documents = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (None, "g h")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "A, b!")], "item_id long, text string")
    kept = decontamination.remove_contaminated(documents, benchmark)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r["text"] for r in kept.collect()) == ["d e f", "g h"]
    assert decontamination.remove_contaminated(documents, benchmark.limit(0)).count() == 3
    assert decontamination.contamination(documents.limit(0), benchmark).count() == 0
