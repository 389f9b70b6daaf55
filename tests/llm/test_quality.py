"""Quality scores on held-out documents.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from listing_lake.llm import quality


def test_scores_tell_held_out_documents_apart(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.score_documents(documents, labels).join(labels, "doc_id").where("held_out").select(
        "predicted", "quality"
    ).collect()
    assert len(rows) > 80
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.97 * len(rows)


def test_odd_rows_and_missing_labels(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choice(["tree", "river", "stone"]) for _ in range(30)) + "." for _ in range(60)]
    bad = [" ".join(rng.choice(["BUY!!", "NOW$$", "***"]) for _ in range(30)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(500, None), (500, None), (501, ""), (None, good[0])]
    documents = spark.createDataFrame([(*r, 9.0) for r in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = quality.score_documents(documents, labels).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    assert all(r["predicted"] == int(r["doc_id"] < 60) for r in found if (r["doc_id"] or 999) < 120)
    kept = quality.keep_good(documents, labels)
    assert kept.columns == documents.columns and kept.where("doc_id >= 60 and doc_id < 120").count() == 0
    unlabelled = quality.score_documents(documents, labels.where(F.lit(False))).select("score").distinct().collect()
    assert [r["score"] for r in unlabelled] == [0.5]
    assert quality.score_documents(documents.limit(0), labels).count() == 0


def test_words_alone_tell_texts_apart(spark):
    # All words have the same letters, so both kinds of text have one form.
    rng, words = random.Random(3), {1: ["stone", "notes", "onset"], 0: ["tones", "seton", "steno"]}
    common = ["".join(rng.sample("stone", 5)) for _ in range(20)]
    rows = [(i, " ".join(rng.choice(common + words[i % 2]) for _ in range(60))) for i in range(1200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    found = quality.score_documents(documents, labels).where("held_out").collect()
    assert len(found) > 300
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in found) >= 0.95 * len(found)
