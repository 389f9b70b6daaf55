"""The whole pipeline on a small made-up corpus: which documents survive."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_row_is_judged_by_its_own_text(spark, scratch):
    draw = random.Random(9)
    prose = lambda n: " ".join("".join(draw.choices("aeioubcdlmnrst", k=draw.randrange(2, 9))) for _ in range(n)).capitalize() + "."
    junk = lambda: "$$ 00 ## " * 40 + str(draw.random())
    good = [prose(120) for _ in range(60)]
    passage = prose(30)
    rows = [(i, text, "en", "s1", len(text)) for i, text in enumerate(good)]
    rows += [(100 + i, text, "en", "s1", len(text)) for i, text in enumerate(junk() for _ in range(40))]
    labels = [(i, int(i < 60), 0) for i, *_ in rows]
    odd = [
        (5, "first " + prose(90)), (5, "second " + prose(90)), (None, "third " + prose(90)),
        (None, f"tainted {prose(20)} {passage}"), (None, "fourth " + prose(90)), (900, good[3] + " more"),
    ]
    rows += [(i, text, None, "s1", None) for i, text in odd]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch).collect()
    # Of a text and its near copy either stays.
    texts = sorted(r["text"].removesuffix(" more") for r in found)
    assert texts == sorted(good + [text for _, text in odd if text.split()[0] in ("first", "second", "third", "fourth")])
    assert len({r["mix_place"] for r in found}) == len(found)
