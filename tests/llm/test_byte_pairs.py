"""Token ids must be those of the tiktoken library, and give back every byte.
All texts are made up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from listing_lake.llm import byte_pairs

TEXTS = [
    None, "", " ", "a", "  \n\n x ", "Hello world, it's 2024!", "<|endoftext|> stays text", "naïve Çafé đường 你好 🙂🙂🙂",
    "a" * 3000, "ab" * 2000 + "abc", "  \t end ", "don't WON'T 'll'll", "=" * 700, "\x00\x1c\x85", "é" * 50,
]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = byte_pairs.encoder(vocabulary).ranks
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_bytes_of_a_table(spark, vocabulary, library):
    rows = [(i % 9 or None, text) for i, text in enumerate(TEXTS * 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS token_ids", "1 AS bytes")
    found = byte_pairs.tokenized(documents, vocabulary).collect()
    expected = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    key = lambda row: (row[0] or 0, list(row[1]))
    assert sorted([(r.doc_id, r.token_ids, bytes(r.bytes)) for r in found], key=key) == sorted(expected, key=key)


def test_random_pieces(vocabulary, library):
    coder, letters = byte_pairs.encoder(vocabulary), "aeinrst hTl.é0'\n"
    draw = random.Random(5)
    texts = ["".join(draw.choices(letters, k=size)) for size in [*range(1, 40), 500, 5000] * 5]
    # Words of like length merge together, whatever their texts.
    texts += [" ".join("".join(draw.choices("abcdeinorstüß", k=draw.randint(1, 70))) for _ in range(3000))]
    found = [np.frombuffer(ids, np.int32).tolist() for ids in coder.encode(texts)]
    assert found == [library.encode_ordinary(text) for text in texts]


def test_decoding_keeps_nulls_and_refuses_unknown_ids(vocabulary, library):
    coder, ids = byte_pairs.encoder(vocabulary), library.encode_ordinary("two words")
    rows = pa.array([ids, None, [], ids[:1]], pa.list_(pa.int32()))
    assert coder.decode(rows).to_pylist() == [b"two words", None, b"", b"two"]
    assert coder.decode(rows[1:3]).to_pylist() == [None, b""]
    with pytest.raises((ValueError, IndexError)):
        coder.decode(pa.array([[10**6]], pa.list_(pa.int32())))


def test_merges_follow_rank_then_place():
    # A vocabulary whose longer tokens come first, so that a merge can make a
    # pair of lower rank than any before.
    ranks = {b"abc": 0, b"bcd": 1, b"ab": 2, b"cd": 3, b"bb": 4} | {bytes([b]): 10 + b for b in range(256)}
    expected = {b"abcd": [0, 10 + ord("d")], b"bbbbb": [4, 4, 10 + ord("b")]}
    together = byte_pairs.merged_together(list(expected), 8, byte_pairs.Pairs(ranks))
    assert [np.frombuffer(ids, np.int32).tolist() for ids in together] == list(expected.values())
    assert [byte_pairs.merged(piece, ranks) for piece in expected] == list(expected.values())


def test_empty_table(spark, vocabulary):
    assert byte_pairs.tokenized(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
