"""Document quality from pairwise preferences (Bradley-Terry).

A document's worth is a weighted sum of features of its text, and of two
documents the better one is preferred with a chance of
``sigmoid(worth difference)``.  The weights are learned by logistic loss on
the feature differences of pairs of a good and a bad labelled document, so
differing shares of good documents do not matter.  A quantile of the labelled
documents' worth is the threshold, and the score is
``sigmoid(worth - threshold)``.

Features describe the whole text.  Its form comes first: shares of characters
and kinds of words, lengths and repetition.  Its words and word pairs, hashed to a
fixed width, then learn from the pairs what the form leaves open.  Labels,
language, source and ids are never features.

A null text is scored like an empty one.  Repeated rows score alike.  Without
labels of both kinds every document scores 0.5.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents of each kind that the model is fitted on, at most.
MAX_LABELLED = 4000
PARTNERS = 8
RIDGE = 1e-2
# Hashed words and pairs have 2 ** WORD_BITS weights, learned in so many steps.
WORD_BITS = 11
WORD_RIDGE = 1e-3
WORD_STEPS = 200

_LOWER, _UPPER = slice(ord("a"), ord("z") + 1), slice(ord("A"), ord("Z") + 1)
_DIGITS, _OTHER = slice(ord("0"), ord("9") + 1), slice(128, 256)
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]


def features(text: str | None) -> list[float]:
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    size, count = max(len(data), 1), max(len(words), 1)
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    common = Counter(words)
    doubled = sum(a == b for a, b in zip(words, words[1:]))
    kinds = [bytes_[k].sum() / size for k in (_LOWER, _UPPER, _DIGITS, _OTHER)]
    signs = np.sqrt(bytes_[_SIGNS] / count)
    return [
        *kinds,
        *signs,
        np.log1p(len(words)),
        np.log1p(len(data) / count),
        np.log1p(count / len(lines)),
        len(common) / count ** 0.8,
        max(common.values(), default=0) / count,
        np.sqrt(doubled / count),
        1 - len(set(lines)) / len(lines),
        sum(map(bytes.isupper, words)) / count,
        sum(map(bytes.isalpha, words)) / count,
        sum(map(bytes.istitle, words)) / count,
    ]


_find_words = re.compile(rb"[a-z0-9\x80-\xff]+").findall


def word_shares(text: str | None) -> np.ndarray:
    """How much each hashed word and pair of neighbours has of the text, as a
    vector of length 1, or 0 without words."""
    words = _find_words((text or "").encode("utf-8", "replace").lower())
    codes = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    buckets = np.concatenate([codes, pairs * np.uint32(0x85EBCA6B)]) >> np.uint32(32 - WORD_BITS)
    shares = np.sqrt(np.bincount(buckets, minlength=1 << WORD_BITS), dtype=np.float32)
    return shares / max(np.linalg.norm(shares), 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Preferences:
    """Weights of standardized features and of words, and the threshold of worth."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    words: np.ndarray
    threshold: float

    def score(self, text: str | None) -> float:
        form = np.clip((np.array(features(text)) - self.mean) / self.scale, -8, 8)
        return float(_sigmoid(form @ self.weights + word_shares(text) @ self.words - self.threshold))


def fit(good: np.ndarray, bad: np.ndarray, good_words: np.ndarray, bad_words: np.ndarray) -> Preferences:
    """Newton's method on pairs; each document of the larger kind meets
    ``PARTNERS`` of the other, dealt in turn."""
    width = good.shape[1]
    no_words = np.zeros(1 << WORD_BITS, np.float32)
    if not len(good) or not len(bad):
        return Preferences(np.zeros(width), np.ones(width), np.zeros(width), no_words, 0.0)
    both = np.concatenate([good, bad])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    model = Preferences(mean, scale, np.zeros(width), no_words, 0.0)
    a, b = (np.clip((x - mean) / scale, -8, 8) for x in (good, bad))
    place = np.arange(max(len(a), len(b)) * PARTNERS)
    turn = place // max(len(a), len(b))
    better, worse = place % len(a), (place + 7 * turn) % len(b)
    pairs = a[better] - b[worse]
    for _ in range(30):
        wrong = _sigmoid(-pairs @ model.weights)
        slope = pairs.T @ wrong / len(pairs) - RIDGE * model.weights
        curve = (pairs * (wrong * (1 - wrong))[:, None]).T @ pairs / len(pairs) + RIDGE * np.eye(len(slope))
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    model.words = _fit_words(good_words, bad_words, better, worse, pairs @ model.weights)
    # The quantile of worth that tells the two kinds apart best, both counted alike.
    high, low = np.sort(a @ model.weights + good_words @ model.words), np.sort(b @ model.weights + bad_words @ model.words)
    ranked = np.sort(np.concatenate([high, low]))
    cuts = (ranked[1:] + ranked[:-1]) / 2
    right = 1 - np.searchsorted(high, cuts) / len(high) + np.searchsorted(low, cuts) / len(low)
    model.threshold = float(np.mean(cuts[right >= right.max() - 1e-9]))
    return model


def _fit_words(good: np.ndarray, bad: np.ndarray, better: np.ndarray, worse: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Weights of words by accelerated gradient steps on the pairs' loss, where
    ``known`` is the difference in worth that the form gives a pair."""
    weights = ahead = np.zeros(good.shape[1], np.float32)
    for step in range(WORD_STEPS):
        wrong = _sigmoid(-(known + (good @ ahead)[better] - (bad @ ahead)[worse])) / len(known)
        slope = np.bincount(better, wrong, len(good)).astype(np.float32) @ good
        slope -= np.bincount(worse, wrong, len(bad)).astype(np.float32) @ bad
        # Vectors of length 1 keep the loss's curvature below 1.
        moved = ahead + (slope - WORD_RIDGE * ahead) / (1 + WORD_RIDGE)
        weights, ahead = moved, moved + np.float32(step / (step + 3)) * (moved - weights)
    return weights


def learn(documents: DataFrame, labels: DataFrame, chosen: Column | None = None, max_labelled: int = MAX_LABELLED) -> Preferences:
    """Fits the model on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); ``chosen``
    limits them.  At most ``max_labelled`` documents of each kind are used,
    picked by a hash of their id, and of rows that share an id one.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if chosen is not None:
        marked = marked.where(chosen)
    marked = marked.select("doc_id", F.col("quality").alias("_quality"))
    pick = lambda kind: marked.where(F.col("_quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = F.broadcast(pick(1).union(pick(0)))  # 2 * max_labelled rows at most
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id").select(
        F.col("doc_id").cast("string").alias("id"), F.col("_quality").cast("int").alias("quality"), "text"
    ).mapInArrow(_feature_batches, "id string, quality int, form binary, words binary")
    rows = rows.groupBy("id", "quality").agg(F.min(F.struct("form", "words")).alias("text")).select("quality", "text.*").toPandas()
    # Rows arrive in any order; sorting them makes reruns agree.
    rows = rows.sort_values(["quality", "form", "words"])
    kinds = [rows[rows["quality"] == kind] for kind in (1, 0)]
    form = [np.frombuffer(b"".join(kind["form"])).reshape(len(kind), len(features(""))) for kind in kinds]
    words = [np.frombuffer(b"".join(kind["words"]), np.float16).reshape(len(kind), 1 << WORD_BITS) for kind in kinds]
    return fit(*form, *(kind.astype(np.float32) for kind in words))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() for text in batch.column("text")]
        form = pa.array([np.array(features(text), np.float64).tobytes() for text in texts], pa.binary())
        words = pa.array([word_shares(text).astype(np.float16).tobytes() for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("quality"), form, words], ["id", "quality", "form", "words"]
        )


def quality_score(text: Column, model: Preferences) -> Column:
    """Score of a text from 0 to 1, higher for better ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return score(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """One document in three, by a checksum of its id, kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with ``held_out``, ``score`` and ``predicted``."""
    model = learn(documents, labels, ~held_out(F.col("doc_id")))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score of 0.5 or more, with their columns."""
    model = learn(documents, labels, ~held_out(F.col("doc_id")))
    return documents.where(quality_score(F.col("text"), model) >= 0.5)
