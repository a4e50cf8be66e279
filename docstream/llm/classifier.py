"""A quality classifier: logistic regression on hashed word n-grams.

Features are single words and pairs, both as written and by shape (``Aa.``,
``A!!``, ``0``), hashed into a fixed number of buckets; a word that repeats the
one before it has a shape of its own. Weights are learnt document by document
with follow-the-regularised-leader updates, which leave most of them at zero,
and a text's score is a sparse dot product with its n-gram frequencies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18
REMEMBERED_WORDS = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)
REPEATED = np.uint64(0xC2B2AE3D27D4EB4F)
DIGITS = re.compile(r"\d+")
SHAPE_BITS = 24


def word_shape(word: str) -> str:
    """The case of a word's letters (``a``, ``A``, ``Aa``), ``0`` for digits, and other characters as they are."""
    letters = ("A" if word != word.lower() else "") + ("a" if word != word.upper() else "")
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    inner = letters if word[start:end].isalpha() else DIGITS.sub("0", letters + word[start:end][:8])
    return f"{word[:start][:8]}{inner}{word[end:][:8]}"


class WordCodes(dict):
    """Hashes of words, the low bits being those of their shapes, remembered for a bounded number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        hashed = lambda x: xxhash.xxh3_64_intdigest(x.encode("utf-8", "surrogatepass"))
        value = self[word] = hashed(word.lower()) >> SHAPE_BITS << SHAPE_BITS | hashed(word_shape(word)) >> 64 - SHAPE_BITS
        return value


def ngram_buckets(text: str | None, codes: WordCodes) -> np.ndarray:
    """The bucket of every n-gram of a whole text; none without words."""
    words = (text or "").split()
    both = np.fromiter(map(codes.__getitem__, words), "u8", len(words))
    written, shape = both >> np.uint64(SHAPE_BITS), both << np.uint64(64 - SHAPE_BITS)
    shape[1:][written[1:] == written[:-1]] ^= REPEATED
    after = lambda x: (x[:-1] * MIX ^ x[1:]) * MIX
    grams = np.concatenate((written, after(written), shape, after(shape)))
    return (grams * MIX >> np.uint64(64 - BITS)).astype("i4")


@dataclass
class Leader:
    """Follow-the-regularised-leader state: one sum of gradients and of their squares per bucket."""

    rate: float = 0.3
    smooth: float = 1.0
    l1: float = 0.1
    l2: float = 1.0

    def __post_init__(self):
        self.z, self.n = np.zeros((2, (1 << BITS) + 1))  # the last one is the bias

    def weights(self, i=slice(None)) -> np.ndarray:
        z, n = self.z[i], self.n[i]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.smooth + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, i: np.ndarray, x: np.ndarray, label: int) -> None:
        """Update the weights of the distinct buckets ``i`` with values ``x``."""
        w = self.weights(i)
        gradient = (_probability(w @ x) - label) * x
        squares = self.n[i] + gradient ** 2
        self.z[i] += gradient - (np.sqrt(squares) - np.sqrt(self.n[i])) / self.rate * w
        self.n[i] = squares


def _probability(margin: float) -> float:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


SCALE = 16.0  # brings the frequencies of a text's n-grams to the order of one


def fit(docs: DataFrame, labels: DataFrame, documents: int = 20_000) -> np.ndarray:
    """Weights learnt from ``docs`` (doc_id, text) and ``labels`` (doc_id, label of 0 or 1).

    Bound: about ``documents`` labelled documents are used, chosen by a hash of
    doc_id; one task takes them one by one and keeps none. Rows with a null id or
    label are left out; of rows with one id, the smallest text and label count.
    Without any, all weights are zero and every score is one half.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    share = documents / max(1, usable.count())
    at = F.xxhash64("doc_id")
    chosen = (usable.where(F.pmod(at, F.lit(1 << 30)) < int(share * (1 << 30)))
              .groupBy("doc_id").agg(F.min("label").cast("int").alias("label")))
    # The labels have a bounded number of rows: broadcast, so that texts stay where they are read.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label")))

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            for at, text, label in zip(*(batch.column(c).to_pylist() for c in ("at", "text", "label"))):
                buckets, counts = np.unique(ngram_buckets(text, codes), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at]), pa.array([label], pa.int32()), pa.array([buckets], pa.list_(pa.int32())),
                     pa.array([counts.astype("i4")], pa.list_(pa.int32()))], ["at", "label", "buckets", "counts"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = Leader()
        for batch in batches:
            for label, buckets, counts in zip(*(batch.column(c) for c in ("label", "buckets", "counts"))):
                x = counts.values.to_numpy() * (SCALE / max(1, counts.values.to_numpy().sum()))
                leader.learn(np.append(buckets.values.to_numpy(), 1 << BITS), np.append(x, 1.0), label.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(leader.weights())], ["weight"])

    grams = sample.select(at.alias("at"), "text", "label").mapInArrow(
        list_grams, "at long, label int, buckets array<int>, counts array<int>")
    weights = grams.repartition(1).sortWithinPartitions("at").mapInArrow(learn, "weight double").toArrow()
    return weights.column("weight").to_numpy() if weights.num_rows else np.zeros((1 << BITS) + 1)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 likelier) of every whole text of ``docs``.

    A text that is null or has no words gets the score of the bias alone. Every
    row is scored alone, so repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # its size is set by BITS

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, codes = shared.value, WordCodes()
        for batch in batches:
            scores = []
            for text in batch.column("text").to_pylist():
                buckets = ngram_buckets(text, codes)
                scores.append(_probability(weights[buckets].sum() * SCALE / max(1, len(buckets)) + weights[-1]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, score double")
