"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each slot of the filter holds one bit per language. The slots of an n-gram,
ANDed, name all languages that contain it at once; a text's n-grams are counted
per language, less the share that a full filter answers by chance, and the
language with the most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                        0xA0761D6478BD642F], "u8")  # odd 64-bit mixing constants
PARTS = 256  # in which the documents of one language are ordered
IS_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def ngram_hashes(text: str, n: int) -> np.ndarray:
    """Hashes of the n-grams of lower-cased letters; other characters part words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = IS_LETTER[np.minimum(codes, len(IS_LETTER) - 1)] | (codes >= len(IS_LETTER))
    codes = np.concatenate(([0], np.where(letters, codes, 0), [0])).astype("u8")
    size = len(codes) - n + 1
    if size <= 0:
        return np.empty(0, "u8")
    hashes = sum(codes[i:i + size] * MULTIPLIERS[i % len(MULTIPLIERS)] * np.uint64(2 * (i // len(MULTIPLIERS)) + 1)
                 for i in range(n))
    hashes ^= hashes >> np.uint64(31)
    hashes *= MULTIPLIERS[1]
    return hashes[codes[1:size + 1] > 0]  # the second character is a letter


@dataclass
class LanguageFilter:
    """``slots`` has one row per slot and a 64-bit mask per 64 languages."""

    languages: list[str]
    n: int
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], n: int, grams: np.ndarray, owner: np.ndarray, bits: int) -> LanguageFilter:
        """``owner`` is the language number of each n-gram hash in ``grams``."""
        slots = np.zeros((1 << bits, -(-max(1, len(languages)) // 64)), "u8")
        out = cls(languages, n, slots)
        for places in out._places(grams):
            np.bitwise_or.at(slots, (places, owner // 64), np.uint64(1) << (owner % 64).astype("u8"))
        return out

    def _places(self, hashes: np.ndarray) -> list[np.ndarray]:
        bits = np.uint64(len(self.slots).bit_length() - 1)
        return [(hashes >> (np.uint64(64) - bits)).astype("i8"), (hashes & np.uint64(len(self.slots) - 1)).astype("i8")]

    def chance_hits(self) -> np.ndarray:
        """Per language, the share of unknown n-grams that the filter takes for known."""
        return np.array([np.mean(self.slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) ** 2
                         for i in range(len(self.languages))])

    def counts(self, text: str) -> tuple[np.ndarray, int]:
        """N-grams of ``text`` known in each language, and all of them."""
        hashes = ngram_hashes(text, self.n)
        a, b = self._places(hashes)
        masks = self.slots[a] & self.slots[b]
        return np.array([np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64))
                         for i in range(len(self.languages))]), len(hashes)


def _sampled_ids(labelled: DataFrame, documents: int) -> DataFrame:
    """doc_id of the ``documents`` rows of each language that a hash of doc_id puts first."""
    first = lambda rows, *group: rows.withColumn("_row", F.row_number().over(
        Window.partitionBy(*group).orderBy("_order", "doc_id"))).where(F.col("_row") <= documents)
    ids = labelled.select("lang", "doc_id", F.xxhash64("doc_id").alias("_order"))
    # A large language is sorted in parts, of which few rows are left for the second sort.
    parts = first(ids.withColumn("_part", F.pmod(F.col("_order"), F.lit(PARTS))), "lang", "_part")
    return first(parts, "lang").select("doc_id")


def fit(labelled: DataFrame, n: int = 4, documents: int = 2000, grams: int = 60_000, bits: int = 20) -> LanguageFilter:
    """Fit the filter on rows (doc_id, text, lang) with non-null lang and text.

    Bounds: ``documents`` rows per language, chosen by a hash of doc_id, and
    of them the ``grams`` n-grams found in most documents; at least two, if the
    language has more n-grams than that.
    No rows give a filter without languages, which answers ``und``.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    chosen = _sampled_ids(usable, documents)
    # At most ``documents`` ids per language.
    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen.distinct()), "doc_id")

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found = np.unique(ngram_hashes(text, n)).view("i8")
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found)],
                                                 ["lang", "gram"])

    most = Window.partitionBy("lang").orderBy(F.desc("found"), "gram")
    table = (sample.mapInArrow(list_grams, "lang string, gram long").groupBy("lang", "gram")
             .agg(F.count("*").alias("found"))
             .withColumn("_all", F.count("*").over(Window.partitionBy("lang")))
             .where((F.col("found") > 1) | (F.col("_all") <= grams))
             .withColumn("_row", F.row_number().over(most)).where(F.col("_row") <= grams)
             .select("lang", "gram").toArrow())
    names = np.array(table.column("lang").to_pylist(), object)
    languages, owner = np.unique(names.astype(str), return_inverse=True)
    return LanguageFilter.build(languages.tolist(), n, table.column("gram").to_numpy().view("u8"), owner, bits)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text of ``docs``.

    The score is the winner's share of what all languages were counted. A text
    that is null or has no letter is ``und`` with score 0; a text whose n-grams
    no language knows gets the first language with score 0. Repeated rows each
    get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is set by ``bits``

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        chance = model.chance_hits()
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                if not text or not model.languages or not has_letter(text):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                hits, total = model.counts(text)
                known = np.maximum(0, (hits - total * chance) / np.maximum(1e-9, 1 - chance))
                names.append(model.languages[int(known.argmax())])
                scores.append(float(known.max() / known.sum()) if known.sum() else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
