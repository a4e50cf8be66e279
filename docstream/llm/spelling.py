"""Spelling variants: words of a corpus that differ by one letter, grouped under the common form.

Each word is marked with a terminator and rotated at every place. Two words that
differ in one letter have rotations that are equal but for their last letter; a
word with a letter more has a rotation that equals one of the shorter word but
for that letter. So all rotations, whole and without their last letter, are
sorted, and words that meet are neighbours. Rotations stand as 96-bit
fingerprints and words as their rank by frequency: a long run of letters costs
its length, not its square. At most one word per letter of the alphabet meets at
a rotation, so groups are small.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
COUNTED_WORDS = 200_000  # words a task holds before it passes their counts on
LETTERS_AT_ONCE = 1 << 20
WHOLE, SHORTENED, INDEL = 0, 1, 2  # INDEL: shortened at the first of equal letters, so each pair of words meets once
ROTATION_SCHEMA = "key long, check int, kind byte, rank long"


def _slips(doc_id: int | None, counts: Counter, every: int) -> Iterator[tuple[str, int]]:
    """The words of a document with a letter lost from about one in ``every``, by a checksum of id and word."""
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, n in counts.items():
        code = zlib.crc32(word.encode(), start)
        if code % every == 0:
            lost = code % len(word)
            word = word[:lost] + word[lost + 1:]
        yield word, n


def word_counts(docs: DataFrame, shortest: int = 7, fewest: int = 2, slip_every: int = 0) -> DataFrame:
    """word and n: words of at least ``shortest`` letters found ``fewest`` times or more in all whole texts.

    Words are maximal runs of Latin letters, A-Z lower-cased. With
    ``slip_every``, a letter is taken out of about one in so many words of each
    document, which gives known misspellings to measure by.
    """
    run = re.compile(f"{LETTERS}{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                lowered = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                found = run.findall(lowered)
                if slip_every:
                    for word, n in _slips(doc_id, Counter(found), slip_every):
                        total[word] += n
                else:
                    total.update(found)
                if len(total) > COUNTED_WORDS:
                    yield as_batch()
                    total.clear()
        yield as_batch()

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n long")
    return (found.where(F.char_length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= fewest))


class _Fingerprint:
    """Sums of a random number per letter times a power per place, modulo 2^64.

    Letters before and after the terminator have different numbers, and a letter
    is left out by taking the powers after it one place down.
    """

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        self.before, self.after = draw.integers(0, 1 << 64, (2, 256), "u8")
        self.base = int(draw.integers(0, 1 << 61)) * 8 + 5
        self.inverse = np.uint64(pow(self.base, -1, 1 << 64))

    def __call__(self, codes: np.ndarray, place: np.ndarray, start: np.ndarray, end: np.ndarray):
        """Fingerprints of the word cut before each letter: whole, and without that letter."""
        powers = np.full(int(place.max(initial=0)) + 1, self.base, "u8")
        powers[0] = 1
        powers = np.multiply.accumulate(powers)[place]
        zero, here = np.zeros(1, "u8"), np.arange(len(codes))
        before, after = (np.concatenate((zero, np.cumsum(x[codes] * powers, dtype="u8"))) for x in (self.before, self.after))
        left = before[here] - before[start]
        mixed = lambda x: (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed(left + after[end] - after[here]), mixed(left + (after[end] - after[here + 1]) * self.inverse))


KEY, CHECK = _Fingerprint(1), _Fingerprint(2)


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part = np.cumsum(pc.utf8_length(batch.column("word")).to_numpy()) // LETTERS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                yield _rotations_of(batch.column("word")[a:b].to_pylist(), batch.column("rank")[a:b])


def _rotations_of(words: list[str], rank: pa.Array) -> pa.RecordBatch:
    # The terminator closes each word: cutting before it gives the last rotation.
    codes = np.frombuffer("".join(w + "\0" for w in words).encode("latin-1"), "u1")
    ends = np.flatnonzero(codes == 0)
    owner = np.repeat(np.arange(len(words)), np.diff(ends, prepend=-1))
    start = np.concatenate(([0], ends[:-1] + 1))[owner]
    place, letter = np.arange(len(codes)) - start, codes != 0
    (whole, shortened), (check, shortened_check) = (f(codes, place, start, ends[owner]) for f in (KEY, CHECK))
    first = (place == 0) | (codes != np.roll(codes, 1))
    both = lambda a, b: np.concatenate((a, b[letter]))
    return pa.RecordBatch.from_arrays(
        [pa.array(both(whole, shortened).view("i8")),
         pa.array((both(check, shortened_check) >> np.uint64(32)).astype("u4").view("i4")),
         pa.array(both(np.full(len(codes), WHOLE, "i1"), np.where(first, INDEL, SHORTENED).astype("i1"))),
         rank.take(pa.array(both(owner, owner)))], ["key", "check", "kind", "rank"])


def _met(table: pa.Table) -> pa.RecordBatch:
    """For each word that meets others at a rotation: how many, and the first of them by rank."""
    key, check, kind, rank = (table.column(c).to_numpy() for c in ("key", "check", "kind", "rank"))
    starts = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (check[1:] != check[:-1]))))
    sizes = np.diff(starts, append=len(key))
    several = np.flatnonzero(np.repeat(sizes, sizes) > 1)
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    kind, group, first = kind[several], np.repeat(np.arange(len(sizes)), sizes), np.repeat(starts, sizes)
    found = lambda flag: np.bincount(group, flag, len(sizes)).astype("i8")[group]
    met = np.where(kind == WHOLE, found(kind == INDEL),
                   found(kind != WHOLE) - 1 + found(kind == WHOLE) * (kind == INDEL))
    return pa.RecordBatch.from_arrays([rank[several], met, rank[np.where(several == first, first + 1, first)]],
                                      ["rank", "met", "near"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the sorted rotations; the last group of a batch waits for the next one."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield _met(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _met(pa.Table.from_batches(waiting))


def neighbours(ranked: DataFrame) -> DataFrame:
    """rank, n_near and the first near word's rank (near) of each of ``ranked`` (word, rank) that has one.

    Two words are near if one inserted, deleted or replaced letter tells them
    apart. Words are distinct, of code points below 256.
    """
    rotations = (ranked.select("word", "rank").mapInArrow(_rotations, ROTATION_SCHEMA).repartition("key")
                 .sortWithinPartitions("key", "check", "rank"))
    return (rotations.mapInArrow(_neighbours, "rank long, met long, near long")
            .groupBy("rank").agg(F.sum("met").alias("n_near"), F.min("near").alias("near")))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each of ``words`` (word, n; distinct) with the common form that it misspells, if any.

    The form is the most frequent near word (ties: the first in code-point
    order), if it occurs at least ``times`` as often (2 or more). ``root``
    follows forms to the last one; a word without a form is its own root.
    Returns word, form, root, n, n_near, form_n. No words give no rows.
    """
    order = [F.desc("n"), F.col("word")]
    ranked = materialize(words.select("word", "n").repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("rank", F.monotonically_increasing_id()))
    forms = ranked.select(F.col("rank").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = neighbours(ranked).join(forms, "near")
    is_form = F.col("form_n") >= times * F.col("n")
    found = materialize(ranked.join(near, "rank", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")))
    # Counts at least double from form to form, so chains are short; each round doubles the steps taken.
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
