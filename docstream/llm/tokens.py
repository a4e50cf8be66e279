"""Token ids of whole texts, from a public tokenizer file."""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_BYTES = 4
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 64
CHARACTERS_AT_ONCE = 1 << 22
MARKS = string.punctuation.replace("'", "")  # an apostrophe may start a token with letters


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _cut(ids: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Lists of ids, one up to each of ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.uint32()))


def _mask(flags: pa.Array) -> np.ndarray:
    return np.array(flags.to_numpy(zero_copy_only=False), bool)


def _numbered(rows: pa.Array, first: int) -> np.ndarray:
    """``rows`` with its nulls numbered from ``first`` on."""
    new = _mask(pc.is_null(rows))
    return np.where(new, first + np.cumsum(new) - 1, pc.fill_null(rows, 0).to_numpy())


def _merged(kinds: list[np.ndarray], found: list[pa.Array]) -> pa.Array:
    """Values found for each kind of rows (given as masks), in the order of the rows."""
    order = np.argsort(np.concatenate([np.flatnonzero(kind) for kind in kinds]))
    return pa.concat_arrays(found).take(pa.array(order))


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    Tokenizers that drop white space and mark word ends encode each word on its
    own, so the ids of words seen before are remembered (a bounded number of
    them) and those of new words are worked out together for many texts. Other
    tokenizers encode each text as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix)
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            # Words of a-z are in normal form already and only need parting at the spaces.
            self.for_plain_words = Tokenizer.from_file(path)
            self.for_plain_words.normalizer = normalizers.Sequence([])
            self.for_plain_words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # Two columns, as a dictionary of so many small objects takes several times the memory.
        self.known, self.known_ids = pa.array([], pa.string()), _cut(np.array([], "<u4"), np.array([], "i4"))

    def _whole(self, texts: list[str]) -> pa.ListArray:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _letter_words(self, words: pa.Array) -> pa.ListArray:
        """Ids of words of letters only, encoded as one text and cut at the word ends."""
        plain = _mask(pc.string_is_ascii(words))
        if plain.any() and not plain.all():
            return _merged([plain, ~plain], [self._letter_words(words.filter(pa.array(x))) for x in (plain, ~plain)])
        text, tokenizer = " ".join(words.to_pylist()), self.for_plain_words if plain.all() else self.tokenizer
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else ids
        if len(ends) == len(words):
            return _cut(ids, ends)
        if len(words) == 1:  # lower-casing split a letter into several characters
            return self._whole([text])
        half = len(words) // 2
        return pa.concat_arrays([self._letter_words(words[:half]), self._letter_words(words[half:])])

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Ids of new words. Marks after a word's letters are tokens of their own."""
        stems = pc.utf8_rtrim(words, characters=MARKS)
        lettered = _mask(pc.match_substring_regex(stems, "^[a-z]+$"))
        foreign = ~_mask(pc.string_is_ascii(stems))
        # Lower-casing may add marks to a letter, which then join those after the word.
        lettered[foreign] = [s.isalpha() and s.lower().isalpha() for s in stems.filter(pa.array(foreign)).to_pylist()]
        marked = lettered & _mask(pc.not_equal(stems, words))
        kinds = [lettered & ~marked, ~lettered, marked]
        plain, other, whole = (words.filter(pa.array(kind)) for kind in kinds)
        found = [self._letter_words(plain), self._whole(other.to_pylist())]
        if len(whole):
            stems = stems.filter(pa.array(marked))
            letters = stems.dictionary_encode()
            at = pc.index_in(letters.dictionary, self.known)  # met before, with other marks or none
            new = self._letter_words(letters.dictionary.filter(pc.is_null(at)))
            tails = pa.array([word[len(stem):] for word, stem in zip(whole.to_pylist(), stems.to_pylist())],
                             pa.string()).dictionary_encode()
            ids = pa.concat_arrays([self.known_ids, new, self._whole(tails.dictionary.to_pylist())])
            pairs = np.empty(2 * len(whole), "i8")
            pairs[::2] = _numbered(at, len(self.known))[letters.indices.to_numpy()]
            pairs[1::2] = len(self.known) + len(new) + tails.indices.to_numpy()
            both = ids.take(pa.array(pairs))
            found.append(_cut(both.values.to_numpy(), both.offsets.to_numpy()[2::2]))
        return _merged(kinds, found)

    def _keep(self, rows: pa.Array) -> None:
        self.known, self.known_ids = self.known.take(rows), self.known_ids.take(rows)

    def _together(self, texts: list[str]) -> list[bytes]:
        # A text that may spell a special token is no row of plain words.
        alone = {i for i, text in enumerate(texts) if not self.by_word or "<|" in text}
        whole = iter(self._whole([texts[i] for i in sorted(alone)]))
        # Only A-Z changes here; the tokenizer lower-cases the other letters itself.
        lowered = pc.ascii_lower(pa.array([text for i, text in enumerate(texts) if i not in alone], pa.string()))
        words = pc.split_pattern(pc.replace_substring(lowered, "\n", " "), " ")
        met = words.values.dictionary_encode()
        at = pc.index_in(met.dictionary, self.known)
        if len(self.known) + at.null_count > REMEMBERED_WORDS:  # words met again are likely to come once more
            self._keep(at.drop_null())
            at = pc.index_in(met.dictionary, self.known)
        rows = pa.array(_numbered(at, len(self.known))[met.indices.to_numpy()])
        if at.null_count:
            unseen = met.dictionary.filter(pc.is_null(at))
            learnt = self._learn(unseen)
            self.known = pa.concat_arrays([self.known, unseen])
            self.known_ids = pa.concat_arrays([self.known_ids, learnt])
        ids = self.known_ids.take(rows)
        ends = (ids.offsets.to_numpy()[words.offsets.to_numpy()] * ID_BYTES).tolist()
        joined = ids.values.to_numpy().tobytes()
        by_words = (joined[a:b] for a, b in zip(ends, ends[1:]))
        out = [np.array(next(whole).as_py(), "<u4").tobytes() if i in alone else next(by_words) for i in range(len(texts))]
        long = pc.greater(pc.utf8_length(self.known), LONGEST_REMEMBERED)
        if pc.any(long).as_py():
            self._keep(pa.array(np.flatnonzero(~_mask(long))))
        return out

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text; a null text counts as empty."""
        out: list[bytes] = []
        parts = np.cumsum([len(text or "") for text in texts]) // CHARACTERS_AT_ONCE
        for _, part in groupby(zip(parts.tolist(), texts), key=itemgetter(0)):
            out += self._together([text or "" for _, text in part])
            pa.default_memory_pool().release_unused()  # many workers share a machine
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a Python worker, kept between its tasks."""
    return Encoder(path)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """One list of 32-bit ids per encoded text."""
    offsets = np.cumsum([0, *(len(x) // ID_BYTES for x in encoded)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def with_crc32(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Replace the id list ``tokens`` by ``ids_crc32``: the unsigned crc32 of its
    ids as little-endian unsigned 32-bit integers."""
    kept = [c for c in df.columns if c != tokens]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(tokens)
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())],
                                             [*kept, "ids_crc32"])

    schema = df.select(*kept, F.lit(0).cast("bigint").alias("ids_crc32")).schema
    return df.select(*kept, tokens).mapInArrow(digest, schema)


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts, to size partitions by."""
    return docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
