"""Best-fit packing of documents into training sequences of bounded length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.llm.tokens import ID_BYTES, encoder, id_lists, text_bytes

SCHEMA = ("doc_id long, piece int, start long, length long, sequence_id long, offset long, "
          "tokens array<int>")
ROWS_AT_ONCE = 1000  # a shard's ids are held until it is packed, its texts only so many at a time


class OpenSequences:
    """Open sequences by room left, under a segment tree that counts them, so that
    the tightest sequence with enough room is found in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``length``."""
        node = self.leaves + length
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; equal lengths go in the order given."""
    sequences, offsets = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    opened, n = OpenSequences(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        sequence, room = opened.take_tightest(length) or (n, capacity)
        n += sequence == n
        sequences[i], offsets[i] = sequence, capacity - room
        if room > length:
            opened.put(sequence, room - length)
    return sequences, offsets


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   shard_bytes: int = 64 << 20) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Each whole text is encoded and closed by ``end_id``; a null text counts as
    empty. Only a document longer than ``capacity`` is cut, into full pieces and
    a last shorter one. Documents are dealt at random over shards of about
    ``shard_bytes`` of text, each packed by best fit with longest pieces first;
    a shard leaves about one sequence partly filled. Repeated rows are packed
    once each; rows with a null id too. An empty table gives no rows.

    Returns one row per piece: doc_id, piece (from 0), start (its document's
    ids before it), length, sequence_id, offset in the sequence, tokens.
    """
    end = end_id.to_bytes(4, "little")
    full = capacity * ID_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, shard = encoder(tokenizer).ids, TaskContext.get().partitionId()
        docs_of, pieces, encoded = [], [], []
        for batch in (batch.slice(a, ROWS_AT_ONCE) for batch in batches for a in range(0, batch.num_rows, ROWS_AT_ONCE)):
            for doc_id, encoded_text in zip(batch.column("doc_id").to_pylist(), ids(batch.column("text").to_pylist())):
                whole = encoded_text + end
                cut = [whole[a:a + full] for a in range(0, len(whole), full)]
                docs_of += [doc_id] * len(cut)
                pieces += range(len(cut))
                encoded += cut
        lengths = np.array([len(x) // ID_BYTES for x in encoded], "i8")
        sequences, offsets = best_fit_decreasing(lengths, capacity)
        sequences += shard << 32
        for a in range(0, len(encoded), ROWS_AT_ONCE):
            part = slice(a, a + ROWS_AT_ONCE)
            piece = np.array(pieces[part], "i4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs_of[part], pa.int64()), pa.array(piece), pa.array(piece.astype("i8") * capacity),
                 pa.array(lengths[part]), pa.array(sequences[part]), pa.array(offsets[part]),
                 id_lists(encoded[part])],
                ["doc_id", "piece", "start", "length", "sequence_id", "offset", "tokens"])
            encoded[part] = [b""] * len(encoded[part])  # given away, so not kept until the shard ends
        pa.default_memory_pool().release_unused()  # the Python worker stays for other tasks

    shards = max(1, -(-text_bytes(docs) // shard_bytes))
    dealt = (docs.select(F.col("doc_id").cast("long"), "text")
             .repartition(shards, F.xxhash64("doc_id", "text")).sortWithinPartitions("doc_id"))
    return dealt.mapInArrow(pack, SCHEMA)
