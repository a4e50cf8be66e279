"""Token files, packing and token counts against the tokenizer's own encoding of whole texts."""

import zlib
from glob import glob

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docstream.llm import token_counts
from docstream.llm.packing import best_fit_decreasing, pack_documents
from docstream.llm.token_files import read_token_files, write_token_files
from docstream.llm.tokens import with_crc32


def _plain(docs, tokenizer, end):
    encode = Tokenizer.from_file(tokenizer)
    return sorted((r.doc_id, [*encode.encode(r.text or "", add_special_tokens=False).ids, end]) for r in docs.collect())


def test_token_files_round_trip(spark, odd_docs, tokenizer, tmp_path):
    write_token_files(odd_docs, f"{tmp_path}/t", tokenizer, end_id=2, shard_bytes=6000)
    got = read_token_files(spark, f"{tmp_path}/t").orderBy("start").collect()
    want = _plain(odd_docs, tokenizer, 2)
    assert [(r.doc_id, r.tokens) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0, *(len(t) for _, t in want[:-1])]).tolist()
    sums = {r.start: r.ids_crc32 for r in with_crc32(read_token_files(spark, f"{tmp_path}/t")).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.tokens, "<u4")) for r in got}


def test_token_files_are_encoded_and_indexed(spark, odd_docs, tokenizer, tmp_path):
    write_token_files(odd_docs, f"{tmp_path}/t", tokenizer, end_id=2)
    group = pq.ParquetFile(glob(f"{tmp_path}/t/*.parquet")[0]).metadata.row_group(0)
    columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "RLE_DICTIONARY" in columns["tokens"].encodings
    assert columns["doc_id"].has_column_index and columns["doc_id"].has_offset_index


def test_empty_tables(spark, no_docs, tokenizer, tmp_path):
    write_token_files(no_docs, f"{tmp_path}/t", tokenizer, end_id=2)
    assert read_token_files(spark, f"{tmp_path}/t").count() == 0
    assert pack_documents(no_docs, tokenizer, end_id=0).count() == 0


def test_packed_pieces_hold_every_token_once(odd_docs, tokenizer):
    rows = pack_documents(odd_docs, tokenizer, end_id=0, capacity=64).collect()
    want = sorted((i, k, tokens[a:a + 64]) for i, tokens in _plain(odd_docs, tokenizer, 0)
                  for k, a in enumerate(range(0, len(tokens), 64)))
    assert sorted((r.doc_id, r.piece, r.tokens) for r in rows) == want
    assert all(r.start == 64 * r.piece and r.length == len(r.tokens) for r in rows)
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 64 and len(places) <= sum(places.values()) / 64 + 2


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.random.default_rng(3).integers(1, 101, 600)
    got, offsets = best_fit_decreasing(lengths, 100)
    room, want = [], np.empty(len(lengths), int)
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if not fits:
            room.append(100)
        tightest = min(fits, default=100)
        want[i] = tightest
        room[room.index(tightest)] -= lengths[i]
    assert (100 - offsets == want).all() and got.max() + 1 == len(room)


def test_token_totals_follow_signed_batches(spark, odd_docs, no_docs, tokenizer, tmp_path):
    path = str(tmp_path)
    count = lambda docs: token_counts.count_tokens(docs, tokenizer, "v1")
    totals = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in token_counts.token_totals(spark, path).collect()}
    assert token_counts.token_totals(spark, path).count() == 0
    assert token_counts.commit_batch(token_counts.inserts(count(odd_docs)), path, "load")
    assert not token_counts.commit_batch(token_counts.inserts(count(odd_docs)), path, "load")
    first = totals()
    assert sum(n for n, _ in first.values()) == odd_docs.count()
    assert sum(n for _, n in first.values()) == sum(len(t) - 1 for _, t in _plain(odd_docs, tokenizer, 0))
    moved = odd_docs.where("doc_id = 3").withColumn("source", F.lit("book"))
    token_counts.commit_batch(token_counts.revisions(count(odd_docs.where("doc_id = 3")), count(moved)), path, "move")
    assert totals()[("book", "en", "v1")] == (1, 1)
    token_counts.commit_batch(token_counts.deletes(count(odd_docs.where("doc_id != 3").union(moved))), path, "drop")
    assert totals() == {}
    token_counts.commit_batch(token_counts.inserts(count(no_docs)), path, "nothing")
    assert totals() == {}
