"""Token-id files: Parquet with one row per document and its ids as a list.

Files hold ascending ranges of ``doc_id`` and rows are in that order. The sorted
ids and positions are delta-encoded; the token ids, drawn from one vocabulary,
are dictionary-encoded. Row groups and pages are small enough that a read of
some documents, or of metadata alone, skips the rest: page indexes let readers
drop pages by ``doc_id``, and the lists are a column of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstream.llm.tokens import encoder, id_lists, text_bytes

SCHEMA = "doc_id long, source string, lang string, shard int, shard_start long, n_tokens long, tokens array<int>"
ROWS_AT_ONCE = 1000
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{column}": "false" for column in ("doc_id", "shard_start", "n_tokens")},
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      shard_bytes: int = 64 << 20) -> None:
    """Encode ``docs`` (doc_id, text, source, lang) and write them to the new folder ``path``.

    Every whole text is encoded and ``end_id`` closes each document. A null text
    counts as empty, so its document holds the end id alone; rows with equal or
    null ids are all kept (null first). ``shard_bytes`` of text go to one file.
    An empty table gives an empty folder of files with this schema.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, shard, start = encoder(tokenizer).ids, TaskContext.get().partitionId(), 0
        parts = (batch.slice(a, ROWS_AT_ONCE) for batch in batches for a in range(0, batch.num_rows, ROWS_AT_ONCE))
        for batch in parts:
            lists = id_lists([x + end for x in ids(batch.column("text").to_pylist())])
            n = lists.value_lengths().to_numpy().astype("i8")
            starts = start + n.cumsum() - n
            start += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), batch.column("lang"),
                 pa.array([shard] * len(n), pa.int32()), pa.array(starts), pa.array(n), lists],
                ["doc_id", "source", "lang", "shard", "shard_start", "n_tokens", "tokens"])

    shards = max(1, -(-text_bytes(docs) // shard_bytes))
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", "source", "lang")
               .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(encode, SCHEMA).write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token-id files with ``start``, the ids of all documents before them.

    Select metadata columns to leave the token lists unread, and filter on
    ``doc_id`` to read only the pages that hold those documents.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    # Two numbers per file, and a file holds millions of tokens: broadcast, so that token lists stay where read.
    return files.join(F.broadcast(shards), "shard").select(
        "doc_id", "source", "lang", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "tokens")
