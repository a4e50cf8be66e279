"""Token totals by source, language and tokenizer, kept by adding signed changes.

A change says by how many documents and tokens a group grows or shrinks: an
insert adds both, a delete takes both away, a recount changes the tokens alone.
Each batch of changes is summed and appended once; totals are sums over batches.
A marker, a single row written after all others of a batch, makes it count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.llm.tokens import ID_BYTES, encoder

GROUP = ["source", "lang", "tokenizer"]
COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
BATCH_SCHEMA = ("source string, lang string, tokenizer string, documents long, tokens long, "
                "is_marker boolean, batch string, attempt string")


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Ids per document of ``docs`` (doc_id, source, lang, text), whole texts, null as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer).ids
        for batch in batches:
            n = [len(x) // ID_BYTES for x in ids(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), batch.column("lang"),
                 pa.array([version] * len(n), pa.string()), pa.array(n, pa.int64())],
                ["doc_id", "source", "lang", "tokenizer", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(count, COUNTS_SCHEMA)


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts``."""
    return counts.select(*GROUP, F.lit(1).alias("documents"), F.col("n_tokens").alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take the documents of ``counts`` away; counts as they were added."""
    return counts.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts ``before`` by those ``after``, also across groups."""
    return deletes(before).unionByName(inserts(after))


def _committed(spark: SparkSession, path: str) -> DataFrame:
    """The attempt that counts of each batch: the first by name, if two were written at once."""
    marks = spark.read.schema(BATCH_SCHEMA).parquet(path).where("is_marker")
    return marks.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def commit_batch(changes: DataFrame, path: str, batch: str) -> bool:
    """Add a batch of changes to the totals in the existing folder ``path``, once.

    A committed batch is left as it is and the call returns False, so a job may
    be run again after any failure: what a broken attempt left has no marker and
    never counts. Groups may have null columns.
    """
    spark = changes.sparkSession
    if not _committed(spark, path).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = {"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)}
    summed = changes.groupBy(*GROUP).agg(F.sum("documents").cast("long").alias("documents"),
                                         F.sum("tokens").cast("long").alias("tokens"))
    write = lambda rows, marks: (rows.withColumns(attempt | {"is_marker": F.lit(marks)})
                                 .write.mode("append").partitionBy("is_marker", "batch", "attempt").parquet(path))
    write(summed, False)
    write(spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in GROUP],
                                F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("tokens")), True)
    return True


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer; emptied groups are left out."""
    batches = spark.read.schema(BATCH_SCHEMA).parquet(path).where("NOT is_marker").join(
        _committed(spark, path), ["batch", "attempt"])
    return (batches.groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where((F.col("documents") != 0) | (F.col("tokens") != 0)))
