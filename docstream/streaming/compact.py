"""Compaction of the ingest tables.

A stream writes a few files per batch, so its tables end up as very many small
ones. Compaction copies the rows of finished batches into parts of large files
and then writes a new version of the table's manifest, a single file, which
names the parts and the last batch of each writer that they hold. Readers take
the parts of the newest version and, from the table itself, only later batches:
they see the table before or after a compaction, never half of it, also if it
was stopped midway. The stream goes on writing to the table as before, and its
checkpoint is not touched.

A part smaller than the rows that come after it is merged with them, so a table
has few parts and each row is copied a few times at most. Files that a version
no longer needs stay where they are, as running queries may still read them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docstream.operators.collection import BASE_LOAD, LOAD_COLUMN
from docstream.sources.feed import POSITION
from docstream.streaming.ingest import RAW_COLLECTION_SCHEMA, IngestTables, load_number

OUTCOMES_SCHEMA = "topic string, partition int, offset bigint, id string, outcome string, attempt int"
REJECTS_SCHEMA = "topic string, partition int, offset bigint, payload string, reason string, id string, attempt int"
STREAM_BATCH = "stream string, batch_id bigint"
MANIFEST_SCHEMA = ("version long, parts array<struct<path:string,bytes:long>>, "
                   "merged array<struct<writer:string,batch:long>>")
TARGET_BYTES = 128 << 20

# name: columns, SQL for the writer of a row and for its batch, and the columns to sort files by
TABLES = {
    "collection": (f"{RAW_COLLECTION_SCHEMA}, {LOAD_COLUMN} bigint", f"cast(shiftright({LOAD_COLUMN}, 32) AS string)",
                   f"{LOAD_COLUMN} & {(1 << 32) - 1}", ["id"]),
    "outcomes": (f"{OUTCOMES_SCHEMA}, {STREAM_BATCH}", "stream", "batch_id", POSITION),
    "rejects": (f"{REJECTS_SCHEMA}, {STREAM_BATCH}", "stream", "batch_id", POSITION),
}


def _manifest(spark: SparkSession, path: str) -> Row | None:
    """The newest version of a table's manifest."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}_manifest").orderBy(F.desc("version")).first()
    except AnalysisException:  # never compacted
        return None


def _within(merged: list[Row], writer: str, batch: str) -> Column:
    """Whether a batch is among those that ``merged`` names: one entry per stream that wrote to the table."""
    return reduce(Column.__or__, [(F.expr(writer) == m["writer"]) & (F.expr(batch) <= m["batch"]) for m in merged],
                  F.lit(False))


def _bytes(spark: SparkSession, files: list[str]) -> int:
    """The size of files, told by the file system without reading them."""
    return sum(spark.read.format("binaryFile").load(files[i:i + 1000]).agg(F.sum("length")).first()[0] or 0
               for i in range(0, len(files), 1000))


def _later_batches(spark: SparkSession, path: str, name: str, manifest: Row | None) -> DataFrame:
    schema, writer, batch, _ = TABLES[name]
    live = spark.read.schema(schema).parquet(path)
    return live.where(~_within(manifest.merged, writer, batch)) if manifest else live


def read_ingest_table(spark: SparkSession, tables: IngestTables, name: str) -> DataFrame:
    """The ``collection``, ``outcomes`` or ``rejects`` table, compacted or not."""
    path = getattr(tables, name)
    manifest = _manifest(spark, path)
    later = _later_batches(spark, path, name, manifest)
    if not manifest or not manifest.parts:
        return later
    parts = spark.read.schema(TABLES[name][0]).parquet(*[p.path for p in manifest.parts])
    return parts.unionByName(later)


def _files(rows: DataFrame) -> list[str]:
    """The data files that hold rows of a table; a compaction handles those of a limited number of batches."""
    return [r[0] for r in rows.select("_metadata.file_path").distinct().collect()]


def count_files(spark: SparkSession, tables: IngestTables, name: str) -> int:
    """How many data files with rows make up the table."""
    path = getattr(tables, name)
    manifest = _manifest(spark, path)
    at = lambda df: df.select("_metadata.file_path").distinct().count()
    parts = [p.path for p in manifest.parts] if manifest else []
    return at(_later_batches(spark, path, name, manifest)) + (
        at(spark.read.schema(TABLES[name][0]).parquet(*parts)) if parts else 0)


def _finished(spark: SparkSession, tables: IngestTables) -> list[Row]:
    """The last finished batch of each stream; a batch's metrics are written after all else."""
    return spark.read.schema(f"positions long, {STREAM_BATCH}").parquet(tables.metrics).groupBy("stream").agg(
        F.max("batch_id").alias("batch")).collect()


def compact(spark: SparkSession, tables: IngestTables, name: str, target_bytes: int = TARGET_BYTES) -> bool:
    """Merge the small files of one table into files of about ``target_bytes``; False if there is nothing to merge.

    Rows keep all their values, those that tell their batch included. Run one
    compaction of a table at a time; streams and readers may go on meanwhile.
    """
    schema, writer, batch, order = TABLES[name]
    path = getattr(tables, name)
    manifest = _manifest(spark, path)
    finished = _finished(spark, tables)
    if name == "collection":
        loads = [load_number(f["stream"], f["batch"]) for f in finished]
        merged = [Row(writer=str(load >> 32), batch=load & (1 << 32) - 1) for load in [BASE_LOAD, *loads]]
    else:
        merged = [Row(writer=f["stream"], batch=f["batch"]) for f in finished]
    new = _later_batches(spark, path, name, manifest).where(_within(merged, writer, batch))
    files = _files(new)
    kept = sorted(manifest.parts, key=lambda p: -p.bytes) if manifest else []
    if not files or (not kept and len(files) == 1):
        return False
    size, again = _bytes(spark, files), []
    while kept and kept[-1].bytes < max(size, target_bytes):
        again.append(kept.pop())
        size += again[-1].bytes
    if again:
        new = new.unionByName(spark.read.schema(schema).parquet(*[p.path for p in again]))
    part, count = f"{path}_parts/{uuid.uuid4().hex}", -(-size // target_bytes)
    dealt = new.coalesce(1) if count == 1 else new.repartitionByRange(count, *order)
    dealt.sortWithinPartitions(*order).write.parquet(part)
    part_files = _files(spark.read.schema(schema).parquet(part))
    parts = [(p.path, p.bytes) for p in kept] + [(part, _bytes(spark, part_files))]
    version = (manifest.version if manifest else 0) + 1
    (spark.createDataFrame([(version, parts, [tuple(m) for m in merged])], MANIFEST_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{path}_manifest"))
    return True


def compact_tables(spark: SparkSession, tables: IngestTables, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact all ingest tables; rows and numbers of data files before and after, per table."""
    report = []
    for name in TABLES:
        before = count_files(spark, tables, name)
        compact(spark, tables, name, target_bytes)
        report.append((name, read_ingest_table(spark, tables, name).count(), before, count_files(spark, tables, name)))
    return spark.createDataFrame(report, "table_name string, rows long, files_before long, files_after long")
