"""Stateful stream jobs over topic records.

All of them de-duplicate positions with streaming ``dropDuplicates``; its
state (the seen positions) is hashed over the shuffle partitions and kept in
the checkpoint, so a restart neither repeats nor loses records. Results that
change per batch are published per ``batch_id`` partition and overwritten on
replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docstream.functions.xml import with_xml_json
from docstream.operators.collection import write_table
from docstream.operators.documents import tokens
from docstream.sources.feed import POSITION, decode, key_text


def _run(writer, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=True)
    return writer.start()


def _publish(path: str):
    """foreachBatch sink writing each batch's rows to its own partition."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_table(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, partition_by="batch_id")
    return sink


def latest_published(spark: SparkSession, path: str, key: str, values: list[str]) -> DataFrame:
    """The most recently published row per key of a per-batch update table."""
    last = F.max_by(F.struct(*values), F.col("batch_id"))
    return (spark.read.parquet(path).groupBy(key).agg(last.alias("_v"))
            .select(key, *[F.col(f"_v.{v}").alias(v) for v in values]))


def dedup_positions(records: DataFrame, output: str, checkpoint: str,
                    processing_time: str | None = "5 seconds") -> StreamingQuery:
    """Pass each position once, across batches and restarts, into a Parquet table."""
    return _run(records.dropDuplicates(POSITION).writeStream.format("parquet").option("path", output),
                checkpoint, processing_time)


def _json_texts(records: DataFrame) -> DataFrame:
    conv = with_xml_json(decode(records.dropDuplicates(POSITION)))
    return conv.where(F.col("reason").isNull()).select(*POSITION, "json")


def word_count_per_batch(records: DataFrame, output: str, checkpoint: str,
                         processing_time: str | None = "5 seconds") -> StreamingQuery:
    """Per micro-batch word counts of the documents' JSON text, one partition per batch."""
    def sink(df: DataFrame, batch_id: int) -> None:
        counts = tokens(df, F.col("json")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        _publish(output)(counts, batch_id)
    return _run(_json_texts(records).writeStream.foreachBatch(sink), checkpoint, processing_time)


def running_word_count(records: DataFrame, output: str, checkpoint: str,
                       processing_time: str | None = "5 seconds") -> StreamingQuery:
    """Cumulative word counts kept in streaming state; updated counts published per batch."""
    words = tokens(_json_texts(records), F.col("json"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _run(counts.writeStream.outputMode("update").foreachBatch(_publish(output)),
                checkpoint, processing_time)


def key_activity(records: DataFrame, output: str, checkpoint: str,
                 processing_time: str | None = "5 seconds") -> StreamingQuery:
    """Per key: distinct records and first/last producer time, as keyed streaming state.

    The aggregation is partial before the state store, so a hot key adds one
    state update per task and batch, not one per record.
    """
    keyed = records.select(*POSITION, "key", "timestamp").dropDuplicates(POSITION).where(F.col("key").isNotNull())
    state = keyed.groupBy(key_text("key").alias("key_text")).agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    return _run(state.writeStream.outputMode("update").foreachBatch(_publish(output)),
                checkpoint, processing_time)


def windowed_counts(records: DataFrame, output: str, checkpoint: str, window: str = "1 hour",
                    watermark: str = "1 hour", processing_time: str | None = "5 seconds") -> StreamingQuery:
    """Records per topic in tumbling event-time windows, closed by a watermark.

    Records older than the watermark when they arrive are dropped; a window's
    count is written once, when the watermark passes its end. De-duplication
    includes the timestamp so its state is evicted by the same watermark.
    """
    timed = (records.select(*POSITION, "timestamp").withWatermark("timestamp", watermark)
             .dropDuplicates([*POSITION, "timestamp"]))
    counts = (timed.groupBy(F.window("timestamp", window).alias("w"), "topic")
              .agg(F.count(F.lit(1)).alias("records"))
              .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "records"))
    return _run(counts.writeStream.outputMode("append").format("parquet").option("path", output),
                checkpoint, processing_time)
