"""Topic records: the message broker source and its offline file form.

Records have the broker source schema (``FEED_SCHEMA``). A record's position
(topic, partition, offset) identifies it; redelivered copies of a position are
identical, so de-duplicating on the position is enough.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
FEED_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
POSITION = ["topic", "partition", "offset"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def topic_list(topics: str | list[str]) -> list[str]:
    """Split a comma-separated topic list; repeated names count once, order kept.

    Names are matched exactly, so no trimming or case folding is done.
    """
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return list(dict.fromkeys(names))


def read_topics(spark: SparkSession, servers: str, topics: str | list[str],
                stream: bool = True, **options: str) -> DataFrame:
    """Subscribe to broker topics (needs the Kafka connector on the classpath).

    ``options`` pass through, e.g. ``startingOffsets``, ``maxOffsetsPerTrigger``
    or ``minPartitions``. Progress is kept by the streaming checkpoint rather
    than by a consumer group commit.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topic_list(topics))))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table given as one file.

    The stream source needs a folder or a glob; a single local file is turned
    into a glob that matches only itself.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local) and not any(c in path for c in "*?["):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_message_files(spark: SparkSession, path: str, topics: str | list[str] | None = None,
                       stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read topic records stored as Parquet in the broker schema.

    With ``stream=True`` the folder is read as a stream, new files being new
    records. ``topics`` restricts to a subscription, as the broker source would.
    """
    if stream:
        reader = spark.readStream.schema(FEED_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(stream_path(path))
    else:
        df = spark.read.schema(FEED_SCHEMA).parquet(path)
    if topics is not None:
        df = subscribe(df, topics)
    return df


def subscribe(df: DataFrame, topics: str | list[str]) -> DataFrame:
    """Keep the records of the listed topics, unchanged (copies included)."""
    return df.where(F.col("topic").isin(topic_list(topics)))


def key_text(col: str | Column = "key") -> Column:
    """Key bytes as UTF-8 text; null stays null."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def decode(df: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``: the UTF-8 text of key and value."""
    return df.withColumn("key_text", key_text("key")).withColumn(
        "value_text", F.col("value").cast("string"))


def dealt(records: DataFrame) -> DataFrame:
    """Records of a stream spread over all cores by position, for work that costs far more than reading them.

    A batch comes from few files or topic partitions, and without this only as many cores would work on it.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    return records.repartition(3 * cores, *POSITION)


def distinct_positions(df: DataFrame) -> DataFrame:
    """One record per position.

    Redelivered copies of a position are identical in every column, so a plain
    ``distinct`` removes them. Unlike de-duplicating on the position alone, it
    stays a hash aggregate (partial on the map side) even with binary payloads,
    instead of sorting every payload.
    """
    return df.distinct()
