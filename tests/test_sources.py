"""Topic subscription and the broker source."""

import pytest
from pyspark.sql import functions as F

from docstream.sources.feed import dealt, read_topics, stream_path, topic_list


def test_topic_list_keeps_first_occurrence_and_exact_names():
    assert topic_list("family-intake,family-intake-retry,family-intake") == ["family-intake", "family-intake-retry"]
    assert topic_list(" a,a,A") == [" a", "a", "A"]


def test_broker_source_resolves_only_with_its_connector(spark):
    # No connector ships with this environment; resolving the source fails
    # before any connection is attempted.
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topics(spark, "broker.invalid:9092", "a,b,a", startingOffsets="earliest")


def test_single_file_becomes_a_glob(tmp_path):
    f = tmp_path / "feed.parquet"
    f.write_bytes(b"")
    assert stream_path(str(f)).endswith("feed.parque[t]")
    assert stream_path(str(tmp_path)) == str(tmp_path)


def test_records_of_one_file_are_dealt_to_all_cores(spark):
    records = spark.range(1000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset")).coalesce(1)
    used = dealt(records).select(F.spark_partition_id().alias("p")).distinct().count()
    assert used >= spark.sparkContext.defaultParallelism
