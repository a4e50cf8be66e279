"""Tumbling event-time windows with a watermark on a small made-up stream."""

import datetime as dt

from docstream.sources.feed import FEED_SCHEMA, read_message_files
from docstream.streaming.stateful import windowed_counts


def _records(spark, rows):
    base = dt.datetime(2026, 5, 1)
    data = [(None, b"<x/>", topic, 0, off, base + dt.timedelta(minutes=m), 0) for topic, off, m in rows]
    return spark.createDataFrame(data, FEED_SCHEMA)


def test_late_records_are_dropped(spark, tmp_path):
    land = str(tmp_path / "landing")
    # Made-up records: two per hour for hours 0-5, then, in a later delivery,
    # one record from hour 0 (far behind the watermark) and one from hour 6.
    first = [("t", i, 60 * (i // 2) + 5 * (i % 2)) for i in range(12)]
    _records(spark, first).coalesce(1).write.parquet(f"{land}/a")
    q = windowed_counts(read_message_files(spark, f"{land}/*", stream=True, max_files_per_trigger=1),
                        str(tmp_path / "out"), str(tmp_path / "ck"), processing_time=None)
    q.awaitTermination()
    _records(spark, [("t", 100, 10), ("t", 101, 6 * 60 + 1)]).coalesce(1).write.parquet(f"{land}/b")
    q = windowed_counts(read_message_files(spark, f"{land}/*", stream=True, max_files_per_trigger=1),
                        str(tmp_path / "out"), str(tmp_path / "ck"), processing_time=None)
    q.awaitTermination()
    out = {(r.window_start.hour, r.records) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert (0, 2) in out
    assert all(n == 2 for _, n in out)
    assert {h for h, _ in out} <= set(range(6))


def test_payloads_are_not_shuffled(spark, tmp_path):
    _records(spark, [("t", 1, 5)]).write.parquet(f"{tmp_path}/landing/a")
    q = windowed_counts(read_message_files(spark, f"{tmp_path}/landing/*", stream=True),
                        str(tmp_path / "out"), str(tmp_path / "ck"), processing_time=None)
    q.awaitTermination()
    plan = q._jsq.explainInternal(False)
    assert "Exchange" in plan and "value#" not in plan
