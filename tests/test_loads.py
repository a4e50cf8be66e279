"""Loads and micro-batches replayed after a failure write the same rows again."""

import json

from docstream.operators.collection import read_collection, write_load


def test_replayed_load_overwrites_only_itself(spark, tmp_path):
    path = str(tmp_path / "c")
    base = spark.createDataFrame([("a", "1"), ("b", "2")], "id string, doc string")
    write_load(base, path, -1)
    batch = spark.createDataFrame([("c", "3")], "id string, doc string")
    write_load(batch, path, 0)
    write_load(batch, path, 0)
    assert read_collection(spark, path).count() == 3
    assert {r.id for r in read_collection(spark, path, before_load=0).collect()} == {"a", "b"}
