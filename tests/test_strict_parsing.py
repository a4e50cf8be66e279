"""Payloads that nearly fit: JSON with text around it, XML values of the wrong shape."""

import pytest
from pyspark.sql import functions as F

from docstream.functions.family import with_family_row
from docstream.operators.documents import schema_profile, shape, tokens
from docstream.session import shared_dir


def test_typed_rows_reject_misfits(spark):
    reasons = {"<isRegistered>1</isRegistered>": "malformed", "<isRegistered>TRUE</isRegistered>": None,
               "<lastName><b>x</b></lastName>": "malformed", "<lastName>a</lastName><lastName>b</lastName>": "malformed",
               "<children><firstName><i>x</i></firstName></children>": "malformed", "<address/>": None,
               "<children><grade>x</grade></children>": "malformed"}
    df = with_family_row(spark.createDataFrame([(f"<family>{b}</family>",) for b in reasons], "value_text string"))
    rows = {r.value_text[8:-9]: r for r in df.collect()}
    assert {b: r.reason for b, r in rows.items()} == reasons
    assert rows["<address/>"].address is None and rows["<isRegistered>TRUE</isRegistered>"].isRegistered is True


def test_documents_deeper_than_a_hundred_levels_are_profiled(spark):
    text = '{"a":' * 120 + "1" + "}" * 120
    docs = spark.createDataFrame([("t", 0, 1, text)], "topic string, partition int, offset long, text string").select(
        "topic", "partition", "offset", F.parse_json("text").alias("doc"), F.lit(None).alias("reason"))
    assert schema_profile(docs).count() == 120


def test_words_keep_their_positions(spark):
    docs = spark.createDataFrame([("t", 0, 1, "b a  b")], "topic string, partition int, offset long, text string")
    assert [(r.position, r.word) for r in tokens(docs, F.col("text")).orderBy("position").collect()] == [
        (0, "b"), (1, "a"), (2, ""), (3, "b")]


def test_clusters_need_a_shared_folder():
    class Cluster:
        class conf:
            get = staticmethod(lambda name, default=None: default)

        class sparkContext:
            master = "spark://head:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Cluster)


def test_documents_alike_but_for_their_texts_have_one_shape(spark):
    texts = ['{"a":"x","b":["y: \\"z\\"",1,null]}', '{"a":"","b":["\\\\",1,null]}', '{"a":"x","b":["y",true,null]}']
    docs = spark.createDataFrame([(t,) for t in texts], "text string").select("text", shape(F.parse_json("text")).alias("shape"))
    found = {r.text: r["shape"] for r in docs.collect()}
    assert [found[t] for t in texts] == ['{"a":"","b":["",1,null]}'] * 2 + ['{"a":"","b":["",true,null]}']
