"""Catalog requests against a sequential simulation; word splitting golden cases."""

import pandas as pd
from pyspark.sql import functions as F
from docstream.functions.words import split_words


def test_split_words(spark):
    cases = [("a b a", ["a", "b", "a"]), (" a  b  ", ["", "a", "", "b"]), ("a\nb c", ["a\nb", "c"]),
             ("", [""]), ("  ", []), ("a \n", ["a", "\n"])]
    df = spark.createDataFrame([(t,) for t, _ in cases], "text string")
    got = {r.text: r.w for r in df.select("text", split_words(F.col("text")).alias("w")).collect()}
    assert got == dict(cases)
