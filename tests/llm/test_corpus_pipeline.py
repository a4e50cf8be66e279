"""The stages one after another on small odd tables."""

import sys
from pathlib import Path

from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
import corpus_pipeline


def test_stages_keep_clean_documents(spark, sentence, odd_docs, tmp_path):
    clean = [sentence(120) for _ in range(6)]
    rows = [(i, t, "en", "web", 1) for i, t in enumerate(clean + clean[:2])]
    rows.append((20, clean[5] + " a@b.cd", None, None, None))
    odd = odd_docs.select(F.col("doc_id") + 100, "text", "lang", "source", F.lit(None).cast("long"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").union(odd)
    left = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left.append(docs)
    assert all(df.columns == corpus_pipeline.COLUMNS for df in left[:-1])
    assert sorted(r.doc_id for r in left[0].collect()) == [*range(8), 20]
    assert sorted(r.doc_id for r in left[1].collect()) == list(range(6))
    assert {r.doc_id for r in left[4].collect()} == {r.doc_id for r in left[3].collect()}


def test_no_documents(spark, no_docs, tmp_path):
    docs = no_docs.select("doc_id", "text", "lang", "source", F.lit(1).cast("long").alias("n_chars"))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert docs.count() == 0
