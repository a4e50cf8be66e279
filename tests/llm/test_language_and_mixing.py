"""Language identification by held-out accuracy; mixing by its expected shares."""

import random

import numpy as np
from pyspark.sql import functions as F

from docstream.llm import language
from docstream.llm.mixing import mix_sources, repetition_rates

SYLLABLES = {"xa": "ka lo mi tu re", "xb": "schte ung ver lich bo", "xc": "eau oi qui men tre"}


def _texts(lang, n, draw):
    word = lambda: "".join(draw.choice(SYLLABLES[lang].split()) for _ in range(draw.randint(1, 3)))
    return [" ".join(word() for _ in range(30)) for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    draw = random.Random(4)
    rows = [(lang, text) for lang in SYLLABLES for text in _texts(lang, 60, draw)]
    docs = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs, model).join(docs, "doc_id").where("doc_id % 2 = 1")
    assert found.where("lang_pred = lang and score > 0.5 and score <= 1").count() >= 88
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, ""), (4, "ka"), (5, "\U0001f600")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert {k: v for k, v in got.items() if k != 4} == {1: "und", 2: "und", 3: "und", 5: "und"} and got[4] in SYLLABLES
    nothing = language.fit(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_a_language_with_one_document_is_known(spark):
    rows = [(1, "alba bero cinta dulo", "aa"), (2, "alba bero cinta fono", "aa"), (3, "wyrm kryx zwyk thryn", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "aa", 2: "aa", 3: "bb"}


def test_sample_holds_the_first_documents_of_each_language(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, "xb").otherwise("xa").alias("lang"))
    rows = docs.withColumn("order", F.xxhash64("doc_id")).orderBy("order").collect()
    first = {lang: [r.doc_id for r in rows if r.lang == lang][:150] for lang in ("xa", "xb")}
    found = sorted(r.doc_id for r in language._sampled_ids(docs, 150).collect())
    assert found == sorted(first["xa"] + first["xb"]) and len(found) == 250


def test_filter_answers_all_languages_of_an_ngram():
    grams = language.ngram_hashes("abcd", 4)
    model = language.LanguageFilter.build([f"l{i}" for i in range(70)], 4, np.repeat(grams[:1], 2), np.array([3, 69]), 12)
    hits, _ = model.counts("abcd")
    assert np.flatnonzero(hits).tolist() == [3, 69]


def test_mix_reaches_weights_and_repeats_itself(spark):
    sizes = {"web": 4000, "book": 400, None: 40}
    rows = [(i, "x" * 10, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copy", F.lit("old"))
    mixed = mix_sources(docs, {"web": 1, "book": 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"web", "book"} and all(abs(n - 2220) < 250 for n in counts.values())
    key = lambda df: sorted((r.doc_id, r["copy"]) for r in df.select("doc_id", "copy").collect())
    assert key(mixed) == key(mix_sources(docs.repartition(7), {"web": 1, "book": 1}))
    order = [r.doc_id for r in mixed.collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.1
    copies = [r["count"] for r in mixed.where("source = 'book'").groupBy("doc_id").count().collect()]
    assert abs(np.sum(np.square(copies)) / 400 - (5.55 + 5.55 ** 2)) < 5  # the second moment of a Poisson variable
    large = {r.source: r.rate for r in repetition_rates(docs, {None: 0, "book": 1}).collect()}
    assert large["web"] == 0 and abs(large["book"] - 11.1) < 1e-9
    assert mix_sources(docs.where("false")).count() == 0
    own = mix_sources(docs.withColumn("_rate", F.lit("own")).withColumn("_Order", F.lit(3)))
    assert own.columns == [*docs.columns, "_rate", "_Order"] and own.select("_rate", "_Order").distinct().count() == 1
    assert mix_sources(docs.withColumn("text", F.lit(None).cast("string"))).count() > 0
