"""Ready-made jobs over the tables of a data folder: each applies one operator to a
whole table and returns a compact digest of the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.llm import (
    classifier,
    language,
    merkle,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    secret_scan,
    spelling,
    token_counts,
    token_files,
    top_k,
)
from docstream.llm.spans import count_kind, of_kinds, span_text
from docstream.llm.tokens import tokenizer_file, with_crc32
from docstream.session import materialize, new_work_dir, ship_package
from docstream.sources.feed import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, name)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and return each
    document's place, length and checksum."""
    path = f"{new_work_dir(spark, 'token-files')}/tokens"
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file(WORD_TOKENIZER), end_id=2)
    return with_crc32(token_files.read_token_files(spark, path)
                      .select("doc_id", "start", F.col("n_tokens").cast("long"), "tokens"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product of every hundredth vector, over all others."""
    vectors = top_k.integer_vectors(_table(spark, data_dir, "embeddings"), "embedding")
    return top_k.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree by 80 % or more, and the one kept of each."""
    groups = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, kept through several batches of changes.

    All documents are first counted under no language. Then half of them get their
    languages by a revision, the others by being deleted and inserted again; one
    batch arrives twice.
    """
    rollup = new_work_dir(spark, "token-counts")
    counts = materialize(token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER),
                                                   WORD_TOKENIZER))
    unnamed = counts.withColumn("lang", F.lit(None).cast("string"))
    half = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0, F.lit(True))
    batches = {"first": token_counts.inserts(unnamed),
               "revised": token_counts.revisions(unnamed.where(half), counts.where(half)),
               "deleted": token_counts.deletes(unnamed.where(~half)), "again": token_counts.inserts(counts.where(~half))}
    for name in ["first", "revised", "revised", "deleted", "again"]:
        token_counts.commit_batch(batches[name], rollup, name)
    return token_counts.token_totals(spark, rollup)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated so that small sources gain weight, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the spans that pass all checks, all spans."""
    docs = _table(spark, data_dir, "documents")
    found = pii.with_personal_data(docs.select("doc_id", "text"), pii.fit(docs))
    base = of_kinds(F.col("spans"), pii.BASE_KINDS)
    return found.select(F.col("doc_id").cast("long"),
                        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS],
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current policy for every document."""
    ledger = quality.rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select(F.col("doc_id").cast("long"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", quality.fails_policy("1").alias("base_failed"),
                         (~quality.fails_policy()).alias("kept"), "failures")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the base rules' spans, all spans."""
    found = secret_scan.scan_versions(_table(spark, data_dir, "documents"), new_work_dir(spark, "secret-ledger"))
    base = of_kinds(F.col("spans"), secret_scan.BASE_KINDS)
    return found.select("doc_id", *[count_kind(F.col("spans"), kind).alias(f"n_{kind}")
                                    for kind in secret_scan.BASE_KINDS],
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: each piece's place and checksum."""
    return with_crc32(packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER),
                                             end_id=0, capacity=2048))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them by a checksum of their id."""
    docs = _table(spark, data_dir, "documents")
    held_out = _id_checksum() % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash and proof of every document, and whether copies that arrive still match.

    Every second copy, by a checksum of its id, has lost its line breaks on the way.
    """
    stripped = F.when(_id_checksum() % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return merkle.prove(_table(spark, data_dir, "documents"), stripped)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels by a checksum of the id."""
    held_out = _id_checksum() % 3 == 1
    docs, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    weights = classifier.fit(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return classifier.score(docs, weights).select("doc_id", held_out.alias("held_out"), "score",
                                                  (F.col("score") >= 0.5).cast("int").alias("predicted"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with the common form that each may misspell.

    About one word in 31 of a document loses a letter first, so the corpus holds known slips.
    """
    return spelling.spelling_variants(spelling.word_counts(_table(spark, data_dir, "documents"), slip_every=31))
