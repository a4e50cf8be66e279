"""A training corpus from a table of documents, in five stages.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last packs them into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.llm.mixing import mix_sources
from docstream.llm.near_duplicates import keep_first_of_groups
from docstream.llm.packing import pack_documents
from docstream.llm.pii import mask_personal_data
from docstream.llm.quality import keep_good
from docstream.llm.tokens import tokenizer_file
from docstream.session import new_work_dir, ship_package
from docstream.sources.feed import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return keep_good(docs.select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, 80 % in common)."""
    return keep_first_of_groups(docs.select(*COLUMNS), width=5, percent=80)


def mask_pii(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, in random order."""
    return mix_sources(docs.select(*COLUMNS)).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_pii),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each one's result is written and read again."""
    ship_package(spark)
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
