"""Secret scan over every version of every file, with a ledger of what was scanned.

Contents are addressed by their hash. The ledger holds the findings of each pair
of content and rule version; a scan reads only contents whose pair is missing,
then joins the findings back to every path that holds the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.llm.spans import SPANS

RULES_VERSION = "2"
# Kinds in their order within a span start; the last two add to the base rules.
KINDS = ["assign", "access", "hex", "private_key", "web_token"]
BASE_KINDS = KINDS[:3]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")
WEB_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
LEDGER_SCHEMA = f"blob string, rules string, spans {SPANS}"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets of one text, by start, then kind as listed."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    for kind, pattern in (("hex", HEX), ("private_key", PRIVATE_KEY), ("web_token", WEB_TOKEN)):
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(contents: DataFrame) -> DataFrame:
    """Findings of each row of ``contents`` (blob, text), in the ledger's form."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), pa.array([RULES_VERSION] * len(found), pa.string()), pa.array(found, spans)],
                ["blob", "rules", "spans"])

    return contents.select("blob", "text").mapInArrow(search, LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, ledger: str, rules: str = RULES_VERSION) -> DataFrame:
    """Findings of one rule version per content; a pair scanned twice counts once."""
    return (spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == rules)
            .groupBy("blob").agg(F.first("spans").alias("spans")))


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """Secrets of every row of ``versions`` (doc_id, text): doc_id, blob, spans.

    ``ledger`` is an existing folder; what this scan adds stays there for the
    next one. Whole texts are scanned and a null text counts as empty. Equal
    texts are scanned once, by the row with the smallest id, and each keeps its
    row in the result, as do repeated rows. Rows need an id: equal contents
    whose ids are all null are scanned through any of them.
    """
    spark = versions.sparkSession
    texts = versions.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    paths = texts.select("doc_id", F.sha2("text", 256).alias("blob"))
    seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == RULES_VERSION)
    unseen = (paths.groupBy("blob").agg(F.min("doc_id").alias("_reader"))
              .join(seen.select("blob"), "blob", "left_anti"))
    # Texts are matched by their unique id, so many copies of one text load no single task.
    to_scan = texts.join(unseen.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_reader"))).where(
        F.sha2("text", 256) == F.col("blob"))
    scan(to_scan).write.mode("append").parquet(ledger)
    return paths.join(read_ledger(spark, ledger), "blob").select("doc_id", "blob", "spans")
