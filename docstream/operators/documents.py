"""Operators over converted feed documents: kinds, shapes, words, filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstream.functions.words import split_words
from docstream.functions.xml import single_root
from docstream.session import materialize
from docstream.sources.feed import POSITION


def root_counts(converted: DataFrame) -> DataFrame:
    """Accepted documents per topic and root element name, from records with their ``roots``.

    Positions are de-duplicated on (position, root) only, so redelivered
    copies may be converted where they are read without moving payloads.
    """
    return (converted.where(F.col("reason").isNull())
            .select(*POSITION, single_root(F.col("roots")).alias("root")).distinct()
            .groupBy("topic", "root")
            .agg(F.count(F.lit(1)).alias("documents")))


def tokens(docs: DataFrame, text: Column) -> DataFrame:
    """One row per word of ``text`` with its 0-based position."""
    return docs.select(*POSITION, F.posexplode(split_words(text)).alias("position", "word")) \
        .withColumn("position", F.col("position").cast("int"))


def word_counts(words: DataFrame) -> DataFrame:
    """Occurrences per word (case-sensitive; the empty word counts)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def field_equals(doc: Column, path: list[str], value: str) -> Column:
    """True when the document holds the string ``value`` at ``path``.

    Numbers, booleans, arrays, objects and nulls never equal a string, and a
    missing path never matches.
    """
    jpath = "$" + "".join(f"['{p}']" for p in path)
    at = F.try_variant_get(doc, jpath, "variant")
    return (F.schema_of_variant(at) == "STRING") & (F.variant_get(at, "$", "string") == F.lit(value))


def shape(doc: Column) -> Column:
    """The document's JSON text with every string empty; keys, which are XML names, and all other values stay."""
    plain = F.regexp_replace(F.to_json(doc), r"\\.", "_")
    # A mark, which no JSON text holds, follows each key and each opening quote of a value.
    marked = F.regexp_replace(plain, r'("[^"]*+"(?=:))|(")[^"]*+"', "$1$2\x01")
    return F.replace(F.replace(marked, F.lit("\x01:"), F.lit(":")), F.lit("\x01"), F.lit('"'))


# Every value inside every kind of document, as (document, path, value): a recursive
# walk with variant_explode, one level per step (keys joined by '.', '[]' after
# an array step), then one row per path and value type with its document count.
SCHEMA_PROFILE_SQL = """
WITH RECURSIVE nodes(shape, documents, path, v) AS (
  SELECT d.shape, d.documents, e.key, e.value FROM {docs} d, LATERAL variant_explode(d.doc) e
  UNION ALL
  SELECT n.shape, n.documents, CASE WHEN e.key IS NULL THEN n.path || '[]' ELSE n.path || '.' || e.key END, e.value
  FROM nodes n, LATERAL variant_explode(n.v) e
)
SELECT path, type, sum(documents) AS documents FROM (
SELECT DISTINCT shape, documents, path,
       CASE WHEN schema_of_variant(v) LIKE 'OBJECT%' THEN 'object'
            WHEN schema_of_variant(v) LIKE 'ARRAY%' THEN 'array'
            WHEN schema_of_variant(v) = 'STRING' THEN 'string'
            WHEN schema_of_variant(v) = 'BOOLEAN' THEN 'boolean'
            WHEN schema_of_variant(v) = 'VOID' THEN 'null'
            ELSE 'number' END AS type
FROM nodes) GROUP BY path, type
"""


def schema_profile(converted: DataFrame) -> DataFrame:
    """Field paths and value types of accepted documents, with document counts.

    Paths join keys with ``.`` and mark each array step with ``[]``. Documents
    alike but for their values are counted first and walked once. The walk is
    a recursive query in Spark SQL; its depth is that of the deepest document,
    so the session's guards on recursion rows and levels are lifted.
    """
    spark = converted.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    numberless = F.regexp_replace(shape(F.col("doc")), r"(?<=[:,\[])-?[0-9][0-9.eE+-]*+(?=[,}\]])", "0")
    shapes = (converted.where(F.col("reason").isNull()).select(*POSITION, numberless.alias("json")).distinct()
              .groupBy("json").agg(F.min(F.struct(*POSITION)).alias("shape"), F.count(F.lit(1)).alias("documents")))
    return spark.sql(SCHEMA_PROFILE_SQL, docs=materialize(shapes).select("shape", "documents", F.parse_json("json").alias("doc")))
