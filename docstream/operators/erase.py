"""Erasing families from every table that describes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstream.operators.changes import blank_id
from docstream.sources.feed import POSITION, key_text

_PREFIX = r"""(?:[^\s<>"'=/:]+:)?"""
_ATTRIBUTE = rf"""\s{_PREFIX}(?:id|familyId)\s*=\s*("[^"]*"|'[^']*')"""
_ELEMENT = rf"(?s)<{_PREFIX}id(?:\s[^<>]*)?>\s*(<!\[CDATA\[.*?\]\]>|[^<]*)\s*</"
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def ids_named(text: Column) -> Column:
    """Ids that XML text names, well-formed or not: whole values of attributes
    ``id`` and ``familyId`` and whole trimmed texts of elements ``id``, comments left out."""
    def plain(value: Column) -> Column:
        for entity, char in _ENTITIES.items():
            value = F.replace(value, F.lit(entity), F.lit(char))
        return value

    text = F.regexp_replace(text, "(?s)<!--.*?-->", "")
    attributes = F.transform(F.regexp_extract_all(text, F.lit(_ATTRIBUTE), F.lit(1)),
                             lambda v: plain(F.substring(v, F.lit(2), F.length(v) - 2)))
    elements = F.transform(F.regexp_extract_all(text, F.lit(_ELEMENT), F.lit(1)), lambda v: F.btrim(
        F.when(v.startswith("<![CDATA["), F.substring(v, F.lit(10), F.length(v) - 12)).otherwise(plain(v)),
        F.lit(" \t\r\n")))
    return F.concat(attributes, elements)


def erasure_requests(changes: DataFrame) -> DataFrame:
    """Distinct ids whose deletion was asked for."""
    return changes.where((F.col("op") == "delete") & ~blank_id(F.col("id"))).select("id").distinct()


def erase(ids: DataFrame, tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """``tables`` without the rows that describe the families ``ids``, and how many rows each loses.

    Tables are documents, changes, households, members, pets and messages. Pets
    go with their family's members; requests for deletion stay. A message goes
    if its key is an id or its payload names one. Rows are counted per id before
    any join, so a family with very many rows is no burden to one task.
    """
    documents, changes, households, members, pets, messages = (
        tables[k] for k in ("documents", "changes", "households", "members", "pets", "messages"))
    family = ids.select(F.col("id").alias("family_id"))
    owners = members.join(family, "family_id", "left_semi").select("member_id", "family_id")
    named = messages.select(*POSITION, F.explode(F.array_distinct(F.concat(
        F.array(key_text("key")), F.coalesce(ids_named(F.col("value").cast("string")), F.array().cast("array<string>"))
    ))).alias("id")).where(F.col("id").isNotNull())
    gone = named.join(ids, "id", "left_semi").select(*POSITION).distinct()
    wanted = ids.select(F.col("id").alias("_id"))
    left = {
        "documents": documents.join(ids, "id", "left_anti"),
        "changes": changes.join(wanted, (F.col("id") == F.col("_id")) & (F.col("op") != "delete"), "left_anti"),
        "households": households.join(family, "family_id", "left_anti"),
        "members": members.join(family, "family_id", "left_anti"),
        "pets": pets.join(owners, "member_id", "left_anti"),
        "messages": messages.join(gone, POSITION, "left_anti"),
    }
    removed = {
        "documents": documents.select("id"),
        "changes": changes.where(F.col("op") != "delete").select("id"),
        "households": households.select(F.col("family_id").alias("id")),
        "members": members.select(F.col("family_id").alias("id")),
        "pets": pets.join(owners, "member_id").select(F.col("family_id").alias("id")),
        "messages": named.select("id"),
    }
    report = ids
    for name, rows in removed.items():
        report = report.join(rows.groupBy("id").agg(F.count(F.lit(1)).alias(name)), "id", "left")
    return left, report.select("id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in removed])
