"""Questions about past states of the collection, answered from all versions of its documents.

``versions`` are the rows of ``document_versions``: id, version, the family
fields, valid_from and valid_to (null while current).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docstream.functions.family import FAMILY_FIELDS
from docstream.functions.patch import diff
from docstream.operators.collection import document_json
from docstream.operators.scan import running

MAIN_FIELDS = ["lastName", "district", "isRegistered"]


def lookup_as_of(requests: DataFrame, versions: DataFrame, database: str, collection: str) -> DataFrame:
    """Answer point reads with the version that was valid at the time of the request.

    Versions and requests of an id are put in one order of time, and each request
    takes the last version before it: an id with many of both is not multiplied.
    """
    found = F.struct("version", "valid_to", *MAIN_FIELDS)
    none = F.lit(None)
    # A version that begins at the moment of a request is valid for it.
    begins = versions.select("id", F.col("valid_from").alias("at"), F.lit(0).cast("bigint").alias("request_id"),
                             F.col("version").alias("turn"), found.alias("found"))
    asked = requests.where((F.col("database") == database) & (F.col("collection") == collection) & F.col("doc_id").isNotNull())
    asks = asked.select(F.col("doc_id").alias("id"), F.col("requested_at").alias("at"), "request_id",
                        F.lit((1 << 63) - 1).alias("turn"), none.cast(begins.schema["found"].dataType).alias("found"))
    answers = (running(begins.unionByName(asks), ["id"], ["at", "turn", "request_id"], "found", "answer", latest=True)
               .where((F.col("turn") == F.lit((1 << 63) - 1)) & F.col("answer").isNotNull()
                      & (F.col("answer.valid_to").isNull() | (F.col("answer.valid_to") > F.col("at"))))
               .select("request_id", "answer"))
    return requests.join(answers, "request_id", "left").select(
        "request_id", "doc_id", F.col("answer").isNotNull().alias("found"), "answer.version",
        *[f"answer.{c}" for c in MAIN_FIELDS])


def enrollment_by_day(versions: DataFrame) -> DataFrame:
    """Registered children per district at the end of each UTC day on which their number changed.

    A version counts from the day it begins to the day before the one it ends, so
    it adds its children on one day and takes them away on the other.
    """
    counted = versions.where(F.col("isRegistered") & (F.size("children") > 0)).select(
        "district", F.size("children").cast("bigint").alias("n"), "valid_from", "valid_to")
    changes = (counted.select("district", F.inline(F.array(
        F.struct(F.to_date("valid_from").alias("day"), F.col("n").alias("change")),
        F.struct(F.to_date("valid_to").alias("day"), (-F.col("n")).alias("change")))))
               .where(F.col("day").isNotNull()).groupBy("district", "day").agg(F.sum("change").alias("change"))
               .where(F.col("change") != 0))
    so_far = Window.partitionBy("district").orderBy("day")  # one row per day
    return changes.select("district", "day", F.sum("change").over(so_far).alias("children"), "change")


def change_log(versions: DataFrame) -> DataFrame:
    """What changed from each version of a document to the next: names of the changed fields, and a JSON Patch."""
    texts = versions.select("id", "version", document_json(versions).alias("json"))
    before = texts.select("id", (F.col("version") + 1).alias("version"), F.col("json").alias("before"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = [(json.loads(a), json.loads(b)) for a, b in zip(frame["before"], frame["json"])]
            patches = [diff(a, b) for a, b in pairs]
            touched = [{op["path"].split("/")[1] for op in patch} for patch in patches]
            yield pd.DataFrame({
                "id": frame["id"], "version": frame["version"],
                "changed": [",".join(f for f in FAMILY_FIELDS if f in names) for names in touched],
                "patch": [json.dumps(patch, ensure_ascii=False, separators=(",", ":")) for patch in patches]})

    return texts.join(before, ["id", "version"]).mapInPandas(compare, "id string, version long, changed string, patch string")
