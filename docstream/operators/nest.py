"""Assembling nested family documents from flat registry rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUSEHOLD_COLUMNS = ["family_id", "last_name", "district", "state", "county", "city",
                     "is_registered", "updated_at"]


def latest_households(rows: DataFrame) -> DataFrame:
    """Latest version of each household (greatest updated_at) and its version count.

    Rows repeated whole count once. One aggregation per family_id, combined on
    the map side.
    """
    latest = F.max_by(F.struct(*HOUSEHOLD_COLUMNS), F.col("updated_at"))
    return (rows.select(*HOUSEHOLD_COLUMNS).distinct().groupBy("family_id")
            .agg(latest.alias("_h"), F.count(F.lit(1)).alias("versions"))
            .select(*[F.col(f"_h.{c}").alias(c) for c in HOUSEHOLD_COLUMNS], "versions"))


def nest(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
         order: list[str], fields: list[Column], name: str) -> DataFrame:
    """Attach ``child`` rows to ``parent`` rows as an ordered array column ``name``.

    Children are grouped by ``child_key`` and sorted by ``order``; a parent with
    no children gets null (not an empty array). Children whose key matches no
    parent are left out.
    """
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    F.struct(*fields).alias("_v"))
    grouped = (child.groupBy(F.col(child_key).alias(parent_key))
               .agg(F.sort_array(F.collect_list(item)).alias("_items"))
               .select(parent_key, F.transform("_items", lambda x: x["_v"]).alias(name)))
    return parent.join(grouped, parent_key, "left")


def family_documents(households: DataFrame, members: DataFrame, pets: DataFrame) -> DataFrame:
    """Family documents built from household, member and pet rows.

    Each level is one grouping by its parent key and one join, so the work
    spreads over all families; only one family's members meet in one row.
    """
    latest = latest_households(households)
    children = members.where(F.col("role") == "child")
    parents = members.where(F.col("role") == "parent")
    kids = nest(children, pets, "member_id", "member_id", ["position", "pet_id"],
                [F.col("given_name").alias("givenName")], "pets")
    with_parents = nest(latest, parents, "family_id", "family_id", ["position", "member_id"],
                        [F.col("family_name").alias("familyName"), F.col("first_name").alias("firstName")],
                        "parents")
    docs = nest(with_parents, kids, "family_id", "family_id", ["position", "member_id"],
                [F.col("family_name").alias("familyName"), F.col("first_name").alias("firstName"),
                 F.col("gender"), F.col("grade"), F.col("pets")], "children")
    address = F.when(F.col("state").isNotNull() | F.col("county").isNotNull() | F.col("city").isNotNull(),
                     F.struct("state", "county", "city"))
    return docs.select(F.col("family_id").alias("id"), F.col("last_name").alias("lastName"),
                       "district", "parents", "children", address.alias("address"),
                       F.col("is_registered").alias("isRegistered"))
