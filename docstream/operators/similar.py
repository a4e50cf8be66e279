"""Stored families that a message without an id belongs to, found by almost equal names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstream.functions.family import FAMILY_FIELDS


def family_text() -> Column:
    """Last name, first names of parents and children, and city of a family row; null without a last name."""
    plain = lambda c: F.coalesce(F.lower(F.trim(c)), F.lit(""))
    names = lambda people: F.coalesce(F.transform(people, lambda p: plain(p["firstName"])), F.array().cast("array<string>"))
    parts = F.concat(F.array(plain(F.col("lastName"))), names("parents"), names("children"), F.array(plain(F.col("address.city"))))
    return F.when(F.trim("lastName") != "", F.array_join(parts, "|"))


def nearest_texts(asked: DataFrame, stored: DataFrame, most: int = 2) -> DataFrame:
    """For each ``text`` of ``asked``, the row of ``stored`` (id, text) at the smallest edit distance, if at most ``most``.

    A stored text is cut into ``most`` + 1 pieces: as many edits leave one of them
    whole, at most ``most`` characters away from its place. Texts meet on such
    pieces, so only texts with a piece in common are compared, and none within
    reach is missed. Equal texts count once. Ties go to the smallest id.
    """
    pieces, shifts = range(most + 1), range(-most, most + 1)
    begin = lambda i, length: F.floor(length * i / (most + 1)).cast("int")
    held = stored.groupBy("text").agg(F.min("id").alias("id")).withColumn("length", F.char_length("text"))

    def piece(i: int, length: Column, shift: int) -> Column:
        start = begin(i, length) + shift
        return F.when(start >= 0, F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(
            F.col("text"), start + 1, begin(i + 1, length) - begin(i, length)).alias("part")))

    keys = held.select(F.col("text").alias("near"), "id", F.explode(F.array(
        *[piece(i, F.col("length"), 0) for i in pieces])).alias("key"))
    length = F.char_length("text")
    wanted = asked.select("text").distinct().select("text", F.explode(F.array_distinct(F.array_compact(F.array(
        *[piece(i, length + change, shift) for change in shifts for i in pieces for shift in shifts])))).alias("key"))
    distance = F.levenshtein("text", "near", most)
    return (wanted.join(keys, "key").select("text", "near", "id").distinct().withColumn("distance", distance)
            .where(F.col("distance") >= 0).groupBy("text")
            .agg(F.min(F.struct("distance", "id")).alias("best")).select("text", "best.id", "best.distance"))


def attach_to_stored(records: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """The stored family nearest to each family row of ``records``: match_id and distance, both null if none is near."""
    asked = records.select(*key, *FAMILY_FIELDS).select(*key, family_text().alias("text"))
    held = stored.select("id", family_text().alias("text")).where(F.col("text").isNotNull())
    found = nearest_texts(asked.where(F.col("text").isNotNull()), held)
    return asked.join(found, "text", "left").select(*key, F.col("id").alias("match_id"), "distance")
