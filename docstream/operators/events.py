"""Registry events (pet registrations, grade changes) applied to stored family documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.functions.family import FAMILY_FIELDS
from docstream.functions.xml import DECLARATION, root_name
from docstream.sources.feed import POSITION

PET, GRADE = "petRegistration", "gradeChange"
# Read as text: an id or name made of digits stays as it was written.
_EVENT_SCHEMA = "familyId STRING, child STRING, givenName STRING, grade STRING"


def family_events(converted: DataFrame) -> DataFrame:
    """Pet registrations and grade changes among converted records, one row per position.

    ``pet`` is the name to add and ``grade`` the grade to set; both are null
    when the event carries no usable value.
    """
    kind = root_name(F.col("doc"))
    content = F.element_at(F.map_values(F.col("doc").try_cast("map<string,variant>")), 1)
    single = ~F.coalesce(F.schema_of_variant(content).startswith("ARRAY"), F.lit(False))
    event = F.from_xml(F.regexp_replace("value_text", DECLARATION, ""), _EVENT_SCHEMA,
                       {"attributePrefix": "", "ignoreSurroundingSpaces": "true"})
    text = lambda name: F.nullif(F.trim(F.col(f"_event.{name}")), F.lit(""))
    return (converted.where(F.col("reason").isNull() & kind.isin(PET, GRADE) & single)
            .select(*POSITION, "timestamp", kind.alias("_kind"), event.alias("_event"))
            .select(*POSITION, "timestamp", text("familyId").alias("id"), text("child").alias("child"),
                    F.when(F.col("_kind") == PET, text("givenName")).alias("pet"),
                    F.when(F.col("_kind") == GRADE, text("grade").try_cast("int")).alias("grade"))
            .distinct())


def decide_events(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``outcome`` (applied, no_family, no_child, invalid) and ``child_index`` (from 0).

    An event concerns the first child of that name in the document with its id.
    """
    names = docs.select("id", F.transform("children", lambda c: c["firstName"]).alias("_names"),
                        F.lit(True).alias("_stored"))
    place = F.coalesce(F.array_position("_names", F.col("child")), F.lit(0))
    outcome = (F.when(F.col("pet").isNull() & F.col("grade").isNull(), "invalid")
               .when(F.col("_stored").isNull(), "no_family").when(place == 0, "no_child").otherwise("applied"))
    return (events.join(names, "id", "left")
            .select(*events.columns, outcome.alias("outcome"), (place - 1).cast("int").alias("child_index")))


def apply_events(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """``docs`` after all applied events, in order of time and position.

    Pets are appended in that order and the last grade counts. ``applied`` is the
    number of events that took effect on the document and ``_ts`` the time of
    the last one. Events meet per child first, so only what ends up in a
    document is gathered for it.
    """
    order = ["timestamp", "partition", "offset"]
    is_pet, is_grade = F.col("pet").isNotNull(), F.col("grade").isNotNull()
    per_child = decided.where(F.col("outcome") == "applied").groupBy("id", "child_index").agg(
        F.sort_array(F.collect_list(F.when(is_pet, F.struct(*order, "pet")))).alias("pets"),
        F.max_by("grade", F.when(is_grade, F.struct(*order))).alias("grade"),
        F.count(F.lit(1)).alias("applied"), F.max("timestamp").alias("last"))
    per_doc = per_child.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("child_index", F.struct("pets", "grade")))).alias("_news"),
        F.sum("applied").alias("applied"), F.max("last").alias("_last"))

    def renewed(child, i):
        news = F.try_element_at("_news", i)
        pets = F.transform(news.pets, lambda p: F.struct(p.pet.alias("givenName")))
        return F.when(news.isNull(), child).otherwise(F.struct(
            *[child[f].alias(f) for f in ("familyName", "firstName", "gender")],
            F.coalesce(news.grade, child.grade).alias("grade"),
            F.when(F.size(pets) == 0, child.pets).otherwise(
                F.concat(F.coalesce(child.pets, F.array().cast("array<struct<givenName:string>>")), pets)).alias("pets")))

    children = F.when(F.col("_news").isNull(), F.col("children")).otherwise(F.transform("children", renewed))
    return docs.join(per_doc, "id", "left").select(
        *[children.alias(c) if c == "children" else F.col(c) for c in FAMILY_FIELDS],
        F.coalesce("_last", "_ts").alias("_ts"), F.coalesce("applied", F.lit(0)).cast("bigint").alias("applied"))
