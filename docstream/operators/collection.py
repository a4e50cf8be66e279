"""Reading, querying and writing document collections.

A collection is a Parquet table keyed by ``id``. Loads append: every load
writes its rows into its own ``load_id`` partition, so replaying a load
overwrites just that partition (dynamic partition overwrite) and never doubles
rows. The rows present before the first load live in ``load_id = -1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions.family import FAMILY_FIELDS
from docstream.functions.json import struct_json, with_json_document

BASE_LOAD = -1
LOAD_COLUMN = "load_id"


# ---- collection tables ------------------------------------------------------

def write_load(df: DataFrame, path: str, load_id: int) -> None:
    """Write ``df`` as load ``load_id`` of the collection at ``path``.

    Only that load's partition is replaced, so a replayed load is idempotent.
    """
    (df.withColumn(LOAD_COLUMN, F.lit(load_id).cast("bigint")).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_COLUMN).parquet(path))


def read_collection(spark: SparkSession, path: str, before_load: int | None = None,
                    schema: str | None = None) -> DataFrame:
    """The collection's rows, optionally only those of loads before ``before_load``.

    The load filter prunes partitions, so a replayed load never sees its own
    rows. Pass ``schema`` (without ``load_id``) to read a collection that may
    still be empty.
    """
    reader = spark.read.schema(f"{schema}, {LOAD_COLUMN} BIGINT") if schema else spark.read
    df = reader.parquet(path)
    if before_load is not None:
        df = df.where(F.col(LOAD_COLUMN) < F.lit(before_load))
    return df


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> None:
    """Write a result table.

    Without ``partition_by`` the table must be new: an existing path is an
    error, never replaced. With it, only the partitions this write produces
    are replaced (a replayed batch rewrites its own partition).
    """
    if partition_by:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(path))
    else:
        df.write.mode("errorifexists").parquet(path)


# ---- queries on a typed family collection -----------------------------------

def lookup(requests: DataFrame, docs: DataFrame, database: str, collection: str) -> DataFrame:
    """Answer point reads: ``found`` and main fields per request.

    A request finds a document when it addresses ``database``/``collection``
    and its ``doc_id`` equals a stored id exactly. One equi-join on the id.
    """
    d = docs.select(F.col("id").alias("_id"), "lastName", "district", "isRegistered")
    cond = ((requests["doc_id"] == d["_id"]) & (requests["database"] == F.lit(database))
            & (requests["collection"] == F.lit(collection)))
    return (requests.join(d, cond, "left")
            .select("request_id", "doc_id", F.col("_id").isNotNull().alias("found"),
                    "lastName", "district", "isRegistered"))


def query_collection(spark: SparkSession, docs: DataFrame, view: str, sql: str,
                     args: dict | None = None) -> DataFrame:
    """Expose ``docs`` as a temporary view and run ``sql`` with bound parameters."""
    docs.createOrReplaceTempView(view)
    return spark.sql(sql, args=args or {})


def by_last_name(spark: SparkSession, docs: DataFrame, last_name: str) -> DataFrame:
    """The collection query ``SELECT * FROM Family WHERE Family.lastName = :last``.

    The value is bound as a parameter, never spliced into the text.
    """
    return query_collection(spark, docs, "Family",
                            "SELECT * FROM Family WHERE Family.lastName = :last", {"last": last_name})


def with_child_named(docs: DataFrame, name: str) -> DataFrame:
    """Documents with at least one child named ``name`` (exact), with the match count."""
    matches = F.size(F.filter("children", lambda c: c["firstName"] == F.lit(name)))
    return (docs.where(F.exists("children", lambda c: c["firstName"] == F.lit(name)))
            .select("id", "lastName", matches.cast("int").alias("matches")))


def children_rows(docs: DataFrame) -> DataFrame:
    """One row per child with its list position and number of pets."""
    kids = docs.select("id", F.posexplode("children").alias("child_index", "c"))
    pet_count = F.when(F.col("c.pets").isNull(), F.lit(0)).otherwise(F.size("c.pets"))
    return kids.select("id", F.col("child_index").cast("int"), F.col("c.firstName").alias("firstName"),
                       F.col("c.gender").alias("gender"), F.col("c.grade").alias("grade"),
                       pet_count.cast("int").alias("pet_count"))


def pet_rows(docs: DataFrame) -> DataFrame:
    """One row per pet with the child's and the pet's list positions."""
    kids = docs.select("id", F.posexplode("children").alias("child_index", "c"))
    return kids.select("id", F.col("child_index").cast("int"),
                       F.posexplode("c.pets").alias("pet_index", "p")).select(
        "id", "child_index", F.col("pet_index").cast("int"), F.col("p.givenName").alias("givenName"))


def enrollment(docs: DataFrame) -> DataFrame:
    """Children of registered families per state, district and grade, with subtotals.

    ``level`` tells the groups apart: grade, district, state and all; columns
    that a level does not group by are null. ``families`` counts documents with
    a child in the group. Each document is counted once per grade and once in
    all, so subtotals come from the small table of groups.
    """
    grades = F.transform("children", lambda c: c["grade"])
    per_grade = F.transform(F.array_distinct(grades), lambda g: F.struct(
        F.lit("grade").alias("level"), g.alias("grade"),
        F.size(F.filter(grades, lambda x: x.eqNullSafe(g))).alias("n")))
    whole = F.array(F.struct(F.lit("district").alias("level"), F.lit(None).cast("int").alias("grade"),
                             F.size("children").alias("n")))
    state, district = F.col("address.state").alias("state"), F.col("district")
    groups = (docs.where(F.col("isRegistered") & (F.size("children") > 0))
              .select(state, district, F.inline(F.concat(whole, per_grade)))
              .groupBy("level", "state", "district", "grade")
              .agg(F.sum("n").alias("children"), F.count(F.lit(1)).alias("families")))
    levels = F.when(F.col("level") == "grade", F.array(F.lit("grade"))).otherwise(
        F.array(*map(F.lit, ("district", "state", "all"))))
    within = lambda name, *levels: F.when(F.col("level").isin(*levels), F.col(name)).alias(name)
    return (groups.withColumn("level", F.explode(levels))
            .select("level", within("state", "grade", "district", "state"), within("district", "grade", "district"),
                    "grade", "children", "families")
            .groupBy("level", "state", "district", "grade")
            .agg(F.sum("children").alias("children"), F.sum("families").alias("families")))


def document_json(docs: DataFrame) -> Column:
    """Compact JSON of the family fields (not ``_ts``), nulls written as null."""
    return struct_json(F.struct(*[F.col(c) for c in FAMILY_FIELDS]))


def export_json_lines(docs: DataFrame, path: str) -> DataFrame:
    """Write one compact JSON object per document as text files under ``path``."""
    lines = docs.select("id", document_json(docs).alias("json"))
    lines.select("json").write.mode("errorifexists").text(path)
    return lines


def write_clustered(docs: DataFrame, path: str, column: str, files: int | None = None,
                    tie_breaker: str = "id") -> None:
    """Write a copy sorted and range-clustered by ``column``.

    Each file then covers one narrow range of ``column``, and Parquet min/max
    statistics let a range filter skip the files and row groups outside it.
    Ranges are cut on (``column``, ``tie_breaker``), so one very common value
    is spread over several files instead of landing in a single task.
    """
    n = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.repartitionByRange(n, F.col(column), F.col(tie_breaker))
     .sortWithinPartitions(column, tie_breaker)
     .write.mode("errorifexists").parquet(path))


def range_scan(spark: SparkSession, path: str, column: str, lo: str, hi: str) -> DataFrame:
    """Rows with ``lo <= column < hi`` (code-point order) from a clustered copy."""
    return spark.read.parquet(path).where((F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi)))


def reconcile(docs: DataFrame, households: DataFrame) -> DataFrame:
    """Compare documents with latest household rows field by field.

    ``status`` is only_docs, only_households, same or differs; ``differing``
    lists unequal fields in a fixed order ('' when same, null when one side is
    missing). Two nulls are equal; text compares exactly.
    """
    d = docs.select("id", "lastName", "district", F.col("address.state").alias("d_state"),
                    F.col("address.county").alias("d_county"), F.col("address.city").alias("d_city"),
                    "isRegistered", F.lit(True).alias("_in_docs"))
    h = households.select(F.col("family_id").alias("id"), "last_name", F.col("district").alias("h_district"),
                          "state", "county", "city", "is_registered", F.lit(True).alias("_in_hh"))
    pairs = [("lastName", "lastName", "last_name"), ("district", "district", "h_district"),
             ("state", "d_state", "state"), ("county", "d_county", "county"),
             ("city", "d_city", "city"), ("isRegistered", "isRegistered", "is_registered")]
    j = d.join(h, "id", "full")
    diffs = F.concat_ws(",", *[F.when(~F.col(a).eqNullSafe(F.col(b)), F.lit(n)) for n, a, b in pairs])
    both = F.col("_in_docs").isNotNull() & F.col("_in_hh").isNotNull()
    status = (F.when(F.col("_in_hh").isNull(), "only_docs")
              .when(F.col("_in_docs").isNull(), "only_households")
              .when(diffs == "", "same").otherwise("differs"))
    return j.select("id", status.alias("status"), F.when(both, diffs).alias("differing"))


# ---- loading JSON lines --------------------------------------------------------

def load_json_lines(spark: SparkSession, folder: str, collection_path: str, rejects_path: str,
                    load_id: int) -> None:
    """Load JSON-lines files into a schemaless collection keyed by each document's id.

    A line is valid when it is a JSON object whose ``id`` is a string that is
    not empty after trimming; other lines go to the rejects table. Each id is
    stored once: ids already in the collection (loads before ``load_id``) are
    skipped, so loading the same files again changes nothing.
    """
    lines = spark.read.text(folder).select(F.col("value").alias("line"))
    parsed = with_json_document(lines, "line")
    doc_id = F.try_variant_get(F.col("doc"), "$.id", "variant")
    is_text = F.schema_of_variant(doc_id) == "STRING"
    text_id = F.variant_get(doc_id, "$", "string")
    checked = parsed.withColumn("id", F.when(F.col("reason").isNull() & is_text & (F.trim(text_id) != ""),
                                             text_id))
    rejects = checked.where(F.col("id").isNull()).select(
        "line", F.coalesce("reason", F.lit("invalid_id")).alias("reason"))
    write_table(rejects.withColumn("load_id", F.lit(load_id).cast("bigint")), rejects_path, "load_id")
    valid = checked.where(F.col("id").isNotNull())
    first = valid.groupBy("id").agg(F.min_by("doc", "line").alias("doc"))
    target = read_collection(spark, collection_path, before_load=load_id, schema="id STRING, doc VARIANT")
    write_load(first.join(target.select("id"), "id", "left_anti"), collection_path, load_id)
