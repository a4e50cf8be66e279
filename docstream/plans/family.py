"""Jobs over the stored family collection and its change and registry tables.

Jobs that change a collection never write over a table they read: they copy
the stored collection into a new collection table under a fresh folder of the
shared checkpoint folder (load ``-1``), append their own load, and write
outcomes and rejects to audit tables beside it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions.family import FAMILY_FIELDS, with_family_row
from docstream.functions.ids import resource_paths as path_columns
from docstream.functions.ids import with_ids
from docstream.functions.json import document_json
from docstream.operators import changes, collection, history, layout, nest, scan
from docstream.operators.collection import BASE_LOAD, LOAD_COLUMN
from docstream.plans.feed import INTAKE_TOPICS, converted_copies, positions
from docstream.session import apply_job_conf, materialize, new_work_dir, ship_package
from docstream.sources.feed import POSITION, read_table

DOCS, CHANGES = "family_docs", "family_changes"
DATABASE, COLLECTION = "familydb", "families"
DEFAULT_LAST_NAME = "Sovbec"
DEFAULT_CHILD_NAME = "Gri"
DOC_COLUMNS = [*FAMILY_FIELDS, "_ts"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, data_dir, DOCS)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHANGES)


def _seed_collection(spark: SparkSession, docs: DataFrame, name: str) -> str:
    """A new collection table holding ``docs`` as its base load."""
    path = f"{new_work_dir(spark, name)}/collection"
    collection.write_load(docs, path, BASE_LOAD)
    return path


def _source(col: str = LOAD_COLUMN):
    return F.when(F.col(col) == BASE_LOAD, "stored").otherwise("inserted").alias("source")


# ---- reads ----------------------------------------------------------------------

def collection_sql(spark: SparkSession, data_dir: str, last_name: str = DEFAULT_LAST_NAME) -> DataFrame:
    """``SELECT * FROM Family WHERE Family.lastName = :last`` over the collection."""
    return collection.by_last_name(spark, _docs(spark, data_dir), last_name)


def string_range_scan(spark: SparkSession, data_dir: str, lo: str = "B", hi: str = "H") -> DataFrame:
    """Ids and last names in ``[lo, hi)``, read from a copy clustered by last name."""
    path = f"{new_work_dir(spark, 'clustered')}/family_by_last_name"
    collection.write_clustered(_docs(spark, data_dir), path, "lastName")
    return collection.range_scan(spark, path, "lastName", lo, hi).select("id", "lastName")


def filter_by_nested_field(spark: SparkSession, data_dir: str, name: str = DEFAULT_CHILD_NAME) -> DataFrame:
    """Families with at least one child named ``name`` (exact), with the number of such children."""
    return collection.with_child_named(_docs(spark, data_dir), name)


def family_children_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per child: list position, name, gender, grade and pet count."""
    return collection.children_rows(_docs(spark, data_dir))


def family_pets_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pet with the positions of its child and of the pet."""
    return collection.pet_rows(_docs(spark, data_dir))


def district_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children of registered families per district and grade, with subtotals."""
    return collection.enrollment(_docs(spark, data_dir))


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point reads of familydb/families: whether each requested id is stored, and its main fields."""
    requests = read_table(spark, data_dir, "doc_requests")
    return collection.lookup(requests, _docs(spark, data_dir), DATABASE, COLLECTION)


def resource_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database, collection and document resource paths of each point-read request."""
    r = read_table(spark, data_dir, "doc_requests")
    return r.select("request_id", *path_columns(F.col("database"), F.col("collection"), F.col("doc_id")))


def existence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each distinct id named by a change is stored (exact match)."""
    ids = _changes(spark, data_dir).where(F.col("id").isNotNull()).select("id").distinct()
    return changes.existence(ids, _docs(spark, data_dir))


def export_collection_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One compact JSON object per document, also written as JSON-lines files."""
    path = f"{new_work_dir(spark, 'export')}/family_docs_json"
    return collection.export_json_lines(_docs(spark, data_dir), path)


# ---- changes ---------------------------------------------------------------------

def write_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes with a missing or blank id, written to a rejects table."""
    path = f"{new_work_dir(spark, 'rejects')}/change_rejects"
    collection.write_table(changes.invalid_changes(_changes(spark, data_dir)), path)
    return spark.read.parquet(path)


def insert_typed_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first create of each absent id; stored rows stay as they are."""
    docs = _docs(spark, data_dir)
    path = _seed_collection(spark, docs, "typed-insert")
    target = collection.read_collection(spark, path, before_load=0)
    inserted, outcomes = changes.insert_absent(target.select(*DOC_COLUMNS), _changes(spark, data_dir))
    collection.write_table(outcomes.withColumn("batch_id", F.lit(0).cast("bigint")),
                           f"{path}_outcomes", partition_by="batch_id")
    collection.write_load(inserted, path, 0)
    return collection.read_collection(spark, path).select(*DOC_COLUMNS, _source())


def replace_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace whole documents from the last replace per id, into a new table."""
    rows, outcomes = changes.replace_existing(_docs(spark, data_dir), _changes(spark, data_dir))
    out = new_work_dir(spark, "replace")
    collection.write_table(outcomes, f"{out}/outcomes")
    collection.write_table(rows, f"{out}/collection")
    return spark.read.parquet(f"{out}/collection")


def delete_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove documents named by delete changes, into a new table."""
    rows, outcomes = changes.delete_ids(_docs(spark, data_dir), _changes(spark, data_dir))
    out = new_work_dir(spark, "delete")
    collection.write_table(outcomes, f"{out}/outcomes")
    collection.write_table(rows.select(*DOC_COLUMNS), f"{out}/collection")
    return spark.read.parquet(f"{out}/collection")


def upsert_family_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-writer-wins merge of the change feed, into a new table."""
    merged = changes.upsert_last(_docs(spark, data_dir), _changes(spark, data_dir))
    out = f"{new_work_dir(spark, 'upsert')}/collection"
    collection.write_table(merged, out)
    return spark.read.parquet(out)


def _apply(spark: SparkSession, data_dir: str):
    chg = _changes(spark, data_dir)
    rows, outcomes = changes.apply_in_order(_docs(spark, data_dir), chg)
    rejected = changes.invalid_changes(chg)
    all_outcomes = outcomes.unionByName(
        rejected.select("change_id", "id", "op", F.lit("invalid_id").alias("outcome")))
    out = new_work_dir(spark, "apply")
    collection.write_table(rejected, f"{out}/rejects")
    collection.write_table(all_outcomes, f"{out}/outcomes")
    collection.write_table(rows, f"{out}/collection")
    return spark.read.parquet(f"{out}/collection"), spark.read.parquet(f"{out}/outcomes")


def family_changes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after applying every change in order, one at a time."""
    return _apply(spark, data_dir)[0]


def family_changes_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per distinct change, decided just before that change."""
    return _apply(spark, data_dir)[1]


def family_document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version a family document ever had and the time span in which it was valid."""
    return changes.document_versions(_docs(spark, data_dir), _changes(spark, data_dir))


# ---- registry rows -----------------------------------------------------------------

def _nested(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return nest.family_documents(read_table(spark, data_dir, "household_rows"),
                                 read_table(spark, data_dir, "member_rows"),
                                 read_table(spark, data_dir, "pet_rows"))


def nest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family documents assembled from the household, member and pet registry rows."""
    return _nested(spark, data_dir)


def household_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each household and how many versions it had."""
    return nest.latest_households(read_table(spark, data_dir, "household_rows"))


def docs_vs_households_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored families against the latest registry rows: missing ids and differing fields."""
    latest = nest.latest_households(read_table(spark, data_dir, "household_rows"))
    return collection.reconcile(_docs(spark, data_dir), latest)


def family_document_workflow(spark: SparkSession, data_dir: str,
                             last_name: str = DEFAULT_LAST_NAME) -> DataFrame:
    """Ensure database and collection, build documents, insert absent ones, query.

    The catalog steps report found or created; each built document gets a
    created or exists outcome; the query runs over the collection afterwards.
    """
    work = new_work_dir(spark, "workflow")
    db = f"{DATABASE}_{work.rsplit('-', 1)[-1]}"
    db_outcome = "found" if spark.catalog.databaseExists(db) else "created"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{work}/{db}.db'")
    coll_outcome = "found" if spark.catalog.tableExists(f"{db}.{COLLECTION}") else "created"
    path = f"{work}/collection"
    collection.write_load(_docs(spark, data_dir).select(*DOC_COLUMNS), path, BASE_LOAD)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{db}`.`{COLLECTION}` USING parquet LOCATION '{path}'")
    spark.createDataFrame([("database", db, db_outcome), ("collection", COLLECTION, coll_outcome)],
                          "kind string, name string, outcome string").write.parquet(f"{work}/catalog_log")
    built = _nested(spark, data_dir)
    target = collection.read_collection(spark, path, before_load=0)
    present = target.select("id", F.lit(True).alias("_present"))
    outcomes = built.select("id").join(present, "id", "left").select(
        "id", F.when(F.col("_present"), "exists").otherwise("created").alias("outcome"))
    collection.write_table(outcomes, f"{work}/outcomes")
    new_docs = built.join(target.select("id"), "id", "left_anti").withColumn(
        "_ts", F.current_timestamp())
    collection.write_load(new_docs.select(*DOC_COLUMNS), path, 0)
    spark.catalog.recoverPartitions(f"`{db}`.`{COLLECTION}`")  # each load is a partition of the table
    return collection.by_last_name(spark, spark.table(f"`{db}`.`{COLLECTION}`"), last_name).select(*FAMILY_FIELDS)


# ---- schemaless collection --------------------------------------------------------

def raw_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored families as a schemaless collection: id and the document as VARIANT."""
    docs = _docs(spark, data_dir)
    return docs.select("id", F.parse_json(collection.document_json(docs)).alias("doc"))


def raw_insert(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Load the converted intake documents beside the stored families; paths of the collection and its outcomes."""
    # Converted where read (copies are identical and count once), parsed once
    # for both writes below; payloads are never shuffled for de-duplication.
    ok = converted_copies(spark, data_dir, INTAKE_TOPICS).where(F.col("reason").isNull())
    incoming = with_ids(ok).select(*POSITION, "id", "doc").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path = _seed_collection(spark, raw_target(spark, data_dir), "raw-insert")
        target = collection.read_collection(spark, path, before_load=0)
        new_rows, outcomes = changes.insert_new_documents(target.select("id"), incoming, POSITION)
        outcomes_path = f"{path}_outcomes"
        collection.write_table(outcomes.withColumn("batch_id", F.lit(0).cast("bigint")),
                               outcomes_path, partition_by="batch_id")
        collection.write_load(new_rows.select("id", "doc"), path, 0)
    finally:
        incoming.unpersist()
    return path, outcomes_path


def insert_raw_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted intake documents inserted where their id is not stored yet."""
    path, _ = raw_insert(spark, data_dir)
    return collection.read_collection(spark, path).select(
        "id", document_json(F.col("doc")).alias("doc"), _source())


def write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log of that load: created or exists per incoming position."""
    _, outcomes_path = raw_insert(spark, data_dir)
    return spark.read.parquet(outcomes_path).select(
        *POSITION, "id", "outcome", F.col("batch_id").cast("bigint"))


def typed_feed_to_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family XML records, validated against the family schema, inserted where absent.

    Records that do not fit the schema, or whose id is blank, go to a rejects
    table; each new id gets the fields of its first record in position order;
    one outcome per valid record is logged before the append.
    """
    rows = with_family_row(positions(spark, data_dir, INTAKE_TOPICS))
    reason = F.when(F.col("reason").isNull() & changes.blank_id(F.col("id")), F.lit("invalid_id")) \
        .otherwise(F.col("reason"))
    # Parsed once, then used by the rejects, outcomes and collection writes.
    checked = rows.withColumn("reason", reason).persist(StorageLevel.MEMORY_AND_DISK)
    path = _seed_collection(spark, _docs(spark, data_dir).select(*DOC_COLUMNS), "typed-feed")
    collection.write_table(checked.where(F.col("reason").isNotNull())
                           .select(*POSITION, F.col("value_text").alias("payload"), "reason"),
                           f"{path}_rejects")
    valid = checked.where(F.col("reason").isNull()).select(
        *POSITION, "id", F.struct(*[F.col(c) for c in FAMILY_FIELDS if c != "id"]).alias("doc"))
    target = collection.read_collection(spark, path, before_load=0)
    new_rows, outcomes = changes.insert_new_documents(target.select("id"), valid, POSITION)
    collection.write_table(outcomes.withColumn("batch_id", F.lit(0).cast("bigint")),
                           f"{path}_outcomes", partition_by="batch_id")
    inserted = new_rows.select("id", *[F.col(f"doc.{c}").alias(c) for c in FAMILY_FIELDS if c != "id"],
                               F.current_timestamp().alias("_ts"))
    collection.write_load(inserted.select(*DOC_COLUMNS), path, 0)
    checked.unpersist()
    return collection.read_collection(spark, path).select(*FAMILY_FIELDS, _source())


def id_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and incoming ids that differ only in case or surrounding spaces."""
    return changes.id_variants(_docs(spark, data_dir), _changes(spark, data_dir))


# ---- past states ---------------------------------------------------------------------

def lookup_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point reads of familydb/families, answered as the documents stood at the time of each request."""
    return history.lookup_as_of(read_table(spark, data_dir, "doc_requests"), family_document_history(spark, data_dir),
                                DATABASE, COLLECTION)


def enrollment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered children per school district on each day on which their number changed."""
    return history.enrollment_by_day(family_document_history(spark, data_dir))


def family_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between each version of a family document and the next, as a JSON Patch."""
    ship_package(spark)
    return history.change_log(materialize(family_document_history(spark, data_dir)))


def collection_for_range_reads(spark: SparkSession, data_dir: str, files: int = 128) -> DataFrame:
    """One copy of the collection in which a range on last name, district or write time skips most files.

    Reads the seventh tenth of the values of each field and reports the files opened for it.
    """
    fields = ["lastName", "district", "_ts"]
    path = f"{new_work_dir(spark, 'ranges')}/families"
    layout.write_by_ranges(_docs(spark, data_dir), path, fields, files)
    copy = spark.read.parquet(path)
    written = copy.select("_metadata.file_path").distinct().count()
    report = []
    for field in fields:
        lo, hi = scan.values_at(copy, field, [F.floor(F.col("n") * tenth / 10) for tenth in (6, 7)])
        rows, read = layout.read_range(spark, path, field, lo, hi) if lo is not None else (copy.where("false"), 0)
        report.append((field, rows.count(), written, read))
    return spark.createDataFrame(report, "field string, rows long, files long, files_read long")
