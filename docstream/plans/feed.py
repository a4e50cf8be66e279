"""Jobs over the topic-record table ``feed_messages`` of a folder of tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; the ones
that also store results write under a fresh folder of the session's shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions.family import FAMILY_FIELDS, with_family_row
from docstream.functions.ids import with_ids
from docstream.functions.json import document_json, with_json_document
from docstream.functions.xml import with_xml_document, with_xml_json, with_xml_roots
from docstream.operators import documents, log, scan, similar, sketch, typed
from docstream.operators.collection import write_table
from docstream.session import apply_job_conf, materialize, new_work_dir
from docstream.sources.feed import POSITION, decode, distinct_positions, read_table, subscribe

FEED = "feed_messages"
INTAKE_TOPICS = "family-intake,family-intake-retry"
DEFAULT_SUBSCRIPTION = "family-intake,family-intake-retry,family-intake"
DEFAULT_LAST_NAME = "Sovbec"
DEFAULT_GROUP = "xml-ingest"
# Prefix of the sequential names given to converted records (KSdoc0, KSdoc1, ...).
RECORD_NAME_PREFIX = "KSdoc"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic-record table, with the session set up for the conversion."""
    apply_job_conf(spark)
    return read_table(spark, data_dir, FEED)


def positions(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Distinct positions with decoded key and value text."""
    records = feed(spark, data_dir)
    if topics:
        records = subscribe(records, topics)
    return decode(distinct_positions(records))


def converted(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Distinct positions with their schemaless document and reject reason."""
    return with_xml_document(positions(spark, data_dir, topics))


def accepted(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Distinct positions whose payload converted into a document."""
    return converted(spark, data_dir, topics).where(F.col("reason").isNull())


def converted_copies(spark: SparkSession, data_dir: str, topics: str | None = None,
                     convert: Callable[[DataFrame], DataFrame] = with_xml_document) -> DataFrame:
    """Every record converted where it is read, redelivered copies included.

    For jobs whose output is small per position: they keep a few columns and
    de-duplicate those. Records are dealt by position first, which spreads the
    conversion evenly however the files are cut and brings copies together, so
    de-duplication needs no further shuffle. Copies convert identically.
    ``convert`` may be a conversion that gives less of the document at less cost.
    """
    records = feed(spark, data_dir)
    if topics:
        records = subscribe(records, topics)
    return convert(decode(records.repartition(*POSITION)))


# ---- sources and decoding ----------------------------------------------------

def topic_subscribe(spark: SparkSession, data_dir: str, topics: str = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Records of a comma-separated topic list, copies included, all columns unchanged."""
    return subscribe(feed(spark, data_dir), topics)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value text per distinct position."""
    return positions(spark, data_dir).select(*POSITION, "key_text", "value_text", "timestamp")


# ---- conversion --------------------------------------------------------------

def xml_to_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemaless document (JSON text) or reject reason per distinct position.

    Converted where read; copies are removed on the compact JSON, which is
    smaller than the XML it came from.
    """
    return (converted_copies(spark, data_dir, convert=with_xml_json)
            .select(*POSITION, F.col("json").alias("doc"), "reason").distinct())


def document_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical compact JSON text of each accepted document."""
    return (converted_copies(spark, data_dir, convert=with_xml_json).where(F.col("reason").isNull())
            .select(*POSITION, "json").distinct())


def json_to_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload parsed as JSON text; only JSON objects are documents."""
    return (with_json_document(positions(spark, data_dir))
            .select(*POSITION, document_json(F.col("doc")).alias("doc"), "reason"))


def xml_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake payloads as rows of the fixed family schema, or a reason."""
    rows = with_family_row(positions(spark, data_dir, INTAKE_TOPICS))
    return rows.select(*POSITION, *FAMILY_FIELDS, "reason")


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions whose payload cannot be converted, with payload and reason.

    The rows are written to a new rejects table of this run (a rerun writes
    its own table and never appends to an earlier one) and read back from it.
    """
    rejects = (converted_copies(spark, data_dir, convert=with_xml_roots).where(F.col("reason").isNotNull())
               .select(*POSITION, F.col("value_text").alias("payload"), "reason").distinct())
    path = f"{new_work_dir(spark, 'rejects')}/parse_rejects"
    write_table(rejects, path)
    return spark.read.parquet(path)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable id per accepted position: its own id, else its position."""
    ok = converted_copies(spark, data_dir).where(F.col("reason").isNull())
    return with_ids(ok).select(*POSITION, "id", "generated").distinct()


def sequential_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """KSdoc0, KSdoc1, ... over accepted positions in position order, without gaps."""
    keys = converted_copies(spark, data_dir, convert=with_xml_roots).where(F.col("reason").isNull()).select(*POSITION).distinct()
    numbered = scan.dense_number(keys, POSITION, "_n")
    return numbered.select(*POSITION, F.concat(F.lit(RECORD_NAME_PREFIX), F.col("_n").cast("string")).alias("name"))


def filter_by_field(spark: SparkSession, data_dir: str, value: str = DEFAULT_LAST_NAME) -> DataFrame:
    """Accepted documents whose family.lastName is the string ``value``."""
    docs = converted_copies(spark, data_dir).where(F.col("reason").isNull())
    return (docs.where(documents.field_equals(F.col("doc"), ["family", "lastName"], value))
            .select(*POSITION, document_json(F.col("doc")).alias("doc")).distinct())


def batch_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` positions in position order with their JSON text, printed."""
    records = feed(spark, data_dir)
    # Order only the position keys; convert just the chosen records.
    top = records.select(*POSITION).distinct().orderBy(*POSITION).limit(rows)
    chosen = decode(records.join(F.broadcast(top), POSITION, "left_semi"))
    first = (with_xml_document(chosen).select(*POSITION, document_json(F.col("doc")).alias("json"))
             .distinct().orderBy(*POSITION))
    first.show(rows, truncate=False)
    return first


# ---- words -----------------------------------------------------------------------

def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each accepted document's JSON text, split on single spaces."""
    return documents.tokens(document_to_json(spark, data_dir), F.col("json"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all accepted documents' JSON text."""
    return documents.word_counts(tokenize(spark, data_dir))


# ---- message-log analytics -----------------------------------------------------

def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered more than once, with their copy counts."""
    return log.redelivered(feed(spark, data_dir).select(*POSITION))


def content_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent at several positions (such as retries), with their first position."""
    return log.content_duplicates(feed(spark, data_dir))


def latest_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted log: latest record per key and topic partition, deletions dropped."""
    return log.latest_per_key(feed(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, missing offsets and gaps of each topic partition."""
    return log.offset_gaps(feed(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than ten minutes behind earlier records of their partition."""
    return log.late_records(distinct_positions(feed(spark, data_dir).select(*POSITION, "timestamp")))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest commit, log end and lag per consumer group and topic partition."""
    return log.consumer_lag(read_table(spark, data_dir, "group_offsets"), feed(spark, data_dir))


def resume_from_group_offsets(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Where each topic partition resumes for ``group`` and how many records remain."""
    return log.resume_positions(read_table(spark, data_dir, "group_offsets"), feed(spark, data_dir), group)


def top_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten keys with the most records and their share, to expose hot keys."""
    return log.top_keys(distinct_positions(feed(spark, data_dir).select(*POSITION, "key")))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: rows, distinct positions, accepted and rejects by reason."""
    records = feed(spark, data_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    conv = converted_copies(spark, data_dir, convert=with_xml_roots).select(*POSITION, "reason").distinct().groupBy("topic").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("null_payload", "malformed", "not_a_document")])
    return records.join(conv, "topic").select(
        "topic", "records", "positions", "accepted", "null_payload", "malformed", "not_a_document")


def records_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and accepted positions per topic and hour of producer time."""
    return (converted_copies(spark, data_dir, convert=with_xml_roots).select(*POSITION, "timestamp", "reason").distinct()
            .groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("positions"), F.count_if(F.col("reason").isNull()).alias("accepted")))


def root_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted documents per topic and root element: which message kinds arrive where."""
    return documents.root_counts(converted_copies(spark, data_dir, convert=with_xml_roots))


def document_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path and value type of the documents, with document counts."""
    return documents.schema_profile(converted_copies(spark, data_dir))


def approx_distinct_keys_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per topic, from a fixed-size sketch."""
    return sketch.distinct_keys(feed(spark, data_dir))


def approx_payload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile payload size per topic."""
    return sketch.payload_size_quantiles(feed(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying at least 5% of their topic's keyed records, with their shares."""
    return sketch.heavy_keys(distinct_positions(feed(spark, data_dir).select(*POSITION, "key")))


def restart_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to read again to get everything produced since each commit of a consumer group."""
    asked = read_table(spark, data_dir, "group_offsets").select("topic", "partition", F.col("committed_at").alias("asked_at"))
    return log.restart_offsets(asked, feed(spark, data_dir).select(*POSITION, "timestamp").distinct())


def weekly_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys and payload sizes per topic and seven-day span, from stored daily summaries alone."""
    path = f"{new_work_dir(spark, 'profile')}/daily"
    write_table(sketch.daily_profiles(feed(spark, data_dir)), path)
    return sketch.profile_of_spans(spark.read.parquet(path))


def typed_table_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of one typed schema that holds every document; the documents are stored in a table with it."""
    ok = converted_copies(spark, data_dir).where(F.col("reason").isNull())
    path = f"{new_work_dir(spark, 'typed-documents')}/typed"
    # Copies of a position lie in one partition and are dropped there.
    documents = materialize(ok.select(*POSITION, "doc").dropDuplicates(POSITION))
    fields = typed.document_fields(documents)
    write_table(typed.typed_documents(documents, fields, POSITION), path)
    return spark.createDataFrame(typed.field_rows(fields), "path string, type string, repeated boolean")


def attach_records_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored family that each family message without an id belongs to, by almost equal names."""
    rows = with_family_row(positions(spark, data_dir, INTAKE_TOPICS))
    nameless = materialize(rows.where(F.col("reason").isNull() & (F.coalesce("id", F.lit("")) == "")).select(*POSITION, *FAMILY_FIELDS))
    return similar.attach_to_stored(nameless, read_table(spark, data_dir, "family_docs"), POSITION)
