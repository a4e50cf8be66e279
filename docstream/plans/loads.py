"""Jobs on the feed and the collections together: named loads, repairs, events, erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions.ids import with_ids
from docstream.functions.json import document_json
from docstream.functions.xml import mended, with_xml_document, with_xml_roots
from docstream.operators import changes, collection, events
from docstream.operators.erase import erase, erasure_requests
from docstream.plans.family import raw_insert
from docstream.plans.feed import FEED, INTAKE_TOPICS, converted_copies
from docstream.session import apply_job_conf, materialize, new_work_dir
from docstream.sources.feed import POSITION, read_message_files, read_table
from docstream.streaming import ingest

EVENTS_TOPIC = "family-events"
# Tables that describe families, by what their rows are.
FAMILY_TABLES = {"documents": "family_docs", "changes": "family_changes", "households": "household_rows",
                 "members": "member_rows", "pets": "pet_rows", "messages": FEED}


def feed_to_named_collection(spark: SparkSession, data_dir: str, database: str | None = None,
                             name: str = "kfCol") -> DataFrame:
    """The feed loaded by two streams into a named collection, then queried by that name.

    The first stream reads the first intake topic; the second, with a
    checkpoint of its own, reads all of them. ``run`` tells which one stored a
    document. Without ``database`` a new one is made for this run.
    """
    apply_job_conf(spark)
    work = new_work_dir(spark, "named-feed")
    database = database or f"kfDB_{work.rsplit('-', 1)[-1]}"
    tables = ingest.named_collection(spark, database, name, work)
    for run, topics in enumerate((INTAKE_TOPICS.split(",")[0], INTAKE_TOPICS), 1):
        records = read_message_files(spark, f"{data_dir.rstrip('/')}/{FEED}.parquet", topics, stream=True)
        ingest.run_until_caught_up(spark, records, tables, f"{work}/checkpoint-{run}")
    loads_of_first = ingest.load_number(ingest.stream_id(spark, f"{work}/checkpoint-1"), 0)
    first = F.shiftright(F.col("load_id"), 32) == loads_of_first >> 32
    return spark.sql(f"SELECT * FROM `{database}`.`{name}`").select(
        "id", document_json(F.col("doc")).alias("doc"), F.when(first, 1).otherwise(2).alias("run"))


def repair_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed payloads converted again without DOCTYPE and with bare ampersands escaped.

    Repaired documents join the feed's collection where their id is absent;
    payloads that stay broken go to a rejects table.
    """
    broken = (converted_copies(spark, data_dir, convert=with_xml_roots).where(F.col("reason") == "malformed")
              .select(*POSITION, "value_text").distinct())
    again = with_ids(with_xml_document(broken.withColumn("_mended", mended(F.col("value_text"))), "_mended"))
    works = F.col("reason").isNull()
    out = materialize(again.select(*POSITION, "value_text", "reason", works.alias("repaired"), F.when(works, F.col("id")).alias("id"),
                                   document_json(F.col("doc")).alias("doc")))
    path, outcomes_path = raw_insert(spark, data_dir)
    incoming = out.where("repaired").select(*POSITION, "id", F.parse_json("doc").alias("doc"))
    stored = collection.read_collection(spark, path, before_load=1).select("id")
    new_rows, outcomes = changes.insert_new_documents(stored, incoming, POSITION)
    collection.write_table(outcomes.withColumn("batch_id", F.lit(1).cast("bigint")), outcomes_path, "batch_id")
    collection.write_load(new_rows.select("id", "doc"), path, 1)
    collection.write_table(out.where(~F.col("repaired")).select(*POSITION, F.col("value_text").alias("payload"), "reason"),
                           f"{path}_rejects")
    return out.select(*POSITION, "repaired", "id", "doc")


def apply_family_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored families after the pet registrations and grade changes of the events topic.

    Written to a new table, beside a log with the outcome of each event.
    """
    found = events.family_events(converted_copies(spark, data_dir, EVENTS_TOPIC))
    docs = read_table(spark, data_dir, "family_docs")
    decided = materialize(events.decide_events(docs, found))
    work = new_work_dir(spark, "family-events")
    collection.write_table(decided, f"{work}/outcomes")
    collection.write_table(events.apply_events(docs, decided), f"{work}/collection")
    return spark.read.parquet(f"{work}/collection")


def erase_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed per family whose deletion was asked for, from every table that describes it.

    The tables are written anew without those rows, under a folder of this run.
    """
    apply_job_conf(spark)
    tables = {kind: read_table(spark, data_dir, name) for kind, name in FAMILY_TABLES.items()}
    left, report = erase(materialize(erasure_requests(tables["changes"])), tables)
    work = new_work_dir(spark, "erasure")
    for kind, rows in left.items():
        collection.write_table(rows, f"{work}/{FAMILY_TABLES[kind]}.parquet")
    collection.write_table(report, f"{work}/report")
    return spark.read.parquet(f"{work}/report")
