"""Sink that writes new documents into an external document store.

The store is reached through a client with two bulk calls, made from the
executors: look up which of a set of ids exist, and create documents. Each
micro-batch is reduced to the first record per id (position order), spread
over tasks by a hash of the id, and each task asks the store about its ids in
chunks before creating only the absent ones. A replayed batch looks the ids up
again, so documents are never created twice and never replaced.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyspark import cloudpickle
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docstream.functions.ids import with_ids
from docstream.functions.json import document_json
from docstream.functions.xml import with_xml_document
from docstream.operators.changes import first_per_id
from docstream.sources.feed import POSITION, decode

LOOKUP_CHUNK = 500

# The per-task writer runs in Python workers; ship its code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DocumentStoreClient(Protocol):
    """The two store calls the sink needs."""

    def existing_ids(self, database: str, collection: str, ids: list[str]) -> set[str]:
        """The subset of ``ids`` that the collection holds."""

    def create_documents(self, database: str, collection: str, docs: list[tuple[str, str]]) -> None:
        """Create documents given as (id, JSON text)."""


def _chunks(rows: Iterable, size: int) -> Iterator[list]:
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def store_partition(rows: Iterable, client_factory: Callable[[], DocumentStoreClient],
                    database: str, collection: str, chunk: int = LOOKUP_CHUNK) -> int:
    """Write one task's documents: one lookup and one create per chunk of ids."""
    client = client_factory()
    created = 0
    for part in _chunks(((r["id"], r["doc"]) for r in rows), chunk):
        present = client.existing_ids(database, collection, [i for i, _ in part])
        new = [(i, d) for i, d in part if i not in present]
        if new:
            client.create_documents(database, collection, new)
            created += len(new)
    return created


def write_batch_to_store(batch: DataFrame, client_factory: Callable[[], DocumentStoreClient],
                         database: str, collection: str, tasks: int | None = None) -> None:
    """Create the batch's absent documents in the store.

    ``batch`` has the position columns, ``id`` and ``doc`` (JSON text) of
    accepted records. ``client_factory`` is called once per task, so one
    client serves all of a task's chunks.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # read twice below
    try:
        first = batch.join(first_per_id(batch, POSITION), ["id", *POSITION], "left_semi").dropDuplicates(["id"])
        spread = first.repartition(tasks, "id") if tasks else first.repartition("id")
        spread.select("id", "doc").foreachPartition(
            lambda rows: store_partition(rows, client_factory, database, collection))
    finally:
        batch.unpersist()


def start_store_sink(records: DataFrame, client_factory: Callable[[], DocumentStoreClient],
                     database: str, collection: str, checkpoint: str,
                     processing_time: str | None = "5 seconds") -> StreamingQuery:
    """Stream topic records into the store: each position once, accepted
    documents only, absent ids created, one batch per ``processing_time``."""
    fresh = records.dropDuplicates(POSITION)
    docs = (with_ids(with_xml_document(decode(fresh))).where(F.col("reason").isNull())
            .select(*POSITION, "id", document_json(F.col("doc")).alias("doc")))
    writer = (docs.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _: write_batch_to_store(df, client_factory, database, collection)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=True)
    return writer.start()
