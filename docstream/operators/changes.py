"""Bulk changes to a keyed document collection.

Each operator takes the stored collection and the incoming rows as
DataFrames and returns new contents and outcomes as DataFrames; writers in
``docstream.operators.collection`` store them. Matching on ``id`` is exact:
case and spaces count. All per-id choices are aggregations (``min_by`` /
``max_by``), which combine on the map side, so one hot id does not land whole
in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docstream.functions.family import FAMILY_FIELDS
from docstream.session import materialize

CHANGE_ORDER = ["changed_at", "change_id"]
DOC_FIELDS = [f for f in FAMILY_FIELDS if f != "id"]


def blank_id(col: Column) -> Column:
    """Ids that cannot address a document: null, empty or only spaces."""
    return col.isNull() | (F.trim(col) == "")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id: rows sharing a change_id are identical copies."""
    return changes.distinct()


def valid_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes whose id can address a document."""
    return distinct_changes(changes).where(~blank_id(F.col("id")))


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Changes whose id is missing or blank, with reason ``invalid_id``."""
    return (distinct_changes(changes).where(blank_id(F.col("id")))
            .select("change_id", "op", "id", F.lit("invalid_id").alias("reason")))


def _order() -> Column:
    return F.struct(*[F.col(c) for c in CHANGE_ORDER])


def _narrow(changes: DataFrame) -> DataFrame:
    """Valid changes without their documents, which per-id choices do not need."""
    return valid_changes(changes.select("change_id", "id", "op", "changed_at"))


def _with_documents(chosen: DataFrame, changes: DataFrame) -> DataFrame:
    """``chosen`` (one row per change_id) with the documents of those changes."""
    return chosen.join(changes.select("change_id", *DOC_FIELDS), "change_id").distinct()


def existence(ids: DataFrame, stored: DataFrame) -> DataFrame:
    """``exists`` per distinct id: whether the stored collection holds it."""
    present = stored.select("id").withColumn("_present", F.lit(True))
    return (ids.join(present, "id", "left")
            .select("id", F.coalesce("_present", F.lit(False)).alias("exists")))


def insert_absent(stored: DataFrame, changes: DataFrame):
    """Insert the first create (by changed_at, change_id) of each id not stored.

    Returns ``(inserted, outcomes)``: the new rows (family fields and ``_ts``)
    and one outcome per incoming create, ``created`` or ``exists``.
    """
    creates = _narrow(changes).where(F.col("op") == "create")
    won = (creates.groupBy("id").agg(F.min(_order()).alias("_first")).join(stored.select("id"), "id", "left_anti")
           .select("id", F.col("_first.change_id").alias("change_id"), F.col("_first.changed_at").alias("_ts")))
    outcomes = (creates.join(won.select("id", "change_id", F.lit("created").alias("_o")), ["id", "change_id"], "left")
                .select("change_id", "id", "op", F.coalesce("_o", F.lit("exists")).alias("outcome")))
    return _with_documents(won, changes).select("id", *DOC_FIELDS, "_ts"), outcomes


def replace_existing(stored: DataFrame, changes: DataFrame):
    """Replace whole stored documents from the last replace of each id.

    Returns ``(rows, outcomes)``: every stored row afterwards with a
    ``replaced`` flag, and ``replaced`` / ``not_found`` per update id.
    """
    updates = (_narrow(changes).where(F.col("op") == "replace").groupBy("id").agg(F.max(_order()).alias("_last"))
               .select("id", F.col("_last.change_id").alias("change_id"), F.col("_last.changed_at").alias("_ts")))
    used = _with_documents(updates.join(stored.select("id"), "id", "left_semi"), changes)
    joined = stored.join(used.select("id", F.struct(*DOC_FIELDS, "_ts").alias("_u")), "id", "left")
    hit = F.col("_u").isNotNull()
    rows = joined.select("id", *[F.when(hit, F.col("_u")[c]).otherwise(F.col(c)).alias(c) for c in [*DOC_FIELDS, "_ts"]],
                         hit.alias("replaced"))
    outcomes = (updates.select("id").join(stored.select("id", F.lit(True).alias("_s")), "id", "left")
                .select("id", F.when(F.col("_s"), "replaced").otherwise("not_found").alias("outcome")))
    return rows, outcomes


def delete_ids(stored: DataFrame, changes: DataFrame):
    """Remove stored documents named by delete changes (null ids ignored).

    Returns ``(rows, outcomes)``: the remaining rows, and ``deleted`` /
    ``not_found`` per requested id.
    """
    ids = (changes.where((F.col("op") == "delete") & F.col("id").isNotNull())
           .select("id").distinct())
    rows = stored.join(ids, "id", "left_anti")
    outcomes = (ids.join(stored.select("id", F.lit(True).alias("_s")), "id", "left")
                .select("id", F.when(F.col("_s"), "deleted").otherwise("not_found").alias("outcome")))
    return rows, outcomes


def upsert_last(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Last-writer-wins merge: per id only its last change counts.

    A last ``delete`` removes the id; a last ``create`` or ``replace`` writes its
    document with ``_ts`` = its changed_at. Untouched rows keep their ``_ts``.
    """
    last = (_narrow(changes).groupBy("id").agg(F.max_by(F.struct("op", "change_id", "changed_at"), _order()).alias("_l"))
            .select("id", "_l.*"))
    kept = stored.join(last.select("id"), "id", "left_anti")
    written = _with_documents(last.where(F.col("op") != "delete").select(
        "id", "change_id", F.col("changed_at").alias("_ts")), changes)
    columns = ["id", *DOC_FIELDS, "_ts"]
    return kept.select(*columns).unionByName(written.select(*columns))


def decide_in_order(stored: DataFrame, changes: DataFrame, chunks: int | None = None) -> DataFrame:
    """Outcome of each valid change, applied one at a time per id by (changed_at, change_id).

    ``create`` inserts when absent, ``replace`` swaps the document when present,
    ``delete`` removes it when present. Whether an id is present before a change
    depends only on the last earlier create or delete of that id (else on the
    stored collection), so the scan keeps just that. Changes are cut into
    ``chunks`` ranges of about equal numbers of rows in (id, order); the scan runs
    within each range and across a summary of one row per id and range, so a
    busy id is never ordered whole in one task. No document takes part.

    Returns change_id, id, op, changed_at, outcome, whether the id is ``stored``,
    and the range (``chunk``), ascending in the order of an id's changes.
    """
    narrow = _narrow(changes)
    keys = ["id", *CHANGE_ORDER]
    ranged = narrow.repartitionByRange(chunks, *keys) if chunks else narrow.repartitionByRange(*keys)
    ch = materialize(ranged.withColumn("chunk", F.spark_partition_id())
                     .withColumn("_mark", F.when(F.col("op").isin("create", "delete"), F.col("op"))))
    within = Window.partitionBy("id", "chunk").orderBy(*CHANGE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    ch = ch.withColumn("_prev_in", F.last("_mark", ignorenulls=True).over(within))
    summary = ch.groupBy("id", "chunk").agg(
        F.max_by("_mark", F.when(F.col("_mark").isNotNull(), _order())).alias("_chunk_last"))
    across = Window.partitionBy("id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("id", "chunk", F.last("_chunk_last", ignorenulls=True).over(across).alias("_prev_chunk"))
    ch = (ch.join(carried, ["id", "chunk"], "left")
          .join(stored.select("id", F.lit(True).alias("_stored")), "id", "left")
          .withColumn("stored", F.coalesce("_stored", F.lit(False))))
    prev = F.coalesce("_prev_in", "_prev_chunk")
    present = F.when(prev.isNull(), F.col("stored")).otherwise(prev == "create")
    op = F.col("op")
    outcome = (F.when(op == "create", F.when(present, "exists").otherwise("created"))
               .when(op == "replace", F.when(present, "replaced").otherwise("not_found"))
               .when(op == "delete", F.when(present, "deleted").otherwise("not_found")))
    return ch.select("change_id", "id", "op", "changed_at", outcome.alias("outcome"), "stored", "chunk")


def apply_in_order(stored: DataFrame, changes: DataFrame, chunks: int | None = None):
    """Apply changes one at a time per id, by the rules of ``decide_in_order``.

    Returns ``(rows, outcomes)``: the collection afterwards (family fields and
    ``_ts``) and one outcome per valid change. Only the documents of the changes
    that count in the end are fetched.
    """
    decided = materialize(decide_in_order(stored, changes, chunks))
    wrote = F.col("outcome").isin("created", "replaced")
    last = (decided.where(wrote | (F.col("outcome") == "deleted")).groupBy("id")
            .agg(F.max_by(F.struct("change_id", "changed_at", "outcome"), _order()).alias("_l")).select("id", "_l.*"))
    written = _with_documents(last.where(wrote).select("id", "change_id", F.col("changed_at").alias("_ts")), changes)
    columns = ["id", *DOC_FIELDS, "_ts"]
    rows = stored.join(last.select("id"), "id", "left_anti").select(*columns).unionByName(written.select(*columns))
    return rows, decided.select("change_id", "id", "op", "outcome")


def document_versions(stored: DataFrame, changes: DataFrame, chunks: int | None = None) -> DataFrame:
    """Every version a document had, with the time span in which it was valid.

    Versions are the stored documents and the results of all creates and
    replaces that took effect, numbered from 1 per id in the order of the
    changes, also across deletes. ``valid_to`` is the time of the change that
    next replaced or deleted the version, null while it is current. Numbers and
    ends are found within the ranges of ``decide_in_order`` and carried across.
    """
    events = materialize(decide_in_order(stored, changes, chunks)
                         .where(F.col("outcome").isin("created", "replaced", "deleted")))
    writes = F.col("outcome") != "deleted"
    per_chunk = events.groupBy("id", "chunk").agg(F.count_if(writes).alias("_writes"), F.min("changed_at").alias("_first"))
    chunk_order = Window.partitionBy("id").orderBy("chunk")
    carried = per_chunk.select(
        "id", "chunk", (F.sum("_writes").over(chunk_order) - F.col("_writes")).alias("_before"),
        F.lead("_first").over(chunk_order).alias("_next_chunk"))
    order = Window.partitionBy("id", "chunk").orderBy(*CHANGE_ORDER)
    numbered = (events.withColumn("_n", F.count_if(writes).over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_next", F.lead("changed_at").over(order)).where(writes)
                .join(carried, ["id", "chunk"]))
    changed = _with_documents(numbered.select(
        "change_id", "id", (F.col("_before") + F.col("_n") + F.col("stored").cast("int")).alias("version"),
        F.col("changed_at").alias("valid_from"), F.coalesce("_next", "_next_chunk").alias("valid_to")), changes)
    ends = events.groupBy("id").agg(F.min("changed_at").alias("valid_to"))
    first = stored.join(ends, "id", "left").withColumn("version", F.lit(1).cast("bigint")).withColumnRenamed(
        "_ts", "valid_from")
    columns = ["id", "version", *DOC_FIELDS, "valid_from", "valid_to"]
    return first.select(*columns).unionByName(changed.select(*columns))


def first_per_id(incoming: DataFrame, order: list[str]) -> DataFrame:
    """The place (id and ``order`` columns) of each id's first row; no document takes part."""
    return incoming.groupBy("id").agg(F.min(F.struct(*order)).alias("_f")).select("id", "_f.*")


def insert_new_documents(target_ids: DataFrame, incoming: DataFrame, order: list[str]):
    """Insert-if-absent for documents arriving at ordered positions.

    ``incoming`` has ``id``, ``doc`` and the ``order`` columns; identical
    copies of a row may occur and count once. Each id absent from
    ``target_ids`` is inserted once, with the document of its first row; the
    first row of such an id gets the outcome ``created``, every other row
    ``exists``. First rows are chosen without documents, which are then fetched
    for them alone. Returns ``(new_rows, outcomes)``.
    """
    positions = incoming.select("id", *order).distinct()
    won = first_per_id(positions, order).join(target_ids.select("id"), "id", "left_anti")
    new_rows = incoming.join(won, ["id", *order], "left_semi").dropDuplicates(["id"]).select("id", *order, "doc")
    outcomes = (positions.join(won.withColumn("_o", F.lit("created")), ["id", *order], "left")
                .select(*order, "id", F.coalesce("_o", F.lit("exists")).alias("outcome")))
    return new_rows, outcomes


def id_variants(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Ids that differ only in case or surrounding spaces.

    Loads match ids exactly, so such variants become separate documents. One
    row per normalised id (trimmed, lower-cased) that has two or more distinct
    spellings among stored and incoming ids: the spellings in code-point order
    and how many of them are stored.
    """
    ids = (stored.select("id", F.lit(True).alias("stored"))
           .unionByName(incoming.where(~blank_id(F.col("id"))).select("id", F.lit(False).alias("stored")))
           .groupBy("id").agg(F.max("stored").alias("stored")))
    return (ids.groupBy(F.lower(F.trim("id")).alias("normalized_id"))
            .agg(F.sort_array(F.collect_list("id")).alias("variants"),
                 F.count_if("stored").alias("stored_variants"))
            .where(F.size("variants") > 1))
