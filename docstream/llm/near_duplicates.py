"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is the smallest
hashes of its set. Inverted lists of sketch values find documents that overlap,
and the full sets decide. First the documents of a list are compared with its most
central one, which joins most of a large group at a cost that grows with the
list's length. Then all documents of a list that are still in different components are
compared with each other: by their sketches, which few unrelated documents pass,
and those that remain by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from docstream.llm.components import connected_components
from docstream.session import materialize, new_work_dir

SKETCH = 32
SHARED = 16  # sketch values that two similar documents have in common, but for one pair in 10^4 at the threshold
BLOCK_SHINGLES = 1 << 20  # 8 MB of a block's side in a Python worker
SPREAD = 16  # parts of a large side, so that one group of documents keeps many tasks busy
SPREAD_DOCUMENTS = 128
BROADCAST_IDS = 4_000_000  # 32 MB of document ids
REMEMBERED_WORDS = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered for a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles of a text, A-Z lower-cased.

    Words are runs of characters other than ASCII white space. Fewer words than
    ``width`` are one shingle; no words give an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII changes and parts words
    if not words:
        return np.empty(0, "u8")
    values = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
    width = min(width, len(words))
    size = len(words) - width + 1
    mixed = np.full(size, width, "u8")
    for i in range(width):
        mixed = (mixed ^ values[i:i + size]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and the sketch of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text, width, hashes) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([s[:SKETCH].view("i8") for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").to_pylist()):
                whole = shingle_set(text, width, hashes).view("i8")
                yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()], pa.int64()),
                                                  pa.array([whole], pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(collect, "doc_id long, shingles array<long>")


def _needed(size: Column, percent: int) -> Column:
    """How many sketch values two similar documents share at least, the smaller sketch being of ``size``."""
    return F.least(F.lit(SHARED), F.ceil(size * percent / 100))


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is in ``ids`` (one column).

    Up to BROADCAST_IDS of them, the ids go to the texts; more are joined by a shuffle.
    """
    ids = materialize(ids.distinct().toDF("doc_id"))
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _inverted(sketches: DataFrame, percent: int) -> DataFrame:
    """Rows of the inverted lists: value, doc_id, n_shingles and how central the document is.

    Two similar documents share at least SHARED sketch values, or ``percent`` of
    a smaller set, so each may leave out as many of its most common values less one.
    Values of one document only link nothing; they only take their places.
    """
    values = sketches.select("doc_id", "n_shingles", "copies", F.size("sketch").alias("size"),
                             F.explode("sketch").alias("value"))
    shared = values.join(values.groupBy("value").agg(F.count("*").alias("often")).where("often > 1"), "value")
    own = Window.partitionBy("doc_id")
    alone = F.col("size") - F.count("*").over(own)
    return (shared.withColumn("place", alone + F.row_number().over(own.orderBy("often", "value")))
            .withColumn("central", F.sum(F.log1p("often")).over(own).cast("float"))
            .where(F.col("place") <= F.col("size") - _needed(F.col("size"), percent) + 1)
            .select("value", "doc_id", "n_shingles", "copies", "central"))


def _star_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Each document of a list with its most central one, where their sizes allow a link.

    Among equally central documents the text with most copies comes first: it
    is likely the one that the others derive from.
    """
    hubs = (lists.groupBy("value").agg(F.count("*").alias("members"),
                                       F.max(F.struct("central", "copies", "doc_id", "n_shingles")).alias("hub"))
            .where(F.col("members") > 1))
    smaller, larger = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
    return (lists.join(hubs.select("value", "hub"), "value")
            .where((F.col("doc_id") != F.col("hub.doc_id")) & (100 * smaller >= percent * larger))
            .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))
            .distinct())


def _estimated(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches leave a link possible: the smallest values of the union estimate it."""
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    slack = 3.9 * (percent * (100 - percent) / SKETCH) ** 0.5  # deviations of the estimate at the threshold
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= F.size(union) * (percent - slack)).select("a", "b"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The exact share of common shingles in the union of each pair."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", shared.alias("shared"), (
        F.size("shingles_a") + F.size("shingles_b") - shared).alias("united"))


def _linked(percent: int) -> Column:
    return 100 * F.col("shared") >= percent * F.col("united")


def _apart(lists: DataFrame, components: DataFrame) -> DataFrame:
    """Documents of the lists that hold several components, grouped by the largest component of their list."""
    members = lists.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "value", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    mixed = (members.groupBy("value", "component").agg(F.count("*").alias("n")).groupBy("value")
             .agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    return (members.join(mixed.select("value", F.col("main.component").alias("main")), "value")
            .select("main", "doc_id", "n_shingles", "component").distinct())


def _blocks(apart: DataFrame, values: DataFrame) -> GroupedData:
    """The groups of ``apart`` in blocks of bounded size, with the ``values`` (an array) of each document.

    Every document outside the main component (``other``) shares a block with each one of its group.
    """
    other = F.col("component") != F.col("main")
    members = apart.join(values, "doc_id")
    parts = lambda docs, total: F.greatest(F.ceil(total / BLOCK_SHINGLES), F.least(
        F.lit(SPREAD), F.ceil(docs / SPREAD_DOCUMENTS))).cast("int")
    size = F.col("size")
    sizes = (apart.join(values.select("doc_id", F.size("values").alias("size")), "doc_id").groupBy("main").agg(
        parts(F.count("*"), F.sum(size)).alias("rows"),
        parts(F.count_if(other), F.sum(F.when(other, size))).alias("columns")))
    part = lambda count: F.pmod(F.xxhash64("doc_id"), count).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    as_row = F.transform(every("columns"), lambda c: F.struct(part("rows").alias("r"), c.alias("c"), F.lit(False).alias("other")))
    as_column = F.transform(every("rows"), lambda r: F.struct(r.alias("r"), part("columns").alias("c"), F.lit(True).alias("other")))
    return (members.join(sizes, "main")
            .select("main", "doc_id", "n_shingles", "component", "values", F.explode(
                F.when(other, F.concat(as_row, as_column)).otherwise(as_row)).alias("at"))
            .select("main", "at.*", "doc_id", "n_shingles", "component", "values").groupBy("main", "r", "c"))


class _Block:
    """The documents of a block, and how many values one of them shares with each document of the rows."""

    def __init__(self, block: pa.Table):
        self.ids, self.component, self.shingles, other = (
            block.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles", "other"))
        self.values = [v.values.to_numpy() for v in block.column("values")]
        self.size = np.array([len(v) for v in self.values])
        self.rows, self.others = np.flatnonzero(~other), np.flatnonzero(other)
        if len(self.rows) and len(self.others):
            self.known, self.codes = np.unique(np.concatenate([self.values[i] for i in self.rows]), return_inverse=True)
            self.starts = np.cumsum(self.size[self.rows]) - self.size[self.rows]
        else:
            self.others = self.others[:0]

    def shared(self, i: int) -> np.ndarray:
        found = np.isin(self.known, self.values[i], assume_unique=True)[self.codes]
        return np.add.reduceat(found, self.starts, dtype="i8")


def _plausible(apart: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The rows of ``apart`` that may have a link to another component of their group.

    Sizes and sketches must leave room for it. One row per document comes out, however many it resembles.
    """

    def compare(table: pa.Table) -> pa.Table:
        block = _Block(table)
        found = np.zeros(len(block.ids), bool)
        rows = block.rows
        for i in block.others:
            small = np.minimum(block.size[i], block.size[rows])
            less, more = (f(block.shingles[i], block.shingles[rows]) for f in (np.minimum, np.maximum))
            close = ((block.shared(i) >= np.minimum(SHARED, -(-small * percent // 100))) & (100 * less >= percent * more)
                     & (block.component[rows] != block.component[i]))
            found[i] |= close.any()
            found[rows[close]] = True
        return table.select(["main", "doc_id"]).filter(pa.array(found))

    values = sketches.select("doc_id", F.col("sketch").alias("values"))
    kept = _blocks(apart, values).applyInArrow(compare, "main long, doc_id long").distinct()
    return apart.join(kept, ["main", "doc_id"], "left_semi")


def _links_apart(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each group of ``apart``, by full sets; one per document and component."""

    def compare(table: pa.Table) -> pa.Table:
        block, links = _Block(table), []
        for i in block.others:
            shared, size = block.shared(i), block.size[block.rows]
            linked = (100 * shared >= percent * (block.size[i] + size - shared)) & (
                block.component[block.rows] != block.component[i])
            found = block.rows[linked]
            first = np.unique(block.component[found], return_index=True)[1]
            links += [(block.ids[i], block.ids[j]) for j in found[first]]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return _blocks(apart, sets.withColumnRenamed("shingles", "values")).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    ``docs`` has doc_id and text. Two documents are linked if the distinct
    ``width``-word shingles of their whole texts have at least ``percent`` % of
    their union in common. Returns doc_id, n_shingles, component_id (smallest
    doc_id reachable over links) for every row. Documents without words are
    linked with nothing. Rows with one id are one document; null ids are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    work = new_work_dir(spark, "near-duplicates")
    _sketches(texts, width).write.parquet(f"{work}/sketches")
    everyone = spark.read.parquet(f"{work}/sketches")
    # Equal sets are one class, named by its smallest document.
    classes = everyone.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("class"), F.count("*").alias("copies"))
    sketches = materialize(everyone.join(classes.withColumnRenamed("class", "doc_id"), ["doc_id", "set_id"])
                           .select("doc_id", "n_shingles", "sketch", "copies").dropDuplicates(["doc_id"]))
    lists = materialize(_inverted(sketches, percent))
    pairs = materialize(_estimated(_star_pairs(lists, percent), sketches, percent))
    _full_sets(_only(texts, pairs.select("a").union(pairs.select("b"))), width).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    links = materialize(_compared(pairs, sets).where(_linked(percent)).select("a", "b"))
    apart = materialize(_apart(lists, connected_components(links)))
    apart = materialize(_plausible(apart, sketches, percent))
    _full_sets(_only(texts, apart.select("doc_id")), width).write.parquet(f"{work}/apart")
    more = materialize(_links_apart(apart, spark.read.parquet(f"{work}/apart"), percent))
    components = connected_components(links.union(more))
    named = everyone.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
    return named.join(components, F.col("class") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id"))


def keep_first_of_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates: the one with the smallest doc_id.

    Rows with one id count as one document, and one of them stays. Rows without
    an id are told apart by their text. All columns are kept.
    """
    # Ids of texts stand in for missing ones, below all given ids.
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), -F.shiftrightunsigned(
        F.xxhash64(F.coalesce("text", F.lit(""))), 1) - 1))
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), width, percent)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
