"""Ordered scans over long sequences without putting a whole sequence in one task.

A topic partition (or one hot key) can hold a large share of all records, so a
window partitioned by it alone would run in a single task. These scans work in
two levels instead: rows are cut into chunks of bounded size along the order
column, each chunk is scanned on its own, and a small table of per-chunk
summaries carries the state from earlier chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docstream.session import materialize

# Offsets per chunk: a chunk never holds more rows than this.
DEFAULT_CHUNK = 1 << 20


def max_before(df: DataFrame, group: list[str], order: str, value: str, out: str,
               chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same group with a
    smaller ``order`` (null for the first row). ``order`` must be an integer
    column that is unique within a group."""
    c = "_chunk"
    base = materialize(df.withColumn(c, F.floor(F.col(order) / F.lit(chunk))))
    inner = Window.partitionBy(*group, c).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    staged = base.withColumn("_in_chunk", F.max(value).over(inner))
    summary = base.groupBy(*group, c).agg(F.max(value).alias("_chunk_max"))
    carried_w = Window.partitionBy(*group).orderBy(c).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*group, c, F.max("_chunk_max").over(carried_w).alias("_carried"))
    return (staged.join(carried, [*group, c], "left")
            .withColumn(out, F.greatest("_in_chunk", "_carried"))
            .drop(c, "_in_chunk", "_carried"))


def dense_number(df: DataFrame, order: list[str], out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: 0-based gapless numbers in the order of ``order``.

    ``order`` must be unique and end with an integer column; the columns before
    it group rows (for records: topic and partition, then offset). Each chunk
    of that last column is numbered by its own window; the start of every
    chunk is a running sum over the small per-chunk count table.
    """
    *group, last = order
    c = "_chunk"
    base = materialize(df.withColumn(c, F.floor(F.col(last) / F.lit(chunk))))
    within = Window.partitionBy(*group, c).orderBy(last)
    staged = base.withColumn("_rn", F.row_number().over(within) - 1)
    counts = base.groupBy(*group, c).agg(F.count(F.lit(1)).alias("_n"))
    # One row per chunk: small enough to order in a single task.
    start_w = Window.orderBy(*group, c).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, c, F.coalesce(F.sum("_n").over(start_w), F.lit(0)).alias("_start"))
    return (staged.join(starts, [*group, c], "left")
            .withColumn(out, F.col("_start") + F.col("_rn"))
            .drop(c, "_rn", "_start"))


def running(df: DataFrame, group: list[str], order: list[str], value: str, out: str, latest: bool = False) -> DataFrame:
    """Add ``out``: the smallest ``value`` among this row and the earlier ones of its group.

    With ``latest``, the last value that is not null instead. ``group`` columns
    hold no nulls. Rows are cut into ranges of about equal size in (group,
    order), so a busy group is never scanned whole in one task.
    """
    ranged = materialize(df.repartitionByRange(*group, *order).withColumn("_chunk", F.spark_partition_id()))
    pick = (lambda c: F.last(c, ignorenulls=True)) if latest else F.min
    of_chunk = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))) if latest else F.min(value)
    within = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(*group, "_chunk").agg(of_chunk.alias("_of_chunk"))
               .select(*group, "_chunk", pick("_of_chunk").over(earlier).alias("_carried")))
    both = [F.col("_here"), F.col("_carried")]
    return (ranged.withColumn("_here", pick(value).over(within)).join(carried, [*group, "_chunk"])
            .withColumn(out, F.coalesce(*both) if latest else F.least(*both)).drop("_chunk", "_here", "_carried"))


def values_at(df: DataFrame, column: str, places: list[Column]) -> list:
    """The values at some places (from 0) of the sorted non-null values of ``column``.

    ``places`` are expressions over ``n``, the number of these values. Null where there is none.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value"))
    ranged = materialize(values.repartitionByRange("value", F.rand(7)).withColumn("_chunk", F.spark_partition_id()))
    chunks = ranged.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_rows"))
    order = Window.orderBy("_chunk")  # one row per range
    chunks = chunks.select("_chunk", (F.sum("_rows").over(order) - F.col("_rows")).alias("_before"), "_rows",
                           F.sum("_rows").over(Window.partitionBy()).alias("n"))
    asked = chunks.select("*", F.posexplode(F.array(*[p.cast("long") for p in places])).alias("which", "place")).where(
        (F.col("place") >= F.col("_before")) & (F.col("place") < F.col("_before") + F.col("_rows")))
    numbered = ranged.withColumn("_row", F.row_number().over(Window.partitionBy("_chunk").orderBy("value")) - 1)
    found = {r.which: r.value for r in numbered.join(F.broadcast(asked), "_chunk").where(
        F.col("_before") + F.col("_row") == F.col("place")).select("which", "value").collect()}
    return [found.get(i) for i in range(len(places))]
