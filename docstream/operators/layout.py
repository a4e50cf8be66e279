"""Copies of a collection laid out for its readers: by ranges of several fields, or by id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 6  # bits per field on the curve
SAMPLE = 20_000


def _place(docs: DataFrame, fields: list[str]) -> Column:
    """The place on a curve through all ``fields``, whose bits take turns (Z-order).

    Each field counts by its rank among 64 slices of equal size, read off a
    bounded sample, so text and times with any distribution weigh the same.
    """
    share = min(1.0, SAMPLE / max(1, docs.count()))
    sample = docs.select(*fields).where(F.rand(11) < share).limit(2 * SAMPLE).toPandas()

    def rank(field: str) -> Column:
        known = sample[field].dropna().sort_values(ignore_index=True)
        cuts = [known[len(known) * i // (1 << STEPS)] for i in range(1, 1 << STEPS)] if len(known) else []
        bounds = F.array(*map(F.lit, dict.fromkeys(cuts))) if cuts else F.array().cast("array<string>")
        return F.when(F.col(field).isNull(), F.lit(0)).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col(field)))).cast("bigint")

    ranks = [rank(field) for field in fields]
    bits = [F.shiftleft(F.shiftright(r, bit).bitwiseAND(F.lit(1)), bit * len(fields) + i)
            for bit in range(STEPS) for i, r in enumerate(ranks)]
    return reduce(Column.bitwiseOR, bits)


def write_by_ranges(docs: DataFrame, path: str, fields: list[str], files: int = 64, key: str = "id") -> None:
    """Write ``docs`` to the new folder ``path`` so that a range of any of ``fields`` lies in few files.

    Beside it, ``path``_files lists each file with the least and greatest value of
    each field, by which ``read_range`` leaves files out.
    """
    (docs.withColumn("_place", _place(docs, fields)).repartitionByRange(files, "_place", key)
     .drop("_place").write.mode("errorifexists").parquet(path))
    written = docs.sparkSession.read.parquet(path)
    bounds = [agg(f).alias(f"{name}_{f}") for f in fields for name, agg in (("least", F.min), ("most", F.max))]
    (written.select("*", F.col("_metadata.file_path").alias("file")).groupBy("file").agg(*bounds)
     .coalesce(1).write.mode("errorifexists").parquet(f"{path}_files"))


def read_range(spark: SparkSession, path: str, field: str, lo, hi) -> tuple[DataFrame, int]:
    """Rows with ``lo <= field < hi`` of such a copy, and how many files may hold them; no others are opened."""
    listed = spark.read.parquet(f"{path}_files")
    files = [r.file for r in listed.where((F.col(f"most_{field}") >= F.lit(lo)) & (F.col(f"least_{field}") < F.lit(hi)))
             .select("file").collect()]  # one row per file
    rows = spark.read.schema(spark.read.parquet(path).schema).parquet(*files) if files else spark.read.parquet(path).where("false")
    return rows.where((F.col(field) >= F.lit(lo)) & (F.col(field) < F.lit(hi))), len(files)


def write_bucketed(docs: DataFrame, table: str, buckets: int, key: str = "id") -> None:
    """Store ``docs`` as the new table ``table``, dealt over ``buckets`` by ``key`` and sorted within them.

    A lookup or existence check by ``key`` then shuffles the asked ids alone; the
    stored side is read where it lies. Size buckets to fit a task's memory.
    """
    (docs.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet").mode("errorifexists")
     .saveAsTable(table))
