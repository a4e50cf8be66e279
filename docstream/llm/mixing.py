"""Mixing sources to target weights by Poisson replication of documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docstream.llm.names import unused_names

PART_RATE = 16.0
FEW_SOURCES = 100_000


def _uniform(seed: int, *keys: Column) -> Column:
    """A number in (0, 1) that depends on the keys alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)


def _poisson_below(uniform: Column, rate: Column) -> Column:
    """Invert the Poisson distribution: how often its running sum stays at or below ``uniform``.

    ``rate`` is at most PART_RATE, for which all but 1e-16 of the distribution
    lies below the number of terms taken.
    """
    terms = int(PART_RATE + 12 * math.sqrt(PART_RATE))
    start = F.struct(F.exp(-rate).alias("term"), F.exp(-rate).alias("total"), F.lit(0).alias("count"))
    step = lambda s, k: F.struct((s.term * rate / k).alias("term"), (s.total + s.term * rate / k).alias("total"),
                                 (s["count"] + (s.total <= uniform).cast("int")).alias("count"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(terms)), start, step, lambda s: s["count"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                     epochs: float = 1.0) -> DataFrame:
    """Mean number of copies per document of each source: source, characters, rate.

    ``weights`` gives each source's share of the mixed characters; sources it
    leaves out get none. Without it, shares are the sizes to the power
    ``flatten``, which lifts small sources. The mix holds ``epochs`` times the
    characters of all documents on average. A source without text keeps rate 1.
    """
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters"))
    if weights is None:
        weight = F.pow(F.col("characters").cast("double"), F.lit(flatten))
    else:
        weight = F.coalesce(*[F.when(F.col("source") == name, F.lit(float(w))) for name, w in weights.items()],
                            F.lit(0.0))
    everything = Window.partitionBy()  # one row per source
    share = F.try_divide(F.col("weight"), F.sum("weight").over(everything))
    rate = F.when(F.col("characters") == 0, F.lit(1.0)).otherwise(
        F.try_divide(share * F.sum("characters").over(everything) * epochs, F.col("characters")))
    return sizes.withColumn("weight", weight).select(
        "source", "characters", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat or drop documents so that sources reach their weights, in random order.

    Each document gets a Poisson number of copies with its source's rate, from a
    hash of its id and text: equal runs give equal mixes and no state is kept.
    Rates above PART_RATE are drawn in parts, whose sum has the same distribution.
    The order of the result is random over the whole table. All columns are
    kept, and ``copy`` (from 1) is added (a column of that name is replaced).
    A null source is a source of its own; an empty table gives no rows.
    """
    source, rate, copies, order = unused_names(docs, "_source", "_rate", "_copies", "_order")
    rates = repetition_rates(docs, weights, flatten, epochs).select(
        F.col("source").alias(source), F.col("rate").alias(rate))
    # A join by source would bring a large source's texts into one task; few rates go to the texts instead.
    if docs.select("source").distinct().limit(FEW_SOURCES + 1).count() <= FEW_SOURCES:
        rates = F.broadcast(rates)
    parts = F.greatest(F.lit(1), F.ceil(F.col(rate) / PART_RATE).cast("int"))
    key = [F.col("doc_id"), F.xxhash64("text")]
    drawn = F.aggregate(
        F.sequence(F.lit(1), parts), F.lit(0),
        lambda total, part: total + _poisson_below(_uniform(seed, *key, part), F.col(rate) / parts))
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col(source)))
    repeated = (joined.withColumn(copies, drawn).where(F.col(copies) > 0)
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(copies)))))
    shuffled = repeated.withColumn(order, F.xxhash64(F.lit(seed + 1), *key, F.col("copy")))
    return shuffled.repartitionByRange(order).sortWithinPartitions(order).drop(source, rate, copies, order)
