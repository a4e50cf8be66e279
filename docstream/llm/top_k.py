"""Exact top-k search: tiled matrix products, selection per tile, then merging."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LISTS_SCHEMA = "query_id long, vec_id long, score long, tile int"
QUERIES_AT_ONCE = 512
EXACT_DOUBLE = 2 ** 53


def integer_vectors(rows: DataFrame, vector: str, scale: int = 1024) -> DataFrame:
    """vec_id and vector with each component x as floor(scale * x).

    Rows whose id or vector is null, or whose vector holds null or non-finite
    components, are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.forall(vector, finite))
            .select(F.col("vec_id").cast("long"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def _matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length, by ascending id."""
    table = table.select(["vec_id", "vector"]).combine_chunks().sort_by("vec_id")
    ids = table.column("vec_id").to_numpy()
    lists = table.column("vector").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy()
    owner = np.repeat(lengths, lengths)
    return {int(n): (ids[lengths == n], values[owner == n].reshape(np.count_nonzero(lengths == n), n))
            for n in np.unique(lengths)}


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point only while every sum is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < EXACT_DOUBLE:
        return (a.astype("f8") @ b.astype("f8").T).astype("i8")
    return a @ b.T


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, tile_rows: int = 8192) -> DataFrame:
    """The ``k`` candidates with the highest inner product of each query.

    Both sides hold vec_id and an integer vector. Rows with the query's own id
    take no part, nor do vectors of another length than the query's. Ties go to
    the smaller vec_id. Repeated queries count once; repeated candidates each
    take a place. Queries and candidates are dealt over tiles of about
    ``tile_rows`` rows and one task multiplies one pair of tiles, so memory does
    not depend on the table. Returns query_id, rank (from 1), vec_id, score;
    fewer than ``k`` rows where there are fewer candidates.
    """
    queries = queries.dropDuplicates(["vec_id"])
    query_tiles = max(1, -(-queries.count() // tile_rows))
    tiles = max(1, -(-candidates.count() // tile_rows))
    tile_of = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", tile_of(query_tiles).alias("query_tile"), every(tiles).alias("tile"))
    # New aliases: both sides may come from one table, whose columns a cogroup would take for the same.
    right = (candidates.select(*[F.col(c).alias(c) for c in ("vec_id", "vector")])
             .select("*", tile_of(tiles).alias("tile"), every(query_tiles).alias("query_tile")))

    def select(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), "i8")]
        held_by_length = _matrices(held) if asked.num_rows and held.num_rows else {}
        for length, (query_ids, vectors) in (_matrices(asked) if held_by_length else {}).items():
            ids, matrix = held_by_length.get(length, (np.empty(0, "i8"), np.empty((0, length), "i8")))
            for a in range(0, len(query_ids), QUERIES_AT_ONCE):
                scores = _products(vectors[a:a + QUERIES_AT_ONCE], matrix)
                for query_id, row in zip(query_ids[a:a + QUERIES_AT_ONCE], scores):
                    others = np.flatnonzero(ids != query_id)
                    row = row[others]
                    if len(row) > k:  # all that tie with the k-th stay until sorted
                        keep = np.flatnonzero(row >= np.partition(row, -k)[-k])
                        others, row = others[keep], row[keep]
                    best = np.lexsort((ids[others], -row))[:k]
                    found.append(np.stack([np.full(len(best), query_id), ids[others[best]], row[best]]))
        columns = np.concatenate(found, axis=1)
        tile = held.column("tile")[0].as_py() if held.num_rows else 0
        return pa.table([*columns, pa.array([tile] * columns.shape[1], pa.int32())],
                        ["query_id", "vec_id", "score", "tile"])

    key = ["query_tile", "tile"]
    lists = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(select, LISTS_SCHEMA)
    # Lists meet in groups of tiles first, so no task gathers those of all tiles.
    merged = _best(lists, k, F.col("query_id"), F.floor(F.sqrt(F.col("tile").cast("double"))))
    return _best(merged, k, F.col("query_id")).select("query_id", "rank", "vec_id", "score")


def _best(lists: DataFrame, k: int, *key: Column) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
