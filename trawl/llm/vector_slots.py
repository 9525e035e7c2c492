"""Queries against all vectors, slot by slot.

Vectors are dealt over slots of bounded size and every query visits each slot once, so no
task holds more than one slot and one batch of queries. Each slot answers with its own best
``k``; the final ranking merges those short lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLOT = 32_768
FEWEST_SLOTS = 32
QUERIES_AT_ONCE = 64


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, allow_zero: bool) -> DataFrame:
    """``(id, vector)`` without ids or vectors that are null, vectors that are empty or hold a null
    or non-finite component and, unless allowed, all-zero vectors.

    An id on several rows keeps the smallest of its vectors, so repeated rows count once.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite))
    if not allow_zero:
        rows = rows.where(F.exists(vector, lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]


def search_slots(vectors: DataFrame, queries: DataFrame, build: Callable, k: int, score_type: str,
                 rows_per_slot: int = ROWS_PER_SLOT) -> DataFrame:
    """The ``k`` best vectors of every query: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``queries`` hold ``(id, vector)``. ``build(matrix, ids)`` returns a function
    that takes a query matrix, the queries' ids and ``k``, and returns the positions of the
    queries, the ids found and their scores. A query never finds its own id and meets only
    vectors of its own length.
    """
    slots = max(FEWEST_SLOTS, -(-vectors.count() // rows_per_slot))
    dims = F.size("vector").alias("dims")
    held = vectors.select(dims, F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int").alias("slot"),
                          F.lit(False).alias("asks"), "id", "vector")
    asking = queries.select(dims, F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
                            F.lit(True).alias("asks"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, find = None, [], None
        for batch in batches:
            key = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(key)], strict=True):
                if high == low:
                    continue
                run = batch.slice(low, high - low)
                if (slot := tuple(key[low, :2])) != at:
                    at, parts, find = slot, [], None
                ids, matrix = run.column("id").to_numpy(), as_matrix(run.column("vector"))
                if not key[low, 2]:
                    parts.append((ids, matrix))
                    continue
                if not parts:
                    continue
                if find is None:
                    find = build(np.concatenate([m for _, m in parts]), np.concatenate([i for i, _ in parts]))
                for q in range(0, len(ids), QUERIES_AT_ONCE):
                    asked = ids[q:q + QUERIES_AT_ONCE]
                    query, found, scores = find(matrix[q:q + QUERIES_AT_ONCE], asked, k)
                    keep = best_of(query, found, scores, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asked[query[keep]]), pa.array(found[keep]), pa.array(scores[keep])],
                        names=["query_id", "vec_id", "score"])

    found = (held.union(asking).repartition("dims", "slot").sortWithinPartitions("dims", "slot", "asks")
             .mapInArrow(search, f"query_id long, vec_id long, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
