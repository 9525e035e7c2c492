"""Exact top-k search by integer inner product, pruned by segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and its deviation. From
these alone follows a lower bound on the distance of two vectors, and so an upper bound on their
inner product. Bounds are taken from coarse to fine segments; what no bound rules out is scored
exactly, so the result is that of a full scan.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.vector_slots import search_slots, usable_vectors

SEGMENTS = (1, 4, 16)


def segment_statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Per segment, the mean times the root of the segment's length, and the norm of what is left.

    The inner product of two such rows is never below that of the vectors: within a segment the
    means multiply exactly, and the rest is at most the product of the two norms.
    """
    columns = []
    for part in np.array_split(matrix, min(segments, matrix.shape[1]), axis=1):
        mean = part.mean(axis=1)
        columns += [mean * np.sqrt(part.shape[1]), np.linalg.norm(part - mean[:, None], axis=1)]
    return np.column_stack(columns)


def segment_search(matrix: np.ndarray, ids: np.ndarray):
    """A searcher over one slot of vectors of whole numbers."""
    levels = [segment_statistics(matrix, s) for s in SEGMENTS]
    sizes = np.linalg.norm(matrix, axis=1)

    def find(queries: np.ndarray, asked: np.ndarray, k: int):
        own = asked[:, None] == ids
        alive, bar = ~own, np.full(len(queries), -np.inf)
        slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1)[:, None] * sizes)
        for s, held in zip(SEGMENTS, levels, strict=True):
            bound = np.where(alive, segment_statistics(queries, s) @ held.T + slack, -np.inf)
            if bound.shape[1] > k:
                likely = np.argpartition(bound, -k, axis=1)[:, -k:]
                exact = np.einsum("qd,qkd->qk", queries, matrix[likely])
                exact[np.take_along_axis(own, likely, axis=1)] = -np.inf
                bar = np.maximum(bar, exact.min(axis=1))
            alive &= bound >= bar[:, None]
        rows = np.flatnonzero(alive.any(axis=0))
        scores = queries @ matrix[rows].T
        query, column = np.nonzero(alive[:, rows] & (scores >= bar[:, None]))
        return query, ids[rows[column]], scores[query, column].astype(np.int64)

    return find


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, vec_id, score``.

    Components ``x`` are first turned into ``floor(scale * x)``, and scores are whole numbers.
    They are exact while a vector's squared length stays below 2^53. Equal scores rank by the
    smaller id. A query with fewer than ``k`` other vectors gets all of them; empty tables give no
    rows. Vectors that are null or empty, or hold a null or non-finite component, take no part;
    zero vectors do. Repeated rows count once, and columns other than the two named are ignored.
    """
    def whole(df: DataFrame) -> DataFrame:
        return (usable_vectors(df, id_col, vector_col, allow_zero=True)
                .select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector")))

    return search_slots(whole(vectors), whole(queries), segment_search, k, "long")


def embedding_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
