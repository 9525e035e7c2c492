"""Approximate nearest neighbours by cosine, over randomly rotated one-bit codes.

Each vector is scaled to length one, turned by a fixed random rotation and kept as one sign bit
per dimension, with one correction scalar: the inner product of the vector and its code. A
query's inner product with the code, divided by that scalar, estimates the cosine without bias,
and the scalar also bounds the error. Vectors whose upper bound reaches the k-th best lower
bound are ranked again by their exact cosine.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.vector_slots import search_slots, usable_vectors

PAIRS_AT_ONCE = 50_000
# Width of the error bound in standard deviations of the estimate.
BOUND_WIDTH = 3.0


@functools.lru_cache(maxsize=4)
def rotation(dims: int, seed: int = 17) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    turned, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return turned * np.sign(np.diag(upper))


def rotated_codes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of each rotated unit vector, and its inner product with its own code."""
    turned = matrix / np.linalg.norm(matrix, axis=1, keepdims=True) @ rotation(matrix.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(matrix.shape[1])


def code_search(matrix: np.ndarray, ids: np.ndarray):
    """A searcher over one slot of vectors."""
    dims = matrix.shape[1]
    # Scaling by the largest component first keeps very large and very small vectors exact.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    bits, fit = rotated_codes(matrix)
    lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    error = BOUND_WIDTH * np.sqrt(np.maximum(0, 1 - fit ** 2)) / fit / np.sqrt(max(1, dims - 1)) + 1e-9

    def find(queries: np.ndarray, asked: np.ndarray, k: int):
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        turned = queries / norms[:, None] @ rotation(dims)
        ones = np.unpackbits(bits, axis=1, count=dims).astype(np.float32)
        signed = 2 * (turned.astype(np.float32) @ ones.T) - turned.sum(axis=1, keepdims=True)
        guess = signed / np.sqrt(dims) / fit
        own = asked[:, None] == ids
        low = np.where(own, -np.inf, guess - error)
        bar = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
        query, row = np.nonzero((guess + error >= bar[:, None]) & ~own)
        scores = np.empty(len(query))
        for at in range(0, len(query), PAIRS_AT_ONCE):
            q, r = query[at:at + PAIRS_AT_ONCE], row[at:at + PAIRS_AT_ONCE]
            scores[at:at + PAIRS_AT_ONCE] = np.einsum("ij,ij->i", queries[q], matrix[r]) / (norms[q] * lengths[r])
        return query, ids[row], scores

    return find


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors by cosine: ``query_id, rank, vec_id, score``.

    Scores are exact cosines of the original vectors; only the choice of what to score is
    approximate. Equal scores rank by the smaller id. A query with fewer than ``k`` other
    vectors gets all of them; empty tables give no rows. Vectors that are null, empty or zero,
    or hold a null or non-finite component, take no part, and repeated rows count once.
    Columns other than the two named are ignored.
    """
    return search_slots(usable_vectors(vectors, id_col, vector_col, allow_zero=False),
                        usable_vectors(queries, id_col, vector_col, allow_zero=False), code_search, k, "double")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings by cosine of every embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
