"""Distributed matrix operators.

Two layouts: row vectors ``(row_id, array<double>)`` and coordinate entries ``(i, j, value)``.
Products of a tall matrix with itself reduce to an aggregation (dense, few columns) or
a join on the shared index (sparse entries). Only the small ``n x n`` result of a
Gramian is ever brought to the driver, for an eigen-decomposition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.operators.encoding import number_values


def coordinate_entries(df: DataFrame, i: str, j: str, value: Column) -> DataFrame:
    """Entries ``(i, j, value)`` with the matrix shape (greatest index plus one) on every row."""
    e = df.select(F.col(i).alias("i"), F.col(j).alias("j"), value.cast("double").alias("value"))
    shape = e.agg((F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols"))
    return e.crossJoin(F.broadcast(shape))  # one row


def block_grid(entries: DataFrame, rows_per_block: int, cols_per_block: int) -> DataFrame:
    """Non-empty blocks of an entry matrix: ``(block_i, block_j, nnz, value_sum)``."""
    return entries.groupBy((F.col("i") / rows_per_block).cast("long").alias("block_i"),
                           (F.col("j") / cols_per_block).cast("long").alias("block_j")) \
        .agg(F.count(F.lit(1)).alias("nnz"), F.sum("value").alias("value_sum"))


def validate_blocks(blocks: DataFrame, n_rows: int, n_cols: int, rows_per_block: int, cols_per_block: int) -> None:
    """Raise if a block lies outside the matrix shape or holds more entries than it can."""
    max_bi = (n_rows - 1) // rows_per_block
    max_bj = (n_cols - 1) // cols_per_block
    bad = blocks.where((F.col("block_i") < 0) | (F.col("block_j") < 0) | (F.col("block_i") > max_bi)
                       | (F.col("block_j") > max_bj) | (F.col("nnz") > rows_per_block * cols_per_block)).limit(1)
    if bad.count():
        raise ValueError("block matrix has a block outside its shape or over capacity")


def transpose_times_self(entries: DataFrame) -> DataFrame:
    """``AᵀA`` of a sparse entry matrix: join entries sharing a row index, sum products per (j, k).

    The join pairs the entries of each row ``i``; its cost is the sum over rows of the
    squared row length, the same work as the product itself.
    """
    a = entries.select(F.col("i"), F.col("j"), F.col("value").alias("va"))
    b = entries.select(F.col("i"), F.col("j").alias("k"), F.col("value").alias("vb"))
    return a.join(b, "i").groupBy("j", "k").agg(F.sum(F.col("va") * F.col("vb")).alias("value"))


def gramian(df: DataFrame, vec: str, n: int) -> np.ndarray:
    """``AᵀA`` of a dense row matrix with ``n`` columns, from one aggregation (n(n+1)/2 sums)."""
    x = F.col(vec)
    aggs = [F.sum(x[a] * x[b]).alias(f"g{a}_{b}") for a in range(n) for b in range(a, n)]
    row = df.agg(*aggs).first()
    g = np.zeros((n, n))
    for a in range(n):
        for b in range(a, n):
            v = row[f"g{a}_{b}"] or 0.0
            g[a, b] = g[b, a] = v
    return g


def covariance(df: DataFrame, vec: str, n: int) -> np.ndarray:
    """Sample covariance of a dense row matrix, from one aggregation."""
    x = F.col(vec)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x[a]).alias(f"s{a}") for a in range(n)]
    aggs += [F.sum(x[a] * x[b]).alias(f"g{a}_{b}") for a in range(n) for b in range(a, n)]
    row = df.agg(*aggs).first()
    m = row["n"]
    s = np.array([row[f"s{a}"] or 0.0 for a in range(n)])
    c = np.zeros((n, n))
    for a in range(n):
        for b in range(a, n):
            v = ((row[f"g{a}_{b}"] or 0.0) - s[a] * s[b] / m) / (m - 1)
            c[a, b] = c[b, a] = v
    return c


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry is positive."""
    out = vectors.copy()
    for c in range(out.shape[1]):
        idx = int(np.argmax(np.abs(out[:, c])))
        if out[idx, c] < 0:
            out[:, c] = -out[:, c]
    return out


def top_eigen(sym: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top ``k`` eigenvalues (descending) and unit eigenvectors (columns, sign-fixed)."""
    vals, vecs = np.linalg.eigh(sym)
    order = np.argsort(vals)[::-1][:k]
    return vals[order], sign_fixed(vecs[:, order])


def truncated_svd(df: DataFrame, vec: str, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top ``k`` singular values and right singular vectors of a tall dense row matrix."""
    vals, vecs = top_eigen(gramian(df, vec, n), k)
    return np.sqrt(np.clip(vals, 0.0, None)), vecs


def project(vec: Column, basis: np.ndarray) -> Column:
    """Row vector times a small local matrix (columns of ``basis``), as a literal expression."""
    cols = []
    for c in range(basis.shape[1]):
        terms = [vec[r] * F.lit(float(basis[r, c])) for r in range(basis.shape[0])]
        expr = terms[0]
        for t in terms[1:]:
            expr = expr + t
        cols.append(expr)
    return F.array(*cols)


def row_matrix_shape(df: DataFrame, vec: str, index: str | None = None) -> DataFrame:
    """Shape of a row matrix: rows are ``max(index) + 1`` for an indexed matrix, else the count."""
    rows = (F.max(index) + 1) if index else F.count(F.lit(1))
    return df.agg(rows.cast("long").alias("n_rows"), F.max(F.size(vec)).cast("long").alias("n_cols"))


def row_entries(df: DataFrame, vec: str, index: str) -> DataFrame:
    """Entries ``(i, j, value)`` of a row matrix."""
    return df.select(F.col(index).alias("i"), F.posexplode(vec).alias("j", "value"))


def rows_from_entries(entries: DataFrame, n_cols: int) -> DataFrame:
    """Dense rows ``(i, array)`` of an entry matrix; missing entries are 0."""
    per = entries.groupBy("i").agg(F.map_from_entries(F.collect_list(F.struct("j", "value"))).alias("m"))
    return per.select("i", F.transform(F.sequence(F.lit(0), F.lit(n_cols - 1)),
                                       lambda j: F.coalesce(F.col("m")[j], F.lit(0.0))).alias("x"))


def without_gaps(entries: DataFrame) -> tuple[DataFrame, tuple[int, int], DataFrame]:
    """Entries whose rows and columns are numbered without gaps, their shape, and ``j, at``: each column's new number.

    Block matrices count their blocks in ints, which ids of any size would exceed. The order of rows
    and columns stays.
    """
    rows, cols = number_values(entries, "i", "row").persist(), number_values(entries, "j", "at").persist()
    dense = entries.join(rows, "i").join(cols, "j").select(F.col("row").alias("i"), F.col("at").alias("j"), "value")
    return dense, (rows.count(), cols.count()), cols


def original_columns(product: DataFrame, cols: DataFrame) -> DataFrame:
    """A product ``(i, j, ...)`` of columns with the column numbers from before ``without_gaps``."""
    for side in ("i", "j"):
        held = cols.select(F.col("at").alias(side), F.col("j").cast("long").alias("__old"))
        product = product.join(held, side).withColumn(side, F.col("__old")).drop("__old")
    return product


def block_gram(entries: DataFrame, n_rows: int, n_cols: int, block_size: int) -> DataFrame:
    """``AᵀA`` of an entry matrix ``(i, j, value)`` with Spark's distributed block matrices.

    Returns the product's entries ``(i, j, value)`` as a DataFrame (blocks that are
    stored dense also yield their zero entries). The rows are split too: each part of them is
    multiplied in tasks of its own, and the partial products are summed per block.
    """
    from pyspark.mllib.common import callMLlibFunc
    from pyspark.mllib.linalg.distributed import CoordinateMatrix
    java_matrix = callMLlibFunc("createCoordinateMatrix", entries.select("i", "j", "value"), n_rows, n_cols)
    a = CoordinateMatrix(java_matrix).toBlockMatrix(block_size, block_size)
    tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(-(-n_rows // block_size), tasks))
    product = a.transpose()._java_matrix_wrapper._java_model.multiply(a._java_matrix_wrapper._java_model, parts)
    return callMLlibFunc("getMatrixEntries", product.toCoordinateMatrix())
