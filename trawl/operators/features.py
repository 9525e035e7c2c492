"""Feature transformations written as column expressions.

Where the transformation has fixed parameters (split points, weights, degrees) the
expression is built once and runs inside whole-stage code generation, with no model
object and no Python in the data path.
"""

from __future__ import annotations

import math
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_expr(value: Column, splits: Sequence[float]) -> Column:
    """Bucket number of ``value`` for ``splits``: ``[s_b, s_b+1)``, the last bucket closed.

    Null stays null; values outside the splits are null as well.
    """
    splits = [float(s) for s in splits]
    if len(splits) < 3 or any(b <= a for a, b in zip(splits, splits[1:])):
        raise ValueError("splits must be strictly increasing with at least three points")
    v = value.cast("double")
    expr = None
    n = len(splits) - 1
    for b in range(n):
        lo, hi = splits[b], splits[b + 1]
        cond = (v >= _lit(lo)) & ((v < _lit(hi)) if b < n - 1 else (v <= _lit(hi)))
        expr = F.when(cond, F.lit(float(b))) if expr is None else expr.when(cond, F.lit(float(b)))
    return expr


def _lit(x: float) -> Column:
    if math.isinf(x):
        return F.lit(float("inf") if x > 0 else float("-inf"))
    return F.lit(x)


def bucketize_columns(df: DataFrame, spec: Mapping[str, tuple[str, Sequence[float]]]) -> DataFrame:
    """Bucket several columns at once: ``{input: (output, splits)}``."""
    return df.withColumns({out: bucket_expr(F.col(c), splits) for c, (out, splits) in spec.items()})


def vector_scalings(df: DataFrame, col: str, n: int) -> DataFrame:
    """Add ``standard`` (divided by the sample standard deviation, not centred; 0 where it is
    0), ``minmax`` (to [0, 1]; 0.5 for a constant dimension) and ``maxabs`` (divided by the
    largest magnitude; 0 where it is 0) versions of an ``array<double>`` column of size ``n``.

    The per-dimension statistics are one aggregation; its single row is broadcast.
    """
    x = lambda i: F.col(col)[i]
    aggs = []
    for i in range(n):
        aggs += [F.stddev_samp(x(i)).alias(f"__sd{i}"), F.min(x(i)).alias(f"__lo{i}"),
                 F.max(x(i)).alias(f"__hi{i}"), F.max(F.abs(x(i))).alias(f"__ma{i}")]
    st = df.agg(*aggs)
    out = df.crossJoin(F.broadcast(st))  # one row
    sd, lo, hi, ma = (lambda i: F.col(f"__sd{i}")), (lambda i: F.col(f"__lo{i}")), \
        (lambda i: F.col(f"__hi{i}")), (lambda i: F.col(f"__ma{i}"))
    standard = F.array(*[F.when(sd(i) == 0, 0.0).otherwise(x(i) / sd(i)) for i in range(n)])
    minmax = F.array(*[F.when(hi(i) == lo(i), 0.5).otherwise((x(i) - lo(i)) / (hi(i) - lo(i))) for i in range(n)])
    maxabs = F.array(*[F.when(ma(i) == 0, 0.0).otherwise(x(i) / ma(i)) for i in range(n)])
    return out.select(*df.columns, standard.alias("standard"), minmax.alias("minmax"), maxabs.alias("maxabs"))


def quantile_buckets(df: DataFrame, col: str, buckets: int, relative_error: float = 0.0005,
                     out: str = "bucket") -> DataFrame:
    """Equal-frequency buckets: split points are approximate quantiles (one pass), then
    values are bucketed as by :func:`bucket_expr` (repeated split points merge)."""
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.agg(F.array_distinct(F.percentile_approx(F.col(col).cast("double"), probs,
                                                     int(1 / relative_error))).alias("__q"))
    x = F.col(col).cast("double")
    bucket = F.size(F.filter("__q", lambda s: s <= x)).cast("double")
    return df.crossJoin(F.broadcast(qs)).withColumn(out, F.when(x.isNull(), None).otherwise(bucket)).drop("__q")


def impute(df: DataFrame, col: str, strategy: str = "mean", missing: float | None = None,
           out: str | None = None) -> DataFrame:
    """Fill missing values with the mean or the lower median of the known values.

    Without a marker, null and NaN are missing. With a ``missing`` marker, null and the
    marker are replaced while NaN is kept as it is; statistics never include null, NaN or
    the marker. One aggregation, broadcast as one row.
    """
    x = F.col(col).cast("double")
    if missing is None:
        is_missing = x.isNull() | F.isnan(x)
        known = df.where(~is_missing)
    else:
        is_missing = x.isNull() | (x == F.lit(float(missing)))
        known = df.where(~is_missing & ~F.isnan(x))
    if strategy == "mean":
        fill = known.agg(F.avg(x).alias("__fill"))
    elif strategy == "median":
        fill = known.agg(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY CAST(`{col}` AS DOUBLE))")
                         .alias("__fill"))
    else:
        raise ValueError("strategy must be 'mean' or 'median'")
    return df.crossJoin(F.broadcast(fill)) \
        .withColumn(out or col + "_filled", F.when(is_missing, F.col("__fill")).otherwise(x)).drop("__fill")
