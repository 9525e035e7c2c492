"""Window operators.

Per-key windows put a whole key into one task, which a hot key (a gateway MAC, a bot
account) can overload. The operators here therefore window inside bounded chunks of
a key (a time bucket or a day) and carry what crosses a chunk boundary through a small
per-chunk aggregate, so the largest task is bounded by one chunk of one key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.functions.fields import floor_div


def _asc(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def total_before(df: DataFrame, group: str, order: Sequence[Column], amount: str, out: str,
                 kept: list[DataFrame] | None = None) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows of the same ``group`` that come before in ``order``.

    ``order`` must tell a group's rows apart, and ``group`` must not be null. Rows are dealt to
    tasks by ranges of that order; each range sums its own rows and adds what the ranges before it
    hold, so a group of any size is spread over tasks. The totals sent to every task number one
    per range and group. The dealt rows are kept in storage, as both sums refer to the same ranges; a
    caller that wants to release them gets them in ``kept``.
    """
    dealt = df.repartitionByRange(group, *order).withColumn("__range", F.spark_partition_id()).persist()
    if kept is not None:
        kept.append(dealt)
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (dealt.groupBy(group, "__range").agg(F.sum(amount).alias("__total"))
              .select(group, "__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before")))
    own = Window.partitionBy(group, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("__own", F.coalesce(F.sum(amount).over(own), F.lit(0)))
            .join(F.broadcast(totals), [group, "__range"])
            .withColumn(out, F.col("__own") + F.col("__before")).drop("__own", "__before", "__range"))


def interval_since_previous(df: DataFrame, keys: Sequence[str], ts: str,
                            tie_order: Sequence[str] = (), out: str = "interval") -> DataFrame:
    """Gap since the previous row of the same group, ordered by ``ts`` then ``tie_order``.

    A group's first row gets the mean of the group's other gaps, which telescopes to
    ``(max(ts) - min(ts)) / (n - 1)``, or 0 for a one-row group. One window spec, so the
    plan has a single exchange on ``keys`` and a single sort.
    """
    order = _asc([ts, *tie_order])
    w = Window.partitionBy(*keys).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.count(F.lit(1)).over(whole)
    first_fill = F.when(n > 1, (F.max(ts).over(whole) - F.min(ts).over(whole)) / (n - 1)).otherwise(F.lit(0.0))
    gap = (F.col(ts) - F.lag(ts, 1).over(w)).cast("double")
    return df.withColumn(out, F.coalesce(gap, first_fill.cast("double")))


def previous_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                    chunk: Column, out: str = "previous") -> DataFrame:
    """``value`` of the previous row of the same key (null for the first row).

    Null keys form one group. Rows are windowed within ``(keys, chunk)``; the previous
    value of a chunk's first row is the last value of the key's preceding non-empty
    chunk, taken from a per-chunk aggregate whose size is the number of chunks.
    """
    key_cols = list(keys)
    data = df.withColumn("__chunk", chunk)
    w = Window.partitionBy(*key_cols, "__chunk").orderBy(*_asc(order))
    data = data.withColumn("__prev", F.lag(value, 1).over(w))
    sort_key = F.struct(*[F.col(c) for c in order])
    last = (data.groupBy(*key_cols, "__chunk")
            .agg(F.max_by(F.col(value), sort_key).alias("__last")))
    wc = Window.partitionBy(*key_cols).orderBy("__chunk")
    carry = last.select(*[F.col(k).alias("__r_" + k) for k in key_cols], F.col("__chunk").alias("__r_chunk"),
                        F.lag("__last", 1).over(wc).alias("__carry"))
    cond = [F.col(k).eqNullSafe(F.col("__r_" + k)) for k in key_cols] + [F.col("__chunk") == F.col("__r_chunk")]
    joined = data.join(carry, cond, "left").select(*data.columns, "__carry")
    return (joined.withColumn(out, F.coalesce(F.col("__prev"), F.col("__carry")))
            .drop("__prev", "__carry", "__chunk"))


def lag_gap(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, chunk: Column,
            default: int | None = None, out: str = "gap") -> DataFrame:
    """Add the previous value of ``col`` in the key, ``prev_<col>``, and the difference from it.

    A key's first row takes ``default`` as the value before. ``chunk`` is as in :func:`previous_in_key`.
    """
    before = previous_in_key(df, keys, order, col, chunk, out=f"prev_{col}")
    if default is not None:
        before = before.withColumn(f"prev_{col}", F.coalesce(f"prev_{col}", F.lit(default)))
    return before.withColumn(out, F.col(col) - F.col(f"prev_{col}"))


def moving_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
               chunk: Column, out: str = "moving_sum") -> DataFrame:
    """Sum of a row's ``col`` and the previous row's in the same key (the row alone when first)."""
    prev = previous_in_key(df, keys, order, col, chunk, out="__p")
    return prev.withColumn(out, F.col(col).cast("long") + F.coalesce(F.col("__p").cast("long"), F.lit(0))).drop("__p")


def sequence_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                    out: str = "seq") -> DataFrame:
    """1-based position of each row in its key by ``order``.

    ``chunk`` must be non-decreasing in ``order`` (for instance the day of the ordering
    time). Positions are numbered inside each chunk and shifted by the row counts of the
    key's earlier chunks.
    """
    key_cols = list(keys)
    data = df.withColumn("__chunk", chunk)
    w = Window.partitionBy(*key_cols, "__chunk").orderBy(*_asc(order))
    data = data.withColumn("__rn", F.row_number().over(w))
    counts = data.groupBy(*key_cols, "__chunk").agg(F.count(F.lit(1)).alias("__n"))
    wc = Window.partitionBy(*key_cols).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias("__r_" + k) for k in key_cols], F.col("__chunk").alias("__r_chunk"),
                            F.coalesce(F.sum("__n").over(wc), F.lit(0)).alias("__off"))
    cond = [F.col(k).eqNullSafe(F.col("__r_" + k)) for k in key_cols] + [F.col("__chunk") == F.col("__r_chunk")]
    joined = data.join(offsets, cond, "inner").select(*data.columns, "__off")
    return joined.withColumn(out, (F.col("__rn") + F.col("__off")).cast("long")).drop("__rn", "__off", "__chunk")


def mean_of_smaller(df: DataFrame, keys: Sequence[str], col: str, out: str = "mean_smaller") -> DataFrame:
    """Mean of the values in the key strictly smaller than the row's value (ties excluded).

    Computed from per-(key, value) counts and sums, which map-side combine shrinks to the
    number of distinct values, then a running sum over those values and a join back. A
    row with a null value gets null and counts for nobody.
    """
    key_cols = list(keys)
    stats = (df.where(F.col(col).isNotNull())
             .groupBy(*key_cols, col)
             .agg(F.count(F.lit(1)).alias("__n"), F.sum(F.col(col).cast("double")).alias("__s")))
    w = Window.partitionBy(*key_cols).orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    below = stats.select(*[F.col(k).alias("__r_" + k) for k in key_cols], F.col(col).alias("__r_v"),
                         (F.sum("__s").over(w) / F.sum("__n").over(w)).alias(out))
    cond = [F.col(k).eqNullSafe(F.col("__r_" + k)) for k in key_cols] + [F.col(col) == F.col("__r_v")]
    return df.join(below, cond, "left").select(*df.columns, out)


def trailing_count(df: DataFrame, keys: Sequence[str], ts: str, span: int,
                   chunk_width: int | None = None, out: str = "recent") -> DataFrame:
    """Rows of the same key whose ``ts`` lies in ``[ts - span, ts]``, the row itself included.

    ``ts`` is an integer. Rows are windowed per (key, chunk of ``chunk_width``); rows in the
    last ``span`` of a chunk are also copied into the next chunk as context, so every
    frame is complete inside one chunk. The copies are counted but not emitted.
    """
    width = int(chunk_width or span * 60)
    if width < span:
        raise ValueError("chunk_width must be at least span")
    key_cols = list(keys)
    base = df.withColumn("__chunk", floor_div(F.col(ts), width)).withColumn("__own", F.lit(True))
    boundary = (base.where(F.col(ts) >= (F.col("__chunk") + 1) * width - span)
                .withColumn("__chunk", F.col("__chunk") + 1).withColumn("__own", F.lit(False)))
    both = base.unionByName(boundary)
    w = Window.partitionBy(*key_cols, "__chunk").orderBy(F.col(ts)).rangeBetween(-span, 0)
    counted = both.withColumn(out, F.count(F.lit(1)).over(w))
    return counted.where("__own").drop("__chunk", "__own")


def running_total(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str) -> DataFrame:
    """Cumulative sum of ``col`` over ``order`` within the key (for already aggregated rows)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(col).over(w))


def occurrence_number(df: DataFrame, cols: Sequence[str], out: str = "occurrence") -> DataFrame:
    """Number equal rows (equal on ``cols``) 1, 2, ... k.

    Equal rows are interchangeable, so only the set of numbers per value matters. They
    are numbered per (value, input split) and shifted by the counts of the value's earlier
    splits, so a value repeated in a third of all rows is still spread over the input's
    tasks. Apply it directly to a scanned input, whose split numbers are stable.
    """
    data = df.withColumn("__split", F.spark_partition_id())
    return sequence_number(data, list(cols), ["__split"], chunk=F.col("__split"), out=out).drop("__split")
