"""Runs of consecutive rows: sessions cut at gaps, periods of an unchanged value.

Rows are first put together within a chunk of a key (an hour, a day), so a busy key is spread
over tasks. The partial runs are summaries that can be merged: a small row for each chunk tells
whether its first run goes on from the chunk before, which numbers the runs of the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How the partial values of a run are merged.
MERGED_BY = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
PARTIAL = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}


def _runs_in_chunks(df: DataFrame, keys: list[str], order: Sequence[str], compared: Sequence[str],
                    breaks: Callable[[Column, Column], Column], chunk: Column) -> DataFrame:
    """Adds ``__run``, the number of each row's run within its key's chunk, ``__chunk`` and ``__here``."""
    here = F.struct(*compared)
    ordered = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    before = F.lag(here).over(ordered)
    rows = df.withColumn("__chunk", chunk).withColumn("__here", here).withColumn("__before", before)
    new = F.when(F.col("__before").isNull() | breaks(F.col("__before"), F.col("__here")), 1).otherwise(0)
    return rows.withColumn("__run", F.sum(new).over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("__before")


def _numbered(rows: DataFrame, partial: DataFrame, keys: list[str], breaks: Callable[[Column, Column], Column],
              number: str) -> DataFrame:
    """``rows`` with the ``number`` of their run within the whole key, given each chunk's ``partial`` runs."""
    edges = partial.groupBy(*keys, "__chunk").agg(F.max("__run").alias("runs"), F.min_by("__first", "__run").alias("first"),
                                                  F.max_by("__last", "__run").alias("last"))
    chunks = Window.partitionBy(*keys).orderBy("__chunk")
    earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.when(F.col("previous").isNotNull() & ~breaks(F.col("previous"), F.col("first")), 1).otherwise(0)
    shifts = (edges.withColumn("previous", F.lag("last").over(chunks)).withColumn("goes_on", goes_on)
              .select(*(F.col(k).alias(f"__of_{k}") for k in keys), F.col("__chunk").alias("__of_chunk"),
                      (F.coalesce(F.sum("runs").over(earlier), F.lit(0))
                       - F.sum("goes_on").over(chunks.rowsBetween(Window.unboundedPreceding, 0))).alias("__shift")))
    same = [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys] + [F.col("__chunk") == F.col("__of_chunk")]
    return rows.join(shifts, same).withColumn(number, F.col("__run") + F.col("__shift"))


def _edges(order: Sequence[str]) -> list[Column]:
    at = F.struct(*order)
    return [F.min_by("__here", at).alias("__first"), F.max_by("__here", at).alias("__last")]


def merge_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], compared: Sequence[str],
               breaks: Callable[[Column, Column], Column], chunk: Column, values: dict[str, tuple[str, str]],
               number: str = "seq") -> DataFrame:
    """One row per run: ``keys``, ``number`` (from 1 within a key) and ``values``.

    A key's rows are taken in ``order``; null keys equal each other. A run ends where
    ``breaks(previous, current)`` is true, given two consecutive rows' ``compared`` columns as
    structs. ``chunk`` must not fall as the order rises. ``values`` maps an output name to how a
    run's values are put together (count, sum, min or max) and the column they are in.
    """
    keys = list(keys)
    partial = (_runs_in_chunks(df, keys, order, compared, breaks, chunk).groupBy(*keys, "__chunk", "__run")
               .agg(*_edges(order), *(PARTIAL[how](column).alias(name) for name, (how, column) in values.items())))
    return (_numbered(partial, partial, keys, breaks, number).groupBy(*keys, number)
            .agg(*(MERGED_BY[how](name).alias(name) for name, (how, _) in values.items())))


def gap_run_numbers(df: DataFrame, keys: Sequence[str], clock: str, longest: int, chunk_width: int | None = None,
                    number: str = "seq") -> DataFrame:
    """``df`` with the ``number`` of the session that each row is in; sessions are those of ``gap_runs``."""
    def breaks(a: Column, b: Column) -> Column:
        return b[clock] - a[clock] > longest

    keys = list(keys)
    chunk = F.floor(F.col(clock) / F.lit(chunk_width or 60 * longest))
    rows = _runs_in_chunks(df, keys, [clock], [clock], breaks, chunk)
    partial = rows.groupBy(*keys, "__chunk", "__run").agg(*_edges([clock]))
    return _numbered(rows, partial, keys, breaks, number).select(*df.columns, number)


def gap_runs(df: DataFrame, keys: Sequence[str], clock: str, longest: int, values: dict[str, tuple[str, str]],
             chunk_width: int | None = None, number: str = "seq") -> DataFrame:
    """Sessions: runs of a key's rows in which each comes at most ``longest`` after the one before.

    ``clock`` is a whole number that ``longest`` is given in units of. Chunks are 60 times as long.
    """
    width = chunk_width or 60 * longest
    return merge_runs(df, keys, [clock], [clock], lambda a, b: b[clock] - a[clock] > longest,
                      F.floor(F.col(clock) / F.lit(width)), values, number)


def value_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, chunk: Column,
               values: dict[str, tuple[str, str]], number: str = "seq") -> DataFrame:
    """Periods in which ``value`` stays the same; nulls equal each other."""
    return merge_runs(df, keys, order, [value], lambda a, b: ~a[value].eqNullSafe(b[value]), chunk,
                      {value: ("max", value), **values}, number)
