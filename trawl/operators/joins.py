"""Join operators Spark has no single primitive for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawl.functions.fields import floor_div


def range_join(points: DataFrame, ranges: DataFrame, t: str, start: str, end: str,
               bin_width: int, broadcast_ranges: bool = False) -> DataFrame:
    """Pair each point with every range where ``start < t < end`` (both bounds strict).

    ``t``, ``start`` and ``end`` are integers (for example epoch microseconds). Each range
    is exploded into the ``bin_width`` bins it overlaps and joined to points on the bin,
    so the join is an equi-join rather than a nested loop; the strict test then removes
    near misses. Unmatched points are dropped. ``broadcast_ranges`` is for a range table
    whose size is bounded by construction.
    """
    r = ranges.withColumn("__bin", F.explode(F.sequence(floor_div(F.col(start), bin_width),
                                                        floor_div(F.col(end), bin_width))))
    if broadcast_ranges:
        r = F.broadcast(r)
    p = points.withColumn("__bin", floor_div(F.col(t), bin_width))
    joined = p.join(r, "__bin").where((F.col(start) < F.col(t)) & (F.col(t) < F.col(end)))
    return joined.drop("__bin")


def running_sum_by_period(df: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Per (key, period) sum and the key's running total over periods.

    The self-join ``B.period <= A.period`` form is written as a cumulative window over the
    grouped rows. Null keys and periods are dropped, as the join form drops them.
    """
    per = (df.where(F.col(key).isNotNull() & F.col(period).isNotNull())
           .groupBy(key, period).agg(F.sum(value).alias("period_sum")))
    w = Window.partitionBy(key).orderBy(period).rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("running_sum", F.sum("period_sum").over(w))


def pair_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
              left_name: str = "left", right_name: str = "right", how: str = "inner") -> DataFrame:
    """Each match as a pair of whole records, like a typed ``joinWith``."""
    l = left.select(F.struct(*[F.col(c) for c in left.columns]).alias(left_name), F.col(left_on).alias("__lk"))
    r = right.select(F.struct(*[F.col(c) for c in right.columns]).alias(right_name), F.col(right_on).alias("__rk"))
    return l.join(r, F.col("__lk") == F.col("__rk"), how).select(left_name, right_name)


def bounded_cross_join(small: DataFrame, other: DataFrame) -> DataFrame:
    """Cartesian product where ``small`` has a size bounded by its domain (it is broadcast)."""
    return other.crossJoin(F.broadcast(small))


def as_of_join(rows: DataFrame, states: DataFrame, key: str, clock: str, value: str, chunk_width: int) -> DataFrame:
    """``rows`` with the ``value`` that its ``key`` had at the row's ``clock``, from the latest of ``states`` until then.

    ``states`` holds ``key, clock, value``; of several values at one time the least counts. A row is given
    null if its key had no value yet, or if its key or clock is null. Both clocks are whole numbers. Rows meet
    states within chunks of ``chunk_width``, and one small row for each chunk carries the value that the
    chunk starts with, so a busy key is spread over tasks.
    """
    known = (states.where(F.col(key).isNotNull() & F.col(clock).isNotNull() & F.col(value).isNotNull())
             .groupBy(key, clock).agg(F.min(value).alias("__state")))
    blank = rows.select(key, clock, F.lit(None).cast(states.schema[value].dataType).alias("__state"),
                        F.struct(*rows.columns).alias("__row"))
    both = (known.select(key, clock, "__state", F.lit(None).cast(blank.schema["__row"].dataType).alias("__row")).union(blank)
            .withColumn("__chunk", floor_div(F.col(clock), chunk_width)))
    chunks = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.where(F.col(key).isNotNull() & F.col("__chunk").isNotNull()).groupBy(key, "__chunk")
               .agg(F.max_by("__state", F.when(F.col("__state").isNotNull(), F.col(clock))).alias("__last"))
               .select(key, "__chunk", F.last("__last", ignorenulls=True).over(chunks).alias("__carried")))
    # By default a window takes in all rows of the same time, so states of a row's own time count.
    here = F.last("__state", ignorenulls=True).over(Window.partitionBy(key, "__chunk").orderBy(clock))
    found = both.withColumn("__here", here).where("__row is not null")
    return (found.join(carried, [key, "__chunk"], "left")
            .select("__row.*", F.coalesce("__here", "__carried").alias(value)))
