"""Extension points for callers' own logic: scalar, aggregate and table functions, and
iteration to a fixed point.

Built-in expressions are always preferred; these wrappers make sure that, when Python
is unavoidable, it runs Arrow-batched (``pandas_udf``) rather than row by row.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from trawl.session import checkpoint_root


def scalar_udf(fn: Callable[..., pd.Series], return_type) -> Callable[..., Column]:
    """A vectorised scalar function: ``fn`` receives and returns pandas Series (one per Arrow batch)."""
    return F.pandas_udf(fn, return_type)


def aggregate_udf(fn: Callable[..., object], return_type) -> Callable[..., Column]:
    """A grouped aggregate: ``fn`` receives a group's values as Series and returns one value.

    Spark cannot combine such aggregates map-side, so each group is assembled in one
    task; prefer built-in aggregates, or keyed state on streams.
    """
    return F.pandas_udf(fn, return_type)


def token_count() -> Callable[..., Column]:
    """Example scalar UDF: number of tokens in an array column (the built-in is ``size``)."""
    def count(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda t: 0 if t is None else len(t)).astype("int32")
    return scalar_udf(count, "int")


def replace_when(value: Column, test: Column, replacement: Column) -> Column:
    """Three-argument conditional replacement, as a built-in expression."""
    return F.when(test, replacement).otherwise(value)


@udtf(returnType="n: int, piece: string")
class RepeatedPrefixes:
    """One row per length 1..n of a repeated character: 'a', 'aa', ... (a table function)."""

    def eval(self, n: int, ch: str = "a"):
        for i in range(1, (n or 0) + 1):
            yield n, ch * i


def repeated_prefixes(df: DataFrame, n: str, ch: str = "a") -> DataFrame:
    """The same rows as :class:`RepeatedPrefixes`, natively: ``explode(sequence())`` and ``repeat``."""
    return df.select(F.col(n), F.explode(F.sequence(F.lit(1), F.col(n))).alias("__i")) \
        .select(F.col(n).alias("n"), F.expr(f"repeat('{ch}', __i)").alias("piece"))


def iterate_until(df: DataFrame, step: Callable[[DataFrame], DataFrame], keep_going: Column,
                  max_rounds: int = 1000, checkpoint_every: int = 10, together: bool = False) -> DataFrame:
    """Apply ``step`` at least once; rows passing ``keep_going`` are fed back, the rest are emitted.

    With ``together``, all rows are fed back as long as any of them passes ``keep_going``, for steps
    in which rows depend on each other; all are emitted at the end, and each round is checkpointed.

    Stops when no row is fed back; rows left after ``max_rounds`` are an error. Lineage is cut every
    ``checkpoint_every`` rounds with a reliable checkpoint in the shared checkpoint folder,
    so a lost executor never forces a replay from the first round.
    """
    checkpoint_root(df.sparkSession)
    done = None
    current = df
    for i in range(max_rounds):
        current = step(current)
        if together:
            current = current.checkpoint(eager=True)
            if current.where(keep_going).isEmpty():
                return current
            continue
        emitted = current.where(~keep_going)
        done = emitted if done is None else done.unionByName(emitted)
        current = current.where(keep_going)
        if (i + 1) % checkpoint_every == 0:
            current = current.checkpoint(eager=True)
            done = done.checkpoint(eager=True)
        if current.isEmpty():
            return done
    raise RuntimeError(f"rows are left after {max_rounds} rounds")
