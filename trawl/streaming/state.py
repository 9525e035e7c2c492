"""Keyed-state stream operators built on ``applyInPandasWithState``.

Each operator keeps a small fixed-size state per key and processes one key's rows of a
micro-batch as numpy arrays. The rows of a key within a batch are sorted by the
operator's order first, since the engine promises no order; the amount of a key's data
in one call is bounded by the micro-batch size (``maxFilesPerTrigger`` or
``maxOffsetsPerTrigger``), not by the stream.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def group_means(values: np.ndarray, pending_count: int, pending_sum: float, n: int
                ) -> tuple[np.ndarray, int, float]:
    """Means of consecutive groups of ``n`` values, continuing a pending partial group.

    Returns the completed groups' means and the new pending (count, sum).
    """
    k = pending_count + len(values)
    full = k // n
    idx = (np.arange(len(values)) + pending_count) // n
    sums = np.bincount(idx, weights=values.astype("float64"), minlength=full + 1)
    sums[0] += pending_sum
    means = sums[:full] / n
    rest_count = k - full * n
    rest_sum = float(sums[full]) if rest_count else 0.0
    return means, rest_count, rest_sum


def count_average(df: DataFrame, key: str, value: str, order: list[str], n: int = 2) -> DataFrame:
    """After every ``n`` values of a key (in ``order``), emit their mean and reset.

    Output ``(key, seq, average)``; an unfinished group stays in state and emits nothing.
    """
    key_type = df.schema[key].dataType.simpleString()

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks)).sort_values(order, kind="mergesort")
        count, total, seq = state.get if state.exists else (0, 0.0, 0)
        means, count, total = group_means(pdf[value].to_numpy(), int(count), float(total), n)
        seqs = np.arange(seq + 1, seq + 1 + len(means), dtype="int64")
        state.update((int(count), float(total), int(seq + len(means))))
        yield pd.DataFrame({key: [k[0]] * len(means), "seq": seqs, "average": means})

    return df.groupBy(key).applyInPandasWithState(
        step, f"{key} {key_type}, seq long, average double", "count long, total double, seq long",
        "append", GroupStateTimeout.NoTimeout)


def burst_positions(times_us: np.ndarray, last_us: int | None, last_count: int, ttl_us: int) -> np.ndarray:
    """Position of each event in its burst: +1 when within ``ttl_us`` of the previous event, else 1."""
    prev = np.empty_like(times_us)
    prev[1:] = times_us[:-1]
    if len(times_us):
        prev[0] = last_us if last_us is not None else times_us[0] - ttl_us - 1
    new = (times_us - prev) > ttl_us
    pos = np.arange(len(times_us))
    start = np.maximum.accumulate(np.where(new, pos, 0))
    counts = pos - start + 1
    if len(times_us) and not new[0]:
        continuing = start == 0
        counts = np.where(continuing, counts + last_count, counts)
    return counts.astype("int64")


def ttl_counts(df: DataFrame, key: str, clock: str, order: list[str], ttl_seconds: float,
               keep: list[str], idle_ms: int = 3_600_000) -> DataFrame:
    """Per-key counter that expires ``ttl_seconds`` after its last update, on the ``clock`` column.

    Each row gets its position in the key's current burst. State holds the latest clock value
    and the count, two numbers per key, and is freed once the key has had no rows for ``idle_ms`` of
    processing time. That needs no watermark, so no late row is dropped; it joins the burst that is
    current, or starts one if the state is gone. ``idle_ms`` has to exceed ``ttl_seconds`` and the pause
    between batches.
    """
    if idle_ms < ttl_seconds * 1000:
        raise ValueError("state would be freed before its counter expires")
    ttl_us = int(round(ttl_seconds * 1_000_000))
    fields = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in keep)
    data = df.withColumn("__us", F.unix_micros(F.col(clock)))

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(chunks)).sort_values(order, kind="mergesort")
        times = pdf["__us"].to_numpy(dtype="int64")
        last_us, last_count = state.get if state.exists else (None, 0)
        counts = burst_positions(times, last_us, int(last_count), ttl_us)
        state.update((max(int(times[-1]), last_us or 0), int(counts[-1])))
        state.setTimeoutDuration(idle_ms)
        out = pdf[keep].copy()
        out["count"] = counts
        yield out

    return data.groupBy(key).applyInPandasWithState(
        step, f"{fields}, count long", "last_us long, count long", "append", GroupStateTimeout.ProcessingTimeTimeout)
