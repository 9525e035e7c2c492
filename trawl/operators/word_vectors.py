"""Word vectors learned with the vocabulary spread over tasks, so that it may be of any size.

The method is skip-gram with negative sampling: a word's vector moves towards what stands for the words
around it and away from what stands for random others. Each batch of documents starts from the same
vectors and learns those of its own words; a word's vectors are then averaged over the batches,
weighted by how often each holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5
NEGATIVES = 5
RATE = 0.3
# Words that are read between two updates of the vectors.
STEP = 1 << 10
# Vectors are whole multiples of 1 / UNIT, so that their sums don't depend on the order of rows.
UNIT = 1 << 24


def starting_vectors(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Small random vectors that depend only on the word and the seed."""
    hashes = [pd.util.hash_array(words, hash_key=f"{seed % 10**8:08d}{k:08d}", categorize=False) for k in range(size)]
    return ((np.stack(hashes, 1) >> np.uint64(11)) / float(1 << 53) - 0.5) / size


def near_pairs(docs: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words and of their neighbours in the same document, up to a random distance for each word."""
    reach = rng.integers(1, WINDOW + 1, len(docs))
    words, others = [], []
    for distance in range(1, WINDOW + 1):
        left = np.flatnonzero(docs[distance:] == docs[:-distance])
        for word, other in ((left, left + distance), (left + distance, left)):
            near = reach[word] >= distance
            words.append(word[near])
            others.append(other[near])
    return np.concatenate(words), np.concatenate(others)


def learn(ids: np.ndarray, docs: np.ndarray, vectors: np.ndarray, seed: int) -> np.ndarray:
    """``vectors`` after one pass over the words ``ids`` of the documents ``docs``, with step sizes as in Adagrad."""
    rng = np.random.default_rng(seed)
    tables = vectors.T.copy(), np.zeros(vectors.T.shape)  # of the words, and of what stands for them as neighbours
    squares = tuple(np.full_like(table, 1e-8) for table in tables)
    for low in range(0, len(ids), STEP):
        part = ids[low:low + STEP]
        held, at = np.unique(np.concatenate([part, ids[rng.integers(0, len(ids), STEP)]]), return_inverse=True)
        word, near = near_pairs(docs[low:low + STEP], rng)
        far = len(part) + rng.integers(0, STEP, NEGATIVES * len(word))
        sides = at[np.tile(word, NEGATIVES + 1)], at[np.concatenate([near, far])]
        ends = tuple(table[:, held].take(side, 1) for table, side in zip(tables, sides, strict=True))
        error = (np.arange(len(sides[0])) < len(word)) - 1 / (1 + np.exp(-(ends[0] * ends[1]).sum(0)))
        for table, square, side, other in zip(tables, squares, sides, reversed(ends), strict=True):
            slope = np.stack([np.bincount(side, error * values, len(held)) for values in other])
            square[:, held] += slope * slope
            table[:, held] += RATE * slope / np.sqrt(square[:, held])
    return tables[0].T


def word_vectors(docs: DataFrame, size: int, min_count: int, seed: int) -> DataFrame:
    """``word, vector`` for each word that the arrays ``tokens`` hold at least ``min_count`` times."""
    sums = [f"sum_{k}" for k in range(size)]

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(0)
            found = tokens.flatten().dictionary_encode()
            if len(found):
                ids = found.indices.to_numpy()
                of = np.repeat(np.arange(len(tokens)), tokens.value_lengths().to_numpy())
                start = starting_vectors(found.dictionary.to_numpy(zero_copy_only=False), size, seed)
                times = np.bincount(ids, minlength=len(start))
                totals = np.rint(learn(ids, of, start, seed) * UNIT).astype(np.int64) * times[:, None]
                yield pa.RecordBatch.from_arrays([found.dictionary, pa.array(times), *map(pa.array, totals.T.copy())],
                                                 ["word", "times", *sums])

    parts = docs.select("tokens").mapInArrow(learned, "word string, times long, " + ", ".join(f"{s} long" for s in sums))
    words = parts.groupBy("word").agg(F.sum("times").alias("times"), *(F.sum(s).alias(s) for s in sums))
    return (words.where(F.col("times") >= min_count)
            .select("word", F.array(*(F.rint(F.col(s) / F.col("times")) / UNIT for s in sums)).alias("vector")))


def mean_vectors(docs: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """``docs`` (``row, doc_id, tokens``) as ``doc_id, vector``: the mean over all tokens, or zeros without any.

    ``row`` tells the rows apart. Words without a vector count as zeros.
    """
    words = docs.select("row", "doc_id", F.explode_outer("tokens").alias("word")).join(vectors, "word", "left")
    sums = [F.sum((F.col("vector")[k] * UNIT).cast("long")) for k in range(size)]
    means = F.array(*(F.coalesce(s / F.greatest(F.count("word"), F.lit(1)) / UNIT, F.lit(0.0)) for s in sums))
    return words.groupBy("row", "doc_id").agg(means.alias("vector")).select("doc_id", "vector")
