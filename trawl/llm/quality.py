"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled text. Text
compresses better with the dictionary of its own kind, so the difference of both sizes per byte
tells them apart. Logistic regression on that difference, and on how far the text compresses at
all, turns it into a probability.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 65_536
LEVEL = 3
LEAST_SAMPLE_BYTES = 8


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the weights of the regression; without dictionaries every text scores ``prior``."""

    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = ()
    prior: float = 1.0

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability, from 0 to 1, that each text is good."""
        if not self.weights:
            return np.full(len(texts), self.prior)
        return sigmoid(design(size_features(self.good, self.bad, texts)) @ np.array(self.weights))


@functools.lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=held, level=LEVEL, write_content_size=False)


def size_features(good: bytes, bad: bytes, texts: Sequence[str | None]) -> np.ndarray:
    """Per text, by how many bytes the bad dictionary does worse, and the size with the good one, both per byte.

    Texts are compressed in short blocks, so that a long one doesn't outgrow the dictionaries.
    """
    by_good, by_bad = compressor(good).compress, compressor(bad).compress
    rows = np.empty((len(texts), 2))
    for row, text in zip(rows, texts, strict=True):
        coded = (text or "").encode("utf-8", "surrogatepass")
        blocks = [coded[at:at + BLOCK_BYTES] for at in range(0, len(coded), BLOCK_BYTES)]
        small, large = sum(len(by_good(b)) for b in blocks), sum(len(by_bad(b)) for b in blocks)
        row[:] = (large - small) / (len(coded) + 20), small / (len(coded) + 20)
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def design(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def fit_weights(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method; ``counts`` says how many rows each row stands for."""
    rows = design(features)
    scale = np.append(1.0, rows[:, 1:].std(axis=0) + 1e-9)
    rows, weights, share = rows / scale, np.zeros(rows.shape[1]), counts / counts.mean()
    for _ in range(50):
        guess = sigmoid(rows @ weights)
        slope = rows.T @ (share * (guess - labels)) + ridge * weights
        curve = (rows * (share * guess * (1 - guess))[:, None]).T @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights / scale


def build_dictionary(texts: Sequence[str]) -> bytes:
    """A dictionary of typical passages; of few or short texts, their last bytes as they are."""
    coded = [text.encode("utf-8", "surrogatepass") for text in texts]
    blocks = [text[at:at + BLOCK_BYTES] for text in coded for at in range(0, len(text), BLOCK_BYTES)]
    try:
        samples = [block for block in blocks if len(block) >= LEAST_SAMPLE_BYTES]
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b"\n" * LEAST_SAMPLE_BYTES


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 4000, chars_in_all: int = 12_000_000,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> CompressionModel:
    """Learn from up to ``per_label`` whole texts of each label, 0 or 1, with ``chars_in_all`` characters together.

    These bounds hold for learning only; a text that alone exceeds the second isn't learned from. The rows taken are those whose ids hash lowest, so they
    don't depend on the order of the tables. Half of them make the dictionaries, the other half the
    regression. Rows with a null id, text or label are left out. If a label has no texts, every
    text scores as the other one; without any labelled text, every text scores 1.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    order = F.xxhash64("id")
    taken = [known.where(F.col("label") == label).orderBy(order, "id").limit(per_label) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # No more than the rows taken are summed up here.
    so_far = F.sum(F.length("text")).over(Window.partitionBy("label").orderBy(order, "id", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    rows = (texts.join(F.broadcast(taken[0].union(taken[1])), "id").where(F.length("text") <= chars_in_all)
            .withColumn("so_far", so_far).where(F.col("so_far") <= chars_in_all).select("id", "label", "text").toPandas().sort_values(["id", "text"], ignore_index=True))
    kinds = set(rows["label"])
    if len(kinds) < 2:
        return CompressionModel(prior=float(kinds.pop()) if kinds else 1.0)
    label, half = rows["label"].to_numpy(), rows.groupby("label").cumcount().to_numpy() % 2 == 0
    good, bad = (build_dictionary(rows["text"][half & (label == kind)].tolist()) for kind in (1, 0))
    rest = ~half if len(set(label[~half])) == 2 else np.ones(len(rows), bool)
    share = np.array([counts[kind] / (label[rest] == kind).sum() for kind in (0, 1)])
    weights = fit_weights(size_features(good, bad, rows["text"][rest].tolist()), label[rest], share[label[rest]])
    return CompressionModel(good, bad, tuple(weights.tolist()))


def quality_score(model: CompressionModel, text: Column) -> Column:
    """The model's score of a text column; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fixed quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Every document's score and verdict: ``doc_id, held_out, score, predicted``.

    Labels of held-out documents are not used. Repeated rows are scored each, and an empty table
    gives no rows.
    """
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels table."""
    return score_documents(spark.read.parquet(f"{base_dir}/documents.parquet"),
                           spark.read.parquet(f"{base_dir}/labels.parquet"))
