"""From raw documents to packed training windows.

Each stage takes the documents that the one before it kept: texts of low quality go, then all but
one of each group of near-duplicates, then passages that several documents share; what is left is
packed into windows of tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.near_duplicates import drop_near_duplicates
from trawl.llm.packing import pack_texts
from trawl.llm.quality import fit_quality, quality_score
from trawl.llm.repeats import cut_repeats
from trawl.session import scratch_path

LEAST_QUALITY = 0.5
PASSAGE_WORDS = 50


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than bad, as the labels table marks it."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return drop_near_duplicates(docs, shingle=5, percent=80)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that occur elsewhere; those with nothing left go."""
    cut = cut_repeats(docs, PASSAGE_WORDS).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                          ).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in windows of 2,048."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("shared_passages", cut_shared_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed windows of ``documents``; what the stages before return is written to the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
