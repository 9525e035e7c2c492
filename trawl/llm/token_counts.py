"""Token counts of whole texts, by finite-state transduction.

One machine cuts a text into words; its chunks' state maps are composed by a parallel prefix
scan (``word_splitter``). A second machine reads a word byte by byte. Its state is the last
token of the encoding at each position from which a longer token could still come; this fixes
the last token after the next byte, and each step emits by how much the token count changes.
States are worked out as words need them, for all new words at once, and what a word emits in
total is remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.merge_rules import MergeRules, load_rules
from trawl.llm.word_bytes import join_words, tokens_from
from trawl.llm.word_splitter import split_around
from trawl.llm.word_table import WordTable, text_slices


def count_tokens(rules: MergeRules, words: list[str]) -> np.ndarray:
    """How many tokens the encoding of each word has."""
    text, ends = join_words(words)
    if not len(text):
        return np.zeros(len(words), np.int64)
    begins = np.append(0, ends[:-1])
    sizes = ends - begins
    word_end = np.repeat(ends, sizes)
    arcs = [(walk, walk + length, token) for walk, length, token in
            tokens_from(rules, text, np.arange(len(text)), word_end)]
    low, high, token = map(np.concatenate, zip(*arcs, strict=True))
    step = high - np.repeat(begins, sizes)[low]  # bytes of the word that are read once the token ends
    order = np.argsort(step, kind="stable")
    low, high, token = low[order], high[order], token[order]
    cuts = np.append(np.searchsorted(step[order], np.arange(1, step.max() + 1)), len(order))
    is_begin = np.zeros(len(text) + 1, bool)
    is_begin[begins[sizes > 0]] = True
    last, emitted = np.zeros(len(text) + 1, np.int64), np.zeros(len(text) + 1, np.int64)
    # A position is the end of one word and the begin of the next; ends are kept one place on.
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a == b:
            continue
        start, end, with_token = low[a:b], high[a:b], token[a:b]
        fits = is_begin[start]
        rest = np.flatnonzero(~fits)
        fits[rest] = rules.stay_apart(last[start[rest] - 1], with_token[rest])
        start, end, with_token = start[fits], end[fits], with_token[fits]
        last[end - 1] = with_token
        emitted[end - 1] = np.where(is_begin[start], 0, emitted[start - 1]) + 1
    return np.where(sizes > 0, emitted[np.maximum(ends, 1) - 1], 0)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Size of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` that every worker can open.
    Counts are those of its own library: special tokens written in a text count as one, none are
    added, and nothing is cut off. A null or empty text has no tokens. Repeated rows are counted
    each; an empty table gives no rows, and columns other than the two named are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = load_rules(tokenizer)

        def solve(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            counts = count_tokens(rules, words)
            counts[[i for i, word in enumerate(words) if word in rules.special]] = 1
            return np.ones(len(words), np.int64), counts

        table = WordTable(solve)
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                words, per_text = split_around(texts, rules.special)
                _, at = table.find(words)
                sums, ends = np.append(0, np.cumsum(table.numbers[at])), np.cumsum(per_text)
                total = pa.array(sums[ends] - sums[ends - per_text])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("n_bytes"), total],
                                                 names=["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), n_bytes.alias("n_bytes"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    return token_counts(spark.read.parquet(f"{base_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
