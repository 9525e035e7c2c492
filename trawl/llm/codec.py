"""Byte-level BPE encoding by guessing and checking, and decoding.

Greedy longest matches propose the tokens of each new word. They are the word's encoding exactly
if every two neighbours are one, which is checked for all pairs at once. Only words that fail are
merged step by step.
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
from trawl.llm.word_table import WordTable, ragged, text_slices

NEVER = np.iinfo(np.int64).max
DOCS_AT_ONCE = 256


def longest_matches(rules: MergeRules, text: np.ndarray, begins: np.ndarray, ends: np.ndarray):
    """Greedy tokens of all words: the token at each byte where one starts, else -1."""
    token_at = np.full(len(text), -1, np.int64)
    at, end = begins[begins < ends], ends[begins < ends]
    while len(at):
        size, token = np.ones(len(at), np.int64), rules.byte_token[text[at]]
        for walk, length, found in tokens_from(rules, text, at, end):
            size[walk], token[walk] = length, found
        token_at[at] = token
        more = at + size < end
        at, end = (at + size)[more], end[more]
    return token_at


def merge_words(rules: MergeRules, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encodings of words by their merges: each word's earliest rule first, from left to right."""
    owner, tokens = np.repeat(np.arange(len(sizes)), sizes), rules.byte_token[text]
    done_owner, done_tokens = [], []
    while len(tokens):
        ranks = np.append(rules.merge_rank(tokens[:-1], tokens[1:]), NEVER)
        ranks[:-1][owner[1:] != owner[:-1]] = NEVER
        lowest = np.minimum.reduceat(ranks, np.flatnonzero(np.append(True, owner[1:] != owner[:-1])))
        lowest = np.repeat(lowest, np.unique(owner, return_counts=True)[1])
        done = lowest == NEVER
        done_owner.append(owner[done])
        done_tokens.append(tokens[done])
        hits = np.flatnonzero((ranks == lowest) & ~done)
        # Of overlapping hits, as in "aaa", every second one of a run is taken.
        new_run = np.append(True, np.diff(hits) > 1)[:len(hits)]
        since = np.arange(len(hits)) - np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
        hits = hits[since % 2 == 0]
        tokens = tokens.copy()
        tokens[hits] = rules.merged[lowest[hits]]
        keep = ~done
        keep[hits + 1] = False
        tokens, owner = tokens[keep], owner[keep]
    owner, tokens = np.concatenate(done_owner), np.concatenate(done_tokens)
    return np.bincount(owner, minlength=len(sizes)), tokens[np.argsort(owner, kind="stable")]


def encode_words(rules: MergeRules, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each word has, and all tokens one after another."""
    text, ends = join_words(words)
    begins = np.append(0, ends[:-1])[:len(ends)]
    token_at = longest_matches(rules, text, begins, ends)
    places = np.flatnonzero(token_at >= 0)
    owner, tokens = np.searchsorted(ends, places, side="right"), token_at[places]
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    wrong = np.unique(owner[inside[~rules.stay_apart(tokens[inside], tokens[inside + 1])]])
    sizes = np.bincount(owner, minlength=len(words))
    if not len(wrong):
        return sizes, tokens
    lengths = ends[wrong] - begins[wrong]
    found, exact = merge_words(rules, text[ragged(begins[wrong], lengths)], lengths)
    starts = np.cumsum(sizes) - sizes
    starts[wrong] = len(tokens) + np.cumsum(found) - found
    sizes[wrong] = found
    return sizes, np.concatenate([tokens, exact])[ragged(starts, sizes)]


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text as tokens: ``doc_id, ids``, with ``ids`` an array of whole numbers.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` that every worker can open.
    Tokens are those of its own library: special tokens written in a text are taken as such, none
    are added, and nothing is cut off. A null or empty text gives an empty array. Repeated rows
    are encoded each; an empty table gives no rows, and columns other than the two named are
    ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = load_rules(tokenizer)

        def solve(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            sizes, ids = encode_words(rules, words)
            special = [i for i, word in enumerate(words) if word in rules.special]
            starts = np.cumsum(sizes) - sizes
            starts[special], sizes[special] = len(ids) + np.arange(len(special)), 1
            return sizes, np.append(ids, [rules.special[words[i]] for i in special]).astype(np.int64)[ragged(starts, sizes)]

        table = WordTable(solve)
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                words, per_text = split_around(texts, rules.special)
                sizes, starts = table.find(words)
                ids = table.numbers[ragged(starts, sizes)]
                ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(per_text))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))],
                    names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``text`` to rows of ``doc_id, ids``: the tokens' bytes as UTF-8, special tokens written out.

    Bytes that are not UTF-8 become replacement characters; a null or empty array gives an empty text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = load_rules(tokenizer)
        sizes = np.array([len(text) for text in rules.text])
        pool, starts = np.frombuffer(b"".join(rules.text), np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            for low in range(0, len(batch), DOCS_AT_ONCE):
                rows = batch.slice(low, DOCS_AT_ONCE)
                ids = rows.column("ids").flatten().to_numpy(zero_copy_only=False)
                per_row = rows.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                text = pool[ragged(starts[ids], sizes[ids])].tobytes()
                ends = np.append(0, np.cumsum(sizes[ids]))[np.append(0, np.cumsum(per_row))].tolist()
                texts = [text[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def codec_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of every text's tokens and of what they decode to."""
    decoded = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_codec(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents encoded and decoded with the 50k byte-level vocabulary."""
    return codec_digests(spark.read.parquet(f"{base_dir}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
