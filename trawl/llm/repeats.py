"""Passages that occur more than once anywhere in a set of documents, found by doubling lengths.

Windows of a short length are looked at first. Only where they are repeated can a longer window
be, so just those places are extended to twice the length, and so on up to the length asked for
or until nothing is left.

Below that length a sample of the windows is enough: of all windows within one of the final
length, the one with the lowest hash is taken. Equal passages choose equal windows, so none is
missed, and the first and largest shuffle carries about a tenth of all windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trawl.llm.word_hashes import Words, slices
from trawl.session import brief_shuffles, checkpoint_root

SHORTEST_WINDOW = 12
# Columns that are joined to the documents' own.
KEY, STARTS = "repeats_key", "repeats_starts"


def doubling_lengths(words: int) -> list[int]:
    """Window lengths up to ``words``, each at most twice the one before."""
    lengths = [words]
    while lengths[0] >= 2 * SHORTEST_WINDOW:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best value of each ``width`` neighbouring ones, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def lowest_inside(hashes: np.ndarray, length: int, final: int) -> np.ndarray:
    """For each window of ``final`` words, the lowest hash of the windows of ``length`` words in it."""
    width = final - length + 1
    return sliding(hashes, width, np.minimum) if len(hashes) >= width else hashes[:0]


def chosen_windows(words: Words, length: int, final: int, alive: np.ndarray) -> np.ndarray:
    """Which windows of ``length`` words have the lowest hash within some window of ``final`` words that is ``alive``."""
    hashes, outside = words.runs(length), np.zeros(final - length, np.uint64)
    lowest = np.where(alive, lowest_inside(hashes, length, final), np.uint64(0))
    if not len(lowest):
        return np.zeros(len(hashes), bool)
    highest = sliding(np.concatenate([outside, lowest, outside]), final - length + 1, np.maximum)
    return (highest == hashes) & (hashes > 0)


def still_alive(words: Words, shorter: int, final: int, repeated: np.ndarray) -> np.ndarray:
    """Which windows of ``final`` words have their lowest shorter window among ``repeated``, which holds its starts."""
    hashes = words.runs(shorter)
    known = np.full(len(hashes), np.iinfo(np.uint64).max)
    known[repeated] = hashes[repeated]
    return words.fits(final) & (lowest_inside(known, shorter, final) == lowest_inside(hashes, shorter, final))


def row_starts(words: Words, lists: pa.Array) -> np.ndarray:
    """Starts counted within each text as places among all words."""
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(words.rows[:-1], counts) + lists.flatten().to_numpy(zero_copy_only=False)


def list_windows(docs: DataFrame, text_col: str, length: int, shorter: int, final: int) -> DataFrame:
    """Windows of ``length`` words that may be repeated: ``hash``, the document's ``KEY``, and ``start``.

    But for the first length, ``docs`` has the starts of repeated shorter windows in ``STARTS``.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text_col):
                words = Words(rows.column(text_col))
                alive = words.fits(final)
                if shorter:
                    alive = still_alive(words, shorter, final, row_starts(words, rows.column(STARTS)))
                at = np.flatnonzero(chosen_windows(words, length, final, alive))
                row = np.searchsorted(words.rows, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.runs(length)[at].view(np.int64)), rows.column(KEY).take(pa.array(row)),
                     pa.array((at - words.rows[row]).astype(np.int32))], names=["hash", KEY, "start"])

    return docs.mapInArrow(windows, f"hash long, {KEY} long, start int")


def repeated_starts(windows: DataFrame) -> DataFrame:
    """Starts of windows whose hash occurs more than once, listed by document: ``KEY, STARTS``."""
    repeated = windows.groupBy("hash").count().where("count > 1").select("hash")
    return windows.join(repeated, "hash").groupBy(KEY).agg(F.collect_list("start").alias(STARTS))


def find_repeats(keyed: DataFrame, min_words: int, text_col: str = "text") -> DataFrame:
    """Where windows of ``min_words`` words start that occur more than once: ``KEY, STARTS``.

    ``keyed`` has a ``KEY`` that only rows with the same text share. It is joined with all its
    columns, so that a later join of the same rows can use the same shuffle.
    """
    checkpoint_root(keyed.sparkSession)
    lengths = doubling_lengths(min_words)
    starts = repeated_starts(list_windows(keyed.select(KEY, text_col), text_col, lengths[0], 0, min_words))
    for shorter, length in zip(lengths, lengths[1:], strict=False):
        with brief_shuffles(keyed.sparkSession):
            starts = starts.select("*").checkpoint()
        starts = repeated_starts(list_windows(keyed.join(starts, KEY), text_col, length, shorter, min_words))
    return starts


def cut_repeats(docs: DataFrame, min_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated words, and with ``n_words`` and ``n_removed``, a row for each row.

    A word goes if a window of ``min_words`` words covers it that occurs anywhere else, be it in
    the same document; all copies of a passage go. Windows are judged on the texts as given and
    told apart by 64-bit hashes. White space after a removed word goes with it. A null text stays
    null and has no words; texts shorter than a window stay as they are. Repeated rows are
    repeats of each other. An empty table gives no rows. Other columns are passed on, but for
    those that have the name of one of the two counts.
    """
    kept = docs.drop("n_words", "n_removed")
    schema = StructType([*kept.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text_col):
                words = Words(rows.column(text_col))
                change = np.zeros(len(words.hashes) + 1, np.int64)
                starts = np.unique(row_starts(words, rows.column(STARTS)))
                change[starts] += 1
                np.add.at(change, starts + min_words, -1)
                gone = np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))
                removed = np.diff(gone[words.rows])
                texts = rows.column(text_col).to_pylist()
                for i in np.flatnonzero(removed).tolist():
                    texts[i] = keep_words(words, i, np.diff(gone[words.rows[i]:words.rows[i + 1] + 1]) == 0)
                new = {text_col: pa.array(texts, pa.string()), "n_words": pa.array(np.diff(words.rows)),
                       "n_removed": pa.array(removed)}
                yield pa.RecordBatch.from_arrays([new[n] if n in new else rows.column(n) for n in schema.names],
                                                 names=schema.names)

    keyed = kept.withColumn(KEY, F.xxhash64(id_col, text_col))
    return keyed.join(find_repeats(keyed, min_words, text_col), KEY, "left").mapInArrow(cut, schema)


def keep_words(words: Words, row: int, kept: np.ndarray) -> str:
    """A text without the words that aren't ``kept`` and the white space after them."""
    low, high = words.rows[row], words.rows[row + 1]
    end = words.text_ends[row]
    begins = np.append(words.begins[low:high], end)
    change = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
    return b"".join(words.data[begins[a]:begins[b]].tobytes() for a, b in change.reshape(-1, 2)).decode()


def single_spaced(text: Column) -> Column:
    """The words of a text with one blank between them."""
    return F.btrim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without passages of 35 words that occur elsewhere: sizes and a digest of what is left."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs, min_words=35).select("doc_id", "n_words", "n_removed",
                      F.sha2(single_spaced(F.coalesce("text", F.lit(""))), 256).alias("kept_sha256"))
