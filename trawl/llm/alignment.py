"""Alignment of the tokens that two tokenizers make of the same texts.

Wherever a token of both ends at the same byte, the text is cut, and the two tokens that end there
are linked. How often two tokens are linked in all texts tells how well they correspond.

Of two linked tokens, the shorter one's bytes end the longer one's. So all pairs that can ever be
linked follow from the two vocabularies, and there are no more of them than the tokens have bytes.
A minimal perfect hash numbers them. A first pass counts links in dense vectors, one for each task,
which are summed as a tree; a second pass aligns the texts again and looks the counts up.
"""

from __future__ import annotations

import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trawl.llm.merge_rules import load_rules
from trawl.llm.perfect_hash import PerfectHash
from trawl.llm.word_table import MOST_CHARS, Numbering, ragged, text_slices

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
# A blank after anything but white space: neither tokenizer has a token that reaches across.
BORDER = re.compile(r"(?<=\S)(?= )")
MORE_BLANKS = re.compile(r"\s ")
KEY_BITS = 32  # bits of a pair's key that hold the second token


def runs_of(text: str) -> list[str]:
    """A blank and the text, cut at the borders; the blank that each run begins with is left out."""
    if text[0] != " " and not MORE_BLANKS.search(text):
        return text.split(" ")
    return [run[1:] for run in BORDER.split(" " + text)]


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for; nothing for pieces that never stand for text."""
    def text(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:-1], 16)])
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            return b""
        return model.id_to_piece(i).replace("▁", " ").encode()

    return [text(i) for i in range(len(model))]


def possible_links(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Keys of all pairs of tokens of which one ends with the other."""
    def by_text(tokens: list[bytes]) -> dict[bytes, list[int]]:
        held = defaultdict(list)
        for number, text in enumerate(tokens):
            if text:
                held[text].append(number)
        return held

    in_first, in_second, keys = by_text(first), by_text(second), set()
    for text, numbers in in_first.items():
        for at in range(len(text)):
            keys.update((a << KEY_BITS) + b for b in in_second.get(text[at:], ()) for a in numbers)
    for text, numbers in in_second.items():
        for at in range(1, len(text)):
            keys.update((a << KEY_BITS) + b for a in in_first.get(text[at:], ()) for b in numbers)
    return np.fromiter(keys, np.int64, len(keys))


class Aligner:
    """Aligns runs of text between borders, each distinct run once.

    ``sizes[i]`` links of run ``i`` begin at ``starts[i]`` in ``links``; ``tokens[i]`` are its numbers of
    tokens, ``groups[i]`` its groups as text, and ``differs[i]`` tells that tokens don't make up the text.
    Starts anew once the runs hold many characters, so memory is bounded.
    """

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.texts = load_rules(first).text, piece_bytes(self.second)
        if any(len(BORDER.split(text.decode("utf-8", "replace"))) > 1 for texts in self.texts for text in texts):
            raise ValueError("a token reaches from a character to a blank after it")
        self.lengths = [np.array([len(text) for text in texts]) for texts in self.texts]
        self.pairs = PerfectHash(possible_links(*self.texts))
        self.label = np.array([f"{i}{sign}" for sign in ",|;" for i in range(max(map(len, self.texts)))], object)
        self.clear()

    def clear(self) -> None:
        self.runs, self.chars, self.groups = Numbering(), 0, []
        self.sizes = self.starts = self.links = np.empty(0, np.int64)
        self.tokens, self.differs = np.empty((0, 2), np.int64), np.empty(0, bool)

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The runs that make up all texts, in order, and where each text's runs begin, with the end of the last."""
        if self.chars > MOST_CHARS or self.runs.new:
            self.clear()
        parts = [runs_of(text) if text else [] for text in texts]
        ends = np.cumsum([0, *map(len, parts)])
        at = np.fromiter(map(self.runs.__getitem__, chain.from_iterable(parts)), np.int64, ends[-1])
        if new := self.runs.new:
            self.chars += sum(map(len, new))
            self._align([" " + run for run in new])
            self.runs.new = []
        # Texts that either tokenizer changes have no tokens.
        wrong = np.diff(np.append(0, np.cumsum(self.differs[at]))[ends]) > 0
        sizes = np.where(wrong, 0, np.diff(ends))
        return at[ragged(ends[:-1], sizes)], np.append(0, np.cumsum(sizes))

    def _align(self, runs: list[str]) -> None:
        ids = [[e.ids for e in self.first.encode_batch_fast(runs, add_special_tokens=False)],
               # Behind a line feed, the blank that the model adds is not part of the run.
               [found[2:] for found in self.second.encode(["\n" + run for run in runs], num_threads=1)]]
        differs = self._unlike(runs, ids[0], self.texts[0]) | self._unlike(runs, ids[1], self.texts[1])
        for i in np.flatnonzero(differs):
            ids[0][i] = ids[1][i] = []
        tokens = np.array([list(map(len, of_runs)) for of_runs in ids]).T
        a, b = (np.fromiter(chain.from_iterable(of_runs), np.int64) for of_runs in ids)
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        _, last_a, last_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        links = self.pairs.find((a[last_a] << KEY_BITS) + b[last_b])
        if (links < 0).any():
            raise ValueError("tokens are linked of which neither ends with the other")
        per_run = np.diff(np.searchsorted(last_a, np.append(0, np.cumsum(tokens[:, 0]))))
        self.groups += self._as_text(a, b, last_a, last_b, np.cumsum(tokens.sum(axis=1)))
        self.starts = np.concatenate([self.starts, len(self.links) + np.cumsum(per_run) - per_run])
        self.sizes, self.links = np.concatenate([self.sizes, per_run]), np.concatenate([self.links, links])
        self.tokens, self.differs = np.concatenate([self.tokens, tokens]), np.concatenate([self.differs, differs])

    @staticmethod
    def _unlike(runs: list[str], ids: list[list[int]], texts: list[bytes]) -> np.ndarray:
        """Which runs their tokens don't make up."""
        made = [b"".join([texts[i] for i in of_run]) for of_run in ids]
        return np.fromiter((m != run.encode() for m, run in zip(made, runs, strict=True)), bool, len(runs))

    def _as_text(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ends: np.ndarray) -> list[str]:
        """Each run's groups as ``a1,a2|b1;a3|b2;``. A group ends with tokens ``last_a`` and ``last_b``."""
        place_a, place_b = np.arange(len(a)), np.arange(len(b))
        group_a, group_b = np.searchsorted(last_a, place_a), np.searchsorted(last_b, place_b)
        labels, signs = np.empty(len(a) + len(b), np.int64), len(self.label) // 3
        labels[place_a + np.append(0, last_b + 1)[group_a]] = a + signs * np.isin(place_a, last_a, assume_unique=True)
        labels[place_b + (last_a + 1)[group_b]] = b + 2 * signs * np.isin(place_b, last_b, assume_unique=True)
        parts, ends = self.label[labels].tolist(), ends.tolist()
        return ["".join(parts[low:high]) for low, high in zip([0, *ends], ends, strict=False)]


@functools.lru_cache(maxsize=1)
def load_aligner(first: str, second: str) -> Aligner:
    """One aligner per process, so that later tasks find the runs of earlier ones."""
    return Aligner(first, second)


def count_links(rows: DataFrame, first: str, second: str) -> np.ndarray:
    """How often each pair of tokens that can be linked is linked in the texts of ``rows``, by the pair's number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(first, second)
        counts = np.zeros(len(aligner.pairs), np.int64)
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                runs, _ = aligner.read(texts)
                links = aligner.links[ragged(aligner.starts[runs], aligner.sizes[runs])]
                counts += np.bincount(links, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], names=["counts"])

    vectors = rows.select("text").mapInArrow(count, "counts binary").rdd
    none = np.zeros(len(load_aligner(first, second).pairs), np.int64)
    return vectors.treeAggregate(none, lambda total, row: total + np.frombuffer(row[0], np.int64), np.add, depth=3)


def best_links(pairs: PerfectHash, counts: np.ndarray) -> np.ndarray:
    """Whether no pair with the same second token has a higher count."""
    second = pairs.keys & ((1 << KEY_BITS) - 1)
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    return counts == highest[second]


def align_texts(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How two tokenizers' tokens of every text line up: see ``ALIGNED``.

    ``first`` is the path of a byte-level ``tokenizer.json``, used on a blank and the text, ``second``
    that of a sentencepiece model that adds this blank itself; every worker must be able to open
    them. ``groups`` holds the ids between common token ends, as in ``a1,a2|b1;a3|b2,b3``. ``n_links``
    counts the pairs of tokens that end together, ``count_sum`` sums over them how often the pair is
    linked in all texts, and ``n_best`` counts those whose second token is linked with no other token
    more often. Special tokens written in a text are ordinary text.

    Texts that are null or empty, or that a tokenizer changes, have no tokens: zeros and an empty
    ``groups``. Repeated rows count each; an empty table gives no rows, and columns other than the
    two named are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counts = count_links(rows, first, second)
    held = rows.sparkSession.sparkContext.broadcast((counts, best_links(load_aligner(first, second).pairs, counts)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = held.value
        aligner = load_aligner(first, second)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                runs, ends = aligner.read(texts)
                sizes = aligner.sizes[runs]
                links = aligner.links[ragged(aligner.starts[runs], sizes)]
                link_ends = np.append(0, np.cumsum(sizes))[ends]

                def per_text(values: np.ndarray, ends: np.ndarray) -> pa.Array:
                    return pa.array(np.diff(np.append(0, np.cumsum(values))[ends]))

                tokens, cuts, n_links = aligner.tokens[runs], ends.tolist(), pa.array(np.diff(link_ends))
                groups = [aligner.groups[run] for run in runs.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), per_text(tokens[:, 0], ends), per_text(tokens[:, 1], ends), n_links, n_links,
                     per_text(best[links], link_ends), per_text(counts[links], link_ends),
                     pa.array(["".join(groups[low:high])[:-1] for low, high in zip(cuts, cuts[1:], strict=False)], pa.string())],
                    names=[column.split()[0] for column in ALIGNED.split(", ")])

    return rows.mapInArrow(look_up, ALIGNED)


def alignment_digests(docs: DataFrame, first: str, second: str) -> DataFrame:
    """``align_texts`` with a digest of the groups in their place, empty for texts without tokens."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return align_texts(docs, first, second).withColumn("groups_sha256", digest).drop("groups")


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of the 50k byte-level vocabulary lined up with those of the 32k piece vocabulary, for all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_digests(spark.read.parquet(f"{base_dir}/documents.parquet"),
                             os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
