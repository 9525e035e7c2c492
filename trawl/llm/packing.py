"""Packing token sequences into windows of fixed size, online, by the sum-of-squares rule.

Documents come one after another. What is left of one after its full windows goes to the fill
level for which the squared numbers of partly filled windows, summed over all levels, come out
smallest; an array holds these numbers by level. This keeps windows of every level at hand, so
most documents find one that they fill up.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trawl.llm.merge_rules import byte_letters
from trawl.llm.word_table import WordTable, ragged, text_slices

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
# Each task numbers its sequences from its own multiple of this on.
SEQUENCES_PER_TASK = 1 << 36
SIGNS = "!#$%&*+,-./:;=?@^_|~"

# Steps before the merges of a tokenizer whose words can be looked up one by one.
WORD_STEPS = [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]

# Letters that stand for bytes in a byte-level vocabulary, by byte.
BYTE_LETTERS = {byte: letter for letter, byte in byte_letters().items()}


class WindowPacker:
    """Places documents in windows of ``size`` tokens; a window is handed out once it is full.

    Pieces are ``(doc, start, ids)``. ``levels[h]`` counts the open windows that hold ``h`` tokens.
    """

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]

    def level_for(self, tokens: int) -> int:
        """The level whose choice for ``tokens`` more tokens leaves the smallest sum of squares; 0 is a new window.

        Moving a window from level ``h`` to ``h + tokens`` changes the sum by
        ``2 * (levels[h + tokens] - levels[h]) + 2``, and filling one up takes it out of the sum.
        """
        room = self.size - tokens
        change = 2 * (self.levels[tokens:] - self.levels[:room + 1]) + 2
        change[0] = 2 * self.levels[tokens] + 1
        change[room] = 1 - 2 * self.levels[room] if room else 0
        change[1:][self.levels[1:room + 1] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def add(self, doc: tuple, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document's tokens; yields the windows that this fills."""
        full = len(ids) - len(ids) % self.size
        for at in range(0, full, self.size):
            yield [(doc, at, ids[at:at + self.size])]
        if full == len(ids):
            return
        rest = len(ids) - full
        level = self.level_for(rest)
        window = []
        if level:
            window = self.open[level].pop()
            self.levels[level] -= 1
        window.append((doc, full, ids[full:].copy()))
        if level + rest == self.size:
            yield window
        else:
            self.open[level + rest].append(window)
            self.levels[level + rest] += 1

    def close(self) -> Iterator[list[tuple]]:
        """What is still open, fullest windows first, cut anew into full windows and powers of two, so none is padded."""
        pieces = [piece for windows in reversed(self.open) for window in windows for piece in window]
        left = sum(len(ids) for _, _, ids in pieces)
        target, window, held = self._next_size(left), [], 0
        for doc, start, ids in pieces:
            while len(ids):
                part, ids = ids[:target - held], ids[target - held:]
                window.append((doc, start, part))
                start, held = start + len(part), held + len(part)
                if held == target:
                    yield window
                    left -= held
                    target, window, held = self._next_size(left), [], 0

    def _next_size(self, left: int) -> int:
        return self.size if left >= self.size else 1 << max(0, left.bit_length() - 1)


class WordTokens:
    """Tokens of texts as the tokenizer's own library gives them, worked out once per word.

    That is for tokenizers that lower texts and drop white space; others encode each text as a whole.
    Words of letters only need no more than lower case before their merges, so they go straight to
    the library's model; a capital sigma, whose lower case depends on its place, does not. Signs
    at the end of a word of letters and digits are merged on their own, so both are looked up by
    themselves.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.library = Tokenizer.from_file(path)
        steps = [json.loads(self.library.to_str())[part] for part in ("normalizer", "pre_tokenizer")]
        kinds = [[step["type"] for of_kind in steps for step in (of_kind or {}).get(name, ())]
                 for name in ("normalizers", "pretokenizers")]
        self.by_word = kinds == WORD_STEPS
        self.library.no_padding()
        self.library.no_truncation()
        self.model = self.library.model
        self.stems = WordTable(self._ask)
        self.words = WordTable(self._take_apart)

    def _ask(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = [], []
        for word in words:
            plain = word.lower()
            if plain.isalpha() and "\u03a3" not in word and unicodedata.is_normalized("NFC", word):
                letters = plain if plain.isascii() else plain.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids += [token.id for token in self.model.tokenize(letters)]
            else:
                ids += self.library.encode(word, add_special_tokens=False).ids
            ends.append(len(ids))
        return np.diff(ends, prepend=0), np.array(ids, np.int64)

    def _take_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, ends = [], []
        for word in words:
            stem = word.rstrip(SIGNS)
            if len(stem) < len(word) and stem.isalnum():
                parts += stem, word[len(stem):]
            else:
                parts.append(word)
            ends.append(len(parts))
        sizes, starts = self.stems.find(parts)
        totals = np.append(0, np.cumsum(sizes))[ends]
        return np.diff(totals, prepend=0), self.stems.numbers[ragged(starts, sizes)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """All texts' tokens one after another, and where each text's begin, with the end of the last."""
        if not self.by_word:
            ids = [found.ids for found in self.library.encode_batch(texts, add_special_tokens=False)]
            return np.array([i for of_text in ids for i in of_text], np.uint32), np.cumsum([0, *map(len, ids)]).tolist()
        words = [text.replace("\n", " ").split(" ") for text in texts]
        sizes, starts = self.words.find([word for of_text in words for word in of_text])
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, words)])]
        return self.words.numbers[ragged(starts, sizes)].astype(np.uint32), ends.tolist()


@functools.lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One table per process, so that later tasks find the words of earlier ones."""
    return WordTokens(path)


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """All texts as pieces of windows of at most ``window`` tokens (a power of two): see ``PIECE``.

    ``tokenizer`` is the path of a ``tokenizer.json`` that every worker can open. Each text is its tokens and then ``end_id``. Every
    task packs the documents it reads; windows are full but for the last few of a task, which hold
    a power of two. Each token lies in exactly one piece; ``start`` is its place in the document
    and ``offset`` that in its sequence. A null or empty text is ``end_id`` alone. Repeated rows
    are packed each; an empty table gives no rows, and columns other than the two named are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, packer = word_tokens(tokenizer), WindowPacker(window)
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        rows: list[tuple] = []

        def put(windows: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for (doc, tokens), start, ids in pieces:
                    rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), tokens, sequence, offset))
                    offset += len(ids)
                sequence += 1

        def taken() -> pa.RecordBatch:
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 7
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in PIECE.split(", ")])

        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                ids, ends = table.encode(texts)
                for doc, low, high in zip(part.column("doc_id").to_pylist(), ends, ends[1:], strict=False):
                    put(packer.add((doc, high - low + 1), np.append(ids[low:high], np.uint32(end_id))))
                yield taken()
        put(packer.close())
        yield taken()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, PIECE)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in windows of 2,048 tokens of the 49k word vocabulary."""
    return pack_texts(spark.read.parquet(f"{base_dir}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
