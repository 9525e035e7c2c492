"""Hashes of words and of runs of words, for whole batches of texts at once.

Words are what stands between blanks and the control characters from tab to carriage return.
All hashes are whole numbers modulo 2^64 and the same in every process.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 1 << 18
SEPARATORS = b" \t\n\v\f\r"


@functools.lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**64, 256, np.uint64)


@functools.lru_cache(maxsize=8)
def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 ... modulo 2^64."""
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)), dtype=np.uint64)


WORD_BASE, RUN_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def powers_up_to(base: int, count: int) -> np.ndarray:
    return powers(base, 1 << max(10, int(count).bit_length()))[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over the whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes of text."""
    ends = np.cumsum(text_sizes(batch.column(column)))
    low = 0
    while low < len(batch):
        start = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, start + size, side="right")))
        yield batch.slice(low, high - low)
        low = high


def text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


class Words:
    """The words of some texts, one text after another.

    ``data`` holds the texts' bytes; ``begins`` and ``ends`` say where each word lies in it,
    ``hashes`` are the words' hashes, and text ``i`` has the words ``rows[i]`` to ``rows[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        sizes = text_sizes(texts)
        self.text_ends = np.cumsum(sizes)
        joined = b"".join(text.as_buffer() for text in texts if text.is_valid)
        data = self.data = np.frombuffer(joined, np.uint8)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data)
        kind = np.ones(256, bool)
        kind[list(SEPARATORS)] = False
        inside = kind[data]
        after, before = np.append(inside[1:], False), np.append(False, inside[:-1])[:len(inside)]
        borders = self.text_ends[(self.text_ends > 0) & (self.text_ends < len(data))]
        before[borders] = False
        after[borders - 1] = False
        self.begins = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.rows = np.searchsorted(self.begins, np.append(0, self.text_ends))
        self.rows[-1] = len(self.begins)
        if len(self.begins):
            lengths = self.ends - self.begins
            letters = np.flatnonzero(inside)
            first = np.cumsum(lengths) - lengths
            place = np.arange(len(letters)) - np.repeat(first, lengths)
            worth = byte_values()[data[letters]] * powers_up_to(WORD_BASE, int(lengths.max()))[place]
            self.hashes = mix(np.add.reduceat(worth, first))
        else:
            self.hashes = np.empty(0, np.uint64)

    def runs(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each word on; runs may reach into the next text."""
        count = len(self.hashes) - length + 1
        if count <= 0:
            return np.empty(0, np.uint64)
        scale = powers_up_to(RUN_BASE, len(self.hashes))
        sums = np.append(np.uint64(0), np.cumsum(self.hashes * scale, dtype=np.uint64))
        back = powers_up_to(pow(RUN_BASE, -1, 2**64), count)
        return mix((sums[length:] - sums[:-length]) * back + np.uint64(length))

    def fits(self, length: int) -> np.ndarray:
        """For each start of a run, whether it ends within its text."""
        count = max(0, len(self.hashes) - length + 1)
        last = np.repeat(self.rows[1:], np.diff(self.rows))[:count]
        return np.arange(count) + length <= last
