"""Work done once per distinct word of a Python worker's texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHARS_AT_ONCE = 1 << 20
MOST_CHARS = 1 << 22


def text_slices(batch: pa.RecordBatch, column: str, chars: int = CHARS_AT_ONCE) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Runs of rows with about ``chars`` characters, and their texts; null texts count as empty."""
    texts = [text or "" for text in batch.column(column).to_pylist()]
    low = size = 0
    for high, text in enumerate(texts, 1):
        size += len(text)
        if size >= chars or high == len(texts):
            yield batch.slice(low, high - low), texts[low:high]
            low, size = high, 0


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + size - 1`` of each pair, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class Numbering(dict):
    """Gives each new key the next number and lists it in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class WordTable:
    """Remembers a list of numbers for each distinct word.

    ``solve`` takes new words and returns how many numbers each has, and all numbers one after
    another. The table starts again once its words hold ``most_chars`` characters, so its memory
    is bounded while results stay the same.
    """

    def __init__(self, solve: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most_chars: int = MOST_CHARS):
        self.solve, self.most_chars = solve, most_chars
        self.clear()

    def clear(self) -> None:
        self.rows, self.chars = Numbering(), 0
        self.sizes = self.starts = self.numbers = np.empty(0, np.int64)

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many numbers each word has, and where they start in ``numbers``."""
        if self.chars > self.most_chars or self.rows.new:
            self.clear()
        at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        if new := self.rows.new:
            sizes, numbers = self.solve(new)
            self.chars += sum(map(len, new))
            self.starts = np.concatenate([self.starts, len(self.numbers) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.numbers = np.concatenate([self.numbers, numbers])
            self.rows.new = []
        return self.sizes[at], self.starts[at]
