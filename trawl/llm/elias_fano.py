"""Elias-Fano coding of non-decreasing whole numbers, with access to any of them."""

from __future__ import annotations

import struct

import numpy as np

# A block of the high part is this many bytes; before each, the numbers that begin earlier are counted.
BLOCK = 64
HEADER = struct.Struct("<qQBQ")
# A number's low part is read from eight bytes, whatever bit it starts at.
MOST_LOW_BITS = 56
AT_ONCE = 1 << 16


class EliasFano:
    """``n`` numbers in about ``2 + log2(range / n)`` bits each.

    The low bits of all numbers stand one after another. The high parts are a row of bits in which
    number ``i`` with high part ``h`` sets bit ``h + i``. To find number ``i``, ``select`` looks up the
    block with the ``i``-th set bit in the counts before blocks, and then the bit within it.
    """

    def __init__(self, base: int, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, before: np.ndarray):
        self.base, self.size, self.low_bits, self.low, self.high, self.before = base, size, low_bits, low, high, before

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Codes ``values``, in ascending order; equal ones may follow each other."""
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("numbers are not in ascending order")
        base, size = int(values[0]) if len(values) else 0, len(values)
        rest = values.view(np.uint64) - np.uint64(base % (1 << 64))
        span = int(rest[-1]) if size else 0
        low_bits = min(max(0, (span // max(1, size)).bit_length() - 1), MOST_LOW_BITS)
        packed = [np.packbits((rest[i:i + AT_ONCE, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8),
                              bitorder="little") for i in range(0, size, AT_ONCE)]
        low = np.concatenate([*packed, np.zeros(8, np.uint8)])
        bits = np.zeros(-(-(size + (span >> low_bits) + 1) // (8 * BLOCK)) * 8 * BLOCK, np.uint8)
        bits[(rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)] = 1
        counts = bits.reshape(-1, 8 * BLOCK).sum(axis=1, dtype=np.uint32)
        return cls(base, size, low_bits, low, np.packbits(bits, bitorder="little"), np.cumsum(counts, dtype=np.uint32) - counts)

    def _join(self, places: np.ndarray, high: np.ndarray) -> np.ndarray:
        at = places * self.low_bits
        window = self.low[(at >> 3)[:, None] + np.arange(8)].reshape(-1).view("<u8")
        low = window >> (at & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)
        return ((high.astype(np.uint64) << np.uint64(self.low_bits) | low) + np.uint64(self.base % (1 << 64))).view(np.int64)

    def select(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``, counted from 0."""
        places = np.asarray(places, np.int64)
        block = np.searchsorted(self.before, places, side="right") - 1
        bits = np.unpackbits(self.high.reshape(-1, BLOCK)[block], axis=1, bitorder="little")
        within = (np.cumsum(bits, axis=1, dtype=np.int64) > (places - self.before[block])[:, None]).argmax(axis=1)
        return self._join(places, block * 8 * BLOCK + within - places)

    def all(self) -> np.ndarray:
        """All numbers."""
        places = np.arange(self.size)
        return self._join(places, np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - places)

    def to_bytes(self) -> bytes:
        return HEADER.pack(self.base, self.size, self.low_bits, len(self.high)) + b"".join(
            part.astype(part.dtype.newbyteorder("<")).tobytes() for part in (self.low, self.high, self.before))

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, bytes]:
        """The numbers that ``data`` begins with, and what follows them."""
        base, size, low_bits, n_high = HEADER.unpack_from(data)
        sizes = sum(-(-min(AT_ONCE, size - i) * low_bits // 8) for i in range(0, size, AT_ONCE)) + 8, n_high, n_high // BLOCK * 4
        ends = HEADER.size + np.cumsum([0, *sizes])
        low, high, before = (np.frombuffer(data[a:b], kind) for a, b, kind in zip(ends, ends[1:], ("u1", "u1", "<u4"), strict=False))
        return cls(base, size, low_bits, low, high, before), data[ends[-1]:]
