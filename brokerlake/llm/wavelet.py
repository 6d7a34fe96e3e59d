"""A wavelet matrix: a sequence of integers as bit planes with rank and select.

The first plane holds the highest bit of every value in order; each next plane holds the next bit,
with the values whose bit before was 0 moved in front of the others.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512  # bits between two stored counts
HEADER = struct.Struct("<4sQB")
MAGIC = b"WVM1"


class WaveletMatrix:
    def __init__(self, length: int, planes: np.ndarray, zeros: np.ndarray, counts: np.ndarray):
        self.length, self.planes, self.zeros, self.counts = length, planes, zeros, counts

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(values.max(initial=0)).bit_length())
        now = values.astype(np.uint16 if depth <= 16 else np.uint32)
        size = -(-len(now) // BLOCK) * BLOCK // 8
        planes, zeros = np.zeros((depth, size), np.uint8), np.zeros(depth, np.uint64)
        for level in range(depth):
            ones = (now >> (depth - 1 - level) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            now = np.concatenate([now[~ones], now[ones]])
            zeros[level] = len(ones) - np.count_nonzero(ones)
        return cls(len(values), planes, zeros, cls._counts(planes))

    @staticmethod
    def _counts(planes: np.ndarray) -> np.ndarray:
        blocks = np.bitwise_count(planes.reshape(len(planes), -1, BLOCK // 8)).sum(axis=2, dtype=np.uint32)
        return np.concatenate([np.zeros((len(planes), 1), np.uint32), np.cumsum(blocks, axis=1, dtype=np.uint32)], axis=1)

    def to_bytes(self) -> bytes:
        """Magic, length, depth; zeros of each plane; counts before each block; planes."""
        return HEADER.pack(MAGIC, self.length, len(self.zeros)) + self.zeros.astype("<u8").tobytes() + self.counts.astype("<u4").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, length, depth = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix file")
        blocks, at = -(-length // BLOCK), HEADER.size
        zeros = np.frombuffer(data, "<u8", depth, at)
        counts = np.frombuffer(data, "<u4", depth * (blocks + 1), at := at + 8 * depth).reshape(depth, -1)
        planes = np.frombuffer(data, np.uint8, depth * blocks * BLOCK // 8, at + counts.nbytes).reshape(depth, -1)
        return cls(length, planes, zeros, counts)

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each position."""
        block = at // BLOCK
        width = BLOCK // 8
        padded = np.append(self.planes[level], np.zeros(width, np.uint8)).reshape(-1, width)
        own = np.unpackbits(padded[block], axis=1, bitorder="little")
        inside = np.arange(BLOCK) < (at % BLOCK)[:, None]
        return self.counts[level][block].astype(np.int64) + (own & inside).sum(axis=1, dtype=np.int64)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        at = np.asarray(at, np.int64)
        value = np.zeros(len(at), np.int64)
        for level in range(len(self.zeros)):
            bit = self.planes[level][at // 8] >> (at % 8).astype(np.uint8) & 1
            ones = self._ones(level, at)
            at = np.where(bit == 1, int(self.zeros[level]) + ones, at - ones)
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        depth = len(self.zeros)
        if value < 0 or value >> depth:
            return 0, 0
        ends = np.array([start, stop], np.int64)
        for level in range(depth):
            ones = self._ones(level, ends)
            ends = int(self.zeros[level]) + ones if value >> (depth - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of a value in a range."""
        a, b = self._range(value, start, self.length if stop is None else stop)
        return b - a

    def positions(self, value: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Positions of a value in a range, in ascending order."""
        at = np.arange(*self._range(value, start, self.length if stop is None else stop))
        depth = len(self.zeros)
        for level in reversed(range(depth)):
            one = value >> (depth - 1 - level) & 1
            nth = at - int(self.zeros[level]) if one else at
            before = self.counts[level].astype(np.int64)
            before = before if one else np.arange(len(before)) * BLOCK - before
            block = np.searchsorted(before, nth, side="right") - 1
            bits = np.unpackbits(self.planes[level].reshape(-1, BLOCK // 8)[block], axis=1, bitorder="little") == one
            at = block * BLOCK + (bits.cumsum(axis=1) > (nth - before[block])[:, None]).argmax(axis=1)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        depth = len(self.zeros)
        now = np.zeros(self.length, np.uint16 if depth <= 16 else np.uint32)
        for level in reversed(range(depth)):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").astype(bool)
            before = np.empty_like(now)
            split = int(self.zeros[level])
            before[~ones] = now[:split]
            before[ones] = now[split:] | now.dtype.type(1 << (depth - 1 - level))
            now = before
        return now
