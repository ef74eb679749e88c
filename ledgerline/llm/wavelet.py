"""A wavelet matrix: a token sequence as bit-planes that answer rank and select.

Plane by plane, from the highest bit down, the sequence is split into the
tokens with a 0 and those with a 1, each in their old order. The planes take as
many bits as the plain ids, and give back any token, the number of times a token
occurs before a position, and the position of its k-th occurrence, each in one
step per plane.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    def __init__(self, length: int, planes: list[np.ndarray]):
        """``planes``: the packed bits of each plane, highest bit first."""
        self.length = length
        self.planes = planes
        self._ranks = []
        for plane in planes:
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(plane), dtype=np.int64)])
            self._ranks.append(ones)
        self.zeros = [length - int(ones[-1]) for ones in self._ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        return cls(len(ids), list(cls.planes_of(ids, bits)))

    @staticmethod
    def planes_of(ids: np.ndarray, bits: int):
        if len(ids) and int(ids.max()) >> bits:
            raise ValueError(f"a token id needs more than {bits} bits")
        current = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            ones = (current >> bit & 1).astype(bool)
            yield np.packbits(ones)
            current = np.concatenate([current.take(np.flatnonzero(~ones)), current.take(np.flatnonzero(ones))])

    @staticmethod
    def restore(length: int, planes: list[np.ndarray]) -> np.ndarray:
        """The whole sequence, by undoing the splits from the last plane up."""
        ids = np.zeros(length, np.uint16 if len(planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(planes)):
            bits = np.unpackbits(plane, count=length).view(bool)
            ones = np.flatnonzero(bits)
            zeros = length - len(ones)
            before = np.empty_like(ids)
            before[np.flatnonzero(~bits)] = ids[:zeros]
            before[ones] = ids[zeros:] | ids.dtype.type(1 << bit)
            ids = before
        return ids

    def _bit(self, plane: int, at: int) -> int:
        return int(self.planes[plane][at >> 3]) >> (7 - (at & 7)) & 1

    def _ones(self, plane: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        rest = at & 7
        count = int(self._ranks[plane][at >> 3])
        return count + (int(self.planes[plane][at >> 3]) >> (8 - rest)).bit_count() if rest else count

    def access(self, at: int) -> int:
        """The token at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        token = 0
        for p in range(len(self.planes)):
            bit, ones = self._bit(p, at), self._ones(p, at)
            token = token << 1 | bit
            at = self.zeros[p] + ones if bit else at - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        low, high = 0, end
        for p in range(len(self.planes)):
            ones = self._ones(p, low), self._ones(p, high)
            if token >> (len(self.planes) - 1 - p) & 1:
                low, high = self.zeros[p] + ones[0], self.zeros[p] + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end``, or at all."""
        if token >> len(self.planes):
            return 0
        low, high = self._range(token, self.length if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, from 0; -1 if there are fewer."""
        if not 0 <= k < self.rank(token):
            return -1
        at = self._range(token, self.length)[0] + k
        for p in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - p) & 1
            at = self._find(p, at - self.zeros[p] if one else at, one)
        return at

    def _find(self, plane: int, k: int, bit: int) -> int:
        """Position of the ``k``-th 0 or 1 of a plane."""
        ones = self._ranks[plane]
        counts = ones if bit else np.arange(len(ones)) * 8 - ones
        byte = int(np.searchsorted(counts, k, side="right")) - 1
        k -= int(counts[byte])
        for i in range(byte * 8, byte * 8 + 8):
            if self._bit(plane, i) == bit:
                if k == 0:
                    return i
                k -= 1
        raise AssertionError("a plane and its counts disagree")
