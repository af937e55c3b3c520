"""A wavelet matrix over numpy arrays: succinct bit-planes with rank and select.

All queries take arrays of positions or symbols, so a task answers many at once.
"""

from __future__ import annotations

import struct

import numpy as np

_ONE = np.uint64(1)


class BitPlane:
    """A bit vector packed in 64-bit words, with a running count of ones."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        ones = np.bitwise_count(words).astype(np.int64)
        self.before = np.concatenate(([0], np.cumsum(ones)))

    @classmethod
    def pack(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        raw = np.packbits(bits, bitorder="little")
        packed[: len(raw)] = raw
        return cls(packed.view("<u8"), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), bitorder="little")[: self.size].astype(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & _ONE).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position (0 to size)."""
        word = at >> 6
        low = self.words[word] & ((_ONE << (at & 63).astype(np.uint64)) - _ONE)
        return self.before[word] + np.bitwise_count(low)

    def select(self, k: np.ndarray, bit: bool) -> np.ndarray:
        """Position of the k-th (from 0) one or zero."""
        before = self.before if bit else np.arange(len(self.before)) * 64 - self.before
        word = np.searchsorted(before, k, side="right") - 1
        rows = self.words[word] if bit else ~self.words[word]
        seen = np.cumsum(np.unpackbits(rows.reshape(-1, 1).view(np.uint8), axis=1, bitorder="little"), axis=1)
        return word * 64 + np.argmax(seen > (k - before[word])[:, None], axis=1)


class WaveletMatrix:
    """Symbols below ``2**len(planes)``, kept as bit-planes from the highest bit."""

    def __init__(self, planes: list[BitPlane], size: int):
        self.planes, self.size = planes, size
        self.zeros = [p.size - int(p.before[-1]) for p in planes]

    @classmethod
    def build(cls, symbols: np.ndarray) -> "WaveletMatrix":
        rest, planes = np.asarray(symbols, np.uint32), []
        levels = max(1, int(rest.max(initial=0)).bit_length())
        if levels <= 16:
            rest = rest.astype(np.uint16)
        for level in reversed(range(levels)):
            bits = (rest & rest.dtype.type(1 << level)).astype(bool)
            planes.append(BitPlane.pack(bits))
            rest = np.concatenate((rest[~bits], rest[bits]))
        return cls(planes, len(rest))

    def access(self, at) -> np.ndarray:
        """The symbol at each position."""
        at = np.array(at, np.int64)
        out = np.zeros(len(at), np.uint32)
        for plane, zeros in zip(self.planes, self.zeros):
            bit, ones = plane.get(at), plane.rank(at)
            at = np.where(bit, zeros + ones, at - ones)
            out = out << np.uint32(1) | bit
        return out

    def _range(self, symbol: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the symbol's occurrences before ``end`` lie below the last plane."""
        start, end = np.zeros(len(symbol), np.int64), np.array(end, np.int64)
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros)):
            bit = (symbol >> (len(self.planes) - 1 - level) & 1).astype(bool)
            a, b = plane.rank(start), plane.rank(end)
            start, end = np.where(bit, zeros + a, start - a), np.where(bit, zeros + b, end - b)
        return start, end

    def rank(self, symbol, end) -> np.ndarray:
        """Occurrences of each symbol before each position."""
        symbol = np.asarray(symbol, np.int64)
        start, stop = self._range(symbol, end)
        return np.where(symbol >> len(self.planes) > 0, 0, stop - start)

    def count(self, symbol: int) -> int:
        return int(self.rank([symbol], [self.size])[0])

    def positions(self, symbol: int) -> np.ndarray:
        """All positions of a symbol, in ascending order."""
        if symbol >> len(self.planes):
            return np.zeros(0, np.int64)
        (start,), (stop,) = self._range(np.array([symbol]), np.array([self.size]))
        at = np.arange(start, stop)
        for level in reversed(range(len(self.planes))):
            bit = bool(symbol >> (len(self.planes) - 1 - level) & 1)
            at = self.planes[level].select(at - self.zeros[level] * bit, bit) if len(at) else at
        return at

    def decode(self) -> np.ndarray:
        """All symbols in order."""
        out = np.zeros(self.size, np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bits, up = plane.bits(), np.empty(self.size, np.uint32)
            zeros = self.size - int(plane.before[-1])
            up[~bits], up[bits] = out[:zeros], out[zeros:] | np.uint32(1 << level)
            out = up
        return out

    def to_bytes(self) -> bytes:
        head = struct.pack("<QB", self.size, len(self.planes))
        return head + b"".join(p.words.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        size, levels = struct.unpack_from("<QB", data)
        words = np.frombuffer(data, "<u8", levels * (size // 64 + 1), 9).reshape(levels, -1)
        return cls([BitPlane(w, size) for w in words], size)
