"""Rolling hashes over the bytes of a text, vectorised with numpy.

Arithmetic is modulo 2**64. Each byte stands for a fixed random 64-bit value,
so that strings of few symbols still spread over all bits.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
_MIX_A = np.uint64(0xFF51AFD7ED558CCD)
_MIX_B = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; equal values stay equal."""
    values = (values ^ (values >> _SHIFT)) * _MIX_A
    values = (values ^ (values >> _SHIFT)) * _MIX_B
    return values ^ (values >> _SHIFT)


class RollingHash:
    """Hashes of any substring of texts of up to ``longest`` bytes in constant time each."""

    def __init__(self, longest: int):
        self.symbols = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
        self.powers = self._powers(BASE, longest + 1)
        self.inverse = self._powers(pow(BASE, -1, 2**64), longest + 1)

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        steps = np.full(count, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums from which ``spans`` reads the hash of any substring of ``data``."""
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.symbols[data] * self.powers[: len(data)], out=out[1:])
        return out

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair of ``starts`` and ``ends``."""
        return mixed((prefix[ends] - prefix[starts]) * self.inverse[starts])

    def grams(self, prefix: np.ndarray, length: int) -> np.ndarray:
        """Hash of every substring of ``length`` bytes, by its start."""
        count = len(prefix) - length
        return mixed((prefix[length:] - prefix[:count]) * self.inverse[:count])
