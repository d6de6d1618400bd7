"""Hashes of many words, or runs of words, at once.

Texts are laid end to end as bytes.  With prefix sums over ``code(byte) * BASE**position``
modulo 2**64, the hash of any stretch is one subtraction and one multiplication, so a window of
35 words costs as much as one word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all others (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=8)
def _codes(seed: int) -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(seed))


@lru_cache(maxsize=2)
def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    base = (0x5851F42D4C957F2D + 8 * seed) | 1
    inverse = pow(base, -1, 2**64)
    both = []
    for factor in (base, inverse):
        powers = np.full(size, factor, dtype=_U)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers, out=powers))
    return both[0], both[1]


class Stretches:
    """Hashes of stretches of ``data`` (bytes); equal bytes have equal hashes wherever they lie."""

    def __init__(self, data: bytes, seed: int = 0):
        size = 1 << max(20, len(data).bit_length())  # short data share the same powers
        self.powers, self.inverse = _powers(size, seed)
        codes = _codes(seed)[np.frombuffer(data, np.uint8)]
        codes *= self.powers[: len(data)]
        self.sums = np.zeros(len(data) + 1, dtype=_U)
        np.cumsum(codes, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


class Words:
    """The words of many texts: what ASCII white space separates.

    ``starts`` and ``ends`` are byte positions in ``data``; ``text`` is the index of each word's
    text; ``first`` is the index of each text's first word, with the number of words at its end.
    """

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(b" ".join(t.split()) for t in texts) + b"\n"
        raw = np.frombuffer(self.data, np.uint8)
        cuts = np.flatnonzero(raw <= 32)
        cuts = cuts[(raw[cuts] == 32) | (raw[cuts] == 10)]
        starts = np.concatenate(([0], cuts[:-1] + 1))
        line = np.cumsum(raw[cuts] == 10) - (raw[cuts] == 10)
        filled = starts < cuts  # an empty text has a separator but no word
        self.starts, self.ends, self.text = starts[filled], cuts[filled], line[filled]
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))

    def windows(self, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words that lies in one text."""
        last = len(self.starts) - length + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, _U)
        at = np.flatnonzero(self.text[:last] == self.text[length - 1 :])
        return at, Stretches(self.data, seed).hashes(self.starts[at], self.ends[at + length - 1])
