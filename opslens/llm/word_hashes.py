"""Hashes of all words of a text at once, by array arithmetic instead of a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes hashed at a time.
PART = 1 << 20
MASK = (1 << 64) - 1
BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """64-bit hashes of words between ASCII white space, A-Z read as a-z.

    A word's hash is the sum of its bytes' random numbers times rising powers of a base.  Sums
    from the start of the text give that of every word by one subtraction, and the inverse
    power moves it to the word's own start, so equal words hash equally wherever they are.
    """

    def __init__(self) -> None:
        self.numbers = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.numbers[65:91] = self.numbers[97:123]
        self.is_space = np.isin(np.arange(256), list(SPACES))
        self.powers, self.inverses = _powers(BASE, PART), _powers(INVERSE, PART)

    def _parts(self, text: bytes) -> Iterator[bytes]:
        """The text in parts that end at white space where they can."""
        start = 0
        while len(text) - start > PART:
            end = max(text.rfind(bytes([c]), start, start + PART) for c in SPACES) + 1
            if end <= start:  # a word longer than a part
                end = min((x for c in SPACES if (x := text.find(bytes([c]), start)) >= 0), default=len(text))
            yield text[start:end]
            start = end
        yield text[start:]

    def words(self, text: bytes) -> np.ndarray:
        """One hash for each word, in order."""
        return np.concatenate([self._hashed(part) for part in self._parts(text)])

    def _hashed(self, part: bytes) -> np.ndarray:
        codes = np.frombuffer(part, np.uint8)
        if len(codes) > len(self.powers):
            self.powers, self.inverses = _powers(BASE, len(codes)), _powers(INVERSE, len(codes))
        inside = np.concatenate(([False], ~self.is_space[codes], [False]))
        starts, ends = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.numbers[codes] * self.powers[: len(codes)], dtype=np.uint64)))
        return mixed((sums[ends] - sums[starts]) * self.inverses[: len(codes)][starts])
