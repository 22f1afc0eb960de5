"""Hashes of words and byte strings over many texts at once, as numpy arrays.

Texts are joined into one byte array per slice of about a megabyte, so every
step is one vectorised pass that stays in the processor's cache. A string's
64-bit hash is a difference of prefix sums of its bytes' values times powers of
an odd base, shifted to position 0 and mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    return x ^ (x >> np.uint64(29))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def slices(sizes: list[int], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about `most` bytes together; a longer text stands alone."""
    start = total = 0
    for i, n in enumerate(sizes):
        if i > start and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes)


class Flat:
    """Some texts as one byte array; a line feed follows each text, so no word crosses texts."""

    def __init__(self, texts: list[bytes]):
        self.bytes = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        self.ends = (ends - 1).astype(np.int64)
        self._sums: np.ndarray | None = None

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte strings [start, end)."""
        powers, inverse = _power_tables(len(self.bytes) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.bytes) + 1, np.uint64)
            np.cumsum(_VALUES[self.bytes] * powers[: len(self.bytes)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * inverse[start])

    def rolling(self, width: int) -> np.ndarray:
        """64-bit hashes of the `width` bytes at every position that has as many after it."""
        n = len(self.bytes) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        self.hashes(np.zeros(1, np.int64), np.zeros(1, np.int64))
        return mix((self._sums[width:] - self._sums[:n]) * _powers[1][:n])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, text index) of every maximal run of bytes that are not ASCII white space."""
        space = IS_SPACE[self.bytes]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space])))
        start, end = edges[0::2], edges[1::2]
        return start, end, np.searchsorted(self.starts, start, side="right") - 1


def shingles(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of `n` words of each text, sorted, and each text's offset into them.

    A text with fewer words is one run of all of them; one without words has none.
    """
    flat = Flat(texts)
    start, end, owner = flat.words()
    word = flat.hashes(start, end)
    per_text = np.bincount(owner, minlength=len(texts))
    runs = np.maximum(per_text - n + 1, np.minimum(per_text, 1))
    first = np.repeat(np.cumsum(per_text) - per_text, runs) + ramp(runs)
    text = np.repeat(np.arange(len(texts)), runs)
    have = np.minimum(per_text, n)[text]
    out = np.full(len(first), 7, np.uint64)
    for i in range(n):
        at = np.minimum(first + i, len(word) - 1) if len(word) else first
        out = np.where(i < have, mix(out * np.uint64(_BASE) + word[at]), out)
    at = np.concatenate([[0], np.cumsum(runs)])
    for a, b in zip(at[:-1], at[1:], strict=True):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    out, text = out[new], text[new]
    return out, np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))]).astype(np.int64)


def ramp(counts: np.ndarray) -> np.ndarray:
    """0..c-1 for each count c, one after the other."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


def as_bytes(texts) -> list[bytes]:
    """UTF-8 of each text; null is empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
