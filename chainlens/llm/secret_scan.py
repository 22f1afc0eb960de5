"""Secrets in texts: known patterns, and strings that pass a battery of randomness tests.

Candidates are long runs of the characters that keys are written in. For each,
the encoding is inferred from its characters, and three tests ask whether it
could be random in it: chi-squared uniformity over the alphabet, runs above and
below the alphabet's middle, and serial correlation. Their p-values are combined
(Fisher). Ordinary text passes by chance, short text more often; how often is
measured on the corpus itself, with decoys: ordinary words from all over each document
run together, with a number among them, to a candidate's length. For each length class the threshold is the lowest
p-value at which decoys predict at most a share FALSE_SHARE of false discoveries.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

MIN_CHARS = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Alphabets from narrow to wide; a candidate's encoding is the first that has all its characters.
ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/-_",
)
_GROUPS = 6  # the alphabet's parts whose counts are compared: common letters first, as words have far more of these
_COMMON = "etaoinsrhldcumfpgwybvkxjqz"
_PARTS = tuple(
    {c: i * _GROUPS // len(a) for i, c in enumerate(sorted(a, key=lambda c: (c.isupper(), _COMMON.find(c.lower()) % 99)))} for a in ALPHABETS
)
LENGTHS = (20, 24, 32, 48, 64)  # least characters of each length class
_BINS = 60  # of the combined p-value, by its logarithm
LAST_BIN = 11  # beyond it, at p-values under 0.001, a string is not random whatever the decoys say
FALSE_SHARE = 0.01
NEXT_WORD = 200  # characters in which a word follows any place of ordinary text
_WORD = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]+)")


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known patterns, in order."""
    out = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    out += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(out)


def _chi_squared_tail(x: float, df: int) -> float:
    """Upper tail, by the cube-root approximation to the normal distribution."""
    z = ((x / df) ** (1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df))
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(token: str) -> float:
    """Combined p-value of the three tests; small for strings that are not random in their encoding."""
    token = token.rstrip("=")
    chars = set(token)
    encoding = next((i for i, a in enumerate(_PARTS) if chars <= a.keys()), None)
    if encoding is None or len(token) < 2:
        return 0.0
    alphabet, part = ALPHABETS[encoding], _PARTS[encoding]
    at, n, k = [alphabet.index(c) for c in token], len(token), len(alphabet)
    counts, sizes = [0] * _GROUPS, [0] * _GROUPS
    for i in part.values():
        sizes[i] += 1
    for c in token:
        counts[part[c]] += 1
    uniform = _chi_squared_tail(sum((c - n * s / k) ** 2 / (n * s / k) for c, s in zip(counts, sizes, strict=True)), _GROUPS - 1)
    high = [2 * i >= k for i in at]
    up, down = sum(high), n - sum(high)
    if not up or not down:
        return 0.0
    mean = 1 + 2 * up * down / n
    variance = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    centre = sum(at) / n
    spread = sum((i - centre) ** 2 for i in at)
    serial = sum((a - centre) * (b - centre) for a, b in zip(at, at[1:], strict=False)) / spread if spread else 1.0
    two_sided = lambda z: max(math.erfc(abs(z) / math.sqrt(2)), 1e-300)
    parts = (max(uniform, 1e-300), two_sided((runs - mean) / math.sqrt(variance)), two_sided((serial + 1 / n) * math.sqrt(n)))
    half = -sum(map(math.log, parts))
    return math.exp(-half) * (1 + half + half * half / 2)  # chi-squared with 6 degrees of freedom


def _bin(p: float) -> int:
    return min(_BINS - 1, int(-4 * math.log10(p))) if p > 0 else _BINS - 1


def _length_class(n: int) -> int:
    return sum(n >= x for x in LENGTHS) - 1


def _key(token: str) -> int:
    return int.from_bytes(hashlib.blake2b(token.encode(), digest_size=8).digest(), "little", signed=True)


def _candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, float]]:
    """(start, end, p-value) of the candidates that overlap no known secret."""
    starts, ends = [a for a, _, _ in known], [0, *accumulate((b for _, _, b in known), max)]
    for m in _CANDIDATE.finditer(text):
        if ends[bisect_left(starts, m.end())] <= m.start():
            yield m.start(), m.end(), randomness(m[0])


def _decoys(text: str) -> Iterator[str]:
    """For each length class ordinary words from all over the text run together, with a number among them."""
    draw = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    for least, most in pairwise((*LENGTHS, 2 * LENGTHS[-1])):
        n = int(least + draw.random() * (most - least))
        parts, size = [str(int(10 ** (1 + 3 * draw.random())))], 0
        for _ in range(n):
            at = int(draw.random() * len(text))
            word = _WORD.search(text, at, at + NEXT_WORD)
            if word and len(word[1]) < MIN_CHARS:
                parts.append(word[1])
                size += len(word[1])
                if size >= n:
                    break
        else:
            continue  # hardly any words
        parts.insert(int(draw.random() * 3), parts.pop(0))
        yield "".join(parts)[:n]


def _tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = set()
        for text in pdf["text"]:
            if text:
                for start, end, p in _candidates(text, known_secrets(text)):
                    rows.add((0, _length_class(end - start), _bin(p), _key(text[start:end])))
                rows.update((1, _length_class(len(decoy)), _bin(randomness(decoy)), _key(decoy)) for decoy in _decoys(text))
        yield pd.DataFrame(list(rows), columns=["decoy", "length", "place", "key"])


def thresholds(counts: np.ndarray) -> list[int]:
    """For each length class the last bin that counts as random, or -1; counts: [candidates, decoys] by class and bin.

    Beyond LAST_BIN candidates are ordinary text. Their number, divided by the share of
    decoys there, estimates how many candidates are ordinary text in all; the share
    of decoys up to a bin then tells how many of these it takes for random.
    """
    out = []
    for found, decoys in zip(np.cumsum(counts[0], axis=1), np.cumsum(counts[1], axis=1), strict=True):
        beyond = (decoys[-1] - decoys[LAST_BIN]) / max(decoys[-1], 1)
        ordinary = min(found[-1], (found[-1] - found[LAST_BIN] + 1) / beyond) if beyond else found[-1]
        false = ordinary * (decoys + 1) / (decoys[-1] + 1)
        good = np.flatnonzero((found > 0) & (false <= FALSE_SHARE * found))
        good = good[good <= LAST_BIN]
        out.append(int(good[-1]) if len(good) else -1)
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with the column secrets: array of (kind, start, end) in order of start, then of KINDS.

    `docs` has text (string; null is empty and holds none). Offsets count code
    points, the end is exclusive. Kinds are assign (a key word and its value),
    access (access key ids), hex (24 or more digits), each without overlaps, and random:
    candidates outside these that pass the randomness tests at their length's
    threshold. The thresholds count all texts of `docs`, and a string that occurs often once;
    a few short texts give too few decoys to tell random strings. A column named secrets is replaced.
    """
    counts = np.zeros((2, len(LENGTHS), _BINS), np.int64)
    tally = docs.select("text").mapInPandas(_tally, "decoy int, length int, place int, key bigint").distinct()
    for decoy, length, place, n in tally.groupBy("decoy", "length", "place").agg(F.count("*")).collect():  # at most 600 rows
        counts[decoy, length, place] = n
    limit = thresholds(counts)

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(column: pd.Series) -> pd.Series:
        out = []
        for text in column:
            found = known_secrets(text or "")
            found += [(a, 3, b) for a, b, p in _candidates(text or "", found) if _bin(p) <= limit[_length_class(b - a)]]
            out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)])
        return pd.Series(out, dtype=object)

    return docs.withColumn("secrets", spans("text"))
