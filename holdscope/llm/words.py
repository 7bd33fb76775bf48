"""Words and word hashes of many texts at once, on the raw bytes of Arrow columns.

A word is a run of characters other than space and the ASCII controls 9 to
13.  Texts are handled in slices of a few megabytes, so memory stays bounded
for any batch; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[128:] = False
_NOT_LETTER[[*range(65, 91), *range(97, 123)]] = False
_NOT_LETTER_OR_DIGIT = _NOT_LETTER.copy()
_NOT_LETTER_OR_DIGIT[48:58] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_KEYS = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: list[np.ndarray] = []


@dataclass
class Slice:
    """Texts ``first`` to ``first + rows - 1`` of a batch as one run of bytes."""

    first: int
    data: np.ndarray
    bounds: np.ndarray  # start of each text, and the end of the last

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices; null texts count as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + slice_bytes, "right")) - 1)
        hi = min(hi, len(column))
        yield Slice(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _steps(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    # Only those for a usual slice are remembered: a worker would keep a long text's for the rest of its life.
    if n > SLICE_BYTES + 1:
        return _steps(_BASE, n), _steps(_BASE_INVERSE, n)
    if not _POWERS:
        _POWERS.extend(_steps(base, SLICE_BYTES + 1) for base in (_BASE, _BASE_INVERSE))
    return _POWERS[0][:n], _POWERS[1][:n]


class SpanHashes:
    """64-bit hashes of spans of bytes; equal spans hash alike wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        power, self._inverse = _powers(len(data) + 1)
        self._total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_KEYS[data] * power[:-1], out=self._total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[start]) * self._inverse[start] + (end - start).astype(np.uint64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each span of bytes."""
    return SpanHashes(data)(start, end)


class Lookup:
    """Finds hashes in a small table: a bit filter first, then a binary search of what passes."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self._seen = np.zeros(1 << 20, dtype=bool)
        self._seen[keys >> np.uint64(44)] = True

    def __call__(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` that are in the table, and their rows of the table."""
        if not len(self.keys):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at = np.flatnonzero(self._seen[values >> np.uint64(44)])
        found = np.minimum(np.searchsorted(self.keys, values[at]), len(self.keys) - 1)
        same = self.keys[found] == values[at]
        return at[same], self.order[found[same]]


def find_words(part: Slice, space: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every word of a slice."""
    solid = ~space[part.data]
    edge = np.zeros(len(solid) + 1, dtype=bool)
    edge[part.bounds] = True
    before, after = np.ones(len(solid), dtype=bool), np.ones(len(solid), dtype=bool)
    before[1:] = ~solid[:-1]
    after[:-1] = ~solid[1:]
    start = np.flatnonzero(solid & (before | edge[:-1]))
    end = np.flatnonzero(solid & (after | edge[1:])) + 1
    return np.searchsorted(part.bounds, start, "right") - 1, start, end


def find_terms(part: Slice, digits: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, SpanHashes]:
    """Row, start, end and hashing of each run of letters (and digits), Latin capitals made small."""
    data = _LOWER[part.data]
    # Capital accented Latin letters: their second byte is 32 below the small letter's.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    data[accented] += 32
    space = _NOT_LETTER_OR_DIGIT if digits else _NOT_LETTER
    return *find_words(Slice(part.first, data, part.bounds), space), SpanHashes(data)


def windows(row: np.ndarray, word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of each run of ``width`` words within one text."""
    n = len(word) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + word[k:k + n]
    at = np.flatnonzero(row[:n] == row[width - 1:])
    return at, mix(total[at])


def shingles(row: np.ndarray, word: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each shingle; a text of fewer words has one shingle, all its words."""
    at, found = windows(row, word, width)
    rows = row[at]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    count = np.diff(first, append=len(row))
    short = count < width
    more = np.zeros(int(short.sum()), dtype=np.uint64)
    for k in range(width - 1):
        has = count[short] > k
        more[has] = more[has] * np.uint64(_BASE) + word[first[short][has] + k]
    return np.concatenate([rows, row[first[short]]]), np.concatenate([found, mix(more + np.uint64(1))])


def counted(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs in order, with how often each occurs."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    return row[at], value[at], np.diff(at, append=len(row))
