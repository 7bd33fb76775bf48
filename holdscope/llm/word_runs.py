"""Repeated runs of words: stretches that go round with a fixed period.

All runs of a word sequence are found in time proportional to its length:

1. A suffix tree of the sequence (Ukkonen's construction) and one of its
   reversal, each walked once, tell how far any two places read alike to the
   right and to the left.  The lowest common ancestor of two leaves is a
   range minimum over that walk, looked up in constant time.
2. Every run contains a Lyndon word of its period that is the longest one at
   its place, in the order of the words or in the opposite order.  These
   are the candidates, at most two for each word.
3. Each candidate is extended in both directions as far as words one period
   apart are the same.

Each word of a run stands in it at least ``LEAST_ROUNDS`` times, so words that
are rarer than that cut a text into pieces.  The trees are built for pieces in
which every word is frequent enough; ordinary prose leaves none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdscope.session import ship_package

LEAST_WORDS = 6
LEAST_ROUNDS = 4
# How often a text is cut at words that are too seldom.
CUTS = 6
_RUNS = "runs array<struct<start: long, length: long, period: long>>"
_STRONGEST = "strongest struct<start: long, length: long, period: long>"


class SuffixTree:
    """Longest common beginnings of a sequence's suffixes, from one walk over its suffix tree."""

    def __init__(self, symbols: Sequence[int]) -> None:
        """``symbols`` are whole numbers from 1 up; 0 is added as the end, smaller than all."""
        text = [*symbols, 0]
        self._walk(text, *_grow(text))

    def _walk(self, text: list[int], width: int, edges: dict[int, int], start: list[int], end: list[int]) -> None:
        """List the leaves in order, with the depth at which each parts from the one before."""
        n = len(text)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        child = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        bounds = np.searchsorted(keys[order], np.arange(len(start) + 1, dtype=np.int64) * width).tolist()
        leaves, parting = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, shared = stack.pop()
            low, high = bounds[node], bounds[node + 1]
            if low == high:
                leaves.append(n - depth)
                parting.append(shared)
                continue
            for k in range(high - 1, low, -1):
                stack.append((child[k], depth + end[child[k]] - start[child[k]], depth))
            stack.append((child[low], depth + end[child[low]] - start[child[low]], shared))
        self.rank = np.empty(n, dtype=np.int64)
        self.rank[leaves] = np.arange(n)
        self._parting = np.array(parting, dtype=np.int64)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` (never equal) have in common at their start."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        # Only one level of the range-minimum table is held at a time.
        table = self._parting
        for k in range(int(level.max(initial=-1)) + 1):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
            table = np.minimum(table[:-1 << k], table[1 << k:])
        return found


def _grow(text: list[int]) -> tuple[int, dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree: edges by node and first symbol, and the stretch of text on each node's edge."""
    n, width = len(text), max(text) + 1
    edges: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    node = at = length = waiting = 0
    for i, symbol in enumerate(text):
        fresh = 0
        waiting += 1
        while waiting:
            if not length:
                at = i
            key = node * width + text[at]
            child = edges.get(key)
            if child is None:
                edges[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if fresh:
                    link[fresh] = node
                    fresh = 0
            else:
                low = start[child]
                span = end[child] - low
                if length >= span:
                    node, at, length = child, at + span, length - span
                    continue
                if text[low + length] == symbol:
                    if fresh:
                        link[fresh] = node
                    length += 1
                    break
                # Split the edge: a new inner node, and a leaf for the new symbol.
                inner = len(start)
                edges[key] = inner
                edges[inner * width + text[low + length]] = child
                edges[inner * width + symbol] = inner + 1
                start += [low, i]
                end += [low + length, n]
                link += [0, 0]
                start[child] = low + length
                if fresh:
                    link[fresh] = inner
                fresh = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                at = i - waiting + 1
    return width, edges, start, end


def _next_beyond(rank: list[int]) -> tuple[list[int], list[int]]:
    """For each place the next one of lower rank, and the next one of higher rank (the last place if none)."""
    last = len(rank) - 1
    lower, higher = [last] * len(rank), [last] * len(rank)
    falling, rising = [], []
    for i, r in enumerate(rank):
        while falling and rank[falling[-1]] > r:
            lower[falling.pop()] = i
        while rising and rank[rising[-1]] < r:
            higher[rising.pop()] = i
        falling.append(i)
        rising.append(i)
    return lower, higher


def runs_of(symbols: Sequence[int], least: int = LEAST_WORDS, rounds: int = LEAST_ROUNDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a sequence of whole numbers from 1 up, in order.

    A run has at least ``least`` members and ``rounds`` (2 or more) periods.
    """
    n = len(symbols)
    if n < least:
        return []
    right, left = SuffixTree(symbols), SuffixTree(symbols[::-1])
    place = np.arange(n)
    found = []
    for ends in _next_beyond(right.rank.tolist()):
        period = np.array(ends[:n]) - place
        at = np.flatnonzero(place + period < n)
        start, period = at, period[at]
        ahead = right.common(start, start + period)
        # Place i is place n - 1 - i of the reversal; nothing lies before the first.
        behind = np.zeros(len(start), dtype=np.int64)
        inner = np.flatnonzero(start > 0)
        behind[inner] = left.common(n - start[inner], n - start[inner] - period[inner])
        length = behind + period + ahead
        keep = length >= np.maximum(least, rounds * period)
        found.append(np.stack([start - behind, length, period], axis=1)[keep])
    return sorted({tuple(r) for r in np.concatenate(found).tolist()}, key=lambda r: (r[0], r[2]))


def frequent_pieces(words: np.ndarray, least: int = LEAST_WORDS, rounds: int = LEAST_ROUNDS) -> list[tuple[int, int]]:
    """Bounds of the pieces that can hold a run: words that stand too seldom in their piece cut it.

    Cutting makes more words too seldom, so it is repeated a few times; what
    is left then may be more than needed, never less.
    """
    place, piece = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
    for _ in range(CUTS):
        _, group, count = np.unique(piece * (int(words.max()) + 1) + words[place], return_inverse=True,
                                    return_counts=True)
        keep = count[group] >= rounds
        place, piece = place[keep], piece[keep]
        piece = np.cumsum((np.diff(place, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0))
        long = np.bincount(piece)[piece] >= least
        place, piece = place[long], piece[long]
    if not len(place):
        return []
    cuts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
    return [(int(place[a]), int(place[b - 1]) + 1) for a, b in zip(cuts, [*cuts[1:], len(place)], strict=True)]


def runs_of_words(words: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a list of words, in order."""
    if len(words) < LEAST_WORDS:
        return []
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words])
    found = []
    for low, high in frequent_pieces(ids):
        # Numbered anew, so that the trees' edges have small keys.
        piece = np.unique(ids[low:high], return_inverse=True)[1] + 1
        found += [(low + start, length, period) for start, length, period in runs_of(piece.tolist())]
    return found


def without_rounds(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> list[bytes]:
    """The words, less those that any run repeats after its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, strongest, collapsed = [], [], []
        for text in batch.column(1).cast(pa.binary()):
            # Bytes are split at exactly the space characters that end a word.
            words = (text.as_py() or b"").split()
            found = runs_of_words(words)
            runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
            strongest.append(max(runs[-1], key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]),
                                 default=None))
            collapsed.append(b" ".join(without_rounds(words, found) if found else words))
        run = pa.struct([(k, pa.int64()) for k in ("start", "length", "period")])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(runs, pa.list_(run)), pa.array(strongest, run),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "strongest", "collapsed"])


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, strongest, collapsed`` for every row of ``docs``.

    A run is a stretch of at least six words in which words one period apart
    are the same, at least four periods long and as long as possible.
    ``runs`` lists start (word number from 0), length and period by start,
    then period.  ``strongest`` is the run of most periods (ties: the first,
    then the shortest period), null without runs.  ``collapsed`` holds the
    words, joined by one space, without those that a run repeats after its
    first period.  Null and empty texts have no words.  Repeated rows each
    give a row, other columns are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    kind = dict(docs.select(id_col).dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        _scan, f"doc_id {kind}, {_RUNS}, {_STRONGEST}, collapsed string")
