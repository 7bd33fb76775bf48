"""Benchmark passages in training documents, found by greedy string tiling.

Words are compared in lower case without punctuation.  Runs of five words
that a document shares with a benchmark item, found by rolling hashes, are
the seeds.  The longest common runs are marked first and never overlap, so a
passage whose sentences were reordered is still covered.  A document leaks an
item when the tiles cover enough of the item's words.

The benchmark is a query set: it passes through in blocks of bounded size,
and each block meets all documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdscope.llm.words import Lookup, find_terms, slices, windows
from holdscope.session import ship_package

SEED_WORDS = 5
LEAST_COVERAGE = 0.5
BLOCK_CHARACTERS = 4_000_000


@dataclass
class Block:
    """The seeds of some benchmark items: where each distinct seed occurs in which item."""

    ids: list[int]
    length: np.ndarray
    seeds: Lookup
    first: np.ndarray
    count: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _index(rows: list) -> Block:
    items, places, hashes, length = [], [], [], np.zeros(len(rows), dtype=np.int64)
    for part in slices(pa.array([r["text"] for r in rows], pa.string())):
        row, start, end, span = find_terms(part)
        at, value = windows(row, span(start, end), SEED_WORDS)
        words = np.bincount(row, minlength=part.rows)
        length[part.first:part.first + part.rows] = words
        items.append(row[at] + part.first)
        places.append(at - (np.cumsum(words) - words)[row[at]])
        hashes.append(value)
    value = np.concatenate(hashes)
    order = np.argsort(value, kind="stable")
    seeds, first, count = np.unique(value[order], return_index=True, return_counts=True)
    return Block([r["item_id"] for r in rows], length, Lookup(seeds), first, count,
                 np.concatenate(items)[order], np.concatenate(places)[order])


def _blocks(benchmark: DataFrame) -> Iterator[Block]:
    rows, size = [], 0
    chosen = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    for r in chosen.toLocalIterator():
        rows.append(r)
        size += len(r["text"])
        if size >= BLOCK_CHARACTERS:
            yield _index(rows)
            rows, size = [], 0
    if rows:
        yield _index(rows)


def tile(i: np.ndarray, j: np.ndarray, width: int = SEED_WORDS) -> tuple[int, int]:
    """Words covered, and the longest tile, given the places (i in one text, j in the other) of equal seeds."""
    order = np.lexsort((i, i - j))
    i, j = i[order], j[order]
    new = np.ones(len(i), dtype=bool)
    new[1:] = (np.diff(i) != 1) | (np.diff(j) != 1)
    at = np.flatnonzero(new)
    runs = np.diff(at, append=len(i)) + width - 1
    heap = [(-n, a, b) for n, a, b in zip(runs.tolist(), i[at].tolist(), j[at].tolist(), strict=True)]
    heapq.heapify(heap)
    used_i: set[int] = set()
    used_j: set[int] = set()
    longest = 0
    while heap:
        n, a, b = heapq.heappop(heap)
        free = [k for k in range(-n) if a + k not in used_i and b + k not in used_j]
        if len(free) == -n:
            used_i.update(range(a, a - n))
            used_j.update(range(b, b - n))
            longest = max(longest, -n)
            continue
        # What earlier tiles have left of this run goes back, if it is long enough.
        for piece in np.split(np.array(free, dtype=int), np.flatnonzero(np.diff(free) != 1) + 1):
            if len(piece) >= width:
                heapq.heappush(heap, (-len(piece), a + int(piece[0]), b + int(piece[0])))
    return len(used_j), longest


def _leaks(block: Block, column: pa.Array, least: float) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, words covered and longest tile of each leak."""
    for part in slices(column):
        row, start, end, span = find_terms(part)
        at, value = windows(row, span(start, end), SEED_WORDS)
        hit, seed = block.seeds(value)
        times = block.count[seed]
        where = np.repeat(block.first[seed] - np.cumsum(times) + times, times) + np.arange(times.sum())
        i, item, j = np.repeat(at[hit], times), block.item[where], block.place[where]
        order = np.lexsort((j, item, row[i]))
        i, item, j = i[order], item[order], j[order]
        cuts = np.flatnonzero((np.diff(row[i], prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
        for a, b in zip(cuts.tolist(), np.append(cuts, len(i))[1:].tolist(), strict=True):
            need = least * block.length[item[a]]
            # Each seed covers five words at most.
            if (1 + np.count_nonzero(np.diff(j[a:b]))) * SEED_WORDS >= need:
                covered, longest = tile(i[a:b], j[a:b])
                if covered >= need:
                    yield part.first + int(row[i[a]]), int(item[a]), covered, longest


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """``doc_id, item_id, covered_words, longest_tile, coverage`` of each document that leaks an item.

    Null and empty texts leak nothing, nor do items of fewer than five words.
    Repeated rows give repeated results; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shape = "doc_id long, item_id long, covered_words long, longest_tile long, coverage double"
    found = docs.sparkSession.createDataFrame([], shape)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for block in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(_leaks(block, batch.column(1), least))
                ids = batch.column(0).take(pa.array([r[0] for r in rows], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(x, pa.int64()) for x in (
                        [block.ids[r[1]] for r in rows], [r[2] for r in rows], [r[3] for r in rows])),
                     pa.array([r[2] / int(block.length[r[1]]) for r in rows], pa.float64())],
                    ["doc_id", "item_id", "covered_words", "longest_tile", "coverage"])
        found = found.unionByName(texts.mapInArrow(run, shape))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that leak no item."""
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")
    for block in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[r[0] for r in _leaks(block, batch.column(place), least)]] = False
                yield batch.filter(pa.array(keep))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
