"""Text quality by a generalised additive model with pairwise interactions.

Each measure of a text is cut into bins.  Boosting visits the measures in
turn and adds a shallow tree's values to one lookup table at a time; then
pairs of measures that still explain errors get small two-way tables.  A
score is the sum of one table entry per measure and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdscope.llm.learning import TRAINING_ROWS, training_rows
from holdscope.llm.measures import FEATURES, measure
from holdscope.llm.words import slices
from holdscope.session import ship_package

BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 60, 30, 5
RATE = 0.3
LEAST_WEIGHT = 2.0


@dataclass
class QualityModel:
    """Bin edges and lookup tables."""

    edges: list[np.ndarray]
    offset: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)])

    def add_up(self, b: np.ndarray) -> np.ndarray:
        coarse = b * PAIR_BINS // BINS
        total = self.offset + self.tables[np.arange(b.shape[1]), b].sum(axis=1)
        return total + sum(t[coarse[:, i], coarse[:, j]] for (i, j), t in self.pairs.items())

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.add_up(self.bins(x))))


def _tree(gradient: np.ndarray, weight: np.ndarray, splits: int) -> tuple[np.ndarray, float]:
    """Values per bin of a regression tree on ordered bins, and the loss it removes."""
    edges = [0, len(gradient)]
    g, w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    removed = 0.0
    for _ in range(splits):
        best = max(((gain(a, k) + gain(k, b) - gain(a, b), k) for a, b in zip(edges, edges[1:], strict=False)
                    for k in range(a + 1, b) if min(w[k] - w[a], w[b] - w[k]) >= LEAST_WEIGHT), default=(0.0, 0))
        if best[0] <= 0:
            break
        removed += best[0]
        edges = sorted([*edges, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(edges, edges[1:], strict=False):
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return out, removed


def _quadrants(g: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of a two-way table into four blocks: their values, and the loss it removes."""
    best, out = 0.0, np.zeros_like(g)
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            blocks = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, None)) for c, d in ((0, j), (j, None))]
            sums = [(g[s].sum(), w[s].sum()) for s in blocks]
            value = sum(x * x / (y + 1.0) for x, y in sums)
            if value > best:
                best = value
                for s, (x, y) in zip(blocks, sums, strict=True):
                    out[s] = x / (y + 1.0)
    return out, best


def boost(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit the tables to measures ``x`` and 0/1 labels ``y``."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0)
             for column in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = QualityModel(edges, offset=float(np.log(share / (1 - share))))
    b = model.bins(x)
    coarse = b * PAIR_BINS // BINS
    total = model.add_up(b)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS if len(x) else 0):
        for f in range(x.shape[1]):
            g, w = errors()
            step = RATE * _tree(np.bincount(b[:, f], g, BINS), np.bincount(b[:, f], w, BINS), 3)[0]
            model.tables[f] += step
            total += step[b[:, f]]
    two_way = lambda i, j, v: np.bincount(coarse[:, i] * PAIR_BINS + coarse[:, j], v, PAIR_BINS ** 2).reshape(
        PAIR_BINS, PAIR_BINS)
    g, w = errors()
    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -_quadrants(two_way(*p, g), two_way(*p, w))[1])
    model.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in ranked[:PAIRS]}
    for _ in range(PAIR_ROUNDS if len(x) else 0):
        for (i, j), table in model.pairs.items():
            g, w = errors()
            step = RATE * _quadrants(two_way(i, j, g), two_way(i, j, w))[0]
            table += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def _matrix(found: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([found[f] for f in FEATURES]).astype(float)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0)):
            x = _matrix(measure(part))
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(part.first, part.rows), *map(pa.array, x.T.copy())],
                                             ["label", *FEATURES])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``rows`` labelled documents that are not held out."""
    ship_package(docs.sparkSession)
    shape = "label int, " + ", ".join(f"{f} double" for f in FEATURES)
    # One short row of numbers for each of a bounded number of documents.
    sample = training_rows(docs, labels, "quality", rows).mapInArrow(_features, shape).toPandas()
    sample = sample.sort_values(list(sample.columns))
    return boost(sample[list(FEATURES)].to_numpy(float), (sample["label"] > 0).to_numpy(float))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher is better) of every document; null texts score as empty ones."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), pa.array(
                    model.score(_matrix(measure(part))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
