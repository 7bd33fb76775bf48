"""Toxic passages by maximum-scoring segments.

Every word, and every beginning of a word, has a log-odds of standing in a
toxic rather than a clean document, smoothed by a Dirichlet prior that
follows its overall frequency.  A linear scan over a text's word scores finds
all its maximal segments.  How high the best segment of a clean text of that
length gets by chance follows an extreme-value distribution, so a segment
counts by how far it exceeds that; the sum over a document is then turned
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdscope.llm.learning import TRAINING_ROWS, training_rows
from holdscope.llm.words import Lookup, Slice, SpanHashes, find_terms, slices
from holdscope.session import ship_package

PREFIX_BYTES = (4, 5, 6, 7, 8)
# Prior strength, in documents; least toxic documents with a feature; least log-odds and their z-score.
PRIOR_DOCUMENTS = 50.0
LEAST_DOCUMENTS = 5
LEAST_ODDS = 2.0
LEAST_Z = 3.0
# What a word without toxic evidence costs a segment.
NEUTRAL = -0.25

@dataclass
class ToxicityModel:
    """Feature scores, the chance distribution of clean segments, and the final calibration."""

    features: Lookup
    scores: np.ndarray
    scale: float = 1.0
    location: float = 0.0
    slope: float = 1.0
    offset: float = 0.0


def _features(start: np.ndarray, end: np.ndarray, hashes: SpanHashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word positions and feature hashes: whole words, then beginnings of each length."""
    yield np.arange(len(start)), hashes(start, end)
    for n in PREFIX_BYTES:
        at = np.flatnonzero(end - start > n)
        yield at, hashes(start[at], start[at] + n) + np.uint64(n)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False)
        for part in slices(batch.column(0)):
            row, start, end, hashes = find_terms(part, digits=False)
            for at, value in _features(start, end, hashes):
                pair = np.unique(np.rec.fromarrays([value, row[at]]))
                value, toxic = pair.f0, label[part.first + pair.f1] > 0
                value, place = np.unique(value, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), pa.array(np.bincount(place, toxic, len(value)).astype(np.int64)),
                     pa.array(np.bincount(place, ~toxic, len(value)).astype(np.int64))], ["feature", "toxic", "clean"])


def _segments(at: np.ndarray, gain: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of one text, from its scored words alone, in linear time.

    Each segment remembers the nearest earlier one that began at a lower
    total, so the search for one to join never passes the same segments twice.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, nearest lower
    total, last = 0.0, -1
    for i, g in zip(at.tolist(), gain.tolist(), strict=True):
        total += NEUTRAL * (i - last - 1)
        last, first, before = i, i, total
        total += g
        k = len(found) - 1
        while k >= 0:
            if found[k][2] < before:
                if found[k][3] >= total:
                    break
                first, before = found[k][0], found[k][2]
                lower = found[k][4]
                del found[k:]
                k = lower
            else:
                k = found[k][4]
        found.append((first, i, before, total, k))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _scan(model: ToxicityModel, column: pa.Array) -> Iterator[tuple[Slice, np.ndarray, np.ndarray, np.ndarray, dict]]:
    """For each slice: the words' rows, starts and ends, and the segments of each row that has any."""
    for part in slices(column):
        row, start, end, hashes = find_terms(part, digits=False)
        gain = np.zeros(len(row))
        for at, value in _features(start, end, hashes):
            hit, feature = model.features(value)
            gain[at[hit]] = np.maximum(gain[at[hit]], model.scores[feature])
        # A word said again at once adds nothing.
        whole = hashes(start, end)
        gain[1:][whole[1:] == whole[:-1]] = 0
        hot = np.flatnonzero(gain)
        first = np.searchsorted(row, np.arange(part.rows))
        cuts = np.flatnonzero(np.diff(row[hot], prepend=-1))
        found = {int(row[g[0]]): _segments(g - first[row[g[0]]], gain[g]) for g in np.split(hot, cuts[1:]) if len(g)}
        yield part, row, start, end, found


def _evidence(model: ToxicityModel, words: int, segments: list) -> float:
    """By how much a text's segments exceed what chance gives a clean text of its length."""
    chance = model.location + model.scale * np.log(max(words, 1))
    return sum(max(0.0, (score - chance) / model.scale) for _, _, score in segments)


def _chances(model: ToxicityModel, words: np.ndarray, found: dict) -> tuple[np.ndarray, np.ndarray]:
    """Evidence and probability of being toxic of each text of a slice."""
    evidence = np.array([_evidence(model, n, found.get(i, [])) for i, n in enumerate(words.tolist())])
    return evidence, 1 / (1 + np.exp(-(model.slope * np.log1p(evidence) + model.offset)))


def _measure(model: ToxicityModel, evidence: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row, _, _, found in _scan(model, batch.column(0)):
                words = np.bincount(row, minlength=part.rows)
                value = [(_evidence(model, words[i], found.get(i, [])) if evidence else
                          max((s for _, _, s in found.get(i, [])), default=0.0)) for i in range(part.rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(part.first, part.rows), pa.array(words), pa.array(value, pa.float64())],
                    ["label", "words", "value"])
    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic fit, lightly held towards 0."""
    w, a = np.zeros(2), np.column_stack([x, np.ones(len(x))])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + np.diag([0.1, 0.01])
        w -= np.linalg.solve(hessian, a.T @ (p - y) + np.array([0.1, 0.01]) * w)
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents that are not held out."""
    ship_package(docs.sparkSession)
    sample = training_rows(docs, labels, "toxic", rows).checkpoint()
    size = {r["toxic"]: r["n"] for r in
            sample.groupBy((F.col("label") > 0).alias("toxic")).agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = size.get(True, 0), size.get(False, 0)
    if not toxic or not clean:
        return ToxicityModel(Lookup(np.zeros(0, dtype=np.uint64)), np.zeros(0), offset=-3.0)
    counts = sample.mapInArrow(_count, "feature long, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    prior = PRIOR_DOCUMENTS * (F.col("toxic") + F.col("clean")) / (toxic + clean)
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (toxic + PRIOR_DOCUMENTS)) - F.log(b / (clean + PRIOR_DOCUMENTS))
    # A bounded table: features of several sampled documents that lean clearly to the toxic side.
    table = counts.where(F.col("toxic") >= LEAST_DOCUMENTS).select("feature", odds.alias("odds"), (
        odds / F.sqrt(1 / a + 1 / b)).alias("z")).where((F.col("z") >= LEAST_Z) & (F.col("odds") >= LEAST_ODDS)).toPandas()
    model = ToxicityModel(Lookup(table["feature"].to_numpy(np.int64).view(np.uint64)), table["odds"].to_numpy(float))
    shape = "label int, words long, value double"
    best = sample.mapInArrow(_measure(model, False), shape).where("label = 0 and words > 0").toPandas()
    # Gumbel distribution by two quantiles, which a few mislabelled texts don't move, the length taken off.
    middle, high = best["value"].quantile([0.5, 0.95]) if len(best) else (0.0, 0.0)
    model.scale = max(0.3, float(high - middle) / (np.log(-np.log(0.5)) - np.log(-np.log(0.95))))
    model.location = float(middle - model.scale * np.log(best["words"].median() if len(best) else 1))
    seen = sample.mapInArrow(_measure(model, True), shape).toPandas()
    model.slope, model.offset = _logistic(np.log1p(seen["value"].to_numpy()), (seen["label"] > 0).to_numpy(float))
    return model


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below ``least``."""
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_chances(model, np.bincount(row, minlength=part.rows), found)[1] < least
                    for part, row, _, _, found in _scan(model, batch.column(place))]
            yield batch.filter(pa.array(np.concatenate([*keep, np.zeros(0, dtype=bool)])))

    return docs.mapInArrow(run, docs.schema)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1) and the toxic ``passages`` (code points, end exclusive) of every document.

    Null and empty texts score as a text without toxic words.  Repeated rows
    give repeated results; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row, start, end, found in _scan(model, batch.column(1)):
                words = np.bincount(row, minlength=part.rows)
                first = np.cumsum(words) - words
                chance, passages = _chances(model, words, found)[1], [[] for _ in range(part.rows)]
                for i, segments in found.items():
                    here = part.bounds[i]
                    place = np.cumsum((part.data[here:part.bounds[i + 1]] & 0xC0) != 0x80)
                    for a, b, value in segments:
                        if _evidence(model, words[i], [(a, b, value)]) > 0:
                            passages[i].append({"start": int(place[start[first[i] + a] - here]) - 1,
                                                "end": int(place[end[first[i] + b] - 1 - here]), "score": value})
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(chance), pa.array(passages, kind)],
                    ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, passages array<struct<start: long, end: long, score: double>>")
