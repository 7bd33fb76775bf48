"""Labelled training rows for the text classifiers, apart from the rows held out for testing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdscope.llm.words import find_words, hash_spans, mix, shingles, slices
from holdscope.session import ship_package

# Most labelled documents a classifier learns from.
TRAINING_ROWS = 20_000
HELD_OUT_ONE_IN = 5
SKETCHES = 4


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing and never learnt from."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT_ONE_IN == 0


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            row, start, end = find_words(part)
            row, value = shingles(row, hash_spans(part.data, start, end))
            least = np.zeros((SKETCHES, part.rows), dtype=np.uint64)
            for k in range(SKETCHES if len(row) else 0):
                least[k] = np.iinfo(np.uint64).max
                np.minimum.at(least[k], row, mix(value + np.uint64(k + 1)))
            columns = [batch.column(c).slice(part.first, part.rows) for c in range(3)]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(x.view(np.int64)) for x in least],
                                             ["doc_id", "text", "label", *(f"s{k}" for k in range(SKETCHES))])


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, the same ones on every run.

    Rows without an id or a label are left out; of repeated labels of one
    document the larger counts.  Of equally labelled near copies about one
    stays, so that a text copied a thousand times teaches no more than others.
    """
    ship_package(docs.sparkSession)
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().where(~held_out(F.col("doc_id")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", F.desc("label")).limit(rows)
    chosen = chosen.groupBy("doc_id").agg(F.max("label").alias("label"))
    # At most `rows` short rows, so the broadcast is bounded.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    columns = ["doc_id", "text", "label", *(f"s{k}" for k in range(SKETCHES))]
    found = found.mapInArrow(_sketch, "doc_id long, text string, label int, " + ", ".join(
        f"{c} long" for c in columns[3:]))
    # Near copies share most of their least shingle hashes: each pass leaves the few that differ in one.
    for key in columns[3:]:
        one = found.groupBy("label", key).agg(F.min_by(F.struct(*columns), "doc_id").alias("row"))
        found = one.select("row.*")
    return found.select("text", "label")
