"""Quality rules with cross-document line frequency.

Lines are compared by their letters only, so counters, dates and spacing make
no difference.  A line that many different texts of one host contain is page
furniture.  Its first document keeps it; elsewhere it is taken off, and a
document that loses most of its words or keeps too few is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdscope.llm.measures import BASE, lines, measure
from holdscope.llm.words import _powers, find_terms, hash_spans, mix, slices
from holdscope.session import ensure_checkpoint_dir, ship_package

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Different texts of a host that may contain a line, and the share of its words that a document may lose.
MOST_TEXTS_A_HOST = 20
MOST_LOST = 0.5


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(2)):
            found = measure(part)
            row, start, end, span = find_terms(part, digits=False)
            first, _ = lines(part)
            line = np.searchsorted(first, start, "right") - 1
            head = np.flatnonzero(np.diff(line, prepend=-1))
            size = np.diff(head, append=len(line))
            place = np.arange(len(line)) - np.repeat(head, size)
            terms = span(start, end) * _powers(len(place) + 1)[0][place]
            key = mix(np.add.reduceat(terms, head)) if len(head) else terms
            ends = np.append(0, np.cumsum(np.bincount(row[head], minlength=part.rows))).astype(np.int32)
            text = hash_spans(part.data, part.bounds[:-1], part.bounds[1:])
            kept = [batch.column(c).slice(part.first, part.rows) for c in range(2)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(text.view(np.int64)), *(pa.array(found[c].astype(np.int64)) for c in BASE),
                 pa.ListArray.from_arrays(ends, key.view(np.int64)), pa.ListArray.from_arrays(ends, size.astype(np.int64))],
                ["doc_id", "host", "text", *BASE, "lines", "sizes"])


def judge(docs: DataFrame, host: str = "source", most_texts: int = MOST_TEXTS_A_HOST) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``kept`` and ``lost_words`` for every document.

    Null and empty texts have no words and fail.  A null host is a host of
    its own.  Repeated rows of a document give repeated results.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit(
        "")).alias("host"), "text")
    shape = ("doc_id long, host string, text long, " + ", ".join(f"{c} long" for c in BASE)
             + ", lines array<long>, sizes array<long>")
    # Rows have a number of their own, as ids may repeat.
    profile = rows.mapInArrow(_profile, shape).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Copies of a whole text are one text here.
    texts = profile.groupBy("host", "text").agg(F.min_by("lines", "doc_id").alias("lines"), F.min("doc_id").alias("id"))
    seen = texts.select("host", "id", F.explode(F.array_distinct("lines")).alias("line"))
    common = seen.groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts"), F.min("id").alias("owner")).where(
        F.col("texts") > most_texts).drop("texts")
    each = profile.select("row", "doc_id", "host", F.explode(F.arrays_zip("lines", "sizes")).alias("x")).select(
        "row", "doc_id", "host", F.col("x.lines").alias("line"), F.col("x.sizes").alias("size"))
    lost = each.join(common, ["host", "line"]).where("doc_id != owner").groupBy("row").agg(
        F.sum("size").alias("lost_words"))
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    depleted = (F.col("n_words") - F.col("lost_words") < LEAST_WORDS) | (
        F.col("lost_words") > MOST_LOST * F.col("n_words"))
    judged = profile.drop("lines", "sizes", "text", "host").join(lost, "row", "left").withColumn(
        "lost_words", F.coalesce("lost_words", F.lit(0)))
    return judged.select("doc_id", *BASE, base.alias("base_failed"), (
        ~base & ~((F.col("lost_words") > 0) & depleted)).alias("kept"), "lost_words")
