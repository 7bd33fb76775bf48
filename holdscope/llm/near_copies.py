"""Near-duplicate documents by weighted word shingles.

Two texts are near copies when the weighted Jaccard similarity of their
multisets of five-word shingles is 0.8 or more.  The steps:

1. Every text gets a BagMinHash signature: each shingle runs Poisson
   processes over doubling intervals of its weight (how often it occurs),
   and each register keeps the earliest arrival, so two registers agree with
   a probability equal to the weighted similarity.
2. Exact copies fold into one representative before anything is compared.
3. Signatures are cut into bands, and texts with an equal band share a bucket.
   Each text is compared with one hub, the text of most company that it meets
   most often, and texts that are similar to their hub join its class.  A large group
   is drawn together in this way by as many pairs as it has members.
4. Texts whose buckets still hold several classes, such as pages of one
   template, are settled exactly, by a prefix join of their whole multisets.

Every link is verified on the full multisets.  Signatures are random, so two
similar texts may share no band, and then a link can be missed: 2 in 10,000 at a
similarity of 0.8, fewer above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdscope.llm.set_pairs import (
    candidate_pairs,
    classes_of,
    hub_pairs,
    in_mixed_buckets,
    shared_by_others,
    similar_pairs,
)
from holdscope.llm.words import Slice, counted, find_words, hash_spans, mix, shingles, slices
from holdscope.operators.joins import measured_broadcast
from holdscope.session import ensure_checkpoint_dir, ship_package, shuffle_files_removed

# Least similarity, in percent.
LEAST_PERCENT = 80
REGISTERS = 64
BAND_ROWS = 4


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _arrivals(row: np.ndarray, value: np.ndarray, weight: np.ndarray, limit: np.ndarray, out: np.ndarray) -> None:
    """Lower ``out[row, register]`` to the earliest arrival before ``limit[row]``."""
    registers = out.shape[1]
    level = 0
    while len(row):
        # Interval 0 holds weights up to 1, interval k those from 2**(k-1) to 2**k.
        low, high = (0, 1) if level == 0 else (1 << (level - 1), 1 << level)
        r, w, until = row, weight, limit[row]
        state = mix(value + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64)))
        time = np.zeros(len(r))
        while len(r):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_uniform(state)) / (registers * (high - low))
            live = time < until
            r, w, until, state, time = r[live], w[live], until[live], state[live], time[live]
            spot = mix(state ^ np.uint64(0xD1B54A32D192ED03))
            # A point counts if the weight at which it falls is within the shingle's own.
            inside = low + _uniform(spot) * (high - low) <= w
            register = (mix(spot) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(out, (r[inside], register[inside]), time[inside])
        more = weight > high
        row, value, weight = row[more], value[more], weight[more]
        level += 1


def signatures(row: np.ndarray, value: np.ndarray, weight: np.ndarray, rows: int,
               registers: int = REGISTERS) -> np.ndarray:
    """BagMinHash arrival times per text; texts without shingles keep infinities."""
    out = np.full((rows, registers), np.inf)
    total = np.bincount(row, weights=weight, minlength=rows)
    limit = (np.log(registers) + 3) / np.maximum(total, 1)
    todo = np.flatnonzero(total)
    while len(todo):
        mine = np.isin(row, todo) if len(todo) < rows else slice(None)
        _arrivals(row[mine], value[mine], weight[mine], limit, out)
        todo = todo[np.isinf(out[todo]).any(axis=1)]
        limit[todo] *= 2
    return out


def _bands(times: np.ndarray) -> np.ndarray:
    """One number for each band of registers, and for its place in the signature."""
    bits = times.view(np.uint64).reshape(len(times), times.shape[1] // BAND_ROWS, BAND_ROWS)
    total = np.tile(np.arange(bits.shape[1], dtype=np.uint64), (len(times), 1))
    for k in range(BAND_ROWS):
        total = mix(total + bits[:, :, k])
    return total.view(np.int64)


def _bags(column: pa.Array) -> Iterator[tuple[Slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, hash and weight of each distinct shingle of many texts."""
    for part in slices(column):
        row, start, end = find_words(part)
        yield part, *counted(*shingles(row, hash_spans(part.data, start, end)))


def _digest(part: Slice, rows: np.ndarray) -> pa.Array:
    return pa.array([hashlib.blake2b(part.data[part.bounds[i]:part.bounds[i + 1]], digest_size=16).digest()
                     for i in rows], pa.binary())


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, row, value, weight in _bags(batch.column(1)):
            at = np.unique(row)
            bands = _bands(signatures(row, value, weight, part.rows)[at])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at + part.first)), _digest(part, at), pa.ListArray.from_arrays(
                    np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.reshape(-1)),
            ], ["id", "digest", "bands"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multisets as sets: a shingle's further occurrences are members of their own."""
    for batch in batches:
        for part, row, value, weight in _bags(batch.column(1)):
            time = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            items = mix(np.repeat(value, weight) + time.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            bounds = np.searchsorted(np.repeat(row, weight), np.arange(part.rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(part.first, part.rows), _digest(part, np.arange(part.rows)),
                pa.ListArray.from_arrays(bounds, items.view(np.int64))], ["id", "digest", "items"])


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its class), ``kept``.

    ``kept`` marks one document of each class.  Null texts and texts without
    a word are compared with nothing: each is a class of its own.  Ids are
    whole numbers; rows without an id are left out, and of rows that repeat an
    id one counts.  Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    with shuffle_files_removed(spark):
        signed = texts.where("text is not null").mapInArrow(_sign, "id long, digest binary, bands array<long>")
        signed = signed.checkpoint()
        known = signed.groupBy("id").agg(F.min("digest").alias("digest")).checkpoint()
        equal = known.groupBy("digest").agg(F.min("id").alias("id"))
        buckets = shared_by_others(signed.join(equal, ["id", "digest"], "left_semi").select(
            "id", F.explode("bands").alias("token"))).checkpoint()
        company = buckets.groupBy("id").agg(F.sum("df").alias("typical"))
        members, _ = measured_broadcast(company.select("id").join(equal, "id"))
        sets = texts.join(members, "id", "left_semi").mapInArrow(_whole, "id long, digest binary, items array<long>")
        sets = sets.join(members, ["id", "digest"], "left_semi").select("id", "items").checkpoint()
        links = similar_pairs(sets, hub_pairs(buckets.join(company, "id")), percent).checkpoint()
        classes = classes_of(members.select("id"), links).checkpoint()
        left = in_mixed_buckets(buckets.select("token", "id").join(classes, "id")).select("id").distinct()
        pairs = candidate_pairs(sets.join(left, "id", "left_semi"), classes, percent).checkpoint()
        classes = classes_of(equal.select("id"), links.unionByName(similar_pairs(sets, pairs, percent)))
    roots = known.join(equal.join(classes, "id").select("digest", "root"), "digest").select("id", "root")
    return texts.select("id").distinct().join(roots, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("root", "id").alias("class_id"),
        F.coalesce(F.col("root") == F.col("id"), F.lit(True)).alias("kept"))
