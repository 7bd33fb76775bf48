"""Documents linked by the Jaccard similarity of their word shingles, as an exact set join.

Two sets of similarity t share enough members that, in any common order of all
shingles, the first ``n - ceil(t * n) + m`` of a set of n must contain ``m`` of the
partner's.  How long that prefix is follows from what it would cost:

1. Equal sets fold into one.  Every other one is sieved by a prefix in hash
   order that asks for many matches: a document whose prefix holds too few
   shingles of any other document has no partner.  Most documents end here.
2. In what is left, each shingle's bucket links its members to the most
   typical one, and links that hold join documents into classes.  A large group of
   near copies thus becomes one class after pairs in proportion to its size.
3. Buckets that still hold several classes are settled exactly.  Their
   documents' whole sets are put in order of frequency, rare shingles first.
   Documents whose prefixes hit crowded buckets get a longer prefix and need
   as many more matches before they are compared.

Every pair that the prefixes leave is verified on the whole sets, so no link
is missed and none is made up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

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
from holdscope.llm.words import _LOWER, Slice, counted, find_words, hash_spans, shingles, slices
from holdscope.operators.joins import measured_broadcast
from holdscope.session import ensure_checkpoint_dir, ship_package, shuffle_files_removed

SHINGLE_WORDS = 3
# Least similarity, in percent.
LEAST_PERCENT = 90
# Matches that the sieve asks for: one in so many shingles.
SIEVE = 20


def _sieve_matches(n: np.ndarray) -> np.ndarray:
    return np.maximum(1, n // SIEVE)


def _least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """Members that a set of ``n`` shares at least with a similar one."""
    return -(-n * percent // 100)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[Slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Row and hash of each distinct shingle of a batch's texts, in order, and where each row begins."""
    for part in slices(batch.column(1)):
        data = _LOWER[part.data]
        row, start, end = find_words(Slice(part.first, data, part.bounds))
        row, value, _ = counted(*shingles(row, hash_spans(data, start, end), SHINGLE_WORDS))
        yield part, row, value.view(np.int64), np.searchsorted(row, np.arange(part.rows + 1))


def _digests(value: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([hashlib.blake2b(value[a:b], digest_size=16).digest() for a, b in zip(
        bounds[:-1], bounds[1:], strict=True)], pa.binary())


def _prefixes(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row, value, bounds in _sets(batch):
                n = np.diff(bounds)
                take = np.minimum(n, n - _least_shared(n, percent) + _sieve_matches(n))
                first = value[np.arange(len(row)) - bounds[row] < take[row]]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, part.rows), _digests(value, bounds), pa.array(n),
                    pa.array(_sieve_matches(_least_shared(n, percent))),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(take)]).astype(np.int32), first),
                ], ["id", "digest", "n", "need", "prefix"])
    return run


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, _, value, bounds in _sets(batch):
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(part.first, part.rows), _digests(value, bounds),
                pa.ListArray.from_arrays(bounds.astype(np.int32), value)], ["id", "digest", "items"])


def _sieved(signed: DataFrame, reps: DataFrame) -> DataFrame:
    """``token, id, need, typical`` of ``reps`` with at least ``need`` prefix shingles that others have too.

    ``typical`` is the share of the document's prefix that others have.
    """
    rows = signed.select("id", F.explode("prefix").alias("token"))
    asked = signed.select("id", "need", F.size("prefix").alias("size")).join(reps, "id", "left_semi").distinct()
    for _ in range(2):
        # The first time, copies of a text stand in for it; then only one of each is left.
        found = shared_by_others(rows.select("id", "token")).drop("df").checkpoint()
        enough = found.groupBy("id").agg(F.count(F.lit(1)).alias("shared")).join(asked, "id").where("shared >= need")
        rows = found.join(enough.select("id", "need", (F.col("shared") / F.col("size")).alias("typical")), "id")
    return rows


def _unsettled(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Ids of documents that meet other classes often enough to have a partner there."""
    rows = buckets.select("token", "id", "need").join(classes, "id")
    for _ in range(2):
        met = in_mixed_buckets(rows).checkpoint()
        rows = met.join(met.groupBy("id").agg(F.count(F.lit(1)).alias("n")), "id").where("n >= need").drop("n")
    return rows.select("id").distinct()


def linked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the size of each document's set and the smallest id it is linked to.

    A text's set are its distinct runs of three words, A to Z in lower case; a
    shorter text is one run.  Documents are linked when their sets are at least
    ``percent`` similar, directly or through others.  Null texts and texts
    without words have no shingles and no links.  Ids are whole numbers; rows
    without one are left out, and of rows that repeat an id one counts.  Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    with shuffle_files_removed(spark):
        signed = texts.mapInArrow(_prefixes(percent), "id long, digest binary, n long, need long, prefix array<long>")
        signed = signed.checkpoint()
        # Of rows that repeat an id, one counts.
        known = signed.groupBy("id").agg(F.min(F.struct("digest", "n")).alias("x")).select("id", "x.digest", "x.n")
        known = known.checkpoint()
        equal = known.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"))
        buckets = _sieved(signed.select("id", "need", "prefix"), equal.select("id")).checkpoint()
        members, _ = measured_broadcast(buckets.select("id").distinct().join(equal, "id"))
        sets = texts.join(members, "id", "left_semi").mapInArrow(_whole, "id long, digest binary, items array<long>")
        sets = sets.join(members, ["id", "digest"], "left_semi").select("id", "items").checkpoint()
        links = similar_pairs(sets, hub_pairs(buckets), percent).checkpoint()
        classes = classes_of(members.select("id"), links).checkpoint()
        left = sets.join(_unsettled(buckets, classes), "id", "left_semi")
        more = similar_pairs(sets, candidate_pairs(left, classes, percent).checkpoint(), percent)
        classes = classes_of(equal.select("id"), links.unionByName(more))
    roots = equal.join(classes, "id").select("digest", "root")
    return known.join(roots, "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))
