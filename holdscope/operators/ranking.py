"""Ranks and top-n without funnelling a whole table through one task.

``Window.orderBy`` with no partition moves every row into a single task.
``rank_rows`` instead range-partitions the rows on the ordering, numbers
rows inside each partition, and adds the count of rows in earlier
partitions, taken from a table with one row per (partition, group).  The
row numbering is exact and the work stays spread over all partitions.

``top_n`` uses the planner's top-k operator (``orderBy().limit()``), which
keeps only n rows per task before merging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdscope.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's position within the partition below it.
_POSITION_BITS = 33


def rank_rows(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
              rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` within each ``group`` (row_number semantics).

    ``order`` should make rows unique within a group (end with a key) so the
    numbering is deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # Materialise the input once: the range partitioner samples it before the
    # rows are numbered, and the upstream plan should not run twice.
    rows = df.checkpoint(eager=True)
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Fix the row ids once: the table is read twice below.
    tagged = ordered.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.select(
        "*",
        F.shiftright("_rid", _POSITION_BITS).alias("_part"),
        F.col("_rid").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
    )
    spans = tagged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    spans = spans.select("_part", *group, "_before", "_first")
    # Without groups the table has one row per partition, a bound set by the
    # partition count, so it is broadcast; with groups the planner chooses.
    joined = tagged.join(spans if group else F.broadcast(spans), ["_part", *group])
    ranked = joined.withColumn(rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int"))
    return ranked.drop("_rid", "_part", "_pos", "_before", "_first")


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group; the planner keeps n rows per group per task before shuffling."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
