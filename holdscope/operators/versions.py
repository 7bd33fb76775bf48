"""Every version of each snapshot row, with the time during which it was current.

A date's feed file may land again, corrected.  The snapshot store keeps what
the newest file says; the versioned store also keeps what earlier ones said
and from when to when they counted, so it can be read as it stood at any moment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdscope.operators.joins import measured_broadcast
from holdscope.operators.snapshot import SNAPSHOT_COLUMNS, SNAPSHOT_KEY, normalize_feed
from holdscope.sources.dated_store import DatedStore

VERSION_COLUMNS = [*SNAPSHOT_COLUMNS, "valid_from", "valid_to"]
_STORED = ("stock_id string, level int, holders long, shares long, pct decimal(9,2), valid_from timestamp_ntz, "
           "valid_to timestamp_ntz")


def landings(catalog: DataFrame) -> DataFrame:
    """The files that ever counted for a date, numbered, with the time in which each did.

    Of files that landed at the same moment only the one with the greatest
    name counts.  ``valid_to`` is null for the file that counts now.
    """
    files = catalog.where(F.col("date").isNotNull()).groupBy("date", F.col("landed_at").alias("valid_from")).agg(
        F.max("file_name").alias("file_name"))
    order = Window.partitionBy("date").orderBy("valid_from")
    return files.select("file_name", "date", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
                        F.row_number().over(order).alias("landing"))


def snapshot_versions(feed_rows: DataFrame, files: DataFrame) -> DataFrame:
    """One row per key and longest unbroken time with the same values; null equals null.

    ``files`` is what ``landings`` gives.  A key that vanishes and returns has a
    new version, even with its old values.
    """
    side, _ = measured_broadcast(files)
    rows = normalize_feed(feed_rows.drop("landed_at").join(side, "file_name"), ["landing", "valid_from", "valid_to"])
    own = Window.partitionBy(*SNAPSHOT_KEY).orderBy("landing")
    values = F.struct("holders", "shares", "pct")
    goes_on = (F.lag("landing").over(own) == F.col("landing") - 1) & F.lag(values).over(own).eqNullSafe(values)
    marked = rows.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    marked = marked.withColumn("version", F.sum("starts").over(own))
    last = F.max(F.struct("landing", "valid_to", "holders", "shares", "pct")).alias("v")
    return marked.groupBy(*SNAPSHOT_KEY, "version").agg(F.min("valid_from").alias("valid_from"), last).select(
        *SNAPSHOT_KEY, "v.holders", "v.shares", "v.pct", "valid_from", "v.valid_to")


def version_store(spark: SparkSession, path: str) -> DatedStore:
    return DatedStore(spark, path, _STORED)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return version_store(spark, path).read().select(*VERSION_COLUMNS)


def read_as_of(spark: SparkSession, path: str, moment: datetime) -> DataFrame:
    """The snapshot store as it stood at ``moment``, files that landed then included."""
    at = F.lit(moment).cast("timestamp_ntz")
    ends = F.col("valid_to")
    return read_versions(spark, path).where((F.col("valid_from") <= at) & (ends.isNull() | (ends > at))).select(
        *SNAPSHOT_COLUMNS)
