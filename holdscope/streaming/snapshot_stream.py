"""Keep the snapshot store (and optionally the change report) current as feed files land.

A file-source stream reads landed feed rows; every micro-batch is merged by
``foreachBatch``:

1. The batch's rows are added to a landed-rows table,
   and one row per snapshot-named file to a manifest: its lowest line with that line's data
   date, its landing time and how many rows a snapshot keeps.  Both are
   partitioned by stream and batch, so a replay after a failure overwrites
   exactly what it wrote before, and a new stream on an old store nothing.
   Rows are stored as they come, without a shuffle, but with codes, levels and
   counts already read: later passes and the shuffle then handle no long text.
   A file may arrive spread over several batches; its parts
   meet in the manifest.
2. Every date that a file of the batch has, or had before, is rebuilt from the
   file that now counts for it: the latest landed, whatever order files
   arrived in.  Only batches that brought a part of such a file are read, and
   one shuffle both finds the rows that count and deals them out to the files
   written.  Late files of any age are accepted and no watermark is used.
   All these dates change in one step; other dates stay as they are.
3. With a report folder, the change report is recomputed from the two newest
   dates and rewritten.

Merges that come often leave a date in many small files when they are not
packed; ``snapshot_store(...).compact()`` tidies up in between.

The stream's checkpoint records which files were processed, so a stop and
restart resumes without loss or duplicates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdscope.functions.text import parse_percent, parse_whole, parse_yyyymmdd
from holdscope.operators import changes, concentration, snapshot
from holdscope.operators.joins import measured_broadcast
from holdscope.sources import feed
from holdscope.sources.dated_store import TARGET_BYTES, DatedStore
from holdscope.sources.tables import landed_files

FEED_SCHEMA = ("file_name string, line_no bigint, data_date string, code string, level string, holders string, "
               "shares string, pct string, pct_header string, landed_at timestamp_ntz")
STORE_SCHEMA = "stock_id string, level int, holders bigint, shares bigint, pct decimal(9,2)"


LANDED_SCHEMA = ("file_name string, line_no bigint, data_date string, landed_at timestamp_ntz, stock_id string, "
                 "level int, holders bigint, shares bigint, pct string, batch string")
MANIFEST_SCHEMA = ("file_name string, first_line bigint, data_date string, landed_at timestamp_ntz, n_kept bigint, "
                   "batch string")
# Rows of a date that one task merges into one file, and how many tasks share a date when merges are to be quick.
ROWS_PER_FILE = 2_000_000
QUICK_PARTS = 4


def _table(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def _replace_partitions(df: DataFrame, path: str, *keys: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _files(manifest: DataFrame) -> DataFrame:
    """One row per landed file over all its parts, dated by its lowest line."""
    whole = manifest.groupBy("file_name").agg(
        F.min_by("data_date", "first_line").alias("data_date"), F.max("landed_at").alias("landed_at"),
        F.sum("n_kept").alias("n_kept"))
    return whole.select("file_name", parse_yyyymmdd("data_date").alias("date"), "landed_at", "n_kept")


def _manifest(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_table(store, "manifest"))


def stored_dates(spark: SparkSession, store: str) -> list[date]:
    """Dates that have a snapshot, oldest first (one a week, so a short list)."""
    kept = feed.snapshot_dates(feed.latest_files(_files(_manifest(spark, store))))
    return sorted(r["date"] for r in kept.collect())


def snapshot_store(spark: SparkSession, store: str) -> DatedStore:
    """The snapshot's own table within the store that the stream writes."""
    return DatedStore(spark, _table(store, "snapshot"), STORE_SCHEMA)


def _snapshot_of(spark: SparkSession, store: str, dates: list[date] | None = None) -> DataFrame:
    return snapshot_store(spark, store).read(dates).select(*snapshot.SNAPSHOT_COLUMNS)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The snapshot store written by the stream, typed."""
    return _snapshot_of(spark, store)


def _kept() -> Column:
    return feed.kept_in_snapshot(F.col("stock_id"), F.col("level"))


def _land(batch: DataFrame, key: str, store: str) -> None:
    """Add a batch's rows to the landed rows and its files to the manifest."""
    spark = batch.sparkSession
    # Percents stay text until a date is rebuilt: the JVM leaves a method that reads every cell uncompiled (8,000 bytes).
    rows = batch.select(
        "file_name", "line_no", "data_date", "landed_at", feed.feed_stock_id().alias("stock_id"),
        feed.feed_level().alias("level"), parse_whole("holders").alias("holders"),
        parse_whole("shares").alias("shares"), "pct")
    _replace_partitions(rows.withColumn("batch", F.lit(key)), _table(store, "landed"), "batch")
    landed = spark.read.schema(LANDED_SCHEMA).parquet(_table(store, "landed")).where(F.col("batch") == key)
    files = landed.groupBy("file_name").agg(
        F.min("line_no").alias("first_line"), feed.first_day().alias("data_date"),
        F.max("landed_at").alias("landed_at"), F.count_if(_kept()).alias("n_kept")).where(feed.is_feed_file())
    _replace_partitions(files.withColumn("batch", F.lit(key)), _table(store, "manifest"), "batch")


def merge_feed_batch(batch: DataFrame, batch_id: int, store: str, names: DataFrame | None = None,
                     report_path: str | None = None, stream: str = "", packed: bool = True) -> None:
    """Merge one micro-batch of landed feed rows into the store (idempotent per stream and batch id).

    ``packed`` has each date written as few files; without it several tasks share a
    date, which is quicker and leaves the packing to ``snapshot_store(...).compact()``.
    """
    spark = batch.sparkSession
    key = f"{stream}-{int(batch_id)}"
    _land(batch, key, store)
    manifest = _manifest(spark, store)
    mine = F.col("batch") == key
    now, before = _files(manifest), _files(manifest.where(~mine))
    touched = now.select("file_name", "date").unionByName(before.select("file_name", "date")).join(
        manifest.where(mine).select("file_name"), "file_name", "left_semi").where("date is not null")
    touched = [r["date"] for r in touched.select("date").distinct().collect()]
    winners = feed.latest_files(now).where(F.col("n_kept") > 0).where(F.col("date").isin(touched))
    parts = F.greatest(F.lit(1 if packed else QUICK_PARTS), F.ceil(F.col("n_kept") / ROWS_PER_FILE))
    side, _ = measured_broadcast(winners.select("file_name", "date", parts.alias("parts")))
    batches = [r["batch"] for r in
               manifest.join(side, "file_name", "left_semi").select("batch").distinct().collect()]
    landed = spark.read.schema(LANDED_SCHEMA).parquet(_table(store, "landed")).where(F.col("batch").isin(batches))
    # All rows of a security lie in one part of the date.
    part = F.pmod(F.xxhash64("stock_id"), "parts").alias("part")
    rows = landed.where(_kept()).join(side, "file_name").select(
        "line_no", "stock_id", "date", "level", "holders", "shares", parse_percent("pct").alias("pct"),
        part).repartition("date", "part")
    snap = snapshot.highest_lines(rows, ["part"]).drop("part")
    # A date whose newest file keeps no row is switched to a write without it.
    snapshot_store(spark, store).replace(snap.sortWithinPartitions("date"), touched)
    if report_path is not None:
        write_report_from_store(spark, store, names, report_path)


def compact_store(spark: SparkSession, store: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Pack the snapshot's dates into fewer files; the rows, with the files of their date before and after."""
    table = snapshot_store(spark, store)
    before = table.files().select("date", F.col("files").alias("files_before")).checkpoint()
    table.compact(target_bytes)
    after = table.files().select("date", F.col("files").alias("files_after")).checkpoint()
    # One row per snapshot date.
    sides = F.broadcast(before.join(after, "date"))
    return _snapshot_of(spark, store).join(sides, "date").select(
        *snapshot.SNAPSHOT_COLUMNS, "files_before", "files_after")


def write_report_from_store(spark: SparkSession, store: str, names: DataFrame | None, report_path: str) -> None:
    """Recompute the change report from the store's two newest dates and rewrite it."""
    newest = stored_dates(spark, store)[-2:]
    dates = spark.createDataFrame([(d,) for d in newest], "date date")
    panel = concentration.concentration_panel(_snapshot_of(spark, store, newest))
    changes.change_report(panel, dates, names).write.mode("overwrite").parquet(report_path)


def start_snapshot_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                          names: DataFrame | None = None, report_path: str | None = None,
                          max_files_per_trigger: int | None = 8, available_now: bool = True,
                          packed: bool = True) -> StreamingQuery:
    """Start the landed-feed stream into ``store`` (and ``report_path`` when given).

    A batch takes up to ``max_files_per_trigger`` files; None: all that have landed by then.
    """
    source = landed_files(spark, FEED_SCHEMA, landing, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint names its stream, whatever folder it is in.
        stream = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").select(
            F.get_json_object("value", "$.id")).first()[0]
        merge_feed_batch(batch, batch_id, store, names, report_path, stream, packed)

    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    return spark.read.parquet(report_path).select(*changes.REPORT_COLUMNS)
