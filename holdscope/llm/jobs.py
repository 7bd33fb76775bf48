"""The corpus operators as jobs of (spark, tables_dir), each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdscope.llm import (
    contamination,
    filter_audit,
    line_frequency,
    mixing,
    near_copies,
    private_data,
    quality_model,
    secret_scan,
    shingle_join,
    token_order,
    toxicity,
    warc,
    word_runs,
)
from holdscope.llm.learning import held_out
from holdscope.session import run_folder

QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, spans and their digest."""
    return private_data.scan(_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repeat measures of every document and whether it passes the rules."""
    return line_frequency.judge(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, with its toxic passages."""
    docs = _table(spark, tables_dir, "documents")
    found = toxicity.score(docs, toxicity.fit(docs, _table(spark, tables_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copies.near_copy_classes(_table(spark, tables_dir, "documents"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back."""
    path = run_folder(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = _table(spark, tables_dir, "documents")
    found = quality_model.score(docs, quality_model.fit(docs, _table(spark, tables_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or reordered."""
    return contamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document should be in the mixture, and how often it is drawn."""
    rows = mixing.draws(_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("tokens"),
                       F.col("_expected").alias("expected"), F.col("_copies").alias("copies"))


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and list the slots read back."""
    return materialised(spark, _table(spark, tables_dir, "documents"))


def materialised(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token shards and list their slots."""
    path = run_folder(spark, "tokens")
    token_order.write_shards(docs, path, token_order.Vocabulary.read())
    return token_order.read_slots(spark, path).drop("ids")


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, spans and their digest."""
    docs = _table(spark, tables_dir, "documents")
    return secret_scan.scan(docs, secret_scan.fit(docs))


def run_report(docs: DataFrame) -> DataFrame:
    """How often every document goes round in repeated words, its strongest run, and digests of all runs
    and of the text without them."""
    found = word_runs.word_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every step of every order of the document filters removes, for each source."""
    return filter_audit.filter_interactions(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest document that every document is linked to by nearly equal sets of three-word shingles."""
    return shingle_join.linked_documents(_table(spark, tables_dir, "documents"))
