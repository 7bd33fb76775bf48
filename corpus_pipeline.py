"""Prepare a training corpus from the ``documents`` table, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read
again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdscope.llm import contamination, jobs, mixing, near_copies, toxicity
from holdscope.operators.joins import measured_broadcast
from holdscope.session import run_folder, shuffle_files_removed


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, and one row of each document.

    Documents without an id or without words are no copies and stay.
    """
    with shuffle_files_removed(spark):
        dropped, _ = measured_broadcast(near_copies.near_copy_classes(docs).where("not kept").select("doc_id"))
        repeated, _ = measured_broadcast(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null"))
    left = docs.join(dropped, "doc_id", "left_anti")
    once = left.join(repeated, "doc_id", "left_anti").unionByName(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return once.select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target weights."""
    return mixing.mixed(docs)


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards in training order and list their slots."""
    return jobs.materialised(spark, docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixture", mixed_to_targets),
    ("training order", in_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
