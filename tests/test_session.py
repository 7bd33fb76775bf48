"""Session settings that jobs hold for a while."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from holdscope.llm import near_copies, shingle_join
from holdscope.session import shuffle_files_removed


def _shuffles(spark):
    return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()


def shuffles_on_disk(spark) -> int:
    """Shuffles whose files the driver still keeps track of."""
    return _shuffles(spark).size()


def shuffle_ids(spark) -> set[str]:
    """Which shuffles these are; older ones may go at any time."""
    return set(_shuffles(spark).keys().mkString(",").split(",")) - {""}


def test_shuffle_files_go_when_a_step_is_checkpointed(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = shuffles_on_disk(spark)
    with shuffle_files_removed(spark):
        kept = counts.select("k", "count").checkpoint()
        assert shuffles_on_disk(spark) <= before
        assert kept.groupBy().sum("count").first()[0] == 1000
    assert shuffles_on_disk(spark) <= before
    counts.where("k > 0").checkpoint()
    assert shuffles_on_disk(spark) > before


@pytest.mark.parametrize("find", [shingle_join.linked_documents, near_copies.near_copy_classes])
def test_similar_documents_are_found_without_piling_up_shuffle_files(spark, find):
    """Made-up texts in groups that differ in a word; only the last, unfinished step may shuffle later."""
    words = " ".join(f"w{n}" for n in range(60))
    docs = spark.range(40).selectExpr("id AS doc_id", f"concat('{words} ', id % 4, ' x', id) AS text").checkpoint()
    before = shuffle_ids(spark)
    found = find(docs)
    assert shuffle_ids(spark) <= before
    assert found.count() == 40
