"""Session settings and the shared work folder.

Jobs that write intermediate or exported tables (snapshot store, CSV exports,
streaming state) put them under the cluster's shared checkpoint folder, which
the session names in ``spark.checkpoint.dir``.  Each run takes a fresh
sub-folder, so reruns never clobber each other and nothing outside that run's
folder is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (coalescing small
# shuffle partitions, splitting skewed join partitions, runtime broadcast
# conversion), dynamic partition overwrite for the date-partitioned stores,
# UTC session time so dates never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "holdscope",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where it is unset.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local fallback is only taken in local
    mode, where every executor thread sees the same disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running holdscope jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdscope-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written tables, under the checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/holdscope-runs/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Spark deletes the shuffle files of each query as soon as it ends.

    Otherwise they stay on disk until the driver next collects garbage, and a job
    of many short steps piles them up.  Meant for steps that write or checkpoint what they make.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Needed only by jobs that run Python code in tasks.  When the package is
    already installed on the executors this is harmless; otherwise a zip of
    it is added with ``addPyFile``, Spark's way of shipping code.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(package_dir):
        out = os.path.join(tempfile.mkdtemp(prefix="holdscope-code-"), "holdscope.zip")
        with zipfile.ZipFile(out, "w") as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)
