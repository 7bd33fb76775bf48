"""Join helpers for small sides whose size is measured, not assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdscope.session import ensure_checkpoint_dir

# Largest row count broadcast to every executor by ``measured_broadcast``.
DEFAULT_BROADCAST_ROWS = 500_000


def measured_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Materialise a side expected to be small and mark it for broadcast only if it is.

    The side is checkpointed (computed once, lineage cut) and counted.  Within
    ``max_rows`` it carries a broadcast hint; beyond it no hint is added and
    the planner falls back to a shuffle join (adaptive execution may still
    broadcast it at run time).  Returns the side and its row count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    materialised = df.checkpoint(eager=True)
    n = materialised.count()
    return (F.broadcast(materialised) if n <= max_rows else materialised), n
