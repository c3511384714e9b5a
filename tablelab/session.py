"""Session-level helpers: where jobs may write intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the session names for checkpoints.

    Jobs write intermediate tables and streaming progress under this folder.
    The value is read from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  A local-mode session without one gets a fresh
    folder under the system temporary directory; a cluster session without
    one is an error, because a machine-local folder is not shared between
    executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="tablelab-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df):
    """Round-robin ``df`` over the cluster's task slots before a CPU-heavy fan-out.

    Small driving tables (a few thousand word rows, a density's distinct
    values) often arrive in one partition; a fan-out over draws or grid
    points would then run in a single task.  An explicit partition count is
    kept by adaptive execution, so the work is split over all slots.
    """
    spark = df.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    return df.repartition(slots)


def broadcast_if_small(df, max_rows: int = 1_000_000):
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is left to
    an ordinary (adaptive) shuffle join, so what is broadcast never grows
    past the bound whatever the data.
    """
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
