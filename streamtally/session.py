"""Session settings and the shared working folder.

Jobs that write intermediate tables, stream checkpoints or counter stores put them
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach. A fresh subfolder is taken for each run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution with skew-join splitting,
# UTC session time, a state store that keeps large streaming state off-heap, and
# a bounded number of listing tasks for tables with many batch partitions.
RECOMMENDED_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "streamtally",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a private folder; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="streamtally-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/streamtally/{name}-{uuid.uuid4().hex[:12]}"
