"""Session helpers: recommended settings and the checkpoint folder.

Iterative jobs (connected components, global ranking) cut their lineage with
``DataFrame.checkpoint()``, which writes to the cluster's shared checkpoint
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must be
given; only a local session without it gets a private folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and converts joins to
# broadcast only when the measured side is small.  Streaming state, such as the
# order revisions seen so far, lives on the executors' disks, not in their heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "retailspark", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, setting it from
    ``spark.checkpoint.dir`` when the context has none yet.

    A local session with no setting gets a fresh private folder; a cluster
    session with no setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailspark-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    return sc.getCheckpointDir()
