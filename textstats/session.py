"""Spark session and shared working folders.

Jobs that must cut lineage or keep state (checkpoints, streaming progress,
results tables) write under the shared folder the cluster names in
``spark.checkpoint.dir``. In local mode, where no folder is configured, a
fresh temporary folder is created and registered instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "textstats", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming counts keep one state row per word; RocksDB keeps that off the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint folder when
    either is set. Only a local-mode session without one gets a new temporary
    folder, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="textstats-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used for intermediate results that a plan reads more than once (word
    counts behind a cut-off and the rows it filters, for example): later
    reads use the saved rows instead of re-tokenizing the corpus, and a lost
    executor cannot force the whole lineage to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
