"""Spark session settings and shared folders used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC clock, adaptive execution (coalescing,
# skew-join splitting and runtime broadcast of small sides), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Long sessions run many iterative jobs: release shuffle files, broadcasts and
    # checkpoints of finished jobs promptly instead of every 30 minutes.
    "spark.cleaner.periodicGC.interval": "2min",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OUTPUT_DIR_CONF = "spark.slotledger.output.dir"


def build_session(master: str = "local[8]", partitions: int = 8, app: str = "slotledger",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings above; used by tests, the benchmark and scripts."""
    if master.startswith("local"):
        # Local Python workers inherit this environment; make the package importable.
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
        if root not in paths:
            os.environ["PYTHONPATH"] = os.pathsep.join([root] + paths)
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(partitions)
    conf["spark.driver.memory"] = os.environ.get("SLOTLEDGER_DRIVER_MEMORY", "16g")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh private folder is created and
    registered; on a cluster an unset folder is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        current = tempfile.mkdtemp(prefix="slotledger-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def output_root(spark: SparkSession) -> str:
    """Where jobs that must write results put them when the caller gives no folder.

    Uses ``spark.slotledger.output.dir`` when set, else a folder beside the
    checkpoints, so it is shared storage whenever the checkpoint folder is.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/slotledger-output"


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, never-reused folder for one run of ``job``."""
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{job}/run-{uuid.uuid4().hex[:12]}"
