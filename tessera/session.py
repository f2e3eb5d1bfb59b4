"""Spark session settings and the shared storage folder the jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in this library: adaptive execution
# re-plans joins at runtime (a join side that turns out small is broadcast,
# skewed partitions are split), and ANSI mode makes bad casts fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join by city before a grouping by city and day must not put a busy
    # city's rows into one task.
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and streaming checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set with ``SparkContext.setCheckpointDir``). When neither is set and the
    session runs in local mode, every task runs on this one machine, so a
    fresh folder on its disk is set as the checkpoint folder and used. On a
    cluster there is no such fallback: executors on other hosts could not see
    a machine-local folder.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            folder = None
    if not folder:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            folder = jdir.get()
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-local-"))
        folder = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if not folder:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir to a folder "
            "every executor can reach (for example an object-store prefix).")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tessera/{job}/run-{uuid.uuid4().hex[:12]}"
