"""Spark session settings and the shared checkpoint location."""

from __future__ import annotations

import tempfile
import uuid
from types import ModuleType

from pyspark import cloudpickle

from pyspark.sql import SparkSession

# Settings every job relies on: instants are stored and displayed in UTC,
# adaptive execution re-plans joins and partition counts at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # A JSON object that repeats a key keeps the last value, as JSON readers
    # commonly do, instead of failing the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}
# Applied only when this package starts the JVM itself (local runs, tests).
LOCAL_CONF = {
    "spark.driver.memory": "16g",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(app_name: str = "wattgrid", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    settings = dict(DEFAULT_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            settings.update(LOCAL_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; jobs write
    stream checkpoints, sinks and lineage cuts below it.  Only in local mode,
    where every task runs on this machine, is an unset value replaced by a
    fresh scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="wattgrid-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module: ModuleType) -> None:
    """Send a module's Python functions to executors by value.

    Functions that run on executors (pandas state functions, fetchers) are
    normally pickled as references to their module, which executors must
    then be able to import; registering the module makes every task carry
    the code it needs.
    """
    cloudpickle.register_pickle_by_value(module)
