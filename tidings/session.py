"""Session helpers: building a session and finding shared scratch space.

Jobs that must cut lineage or keep stream state write under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is read from the
session; :func:`ensure_checkpoint_dir` only fills it in when it is unset,
which is the case in local test sessions.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "tidings", driver_memory: str = "8g") -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, AQE on.

    ``driver_memory`` only matters when this call starts the JVM (local runs);
    in local mode the driver also hosts the executors' tasks.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tidings-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"tidings-{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with pandas UDFs call this.  When the package is already installed
    on the workers the added archive is harmless; otherwise it is what lets
    the workers unpickle the functions.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="tidings-pyfiles-")
    archive = shutil.make_archive(os.path.join(target, "tidings"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="tidings")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
