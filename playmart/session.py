"""Session helpers: the shared working folder and per-run folders.

Intermediate tables and checkpoints go to the shared folder the cluster names
in ``spark.checkpoint.dir``.  Only when a session has none (a local test run)
do we make a private folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written intermediate tables."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(
        CHECKPOINT_KEY, None
    )
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        # A local run.  The folder is registered as the context's checkpoint
        # directory, where later calls find it.
        folder = tempfile.mkdtemp(prefix="playmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder, unique to one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, stateful operators).

    On a cluster the package is normally installed on the executors or passed
    with ``--py-files``; this adds a zip of the package for sessions whose
    shared folder is on the local file system (local runs and tests).
    """
    folder = shared_dir(spark)
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    if not folder.startswith("/"):
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(folder, f"playmart-{uuid.uuid4().hex[:8]}.zip")
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
