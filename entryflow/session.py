"""Session construction and the shared working folder.

Jobs that cut lineage or publish files need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never replaced. Only a local session with
no such setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "entryflow",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by driver and executors for checkpoints and outputs.

    Uses ``spark.checkpoint.dir`` when the cluster names one. A local session
    without that setting gets a new scratch folder, which is then registered
    as its checkpoint folder; any other session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="entryflow-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    root = shared_dir(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    shared_dir(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    The few steps that run Python in tasks (JSON validity, zip packing)
    import it there. The package is zipped once into the shared folder and
    added with ``addPyFile``, the programmatic form of ``--py-files``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = shared_dir(spark)
    # Spark copies the archive to every executor, so its source only has to be
    # readable by the driver; a remote shared folder falls back to a local one.
    folder = _local(root) if "://" not in root else tempfile.mkdtemp(prefix="entryflow-pkg-")
    target = os.path.join(folder, f"entryflow-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path
