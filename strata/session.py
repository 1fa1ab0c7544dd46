"""Session helpers: a tuned local session, input tables and work folders.

Jobs that write tables (bronze layers, checkpoints, exports) need a folder
that every executor can reach. That folder is the session's
``spark.checkpoint.dir``: on a cluster it names shared storage. Only when the
setting is absent and Spark runs in local mode do we create a private folder
and register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app: str = "strata") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, ANSI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.warehouse.dir",
                tempfile.mkdtemp(prefix="strata-warehouse-"))
        .getOrCreate()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            raise RuntimeError("set spark.checkpoint.dir to a folder on "
                               "shared storage") from None
        if root:
            # getCheckpointDir returns a per-application subfolder
            root = root.rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: the shared folder must be set.

    Under Spark Connect there is no local SparkContext; the server's
    ``spark.checkpoint.dir`` applies.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    path = f"{work_root(spark)}/strata/{job}-{uuid.uuid4().hex[:12]}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; other read errors are raised."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


# Spark lists files given by name with a task for each, up to 10,000, and counts
# opening one as reading 4 MB. Small files need fewer, larger tasks. Folders full
# of them are listed side by side, even if they are few.
SMALL_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
               "spark.sql.sources.parallelPartitionDiscovery.threshold": "8",
               "spark.sql.files.openCostInBytes": str(64 * 1024)}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def local_path(path: str) -> str | None:
    """The POSIX path behind a ``file:`` or scheme-less path, else None."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path
