"""Session-level helpers: where jobs keep their working folders.

Jobs that write intermediate tables, snapshots or stream checkpoints put
them under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor can reach them and they outlive a lost executor. Each run
takes a fresh sub-folder, so nothing from an earlier run is overwritten.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When the session names none, a local master (driver and executors on one
    machine) gets a new temporary folder; any other master raises, since a
    machine-local folder would not be visible to the executors of a cluster.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for working data")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="innsight-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/innsight/{label}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as one Parquet file or folder ``<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str):
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
