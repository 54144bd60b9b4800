"""Helpers that read settings from the caller's SparkSession.

The library never creates a session.  Jobs that must write intermediate or
round-trip output take their folder from the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names a shared file system that
every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Raises ``RuntimeError`` when the session has none: writing scratch output to
    a machine-local folder would break as soon as more than one host runs tasks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for this session"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/sentimill/{purpose}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    See :func:`ensure_parallelism` for how few-split inputs are spread.
    """
    return ensure_parallelism(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` round-robin when its scan yields fewer partitions than the cluster has cores.

    Text cleaning is CPU-bound and runs where the rows are; a table stored as
    one row group would otherwise be cleaned by a single task.  Large inputs
    already have many more splits than cores and are returned unchanged, so no
    shuffle is added where it is not needed.  Column pruning and filter
    pushdown still reach the scan below the added exchange.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return the reloaded frame.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike cached blocks.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


_SENDING = Lock()


@lru_cache
def _library_archive() -> str:
    package = Path(__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="library-"), f"{package.name}.zip")
    with ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    return archive


def send_library(spark: SparkSession) -> None:
    """Send this library along with the session's tasks, so executors need no installed copy of it."""
    # Two threads that send the same file at once fail.
    with _SENDING:
        spark.sparkContext.addPyFile(_library_archive())
