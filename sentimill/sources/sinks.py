"""Parquet and model sinks that keep what they replace.

Every write goes to a new version folder under the target.  Spark's committer writes ``_SUCCESS`` there
once every task has committed, and that one file makes the version the current one.  A run that
fails or is stopped while writing therefore leaves the table or model before it in use, and a job may
replace a table that it is reading.  Earlier versions stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

VERSION = "version-"


def _versions(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(folder, complete?) of every version under ``path``, the oldest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = sorted(entry.getPath().getName() for entry in fs.listStatus(root))
    folders = [f"{path.rstrip('/')}/{name}" for name in names if name.startswith(VERSION)]
    return [(folder, bool(fs.exists(hadoop.Path(f"{folder}/_SUCCESS")))) for folder in folders]


def new_version(spark: SparkSession, path: str) -> str:
    """An unused folder for the version after all that were ever begun under ``path``."""
    begun = [int(folder.rsplit(VERSION, 1)[1].split("-")[0]) for folder, _ in _versions(spark, path)]
    return f"{path.rstrip('/')}/{VERSION}{max(begun, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the latest complete version; ``RuntimeError`` if no write ever completed."""
    complete = [folder for folder, done in _versions(spark, path) if done]
    if not complete:
        raise RuntimeError(f"{path} has no complete version: no write to it ever ended")
    return complete[-1]


def is_begun(spark: SparkSession, path: str) -> bool:
    return bool(_versions(spark, path))


def is_complete(spark: SparkSession, path: str) -> bool:
    return any(done for _, done in _versions(spark, path))


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``, one folder per value of ``partition_by`` if given."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(new_version(df.sparkSession, path))


def read_complete(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`write_table`."""
    return spark.read.parquet(current_version(spark, path))


def save_model(model: PipelineModel, path: str) -> None:
    """Save a whole pipeline in place of the one at ``path``."""
    spark = SparkSession.active()
    folder = new_version(spark, path)
    model.save(folder)
    # A pipeline is saved in many steps; an empty table beside it marks the last one.
    spark.range(0).write.mode("append").parquet(folder)


def load_model(path: str) -> PipelineModel:
    """The current version of a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(current_version(SparkSession.active(), path))
