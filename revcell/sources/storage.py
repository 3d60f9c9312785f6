"""Shared storage for job outputs and lineage cuts.

Jobs that must write a table (a cell store rewrite, a streaming sink, an
iteration checkpoint) write under the folder the cluster names in
`spark.checkpoint.dir`, which every executor can reach.  The folder is read
from the session; a job never invents a machine-local one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (`spark.checkpoint.dir`)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by all "
            "executors before running jobs that write intermediate tables"
        )
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point `SparkContext.setCheckpointDir` at the shared folder so that
    `DataFrame.checkpoint()` writes there."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(d, "rdd-checkpoints"))
    return d


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return os.path.join(shared_dir(spark), "revcell", f"{name}-{uuid.uuid4().hex[:12]}")


def _located(spark: SparkSession, path: str):
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder on any storage Spark reaches; none if it is missing."""
    files, located = _located(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(located)] if files.exists(located) else []


def read_text(spark: SparkSession, path: str) -> str:
    files, located = _located(spark, path)
    stream = files.open(located)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file so that it appears complete; false if there is one
    of that name already."""
    files, target = _located(spark, path)
    folder, name = path.rsplit("/", 1)
    _, draft = _located(spark, f"{folder}/.{name}-{uuid.uuid4().hex[:12]}")
    stream = files.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not files.exists(target) and files.rename(draft, target):
        return True
    files.delete(draft, False)
    return False


class Workspace:
    """Tables one run of a job writes for itself under the shared folder:
    lineage cuts that survive lost executors and give the planner true sizes."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_job_dir(spark, name)
        self._made: list[tuple[DataFrame, str]] = []

    def save(self, frame: DataFrame) -> DataFrame:
        """Write `frame` and return it as read back."""
        path = f"{self.path}/{len(self._made)}"
        frame.write.parquet(path)
        saved = self.spark.read.schema(frame.schema).parquet(path)
        self._made.append((saved, path))
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table this workspace wrote, once nothing reads it."""
        made = next(path for frame, path in self._made if frame is saved)
        files, located = _located(self.spark, made)
        files.delete(located, True)

    def clear(self) -> None:
        """Delete every table this workspace wrote, once nothing reads them."""
        for saved, _ in self._made:
            self.drop(saved)
