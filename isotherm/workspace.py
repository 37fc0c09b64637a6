"""Helpers for scratch space on shared storage, checkpointing, caching and session config."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in one process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="isotherm-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared folder, where they survive executor loss.

    This writes Parquet instead of using ``DataFrame.checkpoint``, so downstream steps get column
    pruning and are planned on the actual size instead of an estimate that grows with every join.
    Each checkpoint gets a new folder, which is deleted when the Spark process exits.

    In a loop, ``replacing`` is the previous iteration's checkpoint. It is deleted now and must not be read again.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    rows.write.parquet(folder)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    checkpointed = spark.read.schema(rows.schema).parquet(folder)
    checkpointed._step_folder = folder
    if replacing is not None and (
        previous_folder := vars(replacing).get("_step_folder")
    ):
        file_system.delete(files.resolve_hadoop_path(spark, previous_folder)[1], True)
    return checkpointed


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Spark recomputes any partitions lost with an executor."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. A streaming query started inside the block keeps the value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
