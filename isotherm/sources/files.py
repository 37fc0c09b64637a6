"""File utilities for any Hadoop-compatible file system available to Spark."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the sorted names directly under ``folder`` that match a glob pattern, or none if ``folder`` is missing."""
    file_system, glob_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(glob_path)
    )


def numbers_in(
    spark: SparkSession, folder: str, key: str, holding: str | None = None
) -> list[int]:
    """List the sorted values of ``<key>=<number>`` partitions, optionally only those with a file named ``holding``."""
    if holding is None:
        names = list_names(spark, folder, f"{key}=*")
    else:
        file_system, glob_path = resolve_hadoop_path(
            spark, f"{folder}/{key}=*/{holding}"
        )
        names = [
            status.getPath().getParent().getName()
            for status in file_system.globStatus(glob_path)
        ]
    return sorted(int(name.partition("=")[2]) for name in names)


def list_files_recursive(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively list the files whose names match a glob pattern, skipping hidden subdirectories."""
    file_system, level_glob = resolve_hadoop_path(spark, folder)
    file_paths = []
    while len(file_system.globStatus(level_glob) or ()):
        matches = file_system.globStatus(level_glob.suffix(f"/{pattern}"))
        file_paths.extend(
            status.getPath().toString() for status in matches if status.isFile()
        )
        level_glob = level_glob.suffix("/[^._]*")
    return file_paths


def copy_if_absent(spark: SparkSession, source: str, target: str) -> None:
    """Atomically copy a file, preserving its modification time, unless the target already exists."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    source_status = file_system.getFileStatus(source_path)
    if not file_system.exists(target_path):
        staging_path = target_path.suffix(f".{uuid.uuid4().hex}")
        copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            file_system,
            source_path,
            file_system,
            staging_path,
            False,
            file_system.getConf(),
        )
        file_system.setTimes(staging_path, source_status.getModificationTime(), -1)
        move(spark, staging_path.toString(), target)
    if file_system.getFileStatus(target_path).getLen() != source_status.getLen():
        raise OSError(f"{source} has changed since it was copied to {target}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a staging file and renaming it."""
    staging_path = f"{path}.{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, staging_path, path)
