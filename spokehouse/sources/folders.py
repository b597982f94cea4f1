"""Utilities for Hadoop-compatible file systems and shared temporary storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark has no API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog resolves relative paths from another base."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def entries(spark: SparkSession, path: str) -> list[str]:
    """List the sorted entry names directly under ``path``; empty if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker that Spark writes on commit."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_bytes(spark, f"{folder}/{SUCCESS_MARKER}", b"")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all files from ``source`` to ``target`` without overwriting existing files."""
    make_folder(spark, target)
    for name in entries(spark, source):
        fs, hadoop_path = _get_fs_and_path(spark, f"{source}/{name}")
        if not fs.rename(hadoop_path, _get_fs_and_path(spark, f"{target}/{name}")[1]):
            raise OSError(f"could not move {source}/{name} to {target}")


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder shared by all executors and deleted on application exit."""
    path = f"{_get_shared_temp_root(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a folder from :func:`create_temp_folder` and delete it when the block exits."""
    path = create_temp_folder(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create and yield a folder, deleting it on exit unless the block raises or it already existed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    is_new = not fs.exists(hadoop_path)
    fs.mkdirs(hadoop_path)
    yield path
    if is_new:
        fs.delete(hadoop_path, True)


def _get_shared_temp_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()
