"""Hadoop FileSystem helpers that work with local, HDFS and object store paths."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def as_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, for non-Spark readers and writers."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a path is a file rather than a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).isFile()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a directory."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a path."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def read_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_new_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically write a small UTF-8 file, raising ``FileExistsError`` if it already exists."""
    temp_location = f"{location.rsplit('/', 1)[0]}/_draft{uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_location, location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. ``target`` must not exist, but its parent directory must."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted by ``remove`` or on application exit.

    These directories are the only data the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent.rstrip('/')}/cupel-{uuid4().hex}"
        self._system, self._path = _resolve_hadoop_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
