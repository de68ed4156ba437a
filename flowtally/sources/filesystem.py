"""File and directory operations on any Hadoop-compatible file system."""

import hashlib
import posixpath
import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def contains_any_file(
    spark: SparkSession, folder: str, file_uris: Iterable[str]
) -> bool:
    """Return whether any of ``file_uris`` is under ``folder``, at any depth."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    root = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    files = map(urlsplit, file_uris)
    return any(
        f.netloc == root.netloc and f.path.startswith(f"{root.path}/") for f in files
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subdirectory names of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a small metadata file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small metadata file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if ``target`` already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of an input's path, size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    size = total_bytes(spark, path)
    hash_input = f"{status.getPath().toString()} {size} {status.getModificationTime()}"
    return hashlib.sha256(hash_input.encode()).hexdigest()[:16]


class ManagedFolder:
    """A uniquely named directory owned by this process. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")

    def rename(self, target: str) -> None:
        """Move the directory to its final path."""
        rename(self._spark, self.path, target)
        self.path = target

    def remove(self, *parts: str) -> None:
        """Recursively delete the directory, or the subdirectory given by ``parts``."""
        fs, hadoop_path = _resolve_hadoop_path(
            self._spark, posixpath.join(self.path, *parts)
        )
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
