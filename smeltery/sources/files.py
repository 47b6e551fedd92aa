"""File and folder utilities that work on any file system Spark is configured for."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is or contains a file that Spark would read, ignoring marker and checksum files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stack = [iter(fs.globStatus(hadoop_path) or [])]
    while stack:
        entry = next(stack[-1], None)
        if entry is None:
            stack.pop()
        elif not entry.getPath().getName().startswith(("_", ".")):
            if entry.isFile():
                return True
            stack.append(iter(fs.listStatus(entry.getPath())))
    return False


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the path that sorts last among those matching a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically. The path must not already exist."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. The path must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder atomically. The destination must not already exist."""
    fs, destination_path = _get_filesystem_and_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], destination_path):
        raise OSError(f"Could not move {source} to {destination}")


class ManagedFolder:
    """A new, uniquely named folder. The library deletes only these folders, and only in the run that created them."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Remove the folder immediately."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def remove_subfolder(self, name: str) -> None:
        """Remove a direct subfolder if it exists."""
        if name in list_folder(self._spark, self.path):
            fs, hadoop_path = _get_filesystem_and_path(
                self._spark, f"{self.path}/{name}"
            )
            fs.delete(hadoop_path, True)


class ScratchFolder(ManagedFolder):
    """A ``ManagedFolder`` that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, qualify_path(spark, parent), "scratch-")
        fs, hadoop_path = _get_filesystem_and_path(spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def is_scratch(path: str) -> bool:
    """Check whether a path refers to a ``ScratchFolder``."""
    return bool(re.search(r"/scratch-[0-9a-f]{32}\Z", path))
