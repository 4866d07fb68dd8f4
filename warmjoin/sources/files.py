"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the ``<column>=<value>`` partitions. The list is empty if ``folder`` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    name_parts = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return [value for key, _, value in name_parts if key == column]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class OwnFolder:
    """A new, uniquely named directory owned by this process. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{parent}/{prefix}-{uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory's current path."""
        return self._path

    def publish(self, target: str) -> None:
        """Commit the directory by renaming it to ``target``, which must not exist."""
        fs, target_path = _get_fs_and_path(self._spark, target)
        if fs.exists(target_path):
            raise FileExistsError(
                f"{target} was written by another run in the meantime"
            )
        fs.mkdirs(target_path.getParent())
        if not fs.rename(_get_fs_and_path(self._spark, self._path)[1], target_path):
            raise OSError(f"could not rename {self._path} to {target}")
        self._path = target

    def child(self, name: str) -> "OwnFolder":
        """Return a subdirectory written by this process, so it can be published separately."""
        child = copy(self)
        child._path = f"{self._path}/{name}"
        return child

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
