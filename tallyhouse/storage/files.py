"""File and directory operations using the Hadoop FileSystem API, so they work on any URI Spark can read."""

import uuid
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def generate_run_name(prefix: str) -> str:
    """Generate a directory name that is unique across runs. Names with the same prefix sort by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


class RunFolder:
    """A uniquely named directory owned by the current run.

    These are the only directories the library moves or deletes. An instance can't be created from an existing
    path, so a bad argument or misconfiguration can never delete existing data.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.spark = spark
        self._path = f"{parent.rstrip('/')}/{generate_run_name(prefix)}"

    @property
    def path(self) -> str:
        """The directory path. The directory itself is created on the first write."""
        return self._path

    def publish_as(self, destination: str) -> None:
        """Move the completed directory to ``destination`` with a single rename."""
        file_system, source = _resolve_hadoop_path(self.spark, self._path)
        _, target = _resolve_hadoop_path(self.spark, destination)
        if file_system.exists(target):
            raise FileExistsError(f"{destination} was written by another run")
        file_system.mkdirs(target.getParent())
        if not file_system.rename(source, target):
            raise OSError(f"could not rename {self._path} to {destination}")

    def remove(self) -> None:
        """Recursively delete this run's directory."""
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self._path)
        file_system.delete(hadoop_path, True)
