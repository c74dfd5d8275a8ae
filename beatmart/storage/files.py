"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import json
import re
import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which remains valid in any other session."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that a reader matches the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def sql_file_reference(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> str:
    """Return a Spark SQL reference to the files at a path. Every query lists the files again."""
    return f"{file_format}.`{qualify_path(spark, path).replace('`', '``')}`"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a single file."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def is_file_smaller_than(spark: SparkSession, path: str, size: int) -> bool:
    """Check whether the path is a single file smaller than ``size`` bytes."""
    filesystem, hadoop_path = _resolve(spark, path)
    return (
        filesystem.isFile(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).getLen() < size
    )


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a randomly named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


class MetadataLog:
    """A directory of small numbered JSON entries, where the latest holds the current state.

    Each entry is committed atomically by a rename. Jobs add one after writing their data to mark
    the data as complete. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the log is empty."""
        version = self._latest_number()
        if version == 0:
            return None
        filesystem, path = _resolve(self._spark, self._path(version))
        stream = filesystem.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, **entry) -> None:
        """Commit an entry that supersedes all earlier ones."""
        filesystem, temp_path = _resolve(self._spark, f"{self._folder}/_draft")
        stream = filesystem.create(temp_path, True)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        _, final_path = _resolve(self._spark, self._path(self._latest_number() + 1))
        if not filesystem.rename(temp_path, final_path):
            raise OSError(f"Could not write {final_path.toString()}")

    def latest_in_sql(self, key: str) -> str:
        """Build a query that reads ``key`` as a string from the latest entry at query time."""
        log_ref = sql_file_reference(self._spark, f"{self._folder}/*.json", "text")
        latest_expr = f"max_by(get_json_object(value, '$.{key}'), _metadata.file_name)"
        return f"SELECT {latest_expr} AS {key} FROM {log_ref}"

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _latest_number(self) -> int:
        filesystem, pattern = _resolve(self._spark, f"{self._folder}/*.json")
        sorted_statuses = filesystem.globStatus(pattern)
        if not sorted_statuses:
            return 0
        return int(sorted_statuses[-1].getPath().getName().removesuffix(".json"))
