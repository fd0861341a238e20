"""I/O for small metadata files on any file system that Spark supports (HDFS, object stores, local disk)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_json(spark: SparkSession, file: str) -> Any:
    """Read and parse a JSON file."""
    file_system, path = _resolve_hadoop_path(spark, file)
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, file: str, content: Any) -> None:
    """Create a JSON file atomically. Raises ``FileExistsError`` rather than overwriting an existing file."""
    folder, _, name = file.rpartition("/")
    file_system, path = _resolve_hadoop_path(spark, file)
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(file)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
