"""File utilities for markers, cards and saved weights on any Spark-configured filesystem.

PySpark has no filesystem API, so this is the only module that calls Hadoop's via the JVM gateway.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

try:
    import yaml
except ImportError:
    yaml = None


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def make_unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``, made of ``label`` and a UUID suffix."""
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = make_unique_path(parent, label)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it when the context exits."""
    path = create_temporary_folder(spark, parent, label)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file via a temporary file and rename, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_{hadoop_path.getName()}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_path, options)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a document as JSON, preserving key order and non-ASCII characters."""
    write_text(spark, path, json.dumps(document, ensure_ascii=False, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by :func:`write_json`."""
    return json.loads(read_text(spark, path))


def write_yaml(spark: SparkSession, path: str, document: dict) -> None:
    """Write a document as YAML, preserving key order and non-ASCII characters.

    Falls back to JSON, which is also valid YAML, if PyYAML is not installed.
    """
    if yaml is None:
        write_json(spark, path, document)
    else:
        write_text(
            spark, path, yaml.safe_dump(document, sort_keys=False, allow_unicode=True)
        )


def read_yaml(spark: SparkSession, path: str) -> dict:
    """Read a document written by :func:`write_yaml`, in either YAML or JSON syntax."""
    text = read_text(spark, path)
    return (
        json.loads(text)
        if yaml is None or text.startswith("{")
        else yaml.safe_load(text)
    )
