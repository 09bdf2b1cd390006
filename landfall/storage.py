"""Directory-level file system utilities that use Spark's Hadoop configuration."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system for a path, and the path qualified with its scheme and authority."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def uri_of(spark: SparkSession, path: str) -> str:
    """Return the path as a normalized, percent-encoded URI without a trailing slash."""
    _, qualified_path = resolve_path(spark, path)
    return qualified_path.toUri().toString().replace(":///", ":/").rstrip("/")


def paths_overlap(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    shorter, longer = sorted(
        (uri_of(spark, first_path) + "/", uri_of(spark, second_path) + "/"), key=len
    )
    return longer.startswith(shorter)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, qualified_path = resolve_path(spark, path)
    return file_system.exists(qualified_path)


def holds(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether ``path`` is a directory containing ``name``. Some file systems reject lookups under a file."""
    file_system, qualified_path = resolve_path(spark, path)
    return file_system.isDirectory(qualified_path) and exists(spark, f"{path}/{name}")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, non-recursively."""
    file_system, qualified_path = resolve_path(spark, directory)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(qualified_path)
    )
    separator = f",{qualified_path.toString().rstrip('/')}/"
    return [
        path.rpartition("/")[2]
        for path in _join_java_array(spark, paths).split(separator)
        if path
    ]


def input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetching all entries in a single JVM call."""
    return [
        uri
        for uri in re.split(
            r",(?=[\w+.-]+:/)", _join_java_array(df.sparkSession, df._jdf.inputFiles())
        )
        if uri
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, qualified_path = resolve_path(spark, path)
    return file_system.getContentSummary(qualified_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, qualified_path = resolve_path(spark, path)
    with closing(file_system.open(qualified_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _join_java_array(spark: SparkSession, array: JavaObject) -> str:
    """Join a Java array into a comma-separated string, avoiding one Py4J round trip per element."""
    return getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(array)[
        1:-1
    ]
