"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the JVM ``(FileSystem, Path)`` pair for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    if not fs.getFileStatus(hadoop_path).isDirectory():
        raise NotADirectoryError(directory)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, raising an error if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(bytearray(text.encode()))
