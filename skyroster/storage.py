"""Files and folders on the storage that Spark writes to, wherever it is."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; it must not exist yet."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()
