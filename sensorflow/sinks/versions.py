"""Tables kept as one whole folder per micro-batch, so that readers never find one half written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v{version}"


def _versions(spark: SparkSession, table_dir: str) -> dict[int, bool]:
    """The number of every version begun, and whether it was written to its end."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in (fs.listStatus(path) if fs.exists(path) else [])]
    return {
        int(folder.getName()[1:]): fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
        for folder in folders
        if folder.getName().startswith("v")
    }


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest version written to its end, below number ``before`` if given; None if there is none."""
    found = [n for n, whole in _versions(spark, table_dir).items() if whole and (before is None or n < before)]
    return spark.read.parquet(version_path(table_dir, max(found))) if found else None


def next_version(spark: SparkSession, table_dir: str) -> int:
    """A number above every version begun so far, so that writing it replaces nothing."""
    return max(_versions(spark, table_dir), default=-1) + 1
