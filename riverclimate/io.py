"""Reading stored tables by name from a folder of Parquet files, and listing folders on any storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def folder_names(spark: SparkSession, path: str, complete: bool = False) -> list[str]:
    """Names in a folder, in order, none if it doesn't exist; with ``complete``, of folders that a job has finished writing."""
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        return []
    names = sorted(entry.getPath().getName() for entry in fs.listStatus(folder))
    return [n for n in names if not complete or fs.exists(file_system(spark, f"{path}/{n}/_SUCCESS")[1])]
