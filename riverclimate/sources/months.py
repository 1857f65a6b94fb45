"""A table stored by month, of which a change writes only the months it touches.

Each write adds a version with whole months. A month's newest version holds
its rows; months that no later version has keep the files they have. A version
counts once it is complete, so a write that stops half-way changes nothing, and
what a reader has begun to read stays where it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riverclimate.io import folder_names


def current_months(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds each month, by the month's first day."""
    return {month.removeprefix("month="): f"{path}/{version}/{month}"
            for version in folder_names(spark, path, complete=True)
            for month in folder_names(spark, f"{path}/{version}") if month.startswith("month=")}


def read_months(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table; ``schema`` ends with ``month date``, and filters on it are pruned to folders."""
    folders = current_months(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders.values()).drop("version")


def write_months(rows: DataFrame, path: str, order: list[str]) -> None:
    """Store ``rows``, which are all rows of their months, clustered by ``order`` within each."""
    versions = folder_names(rows.sparkSession, path)
    number = int(versions[-1].removeprefix("version=").split("-")[0]) + 1 if versions else 0
    by = ["month", *order]
    (rows.repartitionByRange(*by).sortWithinPartitions(*by).write.partitionBy("month")
     .parquet(f"{path}/version={number:08d}-{uuid.uuid4().hex}"))
