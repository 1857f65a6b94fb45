"""Storage of the streamed readings table: the folders of its batches, and snapshots that replace them.

Every batch adds a folder, so the table would become slower to read for ever.
``compact`` writes all that committed batches hold as one snapshot. Nothing is
changed in place: a snapshot counts once it is complete, and until then readers
use the batches. A row is stored with its fetch time and the latest fetch wins,
so that reading some rows twice does no harm either. A compaction that stops
half-way therefore leaves the table as it was, and simply runs again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.io import file_system, folder_names
from riverclimate.operators import ingest
from riverclimate.operators.common import latest_by

#: What batches add to the table. Stated, because a batch may write no rows and so no file to infer it from.
ROW_SCHEMA = ("measure_id string, date_time timestamp_ntz, value double, quality string, station_id string, "
              "parameter string, period int, period_name string, value_type string, unit_name string, "
              "fetched_at timestamp, month date")

#: Folders that this process has written; no others are ever removed.
_written: set[str] = set()


def batch_folder(table_path: str, batch_id: int) -> str:
    return f"{table_path}/deltas/batch={batch_id}"


def snapshot(spark: SparkSession, table_path: str) -> tuple[int, str | None]:
    """The last batch that the newest complete snapshot holds, and its folder; -1 and None without one."""
    complete = folder_names(spark, f"{table_path}/snapshots", complete=True)
    return (int(complete[-1].split("-")[0]), f"{table_path}/snapshots/{complete[-1]}") if complete else (-1, None)


def write_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Write the rows of a batch, replacing what an earlier attempt at the same batch wrote."""
    through, _ = snapshot(rows.sparkSession, table_path)
    if batch_id <= through:
        raise ValueError(f"batch {batch_id} of a table whose snapshot holds the batches up to {through}: "
                         "the stream has lost its checkpoint; let it write a new table")
    path = batch_folder(table_path, batch_id)
    rows.write.mode("overwrite").partitionBy("month").parquet(path)
    _written.add(path)


def stored_rows(spark: SparkSession, table_path: str, through: int | None = None) -> DataFrame:
    """All stored rows, which may hold several fetches of a reading, or those of the batches up to ``through``."""
    # The batches are listed before the snapshot is chosen, so that no batch can fall between them.
    batches = spark.read.schema(f"{ROW_SCHEMA}, batch bigint").parquet(f"{table_path}/deltas")
    if through is not None:
        batches = batches.where(F.col("batch") <= through)
    held, path = snapshot(spark, table_path)
    if path is None:
        return batches.drop("batch")
    return spark.read.schema(ROW_SCHEMA).parquet(path).unionByName(batches.where(F.col("batch") > held).drop("batch"))


def compact(spark: SparkSession, table_path: str, checkpoint: str) -> int:
    """Replace what the stream's committed batches wrote by one snapshot; returns the last batch that it holds.

    ``checkpoint`` is the stream's, which may go on meanwhile: it never writes
    a committed batch again. Each month is stored clustered by station and
    time. Without new batches nothing is done. The replaced folders stay for
    readers that have begun on them, until ``remove_replaced``.
    """
    committed = max((int(n) for n in folder_names(spark, f"{checkpoint}/commits") if n.isdigit()), default=-1)
    held, _ = snapshot(spark, table_path)
    if committed <= held:
        return held
    latest = latest_by(stored_rows(spark, table_path, committed), ingest.READING_KEY, "fetched_at")
    order = ["month", "station_id", "date_time"]
    # Names sort by batch; an attempt that failed is never written over.
    path = f"{table_path}/snapshots/{committed:012d}-{uuid.uuid4().hex}"
    latest.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("month").parquet(path)
    _written.add(path)
    return committed


def remove_replaced(spark: SparkSession, table_path: str) -> list[str]:
    """Remove the folders that the newest snapshot replaces; returns those left because another process wrote them.

    Call it once all readers that began before the compaction have ended.
    Readers skip the folders that are left, so these cost storage alone and
    can be removed at any time.
    """
    through, newest = snapshot(spark, table_path)
    batches = [n for n in folder_names(spark, f"{table_path}/deltas") if n.startswith("batch=") and int(n[6:]) <= through]
    replaced = [f"{table_path}/deltas/{n}" for n in batches]
    replaced += [p for n in folder_names(spark, f"{table_path}/snapshots", complete=True) if (p := f"{table_path}/snapshots/{n}") != newest]
    for path in _written.intersection(replaced):
        fs, folder = file_system(spark, path)
        fs.delete(folder, True)
        _written.discard(path)
        replaced.remove(path)
    return replaced
