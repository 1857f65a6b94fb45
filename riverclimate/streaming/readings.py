"""Continuous readings ingest and the live daily water temperature envelope."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from riverclimate.operators import ingest
from riverclimate.operators.common import latest_by
from riverclimate.streaming import store

#: Landed reading rows, one per item per fetch.
READING_LANDING_SCHEMA = StructType([
    StructField("measure_id", StringType()),
    StructField("date_time", TimestampNTZType()),
    StructField("value", DoubleType()),
    StructField("quality", StringType()),
    StructField("fetched_at", TimestampType()),
])


ENVELOPE_SCHEMA = "day date, mean_c double, min_c double, max_c double, batch bigint"


def readings_view(spark: SparkSession, table_path: str, columns: Sequence[str] = ingest.READINGS_COLUMNS) -> DataFrame:
    """The readings table: per key, the stored row with the latest fetch; its key and the named ``columns``, as no others are shuffled."""
    cols = [*ingest.READING_KEY, *[c for c in columns if c not in ingest.READING_KEY]]
    rows = store.stored_rows(spark, table_path).select(*cols, "fetched_at")
    return latest_by(rows, ingest.READING_KEY, "fetched_at").select(*cols)


def envelope_view(spark: SparkSession, envelope_path: str) -> DataFrame:
    """The daily envelope: per day, the row of the latest batch that touched it."""
    env = spark.read.schema(ENVELOPE_SCHEMA).parquet(envelope_path)
    return (latest_by(env, ["day"], "batch").where(F.col("mean_c").isNotNull())
            .select("day", "mean_c", "min_c", "max_c"))


def start_readings_ingest(spark: SparkSession, source: str, measures: DataFrame, station_rows: DataFrame,
                          table_path: str, checkpoint: str, envelope_path: str | None = None,
                          start: str | dt.date = "2021-01-01", end: str | dt.date = "2026-01-01",
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream landed reading files into the readings table (and optionally the daily envelope).

    Each micro-batch keeps the latest fetch per key, adds the measure
    attributes (a stream-static join against the current measures), writes
    the rows of known measures to ``deltas/batch=<id>`` partitioned by month,
    and the rest to ``quarantine/batch=<id>``.  A later fetch wins whatever
    batch it arrives in, and a NULL value replaces a stored one.  With
    ``envelope_path`` the days touched by the batch are recomputed from the
    whole table and written to ``<envelope_path>/batch=<id>``; a day left
    without values gets an empty row that hides its older figures.
    """
    attrs = ingest.measure_attributes(measures, station_rows)
    reader = spark.readStream.schema(READING_LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = ingest.window_filter(reader.parquet(source), start, end)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each part is written by a job of its own, so they are told apart before rows are shuffled.
        of_known, of_unknown = (batch.join(attrs.select("measure_id"), "measure_id", how) for how in ("left_semi", "left_anti"))
        known, _ = ingest.denormalise(ingest.latest_reading_per_key(of_known), attrs)
        unknown = ingest.latest_reading_per_key(of_unknown)
        rows = known.select(*ingest.READINGS_COLUMNS, "fetched_at",
                            F.trunc(F.to_date("date_time"), "month").alias("month"))
        store.write_batch(rows, table_path, batch_id)
        unknown.write.mode("overwrite").parquet(f"{table_path}/quarantine/batch={batch_id}")
        if envelope_path is None:
            return
        touched = (spark.read.schema(store.ROW_SCHEMA).parquet(store.batch_folder(table_path, batch_id))
                   .where(F.col("parameter") == "TEMPERATURE")
                   .select(F.to_date("date_time").alias("day"), "month").distinct())
        # The semi-join on the partition column prunes the table to the touched months.
        current = (store.stored_rows(spark, table_path)
                   .join(F.broadcast(touched.select("month").distinct()), "month", "left_semi")
                   .withColumn("day", F.to_date("date_time"))
                   .join(F.broadcast(touched.select("day")), "day", "left_semi"))
        cur = latest_by(current.select(*ingest.READING_KEY, "value", "parameter", "fetched_at", "day"),
                        ingest.READING_KEY, "fetched_at")
        temps = cur.where((F.col("parameter") == "TEMPERATURE") & F.col("value").isNotNull())
        env = temps.groupBy("day").agg(F.avg("value").alias("mean_c"), F.min("value").alias("min_c"),
                                       F.max("value").alias("max_c"))
        (touched.select("day").join(env, "day", "left").withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{envelope_path}/batch={batch_id}"))

    writer = landed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
