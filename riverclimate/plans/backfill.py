"""A standing readings table that each run brings up to date from what has landed since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.operators import ingest
from riverclimate.plans import tables
from riverclimate.plans.lineage import cut_lineage
from riverclimate.sources import months
from riverclimate.streaming.store import ROW_SCHEMA


def stored_readings(spark: SparkSession, path: str) -> DataFrame:
    return months.read_months(spark, path, ROW_SCHEMA).select(*ingest.READINGS_COLUMNS)


def resume_backfill(spark: SparkSession, raw: DataFrame, measures: DataFrame, stations: DataFrame, path: str,
                    start: dt.date = tables.WINDOW_START, end: dt.date = tables.WINDOW_END) -> list[dt.date]:
    """Merge landed readings into the table at ``path``; returns the months that were written anew.

    The latest fetch time in the table tells how far earlier runs came. Only
    rows fetched since are merged, and older ones inside the ranges that a
    measure lacks, which is everything for a measure that was unknown before.
    So pages must land in the order of their fetches. Rows that tell nothing
    new change nothing: one correction writes one month. A run that stops
    half-way leaves the table as it was.
    """
    stored = months.read_months(spark, path, ROW_SCHEMA)
    since = stored.agg(F.max("fetched_at").alias("t")).where("t is not null")
    landed = ingest.window_filter(raw, start, end)
    known_until = since.first()
    if known_until is not None:
        landed = ingest.rows_to_merge(landed, measures, stored, known_until["t"], start, end)
    known, _ = ingest.denormalise(ingest.latest_reading_per_key(landed), ingest.measure_attributes(measures, stations))
    fresh = known.select(*ingest.READINGS_COLUMNS, "fetched_at", F.trunc(F.to_date("date_time"), "month").alias("month"))
    key = [*ingest.READING_KEY, "month"]
    seen = stored.select(*key, F.col("fetched_at").alias("seen_at"))
    changes = cut_lineage(fresh.join(seen, key, "left").where("seen_at is null or fetched_at > seen_at").drop("seen_at"))
    # At most one row for each month of the window.
    changed = sorted(r["month"] for r in changes.select("month").distinct().collect())
    if changed:
        merged = ingest.partial_upsert(stored.where(F.col("month").isin(changed)), changes, changing=("value", "quality", "fetched_at"))
        months.write_months(merged, path, ["station_id", "date_time"])
    return changed
