"""Streaming jobs run to completion over the landed files of a folder.

Each run writes its tables and checkpoint under a fresh folder inside the
shared checkpoint location, processes every landed file (``availableNow``)
and returns the resulting current table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riverclimate.plans import tables
from riverclimate.session import checkpoint_dir
from riverclimate.streaming import faults, readings


def landed_files(base: str, name: str) -> str:
    """A path pattern naming a table's landed file(s), usable as a file-stream source."""
    return f"{base.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{job}-{uuid.uuid4().hex}"


def run_readings_ingest(spark: SparkSession, base: str, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> str:
    """Run the readings stream to the end of the landed files; returns its folder."""
    folder = _run_folder(spark, "readings")
    q = readings.start_readings_ingest(
        spark, source or landed_files(base, "hydro_readings"), tables.current_measures(spark, base),
        tables.station_rows(spark, base), f"{folder}/table", f"{folder}/checkpoint",
        envelope_path=f"{folder}/envelope", start=tables.WINDOW_START, end=tables.WINDOW_END,
        max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return folder


def continuous_readings_ingest(spark: SparkSession, base: str) -> DataFrame:
    folder = run_readings_ingest(spark, base)
    return readings.readings_view(spark, f"{folder}/table").select(
        "measure_id", "date_time", "value", "quality", "station_id", "parameter", "period", "period_name")


def live_daily_water_envelope(spark: SparkSession, base: str) -> DataFrame:
    folder = run_readings_ingest(spark, base)
    return readings.envelope_view(spark, f"{folder}/envelope")


def current_faults(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    folder = _run_folder(spark, "faults")
    q = faults.start_current_faults(spark, source or landed_files(base, "power_faults"), f"{folder}/current",
                                    f"{folder}/checkpoint")
    q.awaitTermination()
    return faults.current_faults_view(spark, f"{folder}/current").select(
        "incident_reference", "polled_at", "status_id", "no_customers_affected", "restored_datetime",
        "estimated_restoration_date", "operating_zone")
