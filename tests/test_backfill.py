"""A backfill goes on where it stopped, and writes only the months that change."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.plans import backfill, tables
from riverclimate.sources import months


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def feeds(spark, root):
    base = os.path.join(root, "sf0.001")
    return read_table(spark, base, "hydro_readings"), tables.current_measures(spark, base), tables.station_rows(spark, base), tables.readings(spark, base)


def test_later_runs_read_later_fetches_only(spark, tmp_path, feeds):
    raw, measures, stations, want = feeds
    path = str(tmp_path / "readings")
    early = F.col("fetched_at") < F.lit("2024-06-01").cast("timestamp")
    backfill.resume_backfill(spark, raw.where(early), measures, stations, path)
    kept = months.current_months(spark, path)
    # What a run that stopped half-way left.
    months.read_months(spark, path, backfill.ROW_SCHEMA).limit(9).write.partitionBy("month").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=00000001-stopped")
    assert months.current_months(spark, path) == kept
    # The old fetches are gone from the landing folder, and are not missed.
    backfill.resume_backfill(spark, raw.where(~early), measures, stations, path)
    assert _same(backfill.stored_readings(spark, path), want)
    assert backfill.resume_backfill(spark, raw, measures, stations, path) == []


def test_one_correction_writes_one_month(spark, tmp_path, feeds):
    raw, measures, stations, want = feeds
    path = str(tmp_path / "readings")
    backfill.resume_backfill(spark, raw, measures, stations, path)
    before = months.current_months(spark, path)
    row = want.where("date_time >= '2023-03-01' and date_time < '2023-04-01' and value is not null").first()
    # A made-up correction that takes a value back.
    later = spark.createDataFrame([(row["measure_id"], row["date_time"], None, "Suspect", dt.datetime(2030, 1, 1))], raw.select("measure_id", "date_time", "value", "quality", "fetched_at").schema)
    assert backfill.resume_backfill(spark, raw.unionByName(later), measures, stations, path) == [dt.date(2023, 3, 1)]
    after = months.current_months(spark, path)
    assert [m for m in after if after[m] != before[m]] == ["2023-03-01"] and after.keys() == before.keys()
    is_row = (F.col("measure_id") == row["measure_id"]) & (F.col("date_time") == F.lit(row["date_time"]))
    fixed = want.withColumn("value", F.when(~is_row, F.col("value"))).withColumn("quality", F.when(is_row, F.lit("Suspect")).otherwise(F.col("quality")))
    assert _same(backfill.stored_readings(spark, path), fixed)


def test_readings_of_a_measure_that_becomes_known_are_loaded(spark, tmp_path, feeds):
    raw, measures, stations, want = feeds
    path = str(tmp_path / "readings")
    late = want.groupBy("measure_id").count().orderBy("count", "measure_id").first()["measure_id"]
    backfill.resume_backfill(spark, raw, measures.where(F.col("id") != late), stations, path)
    assert backfill.stored_readings(spark, path).where(F.col("measure_id") == late).isEmpty()
    backfill.resume_backfill(spark, raw, measures, stations, path)
    assert _same(backfill.stored_readings(spark, path), want)
