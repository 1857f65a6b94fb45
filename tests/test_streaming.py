"""Streams equal their batch counterparts, in any split into batches and after restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.plans import hydrology, outages, streams, tables
from riverclimate.streaming import faults, readings
from tests.compare import rows_equal


def _land(spark, base, name, parts):
    """Copy a table into a landing folder as several files, ordered so late fetches come first."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(folder, "landing")
    df = read_table(spark, base, name)
    order = "fetched_at" if "fetched_at" in df.columns else "polled_at"
    df.repartitionByRange(parts, F.col(order).desc()).write.parquet(landing)
    return folder, landing


def test_readings_stream_equals_batch_and_survives_restart(spark, root):
    base = os.path.join(root, "sf0.001")
    folder, landing = _land(spark, base, "hydro_readings", 4)
    measures, rows = tables.current_measures(spark, base), tables.station_rows(spark, base)

    def run():
        q = readings.start_readings_ingest(spark, landing, measures, rows, f"{folder}/table", f"{folder}/ck",
                                           envelope_path=f"{folder}/env", max_files_per_trigger=1)
        q.awaitTermination()

    run()
    got = readings.readings_view(spark, f"{folder}/table")
    want = tables.readings(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    env = readings.envelope_view(spark, f"{folder}/env")
    want_env = hydrology.daily_water_envelope(spark, base)
    # Means may differ in the last bits: the stream sums in another order.
    ok, why = rows_equal(env.collect(), want_env.collect())
    assert ok, why
    run()  # restart from the checkpoint: nothing new, nothing changes
    again = readings.readings_view(spark, f"{folder}/table")
    assert again.exceptAll(got).count() == 0 and again.count() == got.count()


def test_fault_stream_keeps_newest_snapshot(spark, root):
    base = os.path.join(root, "sf0.001")
    folder, landing = _land(spark, base, "power_faults", 3)
    q = faults.start_current_faults(spark, landing, f"{folder}/out", f"{folder}/ck")
    q.awaitTermination()
    got = faults.current_faults_view(spark, f"{folder}/out")
    want = outages.current_fault_state(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_registered_stream_job_reads_the_table(spark, root):
    base = os.path.join(root, "sf0.001")
    got = streams.continuous_readings_ingest(spark, base)
    want = hydrology.readings_partial_upsert(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_survives_batches_without_usable_rows(spark, root):
    # Made-up batches: one of unknown measures, one before the loading window, then the table itself.
    base = os.path.join(root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, base, "hydro_readings")
    some = raw.limit(5)
    parts = [some.withColumn("measure_id", F.lit("unknown")), some.withColumn("date_time", F.lit("1999-01-01").cast("timestamp_ntz")), raw]
    measures, rows = tables.current_measures(spark, base), tables.station_rows(spark, base)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/landing/{i}")
        readings.start_readings_ingest(spark, f"{folder}/landing/*", measures, rows, f"{folder}/table", f"{folder}/ck",
                                       envelope_path=f"{folder}/env").awaitTermination()
        if i < 2:
            assert readings.readings_view(spark, f"{folder}/table").count() == 0
            assert readings.envelope_view(spark, f"{folder}/env").count() == 0
    got, want = readings.readings_view(spark, f"{folder}/table"), tables.readings(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
