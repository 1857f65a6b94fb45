"""The readings table has the same rows before, during and after its batches are replaced by a snapshot."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.plans import hydrology, tables
from riverclimate.streaming import readings, store
from tests.compare import rows_equal


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def stream(spark, root, tmp_path):
    base = os.path.join(root, "sf0.001")
    measures, rows = tables.current_measures(spark, base), tables.station_rows(spark, base)

    def run(part=None, name="", checkpoint="ck"):
        if part is not None:
            part.write.parquet(f"{tmp_path}/landing/{name}")
        readings.start_readings_ingest(spark, f"{tmp_path}/landing/*", measures, rows, f"{tmp_path}/table", f"{tmp_path}/{checkpoint}",
                                       envelope_path=f"{tmp_path}/env").awaitTermination()
    return run


def _parts(spark, root, n=4):
    raw = read_table(spark, os.path.join(root, "sf0.001"), "hydro_readings")
    # The newest fetches come first, so that late ones must not replace them.
    late = F.col("fetched_at") >= F.lit("2025-01-01").cast("timestamp")
    slot = F.when(late, 0).otherwise(1 + F.pmod(F.xxhash64("date_time", "fetched_at"), F.lit(n - 1)))
    return [raw.where(slot == i) for i in range(n)]


def test_same_rows_before_during_and_after(spark, root, tmp_path, stream):
    table, checkpoint = f"{tmp_path}/table", f"{tmp_path}/ck"
    *first, last = _parts(spark, root)
    for i, part in enumerate(first):
        stream(part, f"p{i}")
    begun = readings.readings_view(spark, table)
    before = spark.createDataFrame(begun.collect(), begun.schema)
    # What a compaction that stopped half-way left: some rows twice, and no mark of success.
    half = f"{table}/snapshots/{2:012d}-stopped"
    store.stored_rows(spark, table).limit(50).write.partitionBy("month").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert store.snapshot(spark, table) == (-1, None)
    assert _same(readings.readings_view(spark, table), before)

    assert store.compact(spark, table, checkpoint) == 2
    assert _same(begun, before), "a reader that had begun lost its files"
    assert _same(readings.readings_view(spark, table), before)
    newest = store.snapshot(spark, table)
    assert store.compact(spark, table, checkpoint) == 2 and store.snapshot(spark, table) == newest
    assert store.remove_replaced(spark, table) == []
    assert [n for n in os.listdir(f"{table}/deltas") if n.startswith("batch=")] == []
    assert _same(readings.readings_view(spark, table), before)

    stream(last, "last")
    want = tables.readings(spark, os.path.join(root, "sf0.001"))
    assert _same(readings.readings_view(spark, table), want)
    ok, why = rows_equal(readings.envelope_view(spark, f"{tmp_path}/env").collect(),
                         hydrology.daily_water_envelope(spark, os.path.join(root, "sf0.001")).collect())
    assert ok, why
    assert store.compact(spark, table, checkpoint) == 3
    store.remove_replaced(spark, table)
    assert newest[1] != store.snapshot(spark, table)[1] and not os.path.exists(newest[1])
    assert _same(readings.readings_view(spark, table), want)


def test_folders_of_other_processes_stay_and_are_not_read(spark, root, tmp_path, stream, monkeypatch):
    table = f"{tmp_path}/table"
    stream(_parts(spark, root)[1], "p")
    before = readings.readings_view(spark, table).count()
    monkeypatch.setattr(store, "_written", set())
    store.compact(spark, table, f"{tmp_path}/ck")
    assert store.remove_replaced(spark, table) == [f"{table}/deltas/batch=0"]
    assert os.path.exists(f"{table}/deltas/batch=0")
    assert store.stored_rows(spark, table).count() == before


def test_a_stream_that_lost_its_checkpoint_is_refused(spark, root, tmp_path, stream):
    stream(_parts(spark, root)[1], "p")
    store.compact(spark, f"{tmp_path}/table", f"{tmp_path}/ck")
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        stream(checkpoint="another")


def test_named_columns_alone_are_shuffled(spark, root, tmp_path, stream):
    stream(_parts(spark, root)[0], "p0")
    table = f"{tmp_path}/table"
    few = readings.readings_view(spark, table, ["value"])
    assert few.columns == ["measure_id", "date_time", "value"] and _same(few, readings.readings_view(spark, table).select(*few.columns))
    shuffled = [line for line in few._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert shuffled and not any("unit_name" in line for line in shuffled)
