"""Incremental loading: missing ranges, partial merges, child tables, resumed loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from riverclimate.io import read_table
from riverclimate.operators import ingest
from riverclimate.plans import hydrology as hydrology_jobs
from riverclimate.plans import tables
from riverclimate.sources import hydrology

D = dt.date

#: Stored coverage against the loading window 2021-01-01 to 2026-01-01, with seven days of overlap.
RANGE_CASES = [
    pytest.param((D(2019, 3, 4), D(2027, 5, 6)), [], id="more than the window"),
    pytest.param((D(2021, 1, 2), D(2025, 12, 31)), [(D(2021, 1, 1), D(2021, 1, 9)), (D(2025, 12, 24), D(2026, 1, 1))], id="a day short at both ends"),
    pytest.param((D(2018, 7, 1), D(2021, 1, 3)), [(D(2021, 1, 1), D(2026, 1, 1))], id="overlap cut at the start"),
    pytest.param((D(2024, 2, 29), D(2024, 2, 29)), [(D(2021, 1, 1), D(2024, 3, 7)), (D(2024, 2, 22), D(2026, 1, 1))], id="one leap day"),
    pytest.param(None, [(D(2021, 1, 1), D(2026, 1, 1))], id="nothing stored"),
]


@pytest.mark.parametrize("cov,expected", RANGE_CASES)
def test_missing_ranges(spark, cov, expected):
    measures = spark.createDataFrame([("m1",)], "id string")
    rows = [] if cov is None else [("m1", cov[0], cov[1], 1)]
    coverage = spark.createDataFrame(rows, "measure_id string, first_date date, last_date date, n_readings long")
    got = sorted((r["range_start"], r["range_end"]) for r in ingest.missing_ranges(measures, coverage).collect())
    assert got == sorted(expected)


READING_SCHEMA = ("measure_id string, date_time timestamp_ntz, value double, quality string, station_id string, "
                  "parameter string, period int, period_name string, value_type string, unit_name string")


def test_partial_upsert_changes_only_value_and_quality(spark):
    # Made-up readings and corrections.
    t0 = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame(
        [("m1", t0, 1.0, "Good", "s1", "FLOW", 900, "15min", "i", "m3/s"),
         ("m1", t0 + dt.timedelta(minutes=15), 2.0, "Good", "s1", "FLOW", 900, "15min", "i", "m3/s")], READING_SCHEMA)
    f1, f2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    updates = spark.createDataFrame(
        [("m1", t0, None, "Suspect", "s9", "LEVEL", 86400, "daily", "x", "y", f2),     # NULL correction wins
         ("m1", t0, 5.0, "Good", "s9", "LEVEL", 86400, "daily", "x", "y", f1),          # older duplicate loses
         ("m2", t0, 7.0, "Good", "s2", "FLOW", 900, "15min", "i", "m3/s", f1)],         # new key
        READING_SCHEMA + ", fetched_at timestamp")
    out = {(r["measure_id"], r["date_time"]): r for r in ingest.partial_upsert(target, updates).collect()}
    assert len(out) == 3
    first = out[("m1", t0)]
    assert first["value"] is None and first["quality"] == "Suspect"
    assert (first["station_id"], first["parameter"], first["period"]) == ("s1", "FLOW", 900)
    assert out[("m1", t0 + dt.timedelta(minutes=15))]["value"] == 2.0
    assert out[("m2", t0)]["station_id"] == "s2"


def test_child_tables_only_grow(spark):
    # Made-up station fetches: a later fetch drops a type and changes status.
    f1, f2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    schema = "id string, types array<string>, statuses array<string>, fetched_at timestamp"
    first = spark.createDataFrame([("s1", ["T1"], ["active"], f1)], schema)
    later = spark.createDataFrame([("s1", ["T2", None, ""], ["closed"], f2)], schema)
    types = hydrology.station_types(first)
    types = hydrology.station_types(later, types)
    assert sorted((r[0], r[1]) for r in types.collect()) == [("s1", "T1"), ("s1", "T2")]
    st = hydrology.station_statuses(first)
    st = hydrology.station_statuses(later.unionByName(first), st)
    got = {(r["status_uri"], r["first_seen"]) for r in st.collect()}
    assert got == {("active", f1), ("closed", f2)}


def test_resumed_backfill_is_idempotent(spark, root):
    base = os.path.join(root, "sf0.001")
    raw = read_table(spark, base, "hydro_readings")
    measures = tables.current_measures(spark, base)
    rows = tables.station_rows(spark, base)
    once, _ = ingest.readings_backfill(raw, measures, rows)
    once = once.cache()
    again, _ = ingest.readings_backfill(raw, measures, rows, stored=once)
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_invalid_stations_are_quarantined(spark):
    schema = ("id string, label array<string>, river_name array<string>, lat double, long double, "
              "nrfa_station_id string, fetched_at timestamp")
    t = dt.datetime(2025, 1, 1)
    # Made-up station rows: a blank id, a NaN latitude, an unlocated station.
    raw = spark.createDataFrame([(" ", [], [], 1.0, 1.0, None, t), ("s1", ["A", "B"], [], float("nan"), 1.0, None, t),
                                 ("s2", ["A", "B"], [], None, None, " ", t)], schema)
    stations, rejected = hydrology.load_station_feed(raw)
    assert sorted(r["reason"] for r in rejected.collect()) == ["coordinate is not a number", "missing id"]
    s2 = stations.first()
    assert (s2["id"], s2["label"], s2["river_name"], s2["location"], s2["nrfa_station_id"]) == ("s2", "A / B", None, None, " ")


def test_backfill_applies_a_correction_deep_inside_the_coverage(spark):
    # Made-up series of three years; a reading of its middle is sent again with another value.
    measures = spark.createDataFrame([("m", "s", "FLOW", 86400, "daily", "mean", "m3/s")],
                                     "id string, station_id string, parameter string, period int, period_name string, value_type string, unit_name string")
    stations = spark.createDataFrame([("s", ["m"])], "id string, measure_ids array<string>")
    first, later = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    rows = [("m", dt.datetime(2022, 1, 1) + dt.timedelta(days=d), float(d), "Good", first) for d in range(1000)]
    schema = "measure_id string, date_time timestamp_ntz, value double, quality string, fetched_at timestamp"
    stored, _ = ingest.readings_backfill(spark.createDataFrame(rows, schema), measures, stations)
    middle = rows[500][1]
    landed = spark.createDataFrame([*rows, ("m", middle, -1.0, "Suspect", later)], schema)
    for since in (None, dt.datetime(2025, 5, 1)):
        table, _ = ingest.readings_backfill(landed, measures, stations, stored=stored, fetched_since=since)
        assert table.count() == 1000
        assert table.where(f"date_time = timestamp_ntz'{middle}'").first()["value"] == -1.0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_counts_corrected_readings_without_listing_their_fetches(spark):
    t = lambda hour: dt.datetime(2022, 1, 1, hour)
    landed = spark.createDataFrame(
        [("m", t(0), t(1)), ("m", t(0), t(1)), ("m", t(1), t(1)), ("m", t(1), t(2)), ("m", t(1), None), ("m", t(2), None), ("m", t(2), t(3))],
        "measure_id string, date_time timestamp_ntz, fetched_at timestamp")
    measures = spark.createDataFrame([("m",), ("none",)], "id string")
    report = ingest.rows_loaded_report(measures, landed.dropDuplicates(["measure_id", "date_time"]), landed)
    assert sorted(map(tuple, report.collect())) == [("m", 3, 1), ("none", 0, 0)]
    assert not [line for line in _plan(report).splitlines() if "Exchange hashpartitioning" in line and "fetched_at" in line]


def test_series_header_reads_the_readings_once(spark, root):
    base = os.path.join(root, "sf0.001")
    plan = hydrology_jobs.series_header(spark, base)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Relation [measure_id#") == 1
