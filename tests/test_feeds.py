"""Landed JSON pages of the gauge and outage feeds."""

from __future__ import annotations

import json
import os
import tempfile

from riverclimate.sources import hydrology, outages


def _write(folder, name, doc):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        json.dump(doc, fh)
    return path


def test_station_pages(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up feed items in the service's shapes: references as objects or bare URIs.
    _write(folder, "p1.json", {"items": [
        {"@id": "http://x/st/1", "label": ["A", "A GS"], "riverName": "River Main", "lat": 51.5, "long": -1.0,
         "type": [{"@id": "http://x/def/T1"}, "http://x/def/T2"], "status": {"@id": "http://x/def/active"},
         "measures": [{"@id": "http://x/m/1"}], "nrfaStationID": "39001", "date": "ignored"},
        {"@id": "http://x/st/2"}]})
    _write(folder, "p2.json", {"items": [{"@id": "http://x/st/3", "label": "C"}]})
    rows = {r["id"]: r for r in hydrology.read_station_pages(spark, folder).collect()}
    assert len(rows) == 3
    one = rows["http://x/st/1"]
    assert one["types"] == ["http://x/def/T1", "http://x/def/T2"]
    assert one["statuses"] == ["http://x/def/active"]
    assert one["label"] == ["A", "A GS"] and one["river_name"] == ["River Main"]
    two = rows["http://x/st/2"]
    assert (two["types"], two["statuses"], two["measure_ids"]) == ([], [], [])
    assert rows["http://x/st/3"]["label"] == ["C"]


def test_measure_and_reading_pages(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "m.json", {"items": [{"@id": "http://x/m/1", "parameter": "TEMPERATURE", "period": 900,
                                         "periodName": "15min", "unitName": "deg C"}]})
    m = hydrology.read_measure_pages(spark, folder, first_only=True).first()
    assert m["station_id"] is None and m["period"] == 900
    rfolder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(rfolder, "r.json", {"items": [{"measure": {"@id": "http://x/m/1"}, "dateTime": "2023-02-28T23:45:00",
                                          "value": 4.75, "quality": "Estimated"},
                                         {"measure": "http://x/m/1", "dateTime": "2023-03-01T00:00:00"}]})
    r = sorted(hydrology.read_reading_pages(spark, rfolder).collect(), key=lambda x: x["date_time"])
    assert str(r[0]["date_time"]) == "2023-02-28 23:45:00" and r[0]["value"] == 4.75
    assert r[1]["value"] is None and r[1]["measure_id"] == "http://x/m/1"


def test_fault_pages_accept_portal_names(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up outage: a time with an offset, no location.
    _write(folder, "f.json", {"results": [
        {"incidentreference": "TEST-77", "nocustomeraffected": 3, "geopoint": None,
         "creationdatetime": "2024-12-31T22:30:00-03:00", "statusid": 2}]})
    f = outages.read_fault_pages(spark, folder).first()
    assert f["no_customers_affected"] == 3 and f["geopoint"] is None
    assert str(f["creation_datetime"]) == "2025-01-01 01:30:00"


def test_interruption_pages_rename_and_type(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up interruption record in the portal's field names.
    _write(folder, "i.json", {"results": [
        {"incident_reference": "INCD-9", "ee_coding": "Y", "reinteruption_stage": "2", "restoration_stage": "3",
         "sitefunctionallocation": "SUB-1", "damage": "not a number",
         "spatial_coordinates": {"lon": 0.5, "lat": 51.2}},
        {"incident_reference": " ", "ee_coding": "N"}]})
    table, rejected = outages.load_interruption_feed(outages.read_interruption_pages(spark, folder))
    row = table.first()
    assert (row["exceptional_event"], row["reinterruption_stage"], row["restoration_stage"]) == ("Y", "2", 3)
    assert row["site_functional_location"] == "SUB-1" and row["damage"] is None
    assert row["spatial_coordinates"]["lat"] == 51.2
    assert rejected.count() == 1


def test_strict_mode_fails_on_bad_rows(spark):
    import pytest
    from pyspark.sql import functions as F

    from riverclimate.operators.common import require_valid

    df = spark.createDataFrame([("a",), ("",)], "id string")
    with pytest.raises(Exception):
        require_valid(df, [(F.length("id") == 0, "missing id")]).collect()
