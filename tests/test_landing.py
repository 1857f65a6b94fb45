"""Loads of landed pages: any order, any division into loads, repeated loads, and what is set aside."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from riverclimate.sources import outages

T = "http://x/"
# Made-up pages in the service's shapes, by feed and in order of their fetches.
PAGES = [
    ("stations", {"fetched_at": "2024-01-01T00:00:00Z", "items": [
        {"@id": T + "s1", "label": ["Mill", "Mill GS"], "type": T + "t1", "status": {"@id": T + "open"}, "measures": [{"@id": T + "m1"}], "extra": [1]},
        {"label": "nameless"}, {"@id": T + "s2", "label": "Weir"}]}),
    ("stations", {"fetched_at": "2024-03-01T00:00:00Z", "items": [{"@id": T + "s1", "label": "Mill Lane", "status": T + "shut", "measures": T + "m1"}]}),
    ("measures", {"fetched_at": "2024-01-01T00:00:00Z", "items": [
        {"@id": T + "m1", "parameter": "FLOW", "period": 900, "station": T + "s2"}, {"@id": T + "m9", "period": 900}]}),
    ("measures", {"fetched_at": "2024-04-01T00:00:00Z", "items": [{"@id": T + "m2", "parameter": "LEVEL", "period": 900, "station": {"@id": T + "s2"}}]}),
    ("readings", {"fetched_at": "2024-02-01T00:00:00Z", "items": [
        {"measure": {"@id": T + "m1"}, "dateTime": "2024-01-31T10:00:00", "value": 1.5, "quality": "Good"},
        {"measure": T + "m2", "dateTime": "2024-01-31T10:00:00", "value": 7},
        {"measure": T + "m1", "value": 3}, {"measure": T + "m1", "dateTime": "1970-01-01T00:00:00", "value": 3}]}),
    ("readings", {"fetched_at": "2024-02-05T00:00:00Z", "items": [
        {"measure": T + "m1", "dateTime": "2024-01-31T10:00:00", "quality": "Suspect"}, {"measure": T + "m1", "dateTime": "2024-01-31T10:15:00.123456", "value": 2e-7}]}),
    ("readings", {"fetched_at": "2024-02-06T00:00:00Z"}),
    ("readings", "{\"items\": [cut off"),
    ("readings", [1, 2]),
]
WANT = {
    (T + "m1", dt.datetime(2024, 1, 31, 10)): (None, "Suspect", T + "s1", "Mill Lane", "FLOW", 900, None),
    (T + "m1", dt.datetime(2024, 1, 31, 10, 15, 0, 123456)): (2e-7, None, T + "s1", "Mill Lane", "FLOW", 900, None),
    (T + "m2", dt.datetime(2024, 1, 31, 10)): (7.0, None, T + "s2", "Weir", "LEVEL", 900, None),
}


def table(spark, path):
    return sorted((tuple(map(str, r)) for r in spark.read.parquet(path).collect()))


def test_plain_pages_take_the_time_of_their_file(spark, tmp_path):
    (tmp_path / "f.json").write_text(json.dumps({"results": [{"incidentreference": "TEST-1"}]}))
    os.utime(tmp_path / "f.json", (1_700_000_000, 1_700_000_000))
    polled = outages.read_fault_pages(spark, str(tmp_path)).first()["polled_at"]
    assert polled.timestamp() == 1_700_000_000
