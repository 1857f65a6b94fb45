"""Sites in overlapping catchments, and what is summed up over them, on rows built here."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from riverclimate.operators import polygons
from riverclimate.plans import spatial


def _above(df, step):
    """The plan's steps after the last ``step``."""
    return df._jdf.queryExecution().executedPlan().toString().split(step)[0]


@pytest.fixture(scope="module")
def base(spark):
    """Nine catchments, each inside the next, and a site in each ring between them; a row comes twice, a value is not a number."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    square = lambda r: json.dumps({"type": "Polygon", "coordinates": [[[-1 - r, 52 - r], [-1 + r, 52 - r], [-1 + r, 52 + r], [-1 - r, 52 + r], [-1 - r, 52 - r]]]})
    save([(f"c{k}", float(k), square(k / 10), dt.datetime(2025, 1, 1)) for k in range(1, 10)],
         "nrfa_station_id string, area_km2 double, geometry_geojson string, loaded_at timestamp", "catchment_shapes")
    save([(k, f"site {k}", 52.0, -1.05 + k / 10) for k in range(1, 10)], "site_id long, site_name string, latitude double, longitude double", "met_sites")
    hour = lambda h: dt.datetime(2025, 6, 1 + h // 24, h % 24)
    rows = [(k, hour(h), float("nan") if (k, h) == (1, 0) else float(k + h), float(k), None) for k in range(1, 10) for h in range(30)]
    save(rows + rows[:5], "site_id long, validity_time timestamp_ntz, screen_temperature_c double, surface_temperature_c double, feels_like_temperature_c double",
         "site_temperature")
    return folder


def _expected():
    held = lambda c, h: [k + h for k in range(1, c + 1) if (k, h) != (1, 0)]
    return {(f"c{c}", dt.datetime(2025, 6, 1 + h // 24, h % 24)): (c, float(c), sum(v) / len(v) if (v := held(c, h)) else None) for c in range(1, 10) for h in range(30)}


def test_rows_listed_under_catchments_are_not_shuffled(spark, base):
    assert "Exchange hashpartitioning" not in _above(spatial.catchment_hourly_temperature(spark, base), "Generate explode(areas")


def test_pairs_near_a_shape_are_tested_before_any_shuffle(spark):
    ring = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    shapes = spark.createDataFrame([("a", [[ring]])], f"nrfa_station_id string, geometry {polygons.GEOMETRY_TYPE}")
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 1.5, 0.5), (2, 0.25, 0.5)], "site_id long, lon double, lat double")
    inside = polygons.points_in_polygons(points, shapes)
    assert sorted(map(tuple, inside.collect())) == [("a", 1), ("a", 2)]
    # Only the pairs found are, to drop those that come twice.
    assert _above(inside, "Join").count("Exchange") == 1
