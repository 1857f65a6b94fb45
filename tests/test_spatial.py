"""Grid joins against brute force, on the stored tables and on made-up points."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riverclimate.functions.geo import point_segment_distance
from riverclimate.io import read_table
from riverclimate.operators import polygons, spatial
from riverclimate.plans import spatial as jobs
from riverclimate.plans import tables


def _brute_distances(spark, base):
    sites = spatial.project_points(tables.located_sites(spark, base), "longitude", "latitude")
    segs = spatial.line_segments(tables.river_links(spark, base))
    d = point_segment_distance(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    pairs = sites.select("site_id", "px", "py").crossJoin(segs)
    return {r[0]: r[1] for r in pairs.groupBy("site_id").agg(F.min(d)).collect()}


def test_site_river_distance_equals_brute_force(spark, root):
    base = os.path.join(root, "sf0.01")
    got = {r["site_id"]: r["dist_m"] for r in jobs.site_river_distance(spark, base).collect()}
    want = _brute_distances(spark, base)
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6


def test_stations_near_river_equals_brute_force(spark, root):
    base = os.path.join(root, "sf0.01")
    pts = spatial.project_points(tables.current_stations(spark, base), "long", "lat")
    segs = spatial.line_segments(tables.river_links(spark, base))
    d = point_segment_distance(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    brute = pts.crossJoin(segs).groupBy("id").agg(F.min(d).alias("d")).where("d <= 1000")
    want = {r[0]: r[1] for r in brute.collect()}
    got = {r["station_id"]: r["dist_m"] for r in jobs.stations_near_river(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_points_near_a_bent_line(spark):
    # Made-up river that runs east and turns north; points are placed by their offset from the bend.
    lon, lat = -2.0, 53.0
    step = 0.01  # about 670 m east, 1110 m north
    line = spark.createDataFrame([("bend", [(lon - 5 * step, lat), (lon, lat), (lon, lat + 5 * step)])],
                                 "id string, geometry array<struct<lon:double,lat:double>>")
    offsets = {"on the bend": (0, 0), "outside the bend": (0.5, -0.2), "past the end": (0, 5.6), "inside, far": (-2.5, 2.5)}
    pts = spark.createDataFrame([(k, lon + x * step, lat + y * step) for k, (x, y) in offsets.items()] + [("nowhere", None, 53.0)],
                                "id string, lon double, lat double")
    near = spatial.points_near_lines(spatial.project_points(pts, "lon", "lat"), "id", spatial.line_segments(line), 500.0)
    assert {r["id"] for r in near.collect()} == {"on the bend", "outside the bend"}


def _inside(px, py, shape):
    inside_any = False
    for part in shape:
        crossings = 0
        for ring in part:
            pts = list(ring)
            if pts[0] != pts[-1]:
                pts.append(pts[0])
            for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
                if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                    crossings += 1
        inside_any = inside_any or crossings % 2 == 1
    return inside_any


def test_sites_in_catchments_equals_ray_casting(spark, root):
    base = os.path.join(root, "sf0.1")
    shapes = tables.parsed_shapes(spark, base).collect()
    sites = tables.located_sites(spark, base).collect()
    want = set()
    for s in shapes:
        geom = [[[(v["lon"], v["lat"]) for v in ring] for ring in part] for part in s["geometry"]]
        for site in sites:
            if _inside(site["longitude"], site["latitude"], geom):
                want.add((s["nrfa_station_id"], site["site_id"]))
    got = {(r[0], r[1]) for r in jobs.sites_in_catchments(spark, base).collect()}
    assert got == want


def test_point_in_hole_is_outside(spark):
    # Made-up square with a square hole.
    shell = [(0.0, 50.0), (1.0, 50.0), (1.0, 51.0), (0.0, 51.0), (0.0, 50.0)]
    hole = [(0.4, 50.4), (0.6, 50.4), (0.6, 50.6), (0.4, 50.6), (0.4, 50.4)]
    shapes = spark.createDataFrame([("c1", [[shell, hole]])],
                                   f"nrfa_station_id string, geometry {polygons.GEOMETRY_TYPE}")
    pts = spark.createDataFrame([(1, 0.5, 50.5), (2, 0.2, 50.2), (3, 2.0, 50.5)], "site_id long, lon double, lat double")
    got = {r["site_id"] for r in polygons.points_in_polygons(pts, shapes).collect()}
    assert got == {2}


def _brute_heat_days(spark, base):
    """Expected heat days from the hourly catchment table, counted in plain Python."""
    daily = {}
    for r in jobs.catchment_hourly_temperature(spark, base).collect():
        if r["max_air_temp_c"] is None:
            continue
        k = (r["nrfa_station_id"], r["validity_time"].date())
        daily[k] = max(daily.get(k, r["max_air_temp_c"]), r["max_air_temp_c"])
    species = read_table(spark, base, "fish_species").collect()
    observed = {}
    for (cid, _), t in daily.items():
        observed[cid] = observed.get(cid, 0) + 1
    want = {}
    for sp in species:
        stress, lethal = sp["stress_temp_max_c"], sp["lethal_temp_max_c"]
        for (cid, _), t in daily.items():
            if t >= min(stress, lethal):
                row = want.setdefault((cid, sp["common_name"]), [observed[cid], 0, 0])
                row[1] += t >= stress
                row[2] += t >= lethal
    return want


def test_catchment_heat_days_equals_brute_force(spark, root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(root, folder)
        got = {(r["nrfa_station_id"], r["common_name"]): [r["days_observed"], r["stress_days"], r["lethal_days"]]
               for r in jobs.catchment_heat_days(spark, base).collect()}
        assert got == _brute_heat_days(spark, base), folder


def test_corridor_sites_equal_unbounded_distances_within_width(spark, root):
    for folder, width in (("sf0.01", 5000.0), ("sf0.01", 750.0), ("odd", 5000.0)):
        base = os.path.join(root, folder)
        want = {r["site_id"]: r["dist_m"] for r in jobs.site_river_distance(spark, base).collect()
                if r["dist_m"] <= width}
        got = {r["site_id"]: r["dist_m"] for r in jobs.corridor_sites(spark, base, width).collect()}
        assert got.keys() == want.keys(), (folder, width)
        for k in want:
            assert abs(got[k] - want[k]) < 1e-6
