"""Projection and distance expressions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riverclimate.functions import geo


def test_transverse_mercator_matches_published_example(spark):
    # Ordnance Survey's worked example: OSGB36 52°39'27.2531"N 1°43'4.5177"E.
    lat = 52 + 39 / 60 + 27.2531 / 3600
    lon = 1 + 43 / 60 + 4.5177 / 3600
    df = spark.createDataFrame([(math.radians(lat), math.radians(lon))], "phi double, lam double")
    out = geo._run_on_columns(df, [geo._tm_prepare, geo._tm_finish],
                              {"phi": F.col("phi"), "lam": F.col("lam")}, {"e": "e", "n": "n"}).first()
    assert abs(out["e"] - 651409.903) < 0.01
    assert abs(out["n"] - 313177.270) < 0.01


def test_round_trip_within_centimetres(spark):
    pts = spark.createDataFrame([(-0.1, 51.5), (-1.72266, 51.16446), (0.6629, 52.19), (-3.2, 55.9)],
                                "lon double, lat double")
    back = geo.with_wgs84(geo.with_osgb(pts, "lon", "lat"), "easting", "northing", "lon2", "lat2")
    for r in back.collect():
        assert abs(r["lon"] - r["lon2"]) < 1e-6 and abs(r["lat"] - r["lat2"]) < 1e-6


def test_array_projection_equals_row_projection(spark):
    df = spark.createDataFrame([([(-0.1, 51.5), (-1.7, 51.2)],)], "pts array<struct<lon:double,lat:double>>")
    arr = df.select(geo.osgb_array(F.col("pts")).alias("g")).first()["g"]
    rows = geo.with_osgb(df.select(F.inline("pts")), "lon", "lat").collect()
    for a, r in zip(arr, rows):
        assert a["x"] == r["easting"] and a["y"] == r["northing"]


def test_haversine_one_degree_of_latitude(spark):
    df = spark.range(1).select(geo.haversine_m(F.lit(51.0), F.lit(0.0), F.lit(52.0), F.lit(0.0)).alias("d"))
    assert abs(df.first()["d"] - math.radians(1) * geo.EARTH_RADIUS_M) < 1e-6


def test_point_segment_distance_clamps_to_ends(spark):
    df = spark.createDataFrame([(2.0, 1.0, 0.0, 0.0, 4.0, 0.0), (7.0, 0.0, 0.0, 0.0, 4.0, 0.0), (5.0, 5.0, 0.0, 0.0, 0.0, 0.0)],
                               "px double, py double, x1 double, y1 double, x2 double, y2 double")
    d = [r[0] for r in df.select(geo.point_segment_distance(*[F.col(c) for c in df.columns])).collect()]
    assert d == [1.0, 3.0, math.hypot(5, 5)]
