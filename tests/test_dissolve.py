"""Union and overlap areas on made-up squares."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from riverclimate.operators import boundaries, dissolve, overlaps, polygons


def _square(x0, y0, s):
    return [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]


def _shapes(spark, rows):
    return spark.createDataFrame(rows, f"nrfa_station_id string, geometry {polygons.GEOMETRY_TYPE}")


def _areas(spark, shapes):
    return {r[0]: r[1] for r in polygons.planar_areas(shapes).collect()}


def _union(spark, shapes, ids):
    members = spark.createDataFrame([("g", i) for i in ids], "grp string, id string")
    union = boundaries.union_geometry(members, shapes)
    return union.join(polygons.planar_areas(union, "grp").withColumnRenamed("computed_area_km2", "union_area_km2"), "grp").first()


def test_adjacent_squares_union_is_their_sum(spark):
    shapes = _shapes(spark, [("a", [[_square(-1.0, 51.0, 0.01)]]), ("b", [[_square(-0.99, 51.0, 0.01)]])])
    a = _areas(spark, shapes)
    u = _union(spark, shapes, ["a", "b"])
    assert u["union_area_km2"] == pytest.approx(a["a"] + a["b"], rel=1e-6)
    inside = polygons.points_in_polygons(
        spark.createDataFrame([(1, -0.995, 51.005), (2, -0.985, 51.005), (3, -0.97, 51.005)],
                              "site_id long, lon double, lat double"),
        spark.createDataFrame([("u", u["geometry"])], f"nrfa_station_id string, geometry {polygons.GEOMETRY_TYPE}"))
    assert {r["site_id"] for r in inside.collect()} == {1, 2}


def test_single_member_keeps_its_area(spark):
    shapes = _shapes(spark, [("a", [[_square(-1.0, 51.0, 0.02)]])])
    assert _union(spark, shapes, ["a"])["union_area_km2"] == pytest.approx(_areas(spark, shapes)["a"], rel=1e-9)


def test_nested_and_overlapping_members_count_once(spark):
    shapes = _shapes(spark, [("big", [[_square(-1.0, 51.0, 0.04)]]), ("small", [[_square(-0.99, 51.01, 0.01)]]),
                             ("side", [[_square(-0.97, 51.0, 0.04)]])])
    a = _areas(spark, shapes)
    u = _union(spark, shapes, ["big", "small", "side"])
    # big and side overlap by a quarter of big's width; small lies inside big.
    assert u["union_area_km2"] == pytest.approx(a["big"] * 1.75, rel=2e-3)


def test_hole_not_covered_stays_out(spark):
    hole = list(reversed(_square(-0.99, 51.01, 0.01)))
    shapes = _shapes(spark, [("ring", [[_square(-1.0, 51.0, 0.03), hole]]), ("far", [[_square(-0.5, 51.0, 0.01)]])])
    a = _areas(spark, shapes)
    u = _union(spark, shapes, ["ring", "far"])
    assert u["union_area_km2"] == pytest.approx(a["ring"] + a["far"], rel=1e-6)


def test_intersection_of_half_overlapping_squares(spark):
    shapes = _shapes(spark, [("a", [[_square(-1.0, 51.0, 0.02)]]), ("b", [[_square(-0.99, 51.0, 0.02)]])])
    edges = dissolve.projected_edges(shapes)
    members = spark.createDataFrame([("g", "a"), ("g", "b")], "grp string, id string")
    inter = dissolve.intersection_area(members, edges).first()["area_km2"]
    assert inter == pytest.approx(_areas(spark, shapes)["a"] / 2, rel=2e-3)
    pairs = dissolve.overlapping_pairs(shapes, edges).collect()
    assert [(r[0], r[1]) for r in pairs] == [("a", "b")]


def test_sweep_agrees_with_shoelace_on_stored_catchments(spark, root):
    import os

    from riverclimate.plans import tables

    shp = tables.parsed_shapes(spark, os.path.join(root, "sf0.01"))
    edges = dissolve.projected_edges(shp)
    members = shp.select(F.col("nrfa_station_id").alias("grp"), F.col("nrfa_station_id").alias("id"))
    union = {r[0]: r[1] for r in dissolve.union_area(members, edges).collect()}
    shoelace = _areas(spark, shp)
    assert union.keys() == shoelace.keys()
    for k in shoelace:
        assert union[k] == pytest.approx(shoelace[k], rel=1e-7)


def _rings(row):
    return [[[(p["lon"], p["lat"]) for p in ring] for ring in part] for part in row["geometry"]]


def test_one_member_returns_its_own_rings(spark):
    hole = list(reversed(_square(-0.99, 51.01, 0.01)))
    shapes = _shapes(spark, [("a", [[_square(-1.0, 51.0, 0.03), hole]])])
    assert _rings(_union(spark, shapes, ["a", "unknown"])) == [[_square(-1.0, 51.0, 0.03), hole]]


def test_adjoining_squares_give_one_ring(spark):
    # The second square touches a part of the first one's side only.
    shapes = _shapes(spark, [("a", [[_square(0.0, 50.0, 2.0)]]), ("b", [[_square(2.0, 50.5, 1.0)]])])
    (part,) = _rings(_union(spark, shapes, ["a", "b"]))
    assert len(part) == 1 and part[0][0] == part[0][-1]
    assert set(part[0]) == {(0.0, 50.0), (2.0, 50.0), (2.0, 50.5), (3.0, 50.5), (3.0, 51.5), (2.0, 51.5), (2.0, 52.0), (0.0, 52.0)}


def test_members_around_a_gap_leave_a_hole_and_touching_ones_two_shells(spark):
    sides = [(0.0, 50.0, 3.0, 51.0), (0.0, 52.0, 3.0, 53.0), (0.0, 51.0, 1.0, 52.0), (2.0, 51.0, 3.0, 52.0), (3.0, 53.0, 4.0, 54.0)]
    box = [(f"s{i}", [[[(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]]]) for i, (x0, y0, x1, y1) in enumerate(sides)]
    frame, corner = sorted(_rings(_union(spark, _shapes(spark, box), [i for i, _ in box])), key=len, reverse=True)
    assert len(corner) == 1 and set(corner[0]) == {(3.0, 53.0), (4.0, 53.0), (4.0, 54.0), (3.0, 54.0)}
    assert len(frame) == 2 and set(frame[1]) == {(1.0, 51.0), (2.0, 51.0), (2.0, 52.0), (1.0, 52.0)}


def test_unions_agree_with_the_sweep_on_stored_catchments(spark, root):
    import os

    from riverclimate.io import read_table
    from riverclimate.plans import spatial, tables

    base = os.path.join(root, "sf0.1")
    got = {r["station_id"]: r for r in spatial.dissolve_tidal_catchments(spark, base).collect()}
    shapes = tables.parsed_shapes(spark, base)
    members = (read_table(spark, base, "station_catchments").select(F.col("station_id").alias("grp"), F.col("nrfa_station_id").alias("id")).distinct()
               .join(shapes.select(F.col("nrfa_station_id").alias("id")), "id", "left_semi"))
    want = {r["grp"]: r["union_area_km2"] for r in dissolve.union_area(members, dissolve.projected_edges(shapes)).collect()}
    assert got.keys() == want.keys() and max(r["n_members"] for r in got.values()) > 1
    for k, area in want.items():
        assert got[k]["union_area_km2"] == pytest.approx(area, rel=2e-3), k
    for r in got.values():
        assert all(ring[0] == ring[-1] for part in r["geometry"] for ring in part)


def test_shared_areas_agree_with_the_sweep_of_each_pair(spark):
    # Cells of two kilometres cut the shapes into several strips. The hole in "ring" holds "inner", and "next" only touches "ring".
    hole = _square(-0.99, 51.01, 0.02)
    shapes = _shapes(spark, [("ring", [[_square(-1.0, 51.0, 0.04), hole]]), ("inner", [[_square(-0.985, 51.015, 0.01)]]), ("next", [[_square(-0.96, 51.0, 0.04)]]),
                             ("slanted", [[[(-1.02, 50.99), (-0.93, 51.02), (-0.97, 51.06), (-1.02, 50.99)]], [_square(-1.1, 51.0, 0.01)]])])
    got = {(r["a"], r["b"]): r["area_km2"] for r in overlaps.shared_areas(shapes, "nrfa_station_id", cell_m=2000.0).collect() if abs(r["area_km2"]) > 1e-9}
    pairs = spark.createDataFrame([(f"{a} {b}", i) for a, b in itertools.combinations(["inner", "next", "ring", "slanted"], 2) for i in (a, b)], "grp string, id string")
    want = {tuple(r["grp"].split()): r["area_km2"] for r in dissolve.intersection_area(pairs, dissolve.projected_edges(shapes)).collect() if r["area_km2"] > 1e-9}
    assert set(got) == set(want) == {("inner", "slanted"), ("next", "slanted"), ("ring", "slanted")}
    for pair, area in want.items():
        assert got[pair] == pytest.approx(area, rel=1e-6)


def test_edges_of_pairs_are_never_shuffled(spark):
    shapes = _shapes(spark, [(f"s{i:02}", [[_square(-1.0 + i / 1000, 51.0, 0.02)]]) for i in range(20)])
    found = overlaps.shared_areas(shapes, "nrfa_station_id")
    assert found.count() == 190
    # Only the shapes, listed by cell, and the areas of pairs go through a shuffle.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and plan.count("Aggregate") == 1 and "Window" not in plan
