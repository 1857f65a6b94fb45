"""Catchment boundaries: parsing, areas, reprojection and point-in-polygon.

A geometry is ``array<array<array<struct<lon,lat>>>>``: parts, then rings
(the first ring of a part is its shell, the rest are holes), then vertices.
Per-ring arithmetic runs on the arrays inside the row with ``transform`` and
``aggregate``, so computing an area never shuffles vertices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverclimate.functions.geo import osgb_array

GEOMETRY_TYPE = "array<array<array<struct<lon:double,lat:double>>>>"


def parse_geojson_polygons(text: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text -> parts/rings/vertices, NULL when invalid.

    Coordinates are read as text first and parsed again by type, since the
    two types nest differently.  Truncated or malformed text, other types,
    positions with fewer than two numbers and rings with fewer than four
    positions all give NULL.
    """
    head = F.from_json(text, "type string, coordinates string")
    kind = head.getField("type")
    coords = head.getField("coordinates")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    parts = F.when(kind == "Polygon", F.array(poly)).when(kind == "MultiPolygon", multi)

    def ok_vertex(v: Column) -> Column:
        return (F.size(v) >= 2) & v[0].isNotNull() & v[1].isNotNull()

    def ok_ring(r: Column) -> Column:
        return (F.size(r) >= 4) & F.forall(r, ok_vertex)

    def ok_part(p: Column) -> Column:
        return (F.size(p) >= 1) & F.forall(p, ok_ring)

    valid = parts.isNotNull() & (F.size(parts) >= 1) & F.forall(parts, lambda p: p.isNotNull() & ok_part(p))
    geom = F.transform(parts, lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: F.struct(v[0].alias("lon"), v[1].alias("lat")))))
    return F.when(F.coalesce(valid, F.lit(False)), geom).cast(GEOMETRY_TYPE)


def rings(shapes: DataFrame, id_col: str = "nrfa_station_id", geometry: str = "geometry") -> DataFrame:
    """One row per ring: ``(id, part, ring, pts)``; ring 0 of a part is its shell."""
    parts = shapes.where(F.col(geometry).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(geometry).alias("part", "rings"))
    return parts.select("id", "part", F.posexplode("rings").alias("ring", "pts"))


def closed(pts: Column) -> Column:
    """The ring with its first vertex repeated at the end when it is not already closed."""
    return F.when(pts[0] == F.element_at(pts, -1), pts).otherwise(F.concat(pts, F.array(pts[0])))


def ring_signed_area(xy: Column) -> Column:
    """Shoelace area of a closed ring of ``struct<x,y>`` (positive when anticlockwise)."""
    n = F.size(xy)
    terms = F.aggregate(
        F.sequence(F.lit(0), n - 2), F.lit(0.0),
        lambda acc, i: acc + xy[i]["x"] * xy[i + 1]["y"] - xy[i + 1]["x"] * xy[i]["y"])
    return F.when(n >= 3, terms / 2.0).otherwise(F.lit(0.0))


def planar_areas(shapes: DataFrame, id_col: str = "nrfa_station_id", geometry: str = "geometry") -> DataFrame:
    """``(id, computed_area_km2)``: national-grid area, shells minus holes, summed over parts."""
    # The projected ring is a column of its own: inside the sum it would be made anew for every vertex.
    r = rings(shapes, id_col, geometry).withColumn("xy", osgb_array(closed(F.col("pts"))))
    a = F.abs(ring_signed_area(F.col("xy")))
    signed = F.when(F.col("ring") == 0, a).otherwise(-a)
    return (r.groupBy("id").agg((F.sum(signed) / 1e6).alias("computed_area_km2"))
            .withColumnRenamed("id", id_col))


def vertices(shapes: DataFrame, id_col: str = "nrfa_station_id", geometry: str = "geometry") -> DataFrame:
    """One row per vertex: ``(id, part, ring, vertex, lon, lat)`` with 0-based positions."""
    r = rings(shapes, id_col, geometry)
    v = r.select("id", "part", "ring", F.posexplode("pts").alias("vertex", "p"))
    return v.select(F.col("id").alias(id_col), F.col("part").cast("int"), F.col("ring").cast("int"),
                    F.col("vertex").cast("int"), F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))


def edges(shapes: DataFrame, id_col: str = "nrfa_station_id", geometry: str = "geometry") -> DataFrame:
    """One row per ring edge in lon/lat: ``(id, part, ring, x1, y1, x2, y2)``."""
    r = rings(shapes, id_col, geometry).withColumn("pts", closed(F.col("pts")))
    n = F.size("pts")
    pairs = F.transform(F.sequence(F.lit(0), n - 2),
                        lambda i: F.struct(F.col("pts")[i].alias("a"), F.col("pts")[i + 1].alias("b")))
    e = r.select("id", "part", "ring", F.explode(pairs).alias("e"))
    return e.select("id", "part", "ring", F.col("e.a.lon").alias("x1"), F.col("e.a.lat").alias("y1"),
                    F.col("e.b.lon").alias("x2"), F.col("e.b.lat").alias("y2"))


def points_in_polygons(points: DataFrame, shapes: DataFrame, point_id: str = "site_id",
                       id_col: str = "nrfa_station_id", geometry: str = "geometry",
                       cell_deg: float = 0.1, band_deg: float = 0.02) -> DataFrame:
    """``(id, point_id)`` for every located point inside a shape.

    The plane is cut into cells, a band of latitude high. Each part of a shape is
    listed in the cells it may reach, with its edges in that band, and the points of
    a cell are tested there and then: pairs of a point and a shape near it,
    which are many where shapes overlap, are never shuffled. A point is inside
    a part when a ray towards +lon crosses an odd number of that part's edges.
    The half-open crossing rule puts points on a lower or left edge inside and
    points on an upper or right edge outside.
    """
    c, b = float(cell_deg), float(band_deg)
    pts = points.select(F.col(point_id).alias("pid"), F.col("lon").alias("px"), F.col("lat").alias("py")).where(
        F.col("px").isNotNull() & F.col("py").isNotNull())
    # A given number of partitions stays: merged by their bytes, they would be few, as the pairs are yet to come.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pt_cells = (pts.withColumn("gx", F.floor(F.col("px") / c)).withColumn("band", F.floor(F.col("py") / b))
                .repartition(tasks, "gx", "band"))
    e = edges(shapes, id_col, geometry)
    banded = (e.withColumn("band", F.explode(F.sequence(F.floor(F.least("y1", "y2") / b), F.floor(F.greatest("y1", "y2") / b))))
              .groupBy("id", "part", "band").agg(F.min(F.least("x1", "x2")).alias("bx0"), F.max(F.greatest("x1", "x2")).alias("bx1"),
                                                 F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")))
    cells = banded.withColumn("gx", F.explode(F.sequence(F.floor(F.col("bx0") / c), F.floor(F.col("bx1") / c))))

    def crosses(s: Column) -> Column:
        return ((s["y1"] > F.col("py")) != (s["y2"] > F.col("py"))) & (
            F.col("px") < (s["x2"] - s["x1"]) * (F.col("py") - s["y1"]) / (s["y2"] - s["y1"]) + s["x1"])

    odd = F.size(F.filter("edges", crosses)) % 2 == 1
    near = pt_cells.join(cells, ["gx", "band"]).where(F.col("px").between(F.col("bx0"), F.col("bx1")))
    return (near.where(odd).select(F.col("id").alias(id_col), F.col("pid").alias(point_id)).distinct())
