"""The union of overlapping or adjoining polygons, as the rings of its boundary.

Edges of different members are cut where they meet, so that afterwards they
share end points or nothing. Every edge has its polygon on the left. An edge
that two members run along in opposite directions has polygon on both sides,
and one whose middle lies inside another member is covered by it: neither is
boundary. What is left is joined end to end into rings.

Cutting and testing are joins by group and grid cell. Only the boundary that
remains comes together, for the ring it becomes is one value of one row.
Coordinates are longitude and latitude; vertices keep their exact values.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverclimate.operators import polygons

#: Points closer than this, in degrees (a tenth of a millimetre), are one.
SAME_POINT = 1e-9
POINT = "struct<lon:double,lat:double>"

Point = tuple[float, float]


def member_edges(shapes: DataFrame, id_col: str = "nrfa_station_id", geometry: str = "geometry") -> DataFrame:
    """``(id, edge, a, b)``: every ring edge from ``a`` to ``b`` with the polygon on its left, numbered within its shape."""
    plain = F.transform("pts", lambda p: F.struct(p["lon"].alias("x"), p["lat"].alias("y")))
    ring = polygons.rings(shapes, id_col, geometry).withColumn("closed", F.concat(plain, F.array(plain[0])))
    # Shells run anticlockwise, holes clockwise.
    turn = (polygons.ring_signed_area(F.col("closed")) > 0) != (F.col("ring") == 0)
    pts = F.when(turn, F.reverse("pts")).otherwise(F.col("pts"))
    follow = F.concat(F.slice(pts, 2, F.size(pts)), F.array(pts[0]))
    pairs = F.filter(F.arrays_zip(pts.alias("a"), follow.alias("b")), lambda e: e["a"] != e["b"])
    edges = ring.select("id", "part", "ring", F.posexplode(pairs).alias("i", "e"))
    return edges.select("id", F.struct("part", "ring", "i").alias("edge"), F.col("e.a").cast(POINT).alias("a"), F.col("e.b").cast(POINT).alias("b"))


def _steps(low: Column, high: Column, size: float) -> Column:
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def _cross(o: Column, p: Column, q: Column) -> Column:
    return (p["lon"] - o["lon"]) * (q["lat"] - o["lat"]) - (p["lat"] - o["lat"]) * (q["lon"] - o["lon"])


def _length(p: Column, q: Column) -> Column:
    return F.hypot(p["lon"] - q["lon"], p["lat"] - q["lat"])


def _on(p: Column, a: Column, b: Column) -> Column:
    """Whether ``p`` lies on the edge from ``a`` to ``b``."""
    return (F.abs(_cross(a, b, p)) <= SAME_POINT * _length(a, b)) & (_length(a, p) <= _length(a, b)) & (_length(b, p) <= _length(a, b))


def cut_edges(edges: DataFrame, cell_deg: float = 0.02) -> DataFrame:
    """``(grp, id, a, b)``: the edges of each group, cut where edges of two members meet."""
    cells = (edges.withColumn("cx", _steps(F.least("a.lon", "b.lon"), F.greatest("a.lon", "b.lon"), cell_deg))
             .withColumn("cy", _steps(F.least("a.lat", "b.lat"), F.greatest("a.lat", "b.lat"), cell_deg)))
    p, q = (cells.select("grp", "cx", "cy", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "edge", "a", "b")]) for side in "pq")
    a, b, c, d = (F.col(n) for n in ("p_a", "p_b", "q_a", "q_b"))
    ends = F.filter(F.array(F.when(_on(a, c, d), a), F.when(_on(b, c, d), b), F.when(_on(c, a, b), c), F.when(_on(d, a, b), d)), F.isnotnull)
    # Without an end on the other edge, the two cross if each has its ends on both sides of the other.
    crossing = (F.signum(_cross(a, b, c)) * F.signum(_cross(a, b, d)) < 0) & (F.signum(_cross(c, d, a)) * F.signum(_cross(c, d, b)) < 0)
    share = _cross(c, d, a) / (_cross(c, d, a) - _cross(c, d, b))
    at = F.struct(*[(a[k] + share * (b[k] - a[k])).alias(k) for k in ("lon", "lat")])
    meet = F.when(F.size(ends) > 0, ends).when(crossing, F.array(at))
    met = p.join(q, ["grp", "cx", "cy"]).where("p_id < q_id").withColumn("meet", meet).where("meet is not null")
    cuts = (met.select("grp", F.explode(F.array(*[F.struct(F.col(f"{s}_id").alias("id"), F.col(f"{s}_edge").alias("edge")) for s in "pq"])).alias("e"), "meet")
            .groupBy("grp", "e.id", "e.edge").agg(F.flatten(F.collect_set("meet")).alias("meet")))

    inner = F.filter(F.coalesce("meet", F.array().cast(f"array<{POINT}>")),
                     lambda m: (_length(m, F.col("a")) > SAME_POINT) & (_length(m, F.col("b")) > SAME_POINT))
    placed = F.array_sort(F.array_distinct(F.transform(inner, lambda m: F.struct(_length(m, F.col("a")).alias("d"), m.alias("m")))))
    stops = F.concat(F.array("a"), F.transform(placed, lambda s: s["m"]), F.array("b"))
    chains = edges.join(cuts, ["grp", "id", "edge"], "left").select("grp", "id", stops.alias("s"))
    pairs = F.arrays_zip(F.slice("s", 1, F.size("s") - 1).alias("a"), F.slice("s", 2, F.size("s") - 1).alias("b"))
    return chains.select("grp", "id", F.explode(pairs).alias("e")).select("grp", "id", "e.a", "e.b").where("a != b")


def boundary_edges(edges: DataFrame, band_deg: float = 0.01) -> DataFrame:
    """``(grp, a, b)``: the pieces of edges that have a polygon of the group on their left and none on their right."""
    forward = F.col("a") < F.col("b")
    pieces = (cut_edges(edges).groupBy("grp", F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
              .agg(F.collect_set("id").alias("owners"), F.bool_or(forward).alias("up"), F.bool_or(~forward).alias("down"))
              .where("up != down"))
    x, y = (F.col(f"lo.{k}") / 2 + F.col(f"hi.{k}") / 2 for k in ("lon", "lat"))
    middles = pieces.select("grp", "lo", "hi", "owners", x.alias("x"), y.alias("y")).withColumn("band", F.floor(F.col("y") / band_deg))
    banded = edges.select("grp", "id", "a", "b", _steps(F.least("a.lat", "b.lat"), F.greatest("a.lat", "b.lat"), band_deg).alias("band"))
    at = F.col("a.lon") + (F.col("y") - F.col("a.lat")) * (F.col("b.lon") - F.col("a.lon")) / (F.col("b.lat") - F.col("a.lat"))
    right = ((F.col("a.lat") > F.col("y")) != (F.col("b.lat") > F.col("y"))) & (F.col("x") < at)
    covered = (middles.join(banded, ["grp", "band"]).where(right & ~F.array_contains("owners", F.col("id")))
               .groupBy("grp", "lo", "hi", "id").count().where("count % 2 = 1").select("grp", "lo", "hi").distinct())
    return (pieces.join(covered, ["grp", "lo", "hi"], "left_anti")
            .select("grp", F.when(F.col("up"), F.col("lo")).otherwise(F.col("hi")).alias("a"), F.when(F.col("up"), F.col("hi")).otherwise(F.col("lo")).alias("b")))


def _area(ring: list[Point]) -> float:
    x0, y0 = ring[0]
    return sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) for (x1, y1), (x2, y2) in zip(ring, ring[1:])) / 2


def _inside(x: float, y: float, ring: list[Point]) -> bool:
    return sum((y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) for (x1, y1), (x2, y2) in zip(ring, ring[1:])) % 2 == 1


def join_rings(edges: list[tuple[Point, Point]]) -> list[list[list[Point]]]:
    """Parts, each a shell and its holes, from directed edges that have the polygon on their left.

    Where rings touch, the way goes on along the same polygon, and a loop is
    a ring of its own as soon as it closes. An edge that ends where none
    begins, for rounding, goes on at the nearest beginning.
    """
    after = defaultdict(list)
    for a, b in sorted(edges):
        after[a].append(b)
    rings = []
    while after:
        path = [next(iter(after))]
        seen = {path[0]: 0}
        while True:
            here = path[-1]
            if here not in after:
                if len(path) == 1:
                    break
                here = min([path[0], *after], key=lambda p: math.dist(p, here))
                if here == path[0]:
                    rings.append([*path, here])
                    break
            came = math.atan2(path[-2][1] - here[1], path[-2][0] - here[0]) if len(path) > 1 else 0.0
            # The sharpest turn to the left is the last direction before the one it came from, anticlockwise.
            step = min(after[here], key=lambda p: (came - math.atan2(p[1] - here[1], p[0] - here[0])) % (2 * math.pi) or 2 * math.pi)
            after[here].remove(step)
            if not after[here]:
                del after[here]
            if step in seen:
                start = seen[step]
                rings.append([*path[start:], step])
                for p in path[start + 1:]:
                    seen.pop(p, None)
                del path[start + 1:]
            else:
                seen[step] = len(path)
                path.append(step)
    shells = sorted(([r] for r in rings if _area(r) > 0), key=lambda part: _area(part[0]))
    for hole in (r for r in rings if _area(r) < 0):
        (x1, y1), (x2, y2) = hole[:2]
        around = next((part for part in shells if _inside((x1 + x2) / 2, (y1 + y2) / 2, part[0])), None)
        if around is not None:
            around.append(hole)
    return shells


def _join_group(group: pd.DataFrame) -> pd.DataFrame:
    edges = list(zip(zip(group["ax"], group["ay"]), zip(group["bx"], group["by"])))
    parts = [[[{"lon": x, "lat": y} for x, y in ring] for ring in part] for part in join_rings(edges)]
    return pd.DataFrame({"grp": [group["grp"].iloc[0]], "geometry": [parts]})


def union_geometry(members: DataFrame, shapes: DataFrame, id_col: str = "nrfa_station_id") -> DataFrame:
    """``(grp, n_members, geometry)``: the union of each group of shapes.

    ``members``: distinct ``(grp, id)``, ``grp`` a string; members without a
    shape don't count. A group of one returns its shape as it is.
    """
    known = members.join(shapes.where("geometry is not null").select(F.col(id_col).alias("id"), "geometry"), "id")
    counts = known.groupBy("grp").agg(F.count("*").cast("int").alias("n_members"), F.any_value("geometry").alias("geometry"))
    several = counts.where("n_members > 1").select("grp", "n_members")
    edges = members.join(several, "grp", "left_semi").join(member_edges(shapes, id_col), "id")
    flat = boundary_edges(edges).select("grp", F.col("a.lon").alias("ax"), F.col("a.lat").alias("ay"), F.col("b.lon").alias("bx"), F.col("b.lat").alias("by"))
    joined = flat.groupBy("grp").applyInPandas(_join_group, f"grp string, geometry {polygons.GEOMETRY_TYPE}")
    return counts.where("n_members = 1").unionByName(several.join(joined, "grp"))
