"""Union and intersection areas of polygon groups by an exact slab sweep.

For each group of member polygons (the catchments mapped to one tidal
station, say) the plane is cut into horizontal slabs at every vertex height
and at every height where edges of two different members cross.  Inside a
slab no two edges cross, so the edges that span it keep one left-to-right
order and the covered part of the slab is a set of trapezoids whose sides are
member edges.

Per slab, crossings are ordered by their position at mid-height.  A
member's odd crossings enter it and even ones leave it (holes and parts
included), so a running sum of +1/-1 counts how many members cover each
gap between crossings.  Gaps covered by at least one member form the union;
gaps covered by every member form the intersection.  A trapezoid's area is
its mid-height width times its height, so the areas are exact up to
floating point.

Everything is joins, aggregations and windows partitioned by (group,
slab); no group's geometry is gathered into one task.  Coordinates are
national-grid metres.  For all pairs of a table, which are many more than its
shapes, see :mod:`riverclimate.operators.overlaps`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverclimate.functions.geo import osgb_array
from riverclimate.operators.polygons import rings


def projected_edges(shapes: DataFrame, id_col: str = "nrfa_station_id", geometry: str = "geometry") -> DataFrame:
    """``(id, x1, y1, x2, y2)``: every ring edge in national-grid metres."""
    r = rings(shapes, id_col, geometry)
    closed = F.when(F.col("pts")[0] == F.element_at("pts", -1), F.col("pts")).otherwise(
        F.concat(F.col("pts"), F.array(F.col("pts")[0])))
    xy = r.select("id", osgb_array(closed).alias("g"))
    n = F.size("g")
    pairs = F.transform(F.sequence(F.lit(0), n - 2),
                        lambda i: F.struct(F.col("g")[i].alias("a"), F.col("g")[i + 1].alias("b")))
    e = xy.select("id", F.explode(pairs).alias("e"))
    return e.select("id", F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
                    F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))


def _crossing_heights(edges: DataFrame, cell_m: float) -> DataFrame:
    """Heights where edges of two different members of a group cross."""
    c = float(cell_m)
    cells = (edges.withColumn("cx", F.explode(F.sequence(F.floor(F.least("x1", "x2") / c),
                                                         F.floor(F.greatest("x1", "x2") / c))))
             .withColumn("cy", F.explode(F.sequence(F.floor(F.least("y1", "y2") / c),
                                                    F.floor(F.greatest("y1", "y2") / c)))))
    a = cells.select("grp", "cx", "cy", *[F.col(k).alias(f"a_{k}") for k in ("id", "x1", "y1", "x2", "y2")])
    b = cells.select("grp", "cx", "cy", *[F.col(k).alias(f"b_{k}") for k in ("id", "x1", "y1", "x2", "y2")])
    pairs = a.join(b, ["grp", "cx", "cy"]).where(F.col("a_id") < F.col("b_id"))
    rx, ry = F.col("a_x2") - F.col("a_x1"), F.col("a_y2") - F.col("a_y1")
    sx, sy = F.col("b_x2") - F.col("b_x1"), F.col("b_y2") - F.col("b_y1")
    qx, qy = F.col("b_x1") - F.col("a_x1"), F.col("b_y1") - F.col("a_y1")
    den = rx * sy - ry * sx
    t = (qx * sy - qy * sx) / den
    u = (qx * ry - qy * rx) / den
    hit = (den != 0) & t.between(0.0, 1.0) & u.between(0.0, 1.0)
    return pairs.where(hit).select("grp", (F.col("a_y1") + t * ry).alias("y")).distinct()


def _slabs(edges: DataFrame, cell_m: float, band_m: float) -> DataFrame:
    """``(grp, y0, y1)``: consecutive event heights of each group.

    Band boundaries (multiples of ``band_m``) are added as event heights, so
    every slab lies inside one band and consecutive heights are found by a
    window over (group, band) rather than over a whole group.
    """
    b = float(band_m)
    ys = (edges.select("grp", F.col("y1").alias("y")).unionByName(edges.select("grp", F.col("y2").alias("y")))
          .unionByName(_crossing_heights(edges, cell_m)))
    spans = edges.groupBy("grp").agg(F.floor(F.min(F.least("y1", "y2")) / b).alias("k0"),
                                     F.floor(F.max(F.greatest("y1", "y2")) / b).alias("k1"))
    bounds = spans.select("grp", F.explode(F.sequence("k0", F.col("k1") + 1)).alias("k"))
    # Each height belongs to its own band; a band boundary is also the top of the band below.
    in_band = ys.select("grp", F.floor(F.col("y") / b).alias("band"), "y")
    lower = bounds.select("grp", F.col("k").alias("band"), (F.col("k") * b).alias("y"))
    upper = bounds.select("grp", (F.col("k") - 1).alias("band"), (F.col("k") * b).alias("y"))
    all_y = in_band.unionByName(lower).unionByName(upper).distinct()
    w = Window.partitionBy("grp", "band").orderBy("y")
    return (all_y.withColumn("y_next", F.lead("y").over(w)).where(F.col("y_next").isNotNull())
            .select("grp", F.col("y").alias("y0"), F.col("y_next").alias("y1")))


def sweep(members: DataFrame, edges: DataFrame, band_m: float = 2000.0, cell_m: float = 2000.0) -> DataFrame:
    """Covered trapezoids of each group.

    ``members``: ``(grp, id)``; ``edges``: ``(id, x1, y1, x2, y2)``.  Returns
    one row per gap between consecutive crossings of a slab:
    ``(grp, y0, y1, xb0, xt0, xb1, xt1, cover, n_members)`` where ``xb*`` and
    ``xt*`` are the left and right sides at the slab's bottom and top, and
    ``cover`` is how many members cover the gap.
    """
    n = members.groupBy("grp").agg(F.count_distinct("id").alias("n_members"))
    ge = members.join(edges, "id").where(F.col("y1") != F.col("y2"))
    slabs = _slabs(ge, cell_m, band_m).withColumn("ym", (F.col("y0") + F.col("y1")) / 2)
    b = float(band_m)
    banded = ge.withColumn("band", F.explode(F.sequence(F.floor(F.least("y1", "y2") / b),
                                                        F.floor(F.greatest("y1", "y2") / b))))
    hit = (slabs.withColumn("band", F.floor(F.col("ym") / b))
           .join(banded.withColumnRenamed("y1", "ey1").withColumnRenamed("y2", "ey2"), ["grp", "band"])
           .where((F.least("ey1", "ey2") < F.col("ym")) & (F.greatest("ey1", "ey2") > F.col("ym"))))

    def x_at(y):
        return F.col("x1") + (y - F.col("ey1")) * (F.col("x2") - F.col("x1")) / (F.col("ey2") - F.col("ey1"))

    cr = hit.select("grp", "y0", "y1", "id", x_at(F.col("ym")).alias("xm"), x_at(F.col("y0")).alias("xb"),
                    x_at(F.col("y1")).alias("xt"))
    slab = ["grp", "y0", "y1"]
    per_member = Window.partitionBy(*slab, "id").orderBy("xm")
    cr = cr.withColumn("delta", F.when(F.row_number().over(per_member) % 2 == 1, 1).otherwise(-1))
    order = Window.partitionBy(*slab).orderBy("xm", F.col("delta").desc(), "id")
    cr = (cr.withColumn("cover", F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0)))
          .withColumn("xb1", F.lead("xb").over(order)).withColumn("xt1", F.lead("xt").over(order)))
    gaps = cr.where(F.col("xb1").isNotNull() & (F.col("cover") > 0)).select(
        *slab, F.col("xb").alias("xb0"), F.col("xt").alias("xt0"), "xb1", "xt1", "cover")
    return gaps.join(n, "grp")


def trapezoid_area(df: DataFrame) -> DataFrame:
    width = ((F.col("xb1") - F.col("xb0")) + (F.col("xt1") - F.col("xt0"))) / 2
    return df.withColumn("area_m2", width * (F.col("y1") - F.col("y0")))


def union_area(members: DataFrame, edges: DataFrame) -> DataFrame:
    """``(grp, union_area_km2)``: area covered by at least one member."""
    g = trapezoid_area(sweep(members, edges))
    return g.groupBy("grp").agg((F.sum("area_m2") / 1e6).alias("union_area_km2"))


def intersection_area(members: DataFrame, edges: DataFrame) -> DataFrame:
    """``(grp, area_km2)``: area covered by every member of the group."""
    g = trapezoid_area(sweep(members, edges)).where(F.col("cover") >= F.col("n_members"))
    return g.groupBy("grp").agg((F.sum("area_m2") / 1e6).alias("area_km2"))


def overlapping_pairs(shapes: DataFrame, edges: DataFrame, cell_m: float = 10000.0) -> DataFrame:
    """``(a_id, b_id)`` with ``a_id < b_id`` whose bounding boxes overlap."""
    boxes = edges.groupBy("id").agg(F.min(F.least("x1", "x2")).alias("x0"), F.max(F.greatest("x1", "x2")).alias("xe"),
                                    F.min(F.least("y1", "y2")).alias("y0"), F.max(F.greatest("y1", "y2")).alias("ye"))
    c = float(cell_m)
    cells = (boxes.withColumn("cx", F.explode(F.sequence(F.floor(F.col("x0") / c), F.floor(F.col("xe") / c))))
             .withColumn("cy", F.explode(F.sequence(F.floor(F.col("y0") / c), F.floor(F.col("ye") / c)))))
    a = cells.select("cx", "cy", *[F.col(k).alias(f"a_{k}") for k in ("id", "x0", "xe", "y0", "ye")])
    b = cells.select("cx", "cy", *[F.col(k).alias(f"b_{k}") for k in ("id", "x0", "xe", "y0", "ye")])
    return (a.join(b, ["cx", "cy"])
            .where((F.col("a_id") < F.col("b_id")) & (F.col("a_x0") <= F.col("b_xe")) & (F.col("b_x0") <= F.col("a_xe"))
                   & (F.col("a_y0") <= F.col("b_ye")) & (F.col("b_y0") <= F.col("a_ye")))
            .select("a_id", "b_id").distinct())
