"""Areas that overlapping polygons share, for all pairs of a table at once.

A polygon is the ground below its upper edges less the ground below its lower
ones. So the area that two polygons share is a sum over an edge of one and an
edge of the other that are over the same easting: the area between the two
where the first runs below the second, taken off where both are upper or both
are lower edges, else added.

Overlapping pairs are many more than polygons. Each task makes the pairs of its
own cells and sums them up by itself; only areas are shuffled, never edges of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverclimate.functions.geo import osgb_array
from riverclimate.operators.polygons import closed, ring_signed_area, rings
from riverclimate.plans.lineage import cut_lineage

#: Pairs of polygons in a cell that one task compares, about.
TASK_PAIRS = 500_000


def edge_strips(shapes: DataFrame, strip_m: float, id_col: str, geometry: str = "geometry") -> DataFrame:
    """``(id, strip, x0, x1, y0, y1, edges)``: each polygon's edges by strip of easting, cut at its sides, with their extent.

    Edges run from left to right; ``side`` is 1 for upper ones and -1 for
    lower ones. Upright edges have no ground below them and are left out.
    """
    ring = rings(shapes, id_col, geometry).withColumn("g", osgb_array(closed(F.col("pts"))))
    # With the polygon on their left, edges that run to the left are upper ones.
    ring = ring.withColumn("left", (ring_signed_area(F.col("g")) > 0) == (F.col("ring") == 0))
    pairs = F.transform(F.sequence(F.lit(0), F.size("g") - 2), lambda i: F.struct(F.col("g")[i].alias("a"), F.col("g")[i + 1].alias("b")))
    e = ring.select("id", "left", F.explode(pairs).alias("e")).where("e.a.x != e.b.x")
    e = e.select("id", F.when((F.col("e.b.x") < F.col("e.a.x")) == F.col("left"), 1.0).otherwise(-1.0).alias("side"),
                 F.least("e.a", "e.b").alias("p"), F.greatest("e.a", "e.b").alias("q"))
    w = float(strip_m)
    e = e.withColumn("strip", F.explode(F.sequence(F.floor(F.col("p.x") / w), F.floor(F.col("q.x") / w))))
    x0, x1 = F.greatest(F.col("p.x"), F.col("strip") * w), F.least(F.col("q.x"), (F.col("strip") + 1) * w)

    def y(x: Column) -> Column:
        return F.when(x == F.col("q.x"), F.col("q.y")).otherwise(
            F.col("p.y") + (x - F.col("p.x")) * ((F.col("q.y") - F.col("p.y")) / (F.col("q.x") - F.col("p.x"))))

    cut = e.select("id", "strip", "side", x0.alias("x0"), x1.alias("x1"), y(x0).alias("y0"), y(x1).alias("y1")).where("x0 < x1")
    return cut.groupBy("id", "strip").agg(
        F.min("x0").alias("x0"), F.max("x1").alias("x1"), F.min(F.least("y0", "y1")).alias("y0"), F.max(F.greatest("y0", "y1")).alias("y1"),
        F.collect_list(F.struct("x0", "x1", "y0", "y1", "side")).alias("edges"))


def shared_areas(shapes: DataFrame, id_col: str, geometry: str = "geometry", cell_m: float = 10_000.0) -> DataFrame:
    """``(a, b, area_km2)`` with ``a < b`` for every two polygons that may overlap; near zero if they only touch.

    ``shapes`` has one row per ``id_col``. Rings must not cross themselves.
    """
    c = float(cell_m)
    strips = cut_lineage(edge_strips(shapes, c, id_col, geometry))
    cells = strips.withColumn("row", F.explode(F.sequence(F.floor(F.col("y0") / c), F.floor(F.col("y1") / c))))
    pairs = cells.groupBy("strip", "row").count().agg(F.coalesce(F.sum(F.col("count") * F.col("count")), F.lit(0))).first()[0] // 2
    # A given number of partitions stays: merged by their bytes, they would be few, as the pairs are yet to come.
    tasks = max(int(shapes.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs // TASK_PAIRS)
    cells = cells.repartition(tasks, "strip", "row")
    a, b = (cells.select("strip", "row", *[F.col(k).alias(f"{s}_{k}") for k in ("id", "x0", "x1", "y0", "y1", "edges")]) for s in "ab")
    # Two polygons may have several cells of a strip in common; they meet in the lowest.
    near = a.join(b, ["strip", "row"]).where(
        (F.col("a_id") < F.col("b_id")) & (F.col("a_x0") < F.col("b_x1")) & (F.col("b_x0") < F.col("a_x1")) & (F.col("a_y0") < F.col("b_y1"))
        & (F.col("b_y0") < F.col("a_y1")) & (F.col("row") == F.floor(F.greatest("a_y0", "b_y0") / c)))
    both = near.select("a_id", "b_id", "b_edges", F.explode("a_edges").alias("e")).select("a_id", "b_id", "e", F.explode("b_edges").alias("f"))
    over = both.select("a_id", "b_id", "e", "f", F.greatest("e.x0", "f.x0").alias("x0"), F.least("e.x1", "f.x1").alias("x1")).where("x0 < x1")

    def height(edge: str, x: str) -> Column:
        return F.col(f"{edge}.y0") + (F.col(x) - F.col(f"{edge}.x0")) * ((F.col(f"{edge}.y1") - F.col(f"{edge}.y0")) / (F.col(f"{edge}.x1") - F.col(f"{edge}.x0")))

    apart = over.select("a_id", "b_id", (F.col("e.side") * F.col("f.side") * (F.col("x1") - F.col("x0"))).alias("width"),
                        (height("e", "x0") - height("f", "x0")).alias("d0"), (height("e", "x1") - height("f", "x1")).alias("d1"))
    low, high = F.least("d0", "d1"), F.greatest("d0", "d1")
    # Where the edges cross, only the triangle in which the first runs below the second counts.
    below = F.when(high <= 0, (low + high) / 2).otherwise(-low * low / (2 * (high - low)))
    return (apart.where(low < 0).groupBy(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
            .agg((F.sum(F.col("width") * below) / 1e6).alias("area_km2")))
