"""Distance joins between points, river lines and weather sites.

Spark has no spatial index, so candidate pairs come from equi-joins on grid
cells: each line segment is listed under every cell its bounding box touches
and each probe point looks in the 3 x 3 block of cells around its own.  With
cells at least as large as the search radius, every segment within the
radius is a candidate, so filtering candidates by exact distance is exact.

Nearest-neighbour searches have no radius and go down a pyramid of cells
instead, see :mod:`riverclimate.operators.nearest`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverclimate.functions.geo import haversine_m, osgb_array, point_segment_distance, with_osgb
from riverclimate.operators.nearest import nearest_candidates, on_sphere


def line_segments(links: DataFrame, id_col: str = "id", geometry: str = "geometry") -> DataFrame:
    """``(id, seg, x1, y1, x2, y2)`` on the national grid for every consecutive vertex pair.

    A one-vertex line becomes a zero-length segment, so its point still counts.
    """
    pts = links.where(F.col(geometry).isNotNull() & (F.size(geometry) > 0)).select(
        F.col(id_col).alias("line_id"), osgb_array(F.col(geometry)).alias("g"))
    n = F.size("g")
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
                        lambda i: F.struct(F.col("g")[i].alias("a"), F.col("g")[F.least(i + 1, n - 1)].alias("b")))
    seg = pts.select("line_id", F.posexplode(pairs).alias("seg", "p"))
    return seg.select("line_id", "seg", F.col("p.a.x").alias("x1"), F.col("p.a.y").alias("y1"),
                      F.col("p.b.x").alias("x2"), F.col("p.b.y").alias("y2"))


def _segment_cells(segments: DataFrame, cell: float) -> DataFrame:
    c = float(cell)
    return (segments
            .withColumn("cx", F.explode(F.sequence(F.floor(F.least("x1", "x2") / c),
                                                   F.floor(F.greatest("x1", "x2") / c))))
            .withColumn("cy", F.explode(F.sequence(F.floor(F.least("y1", "y2") / c),
                                                   F.floor(F.greatest("y1", "y2") / c)))))


def _probe_cells(points: DataFrame, cell: float, x: str = "px", y: str = "py") -> DataFrame:
    c = float(cell)
    off = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return (points
            .withColumn("cx", F.explode(F.transform(off, lambda d: F.floor(F.col(x) / c) + d)))
            .withColumn("cy", F.explode(F.transform(off, lambda d: F.floor(F.col(y) / c) + d))))


def _best_segment(points: DataFrame, segments: DataFrame, key: str, radius: float) -> DataFrame:
    """Per probe, the least distance to a segment among its grid candidates."""
    cand = _probe_cells(points, radius).join(_segment_cells(segments, radius), ["cx", "cy"])
    d = point_segment_distance(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    return cand.groupBy(key).agg(F.min(d).alias("dist_m"))


def project_points(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """Located rows with their national-grid position as ``px``/``py``."""
    located = df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()
                       & ~F.isnan(lon) & ~F.isnan(lat))
    return with_osgb(located, lon, lat, "px", "py")


def points_near_lines(points: DataFrame, key: str, segments: DataFrame, buffer_m: float) -> DataFrame:
    """``(key, dist_m)`` for projected points within ``buffer_m`` of any segment."""
    best = _best_segment(points.select(key, "px", "py"), segments, key, max(buffer_m, 1.0))
    return best.where(F.col("dist_m") <= buffer_m)


def nearest_line_distance(points: DataFrame, key: str, segments: DataFrame) -> DataFrame:
    """``(key, dist_m)``: distance from every projected point to its nearest segment, however far."""
    boxed = segments.select("x1", "y1", "x2", "y2", *[f(f"{c}1", f"{c}2").alias(f"{name}_{c}") for c in "xy" for name, f in (("low", F.least), ("high", F.greatest))])
    d = point_segment_distance(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    best = nearest_candidates(points.select(key, "px", "py"), key, ["px", "py"], boxed, [("low_x", "high_x"), ("low_y", "high_y")], d)
    return best.withColumnRenamed("best", "dist_m")


def nearest_site(probes: DataFrame, sites: DataFrame, group: str | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """Nearest site by haversine distance for each probe.

    ``probes``: ``(probe_id, p_lat, p_lon)``; ``sites``: ``(site_id, s_lat,
    s_lon)``, both located.  Ties go to the smaller ``site_id``.  With
    ``group``, a column of both, only sites with the probe's value count, as
    for sites that report at some hours only.  Returns
    ``(probe_id, site_id, dist_m)`` with the unrounded distance; probes
    without a site are left out.  ``carried`` columns of the site come along.
    """
    mine, theirs = ["probe_x", "probe_y", "probe_z"], ["site_x", "site_y", "site_z"]
    score = F.struct(haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("s_lat"), F.col("s_lon")).alias("dist_m"), "site_id", *carried)
    best = nearest_candidates(on_sphere(probes, "p_lat", "p_lon", mine), "probe_id", [*mine, "p_lat", "p_lon"], on_sphere(sites, "s_lat", "s_lon", theirs),
                              [(c, c) for c in theirs], score, group)
    return best.select("probe_id", "best.site_id", "best.dist_m", *[f"best.{c}" for c in carried])


def nearest_point_planar(probes: DataFrame, cands: DataFrame) -> DataFrame:
    """Nearest candidate by squared planar difference, in the units of the inputs.

    ``probes``: ``(probe_id, px, py)``; ``cands``: ``(cand_id, cx0, cy0)``.
    Ties go to the smaller ``cand_id``.  Returns ``(probe_id, cand_id, sq)``.
    """
    dx, dy = F.col("px") - F.col("cx0"), F.col("py") - F.col("cy0")
    best = nearest_candidates(probes, "probe_id", ["px", "py"], cands, [("cx0", "cx0"), ("cy0", "cy0")], F.struct((dy * dy + dx * dx).alias("sq"), "cand_id"))
    return best.select("probe_id", "best.cand_id", "best.sq")
