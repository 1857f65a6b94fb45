"""Exact nearest neighbours by branch and bound over a pyramid of grid cells.

Candidates lie in cells that are cut in four along each axis, level by level,
until few share a cell; each cell knows the box around what it holds. A probe
goes down the pyramid and opens only cells whose box may hold something nearer
than the farthest corner of the best box seen. So a probe far from everything
opens a few cells on the near side, and no probe meets all candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverclimate.plans.lineage import cut_lineage

#: Candidates that may share a cell of the lowest level, and levels at most: cells are then a millionth of the whole.
CROWD, DEEPEST = 32, 10
#: Levels with so few cells, at most 64 ** 2, that they are sent to all tasks.
SMALL_LEVELS = 2


def _path(middles: Sequence[Column], lows: Sequence[float], size: float, depth: int) -> Column:
    """The cells around a place from the top level down, one character each."""
    steps = [F.least(F.floor((m - low) / size * 4 ** depth), F.lit(4 ** depth - 1)) for m, low in zip(middles, lows, strict=True)]
    turns = [reduce(add, [F.shiftright(i, 2 * (depth - k)).bitwiseAND(F.lit(3)) * 4 ** a for a, i in enumerate(steps)]) for k in range(1, depth + 1)]
    return F.concat(*[F.char(t + 48) for t in turns])


def _fitting_depth(places: DataFrame, path: Column) -> int:
    """The first level on which no cell is crowded."""
    cells = places.select(path.alias("path")).select(F.explode(F.sequence(F.lit(1), F.length("path"))).alias("level"), "path")
    counts = cells.groupBy("level", F.substring("path", F.lit(1), F.col("level")).alias("cell")).count()
    crowds = {r["level"]: r["most"] for r in counts.groupBy("level").agg(F.max("count").alias("most")).collect()}
    return next((level for level in sorted(crowds) if crowds[level] <= CROWD), DEEPEST)


def nearest_candidates(probes: DataFrame, key: str, at: Sequence[str], candidates: DataFrame, boxes: Sequence[tuple[str, str]],
                       score: Column, group: str | None = None) -> DataFrame:
    """For each probe the least ``score`` over all candidates: ``key, best``; probes without candidates are left out.

    ``at`` names the probes' coordinates, and behind them what else ``score`` reads, and ``boxes`` the least and greatest
    coordinate of a candidate on each axis, in one space in which a smaller
    distance never means a greater score. ``score`` may be a struct that begins
    with the distance, to settle ties and carry an id. With ``group``, a column
    of both sides, only candidates of the probe's group count. Probes have
    distinct keys; no coordinate is NULL.
    """
    groups = [group] if group else []
    edges = [(f"least_{a}", f"greatest_{a}") for a in range(len(boxes))]
    candidates = cut_lineage(candidates.withColumns({name: F.col(c) for edge, box in zip(edges, boxes, strict=True) for name, c in zip(edge, box, strict=True)}))
    middles = [(F.col(low) + F.col(high)) / 2 for low, high in edges]
    places = candidates.select(*[m.alias(f"m{a}") for a, m in enumerate(middles)]).distinct()
    names = [f"m{a}" for a in range(len(boxes))]
    ends = places.agg(*[F.min(m) for m in names], *[F.max(m) for m in names]).first()
    lows, highs = ends[:len(boxes)], ends[len(boxes):]
    if lows[0] is None:
        return probes.join(candidates.drop(*groups), F.lit(False)).select(key, score.alias("best"))
    size = max(high - low for low, high in zip(lows, highs, strict=True)) or 1.0
    depth = _fitting_depth(places, _path([F.col(m) for m in names], lows, size, DEEPEST))
    placed = candidates.withColumn("cell", _path(middles, lows, size, depth))
    around = [f(F.col(c)).alias(c) for low, high in edges for f, c in ((F.min, low), (F.max, high))]
    lowest = cut_lineage(placed.groupBy(*groups, "cell").agg(*around))

    open_cells = probes.select(key, *groups, *at, F.lit("").alias("cell"), F.lit(float("inf")).alias("reach"))
    for level in range(1, depth + 1):
        cells = lowest if level == depth else lowest.groupBy(*groups, F.substring("cell", 1, level).alias("cell")).agg(*around)
        cells = cells.withColumnRenamed("cell", "below").withColumn("cell", F.substring("below", 1, level - 1))
        if level <= SMALL_LEVELS and not group:
            cells = F.broadcast(cells)
        sides = [(F.col(low) - F.col(p), F.col(p) - F.col(high)) for p, (low, high) in zip(at, edges)]
        least = reduce(add, [F.pow(F.greatest(a, b, F.lit(0.0)), 2) for a, b in sides])
        most = reduce(add, [F.pow(F.greatest(-a, -b), 2) for a, b in sides])
        seen = (open_cells.join(cells, [*groups, "cell"]).withColumn("least", least)
                .withColumn("reach", F.least("reach", F.min(most).over(Window.partitionBy(key)))))
        # A little more than the reach, as both are rounded.
        open_cells = (seen.where(F.col("least") <= F.col("reach") * 1.000001 + 1e-18)
                      .select(key, *groups, *at, F.col("below").alias("cell"), "reach"))
    placed = placed.drop(*[name for edge in edges for name in edge])
    return open_cells.join(placed, [*groups, "cell"]).groupBy(key).agg(F.min(score).alias("best"))


def on_sphere(df: DataFrame, lat: str, lon: str, names: Sequence[str]) -> DataFrame:
    """Add a place's three coordinates on the unit sphere, where straight distance grows with great-circle distance."""
    a, b = F.radians(lat), F.radians(lon)
    return df.withColumns(dict(zip(names, (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)), strict=True)))
