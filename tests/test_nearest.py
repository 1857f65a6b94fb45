"""Nearest neighbours compared with all pairs, on made-up places."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riverclimate.functions.geo import EARTH_RADIUS_M
from riverclimate.operators import nearest, spatial


def haversine(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def places(rng, n):
    """A crowd, a few places all over the world, both poles and the date line."""
    crowd = [(51 + rng.gauss(0, 0.01), -1 + rng.gauss(0, 0.01)) for _ in range(n)]
    return crowd + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n // 10)] + [(90.0, 0.0), (-90.0, 50.0), (10.0, 180.0), (10.0, -180.0)]


@pytest.mark.parametrize("hours", [None, 3])
def test_nearest_site_equals_all_pairs(spark, monkeypatch, hours):
    monkeypatch.setattr(nearest, "CROWD", 4)
    rng = random.Random(4)
    sites = places(rng, 300)
    sites += sites[:50]  # ties go to the smaller id
    probes = places(rng, 150)
    at = lambda i: i % hours if hours else 0
    s = spark.createDataFrame([(i, *p, at(i)) for i, p in enumerate(sites)], "site_id long, s_lat double, s_lon double, hour int")
    p = spark.createDataFrame([(f"p{i}", *q, at(i)) for i, q in enumerate(probes)] + [("none", 51.0, -1.0, 7 if hours else 0)],
                              "probe_id string, p_lat double, p_lon double, hour int")
    got = {r["probe_id"]: (r["site_id"], r["dist_m"]) for r in spatial.nearest_site(p, s, "hour" if hours else None).collect()}
    assert ("none" in got) == (hours is None)
    for i, q in enumerate(probes):
        site, d = got[f"p{i}"]
        best = min(haversine(q, sites[j]) for j in range(len(sites)) if at(j) == at(i))
        assert abs(d - best) < 1e-3 and abs(haversine(q, sites[site]) - best) < 1e-3 and at(site) == at(i)
        assert site == min(j for j in range(len(sites)) if sites[j] == sites[site] and at(j) == at(i))


def test_line_distance_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CROWD", 4)
    rng = random.Random(6)
    lines = [(x := rng.uniform(0, 5e4), y := rng.uniform(0, 5e4), x + rng.gauss(0, 300), y + rng.gauss(0, 300)) for _ in range(400)] + [(0.0, 0.0, 5e4, 4e4)]
    points = [(rng.uniform(0, 5e4), rng.uniform(0, 5e4)) for _ in range(80)] + [(9e6, -4e6), (-8e5, 2e4)]

    def distance(p, s):
        (px, py), (x1, y1, x2, y2) = p, s
        t = max(0.0, min(1.0, ((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2)))
        return math.hypot(px - x1 - t * (x2 - x1), py - y1 - t * (y2 - y1))

    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "k long, px double, py double")
    seg = spark.createDataFrame(lines, "x1 double, y1 double, x2 double, y2 double")
    got = {r["k"]: r["dist_m"] for r in spatial.nearest_line_distance(df, "k", seg).collect()}
    assert got == {i: pytest.approx(min(distance(p, s) for s in lines), abs=1e-6) for i, p in enumerate(points)}
    assert spatial.nearest_line_distance(df, "k", seg.limit(0)).count() == 0
    assert spatial.nearest_line_distance(df.limit(0), "k", seg).count() == 0


def test_far_probes_open_few_cells(spark):
    """All probes lie far from all candidates, and each still meets a small share of them."""
    rng = random.Random(7)
    sites = spark.createDataFrame([(i, rng.uniform(0, 1), rng.uniform(0, 1)) for i in range(20_000)], "cand_id long, cx0 double, cy0 double")
    probes = spark.createDataFrame([(i, 50 + rng.uniform(0, 1), 50 + rng.uniform(0, 1)) for i in range(100)], "probe_id long, px double, py double")
    met = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        met.add(1)
        return x

    best = nearest.nearest_candidates(probes, "probe_id", ["px", "py"], sites, [("cx0", "cx0"), ("cy0", "cy0")], counted(-(F.col("cx0") + F.col("cy0"))))
    assert best.count() == 100 and len(best.collect()) == 100
    assert 0 < met.value < 0.02 * 100 * 20_000
