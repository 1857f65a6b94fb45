"""Values of the jobs that depend on places, with places found by ray casting and plain distances."""

from __future__ import annotations

import json
import math
import os

import pytest

from riverclimate.plans import briefing, climate, forecast, hydrology, spatial
from tests.compare import duck, rows_equal
from tests.test_spatial import _inside


def metres(lon, lat, line):
    """Distance to a line on a plane that touches the ellipsoid at the point."""
    a = math.radians(lat)
    x = 111412.84 * math.cos(a) - 93.5 * math.cos(3 * a)
    y = 111132.92 - 559.82 * math.cos(2 * a) + 1.175 * math.cos(4 * a)
    pts = [((p["lon"] - lon) * x, (p["lat"] - lat) * y) for p in line]
    best = math.inf
    for (x1, y1), (x2, y2) in zip(pts, pts[1:] or pts):
        size = (x2 - x1) ** 2 + (y2 - y1) ** 2
        t = max(0.0, min(1.0, -(x1 * (x2 - x1) + y1 * (y2 - y1)) / size)) if size else 0.0
        best = min(best, math.hypot(x1 + t * (x2 - x1), y1 + t * (y2 - y1)))
    return best


def parsed(text):
    """Parts, rings and places of a boundary, or None."""
    try:
        shape = json.loads(text)
        parts = [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]
        return [[[tuple(p[:2]) for p in ring] for ring in part] for part in parts]
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def given(request, root):
    """A folder, and its tables with the places that the SQL can't find itself."""
    base = os.path.join(root, request.param)
    con = duck(base)
    rows = lambda q: con.sql(q).fetchall()
    shapes = {i: parsed(text) for i, text in rows("SELECT nrfa_station_id, arg_max(geometry_geojson, loaded_at) FROM catchment_shapes GROUP BY 1")}
    sites = rows("SELECT site_id, longitude, latitude FROM met_sites WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude + latitude)")
    stations = rows("""SELECT id, arg_max(struct_pack(a := long, b := lat), fetched_at) FROM hydro_stations
                       WHERE NOT coalesce(isnan(lat) OR isnan(long), false) GROUP BY 1""")
    river = [line for (line,) in rows("""SELECT any_value(geometry) FROM river_links WHERE watercourse_name = 'River Wendle'
                                         OR watercourse_name_alternative = 'River Wendle' GROUP BY id HAVING any_value(geometry) IS NOT NULL""")]
    to_river = lambda lon, lat: min(metres(lon, lat, line) for line in river)
    inside = [(i, s) for i, shape in shapes.items() if shape for s, lon, lat in sites if _inside(lon, lat, shape)]
    con.execute("CREATE TABLE catchment_sites (nrfa_station_id VARCHAR, site_id BIGINT)")
    con.executemany("INSERT INTO catchment_sites VALUES (?, ?)", inside)
    con.execute("CREATE TABLE corridor (site_id BIGINT, dist_m DOUBLE)")
    con.executemany("INSERT INTO corridor VALUES (?, ?)", [(s, d) for s, lon, lat in sites if (d := to_river(lon, lat)) <= 5000] or [(-1, 0.0)])
    con.execute(f"CREATE VIEW nearest AS {spatial.NEAREST_MET_SITE_SQL}")
    con.execute(f"CREATE VIEW site_days AS {climate.SITE_DAILY_CLIMATE_SQL}")
    con.execute(f"CREATE VIEW backfill AS {hydrology.READINGS_BACKFILL_SQL}")
    con.execute(f"CREATE VIEW gauges AS {spatial.STATION_CATCHMENT_MATCH_SQL}")
    near = {i: to_river(p["a"], p["b"]) for i, p in stations if p["a"] is not None and p["b"] is not None}
    return base, con, shapes, near


@pytest.mark.parametrize("name", sorted(spatial.CATCHMENT_SQL))
def test_values_equal_the_reference_sql(spark, given, name):
    base, con, _, _ = given
    want = con.sql(spatial.CATCHMENT_SQL[name])
    got = getattr(spatial, name)(spark, base)
    assert got.columns == want.columns
    # Distances on the national grid are up to a thousandth longer or shorter than on the ground.
    rel = 1e-3 if name == "corridor_weather" else 1e-9
    ok, why = rows_equal(sorted(got.collect(), key=lambda r: tuple(map(str, r[:2]))) if rel > 1e-9 else got.collect(), want.fetchall(), rel=rel)
    assert ok, why


def test_boundaries_load_and_export_as_given(spark, given):
    base, _, shapes, _ = given
    rows = spatial.load_catchments(spark, base).collect()
    assert {r["nrfa_station_id"] for r in rows} == set(shapes)
    for r in rows:
        shape = shapes[r["nrfa_station_id"]]
        assert (r["geometry"] and [[[tuple(p) for p in ring] for ring in part] for part in r["geometry"]]) == shape
        assert (r["n_parts"], r["n_rings"]) == ((len(shape), sum(map(len, shape))) if shape else (None, None))
    features = {r["nrfa_station_id"]: json.loads(r["feature"]) for r in spatial.catchment_geojson_export(spark, base).collect()}
    assert {i: parsed(json.dumps(f["geometry"])) for i, f in features.items()} == {i: s for i, s in shapes.items() if s}
    assert all(f["type"] == "Feature" and f["properties"]["nrfa_station_id"] == i for i, f in features.items())


def test_stations_near_the_river_are_chosen(spark, given):
    base, con, shapes, near = given
    measured = {}
    for station, kind in con.sql("""
            WITH m AS (SELECT id, arg_max(struct_pack(s := station_id, p := parameter), fetched_at) AS r FROM hydro_measures
                       WHERE parameter IS NOT NULL AND period IS NOT NULL GROUP BY id),
                 s AS (SELECT id, unnest(arg_max(measure_ids, fetched_at)) AS measure FROM hydro_stations
                       WHERE NOT coalesce(isnan(lat) OR isnan(long), false) GROUP BY id)
            SELECT r.s, r.p FROM m UNION SELECT s.id, r.p FROM s JOIN m ON m.id = s.measure""").fetchall():
        measured.setdefault(kind, set()).add(station)
    current = {i for (i,) in con.sql("SELECT DISTINCT id FROM hydro_stations WHERE NOT coalesce(isnan(lat) OR isnan(long), false)").fetchall()}
    gauges = dict(con.sql("SELECT id, trim(arg_max(coalesce(nrfa_station_id, ''), fetched_at)) FROM hydro_stations GROUP BY id").fetchall())
    assert not any(abs(d - limit) < 5 for d in near.values() for limit in (1000, 2000)), "a station lies on the limit"

    close = {i for i, d in near.items() if d <= 2000}
    flow = close & measured.get("FLOW", set())
    assert tuple(spatial.match_funnel(spark, base).first()) == (len(close), len(flow), sum(gauges[i] in shapes for i in flow))

    sample = sorted(measured.get("TEMPERATURE", set()) & current)[:5]
    useful = measured.get("TEMPERATURE", set()) | measured.get("FLOW", set())
    want = {i: "river" for i, d in near.items() if d <= 1000 and i in useful} | {i: "sample" for i in sample}
    assert dict(map(tuple, spatial.select_stations_to_load(spark, base).collect())) == want


def test_briefing_states_the_facts_of_each_station(spark, given):
    base, con, _, _ = given
    want = con.sql(f"""
        WITH rain AS (SELECT nrfa_station_id, CAST(validity_time AS DATE) AS day, avg(rainfall_mm_1h) AS mm
                      FROM (SELECT DISTINCT site_id, validity_time, rainfall_mm_1h FROM site_precipitation) JOIN catchment_sites USING (site_id)
                      GROUP BY nrfa_station_id, validity_time),
        v AS (SELECT station_id, date_time, value FROM backfill WHERE parameter = 'TEMPERATURE' AND NOT isnan(value)),
        l AS (SELECT station_id, date_time AS newest, max(value) AS c FROM v GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date_time DESC) = 1),
        w AS (SELECT station_id, max(peak_forecast_c) AS peak, coalesce(list(common_name ORDER BY species_rank) FILTER (WHERE warning <> 'none'), []) AS risk
              FROM ({forecast.THERMAL_STRESS_WARNINGS_SQL}) GROUP BY 1),
        s AS (SELECT id FROM hydro_stations WHERE NOT coalesce(isnan(lat) OR isnan(long), false) GROUP BY id)
        SELECT l.station_id, newest, c, coalesce((SELECT list(common_name ORDER BY species_rank) FROM fish_species WHERE stress_temp_max_c <= c), []), peak, risk,
               (SELECT sum(mm) FROM rain JOIN gauges g ON g.nrfa_station_id = rain.nrfa_station_id
                WHERE g.station_id = l.station_id AND day BETWEEN CAST(newest AS DATE) - 6 AND CAST(newest AS DATE))
        FROM l JOIN s ON s.id = l.station_id LEFT JOIN w ON w.station_id = l.station_id""").fetchall()
    got = briefing.station_briefing(spark, base).collect()
    ok, why = rows_equal([tuple(r)[:1] + tuple(r)[2:-1] for r in got], want, rel=1e-6)
    assert ok and got, why
    assert all((r["label"] or r["station_id"]) in r["briefing"] and f"{r['water_temp_c']:.1f}"[:-1] in r["briefing"] for r in got)
