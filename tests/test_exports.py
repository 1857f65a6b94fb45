"""Writers and round trips: WKT, GeoJSON features, the links loader, written tables."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.plans import network, spatial, tables, writes
from riverclimate.sources.network import read_river_features


def test_written_links_report_their_count(spark, root):
    base = os.path.join(root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "links")
    n = writes.write_links_wkt(spark, base, out)
    assert n == spark.read.parquet(out).count() == tables.links(spark, base).count()


def test_catchment_write_counts_bad_geometry(spark, root):
    base = os.path.join(root, "sf0.1")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "catchments")
    report = writes.write_catchments(spark, base, out)
    stored = spark.read.parquet(out)
    assert report["rows"] == stored.count()
    assert report["unparseable"] == stored.where(F.col("geometry").isNull()).count()


def test_feature_collections_parse_back(spark, root):
    base = os.path.join(root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "river")
    writes.write_river_features(spark, base, out)
    lines = [json.loads(r[0]) for r in spark.read.text(out).collect()]
    assert len(lines) == network.river_geojson_export(spark, base).count()
    assert all(f["type"] == "Feature" and f["geometry"]["type"] == "LineString" for f in lines)


def test_river_features_load_from_collections_and_lines(spark, root):
    base = os.path.join(root, "sf0.001")
    links = tables.links(spark, base).where(F.col("geometry").isNotNull()).orderBy("id").limit(20).collect()
    feats = []
    for r in links:
        feats.append({"type": "Feature", "id": r["id"],
                      "properties": {"watercourseName": r["watercourse_name"], "length": r["length"],
                                     "startNode": r["start_node"], "endNode": r["end_node"], "form": r["form"],
                                     "flowDirection": r["flow_direction"], "fictitious": r["fictitious"],
                                     "watercourseNameAlternative": r["watercourse_name_alternative"]},
                      "geometry": {"type": "LineString", "coordinates": [[p["lon"], p["lat"]] for p in r["geometry"]]}})
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.geojson"), "w") as fh:
        json.dump({"type": "FeatureCollection", "features": feats[:10]}, fh)
    with open(os.path.join(folder, "b.geojson"), "w") as fh:
        json.dump({"type": "FeatureCollection", "features": feats[10:]}, fh)
    lines = os.path.join(folder, "lines")
    os.makedirs(lines)
    with open(os.path.join(lines, "part.jsonl"), "w") as fh:
        fh.write("\n".join(json.dumps(f) for f in feats))
    want = {r["id"]: (r["length"], r["start_node"], r["geometry"]) for r in links}
    for df in (read_river_features(spark, [os.path.join(folder, "a.geojson"), os.path.join(folder, "b.geojson")]),
               read_river_features(spark, lines, collections=False, partitions=4)):
        got = {r["id"]: (r["length"], r["start_node"], r["geometry"]) for r in df.collect()}
        assert got == want


def test_reprojection_back_within_five_metres(spark, root):
    from riverclimate.functions.geo import with_wgs84, haversine_m

    base = os.path.join(root, "sf0.01")
    v = spatial.reproject_catchments(spark, base)
    from riverclimate.operators import polygons
    orig = polygons.vertices(tables.parsed_shapes(spark, base))
    j = v.join(orig, ["nrfa_station_id", "part", "ring", "vertex"])
    back = with_wgs84(j, "easting", "northing", "lon2", "lat2")
    worst = back.agg(F.max(haversine_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")))).first()[0]
    assert worst < 0.05


def test_station_and_measure_writes(spark, root):
    base = os.path.join(root, "odd")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = writes.write_station_feed(spark, base, f"{folder}/v1")
    again = writes.write_station_feed(spark, base, f"{folder}/v2", stored=f"{folder}/v1")
    assert first == again
    m = writes.write_measure_feed(spark, base, f"{folder}/m1")
    m2 = writes.write_measure_feed(spark, base, f"{folder}/m2", stored=f"{folder}/m1/measures")
    assert m == m2


def test_resumed_backfill_writes_a_new_table(spark, root):
    base = os.path.join(root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    r1 = {r[0]: r[1] for r in writes.backfill_readings(spark, base, f"{folder}/r1").collect()}
    r2 = {r[0]: r[1] for r in writes.backfill_readings(spark, base, f"{folder}/r2", stored=f"{folder}/r1").collect()}
    assert r1 == r2
    a, b = spark.read.parquet(f"{folder}/r1"), spark.read.parquet(f"{folder}/r2")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_written_readings_round_trip_and_report_rows(spark, root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(root, folder)
        out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "readings")
        report = {r["measure_id"]: r["rows_loaded"] for r in writes.write_readings(spark, base, out).collect()}
        stored = spark.read.parquet(out)
        fresh = tables.readings(spark, base)
        assert stored.exceptAll(fresh.select(*stored.columns)).count() == 0
        assert fresh.select(*stored.columns).exceptAll(stored).count() == 0
        per_measure = {r[0]: r[1] for r in fresh.groupBy("measure_id").count().collect()}
        measures = [r[0] for r in tables.current_measures(spark, base).select("id").collect()]
        assert report == {m: per_measure.get(m, 0) for m in measures}, folder


def test_absent_species_list_does_not_filter(spark, root):
    from riverclimate.plans import ecology

    base = os.path.join(root, "sf0.01")
    every = read_table(spark, base, "population_runs").select("species").distinct().count()
    assert ecology.population_run_slice(spark, base, None, None).select("species").distinct().count() == every
    assert ecology.population_run_slice(spark, base).select("species").distinct().count() <= 2
