"""Tables moved to a warehouse keep their rows and values, and views read the loaded links."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riverclimate.plans import network, tables, warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loaded_tables_equal_the_exported_ones(spark, root, tmp_path, folder):
    base = os.path.join(root, folder)
    database = f"moved_{folder.replace('.', '_')}"
    exported = warehouse.export_tables(spark, base, str(tmp_path / "export"))
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/db'")
    for _ in range(2):  # a repeated load changes nothing
        warehouse.load_tables(spark, str(tmp_path / "export"), database, str(tmp_path / "db"))
    given = warehouse.stored_tables(spark, base)
    for name, table in warehouse.TABLES.items():
        loaded = spark.table(f"{database}.{name}")
        assert loaded.count() == exported[name] == given[name].count()
        plain = [c for c in given[name].columns if c != "geometry"]
        assert loaded.select(plain).exceptAll(given[name].select(plain)).isEmpty(), name
    links = {r["id"]: r["geometry"] for r in tables.links(spark, base).collect()}
    for r in spark.table(f"{database}.river_links").collect():
        line = links[r["id"]]
        whole = line is not None and len(line) >= 2 and all(p["lon"] is not None and p["lat"] is not None for p in line)
        assert r["geometry"] == (line if whole else None)
    shapes = {r[0]: r[1] for r in tables.shapes(spark, base).select("nrfa_station_id", "geometry").collect()}
    assert {r[0]: r[1] for r in spark.table(f"{database}.catchment_boundaries").select("nrfa_station_id", "geometry").collect()} == shapes

    warehouse.create_river_views(spark, database, str(tmp_path / "db"))
    for view, job in (("named_river", network.named_river_links), ("connected_river", network.gap_bridged_river)):
        assert {r["id"] for r in spark.table(f"{database}.{view}").collect()} == {r["id"] for r in job(spark, base).collect()}
    report = {r["name"]: r for r in warehouse.transfer_report(spark, database, exported).collect()}
    assert len(report) == 9 and report["named_river"]["exported_rows"] is None and report["measures"]["geometry_rows"] is None
    assert report["stations"]["geometry_rows"] == tables.current_stations(spark, base).where("location is not null").count()


def test_a_later_load_replaces_whole_rows(spark, tmp_path):
    # Made-up links: one changes and loses its name, one is new, one has a line of a single vertex; other columns are in capitals.
    spark.sql(f"CREATE DATABASE changed LOCATION '{tmp_path}/db'")
    location = str(tmp_path / "db")
    warehouse.declare_table(spark, "changed.river_links", warehouse.TABLES["river_links"].ddl, f"{location}/river_links")

    def load(rows):
        df = spark.createDataFrame(rows, "ID string, Watercourse_Name string, LENGTH string, geometry string")
        warehouse.upsert_table("river_links", "changed.river_links", warehouse._typed("river_links", df), location)
        return {r["id"]: (r["watercourse_name"], r["length"], r["geometry"] and len(r["geometry"]))
                for r in spark.table("changed.river_links").select(F.col("*")).collect()}

    assert load([("a", "Wendle", "5.5", "LINESTRING(1 2, 3 4)"), ("b", None, "x", "LINESTRING(1 2)")]) == {"a": ("Wendle", 5.5, 2), "b": (None, None, None)}
    assert load([("a", None, "6", "LINESTRING(1 2, 3"), ("c", "Mill", None, None)]) == {"a": (None, 6.0, None), "b": (None, None, None), "c": ("Mill", None, None)}
