"""Moving the stored tables to another warehouse: export, declared tables with geometry, and the two river views."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.operators import network, polygons, stations
from riverclimate.operators.common import whole_row_upsert
from riverclimate.plans import hydrology, tables
from riverclimate.session import checkpoint_dir
from riverclimate.sources import exports
from riverclimate.sources.tables import MEASURES_DDL, declare_table, load_by_column_name

POINT = "struct<lon:double,lat:double>"


class Table(NamedTuple):
    """A stored table: its declared columns, its key, and its geometry column, if any."""

    ddl: str
    key: tuple[str, ...]
    geometry: str | None = None


TABLES = {
    "stations": Table(f"id string, label string, river_name string, lat double, long double, nrfa_station_id string, location {POINT}", ("id",), "location"),
    "station_types": Table("station_id string, type_uri string", ("station_id", "type_uri")),
    "station_statuses": Table("station_id string, status_uri string, first_seen timestamp", ("station_id", "status_uri")),
    "measures": Table(MEASURES_DDL, ("id",)),
    "readings": Table("measure_id string, date_time timestamp_ntz, value double, quality string, station_id string, parameter string, period int, "
                      "period_name string, value_type string, unit_name string", ("measure_id", "date_time")),
    "river_links": Table("id string, watercourse_name string, watercourse_name_alternative string, form string, flow_direction string, fictitious string, "
                         f"length double, start_node string, end_node string, geometry array<{POINT}>", ("id",), "geometry"),
    "catchment_boundaries": Table(f"nrfa_station_id string, area_km2 double, geometry {polygons.GEOMETRY_TYPE}", ("nrfa_station_id",), "geometry"),
}
VIEWS = ("named_river", "connected_river")


def stored_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The seven tables as they are exported: lines as well-known text, boundaries as GeoJSON text, stations with longitude and latitude."""
    whole = F.forall("geometry", lambda p: p["lon"].isNotNull() & p["lat"].isNotNull())
    return {
        "stations": tables.current_stations(spark, base).drop("location"),
        "station_types": hydrology.station_types_table(spark, base),
        "station_statuses": hydrology.station_statuses_history(spark, base),
        "measures": tables.current_measures(spark, base),
        "readings": tables.readings(spark, base),
        "river_links": tables.links(spark, base).withColumn("geometry", F.when(whole, exports.linestring_wkt(F.col("geometry")))),
        "catchment_boundaries": stations.current_shapes(read_table(spark, base, "catchment_shapes")).select(
            "nrfa_station_id", "area_km2", F.col("geometry_geojson").alias("geometry")),
    }


def export_tables(spark: SparkSession, base: str, folder: str) -> dict[str, int]:
    """Write the seven tables as Parquet below ``folder``; returns the rows of each."""
    return {name: exports.write_table_with_count(rows, f"{folder}/{name}") for name, rows in stored_tables(spark, base).items()}


def _typed(name: str, exported: DataFrame) -> DataFrame:
    """Exported rows in the columns of a declared table, with real geometry; what can't be read is NULL and the row stays."""
    columns = {c.lower(): F.col(f"`{c}`") for c in exported.columns}
    if name == "stations":
        lon, lat = columns["long"].try_cast("double"), columns["lat"].try_cast("double")
        exported = exported.withColumn("location", F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat"))))
    if name == "river_links":
        line = exports.parse_linestring_wkt(columns["geometry"])
        exported = exported.withColumn("geometry", F.when(F.size(line) >= 2, line))
    if name == "catchment_boundaries":
        exported = exported.withColumn("geometry", polygons.parse_geojson_polygons(columns["geometry"]))
    return load_by_column_name(exported, TABLES[name].ddl)


def upsert_table(name: str, table: str, rows: DataFrame, location: str) -> None:
    """Replace the whole row of every key that ``rows`` has in the declared ``table``, and add new keys.

    The new content goes to a folder of its own, to which the table then
    switches. So readers see the old or the new rows, and a stopped load leaves the old.
    """
    spark = rows.sparkSession
    key = list(TABLES[name].key)
    path = f"{location}/{name}-{uuid.uuid4().hex}"
    whole_row_upsert(spark.table(table), rows.dropDuplicates(key), key).write.parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def load_tables(spark: SparkSession, folder: str, database: str, location: str) -> None:
    """Load the tables exported to ``folder`` into ``database``, declaring those that are missing.

    Columns match by name whatever their case. Rows of a key that is there
    already are replaced as a whole, so that a load can be repeated.
    """
    for name, table in TABLES.items():
        declare_table(spark, f"{database}.{name}", table.ddl, f"{location}/{name}")
        upsert_table(name, f"{database}.{name}", _typed(name, spark.read.parquet(f"{folder}/{name}")), location)


def create_river_views(spark: SparkSession, database: str, location: str, river: str = tables.RIVER) -> None:
    """Create or replace ``named_river``, the links of one name, and ``connected_river``, with the connectors that bridge its gaps.

    Which links belong to the connected river takes a search of the network,
    so its result is stored, and the view joins it to the links.
    """
    links = f"{database}.river_links"
    literal = river.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.named_river AS SELECT * FROM {links} "
              f"WHERE watercourse_name = '{literal}' OR watercourse_name_alternative = '{literal}'")
    members = f"{location}/connected-{uuid.uuid4().hex}"
    network.gap_bridged(spark.table(links), river).select("id", "bridged").write.parquet(members)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.connected_river AS SELECT l.*, m.bridged FROM {links} l JOIN parquet.`{members}` m ON l.id = m.id")


def transfer_report(spark: SparkSession, database: str, exported: dict[str, int]) -> DataFrame:
    """Rows exported, rows loaded and rows with geometry, for each table and view."""
    parts = []
    for name in [*TABLES, *VIEWS]:
        shape = TABLES[name].geometry if name in TABLES else "geometry"
        parts.append(spark.table(f"{database}.{name}").agg(
            F.lit(name).alias("name"), F.lit(exported.get(name)).cast("bigint").alias("exported_rows"), F.count(F.lit(1)).alias("loaded_rows"),
            (F.count(shape) if shape else F.lit(None).cast("bigint")).alias("geometry_rows")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def warehouse_transfer(spark: SparkSession, base: str) -> DataFrame:
    """Export all tables of ``base``, load them into a database of their own and create the river views there."""
    run = uuid.uuid4().hex
    folder, database = f"{checkpoint_dir(spark).rstrip('/')}/transfer-{run}", f"river_{run[:12]}"
    exported = export_tables(spark, base, f"{folder}/export")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}/tables'")
    load_tables(spark, f"{folder}/export", database, f"{folder}/tables")
    create_river_views(spark, database, f"{folder}/tables")
    return transfer_report(spark, database, exported)
