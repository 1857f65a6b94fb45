"""Current tables derived from the landing tables of a folder.

These are the shared first steps of most jobs: each returns a lazy
DataFrame, so Catalyst prunes the columns a job does not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.operators import climate, ingest, network, polygons, stations
from riverclimate.sources import hydrology

#: Loading window of the readings table, inclusive calendar dates.
WINDOW_START = dt.date(2021, 1, 1)
WINDOW_END = dt.date(2026, 1, 1)
#: The river the studies are about.
RIVER = "River Wendle"
RIVER_TEXT = "wendle"


def station_rows(spark: SparkSession, base: str) -> DataFrame:
    return hydrology.current_station_rows(read_table(spark, base, "hydro_stations"))


def current_stations(spark: SparkSession, base: str) -> DataFrame:
    return hydrology.stations_from_rows(station_rows(spark, base))


def current_measures(spark: SparkSession, base: str) -> DataFrame:
    return hydrology.current_measures(read_table(spark, base, "hydro_measures"))


def river_stations(spark: SparkSession, base: str, text: str = RIVER_TEXT) -> DataFrame:
    return stations.on_river(current_stations(spark, base), text)


def readings(spark: SparkSession, base: str, parameter: str | None = None) -> DataFrame:
    """The readings table as a fresh backfill of every landed row in the window.

    With a ``parameter``, rows of other measures are dropped before the latest
    fetch per key is chosen, so they are never shuffled.
    """
    raw, measures = read_table(spark, base, "hydro_readings"), current_measures(spark, base)
    if parameter is not None:
        measures = measures.where(F.col("parameter") == parameter)
        raw = raw.join(measures.select(F.col("id").alias("measure_id")), "measure_id", "left_semi")
    table, _ = ingest.readings_backfill(raw, measures, station_rows(spark, base), WINDOW_START, WINDOW_END)
    return table


def links(spark: SparkSession, base: str) -> DataFrame:
    return network.clean_links(read_table(spark, base, "river_links"))


def river_links(spark: SparkSession, base: str, name: str = RIVER) -> DataFrame:
    # Repeated links are equal, so the name is filtered in the scan, before they are dropped.
    return network.clean_links(network.named_links(read_table(spark, base, "river_links"), name))


def shapes(spark: SparkSession, base: str) -> DataFrame:
    """Current boundary rows with parsed geometry (NULL where the text is bad)."""
    cur = stations.current_shapes(read_table(spark, base, "catchment_shapes"))
    return cur.select("nrfa_station_id", "area_km2",
                      polygons.parse_geojson_polygons(F.col("geometry_geojson")).alias("geometry"))


def parsed_shapes(spark: SparkSession, base: str) -> DataFrame:
    return shapes(spark, base).where(F.col("geometry").isNotNull())


def air_observations(spark: SparkSession, base: str, extra: tuple[str, ...] = (),
                     sites: DataFrame | None = None) -> DataFrame:
    return climate.observations(read_table(spark, base, "site_temperature"), extra=extra, sites=sites)


def rain_hours(spark: SparkSession, base: str) -> DataFrame:
    return climate.precipitation_hours(read_table(spark, base, "site_precipitation"))


def located_sites(spark: SparkSession, base: str) -> DataFrame:
    s = read_table(spark, base, "met_sites")
    return s.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                   & ~F.isnan("latitude") & ~F.isnan("longitude"))
