"""Jobs that write tables and exports, reporting what they wrote."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.operators import ingest
from riverclimate.plans import network, spatial, tables
from riverclimate.sources import exports


def write_catchments(spark: SparkSession, base: str, path: str) -> dict:
    """Write the catchments table; returns rows written and rows whose geometry did not parse."""
    df = spatial.load_catchments(spark, base)
    obs = Observation("catchments")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("geometry").isNull()).alias("unparseable"))
     .write.mode("errorifexists").parquet(path))
    return {k: int(v) for k, v in obs.get.items()}


def write_links_wkt(spark: SparkSession, base: str, path: str) -> int:
    """Export the links table with WKT lines to Parquet; returns the number of rows written."""
    return exports.write_table_with_count(network.export_links_wkt(spark, base), path)


def write_catchment_features(spark: SparkSession, base: str, path: str) -> None:
    """Write catchment features as newline-delimited GeoJSON, one collection for the table."""
    df = spatial.catchment_geojson_export(spark, base).withColumn("collection", F.lit("catchments"))
    exports.write_feature_collections(df, path, "collection")


def write_river_features(spark: SparkSession, base: str, path: str, name: str = tables.RIVER) -> None:
    """Write the gap-bridged river's link features, one collection per river."""
    df = network.river_geojson_export(spark, base, name).withColumn("river", F.lit(name))
    exports.write_feature_collections(df, path, "river")


def write_readings(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write the readings table clustered by station and time; returns per-measure row counts."""
    readings = tables.readings(spark, base)
    ingest.write_readings(readings, path)
    stored = spark.read.parquet(path)
    return ingest.rows_loaded_report(tables.current_measures(spark, base), stored,
                                     read_table(spark, base, "hydro_readings"),
                                     tables.WINDOW_START, tables.WINDOW_END)


def write_station_feed(spark: SparkSession, base: str, folder: str, stored: str | None = None) -> dict:
    """Write stations, rejected rows and the two child tables under ``folder``.

    With ``stored`` (a folder written by an earlier run) the child tables grow
    from the stored ones: pairs are only ever added.
    """
    from riverclimate.sources import hydrology

    raw = read_table(spark, base, "hydro_stations")
    stations, rejected = hydrology.load_station_feed(raw)
    old_types = spark.read.parquet(f"{stored}/station_types") if stored else None
    old_statuses = spark.read.parquet(f"{stored}/station_statuses") if stored else None
    counts = {
        "stations": exports.write_table_with_count(stations, f"{folder}/stations"),
        "rejected": exports.write_table_with_count(rejected, f"{folder}/rejected_stations"),
        "station_types": exports.write_table_with_count(hydrology.station_types(raw, old_types),
                                                        f"{folder}/station_types"),
        "station_statuses": exports.write_table_with_count(hydrology.station_statuses(raw, old_statuses),
                                                           f"{folder}/station_statuses"),
    }
    return counts


def write_measure_feed(spark: SparkSession, base: str, folder: str, stored: str | None = None) -> dict:
    """Write the measures table as a new snapshot (whole-row upsert over ``stored``) and its rejects."""
    from riverclimate.operators.common import whole_row_upsert
    from riverclimate.sources import hydrology

    current, rejected = hydrology.load_measure_feed(read_table(spark, base, "hydro_measures"))
    target = spark.read.parquet(stored) if stored else None
    snapshot = whole_row_upsert(target, current, ["id"])
    return {"measures": exports.write_table_with_count(snapshot, f"{folder}/measures"),
            "rejected": exports.write_table_with_count(rejected, f"{folder}/rejected_measures")}


def backfill_readings(spark: SparkSession, base: str, out_path: str, stored: str | None = None) -> DataFrame:
    """Resumable backfill: merge all landed readings into the stored table and write it to ``out_path``.

    The stored table is never overwritten; a run that stops leaves it intact
    and the next run starts again from it.  Returns rows per measure
    of the new table (measures with none included) for the load report.
    """
    prior = spark.read.parquet(stored) if stored else None
    table, unknown = ingest.readings_backfill(read_table(spark, base, "hydro_readings"),
                                              tables.current_measures(spark, base), tables.station_rows(spark, base),
                                              tables.WINDOW_START, tables.WINDOW_END, stored=prior)
    ingest.write_readings(table.select(*ingest.READINGS_COLUMNS), out_path)
    # A folder for each attempt: one that failed half-way doesn't stop the next.
    unknown.write.parquet(f"{out_path}_quarantine/attempt={uuid.uuid4().hex}")
    stored_now = spark.read.parquet(out_path)
    return ingest.rows_loaded_report(tables.current_measures(spark, base), stored_now,
                                     read_table(spark, base, "hydro_readings"),
                                     tables.WINDOW_START, tables.WINDOW_END)


def write_fault_snapshots(spark: SparkSession, base: str, folder: str) -> dict:
    """Write the typed outage snapshot table and the rows rejected for lacking a reference."""
    from riverclimate.sources import outages

    table, rejected = outages.load_fault_feed(read_table(spark, base, "power_faults"))
    return {"snapshots": exports.write_table_with_count(table, f"{folder}/fault_snapshots"),
            "rejected": exports.write_table_with_count(rejected, f"{folder}/rejected_faults")}
