"""Station-level queries: river membership, catchment links, measures and series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverclimate.operators.common import latest_by


def on_river(stations: DataFrame, text: str) -> DataFrame:
    """Stations whose merged river name contains ``text``, ignoring case; NULL never matches."""
    return stations.where(F.lower(F.col("river_name")).contains(text.lower()))


def stations_on_river(stations: DataFrame, text: str = "wendle") -> DataFrame:
    return on_river(stations, text).select(F.col("id").alias("station_id"), "label", "river_name")


def display_labels(stations: DataFrame) -> DataFrame:
    """``'label (river)'``, with ``unknown`` for a missing river; NULL label gives NULL."""
    return stations.select(
        F.col("id").alias("station_id"),
        F.when(F.col("label").isNotNull(),
               F.concat(F.col("label"), F.lit(" ("), F.coalesce(F.col("river_name"), F.lit("unknown")),
                        F.lit(")"))).alias("display_label"))


def by_type_or_status(station_rows: DataFrame, type_uri: str, statuses: Sequence[str]) -> DataFrame:
    """Current station rows carrying ``type_uri`` or any of ``statuses`` (exact URIs)."""
    matched_type = F.coalesce(F.array_contains("types", type_uri), F.lit(False))
    if statuses:
        wanted = F.array(*[F.lit(s) for s in statuses])
        matched_status = F.coalesce(F.arrays_overlap("statuses", wanted), F.lit(False))
    else:
        matched_status = F.lit(False)
    return (station_rows.select(F.col("id").alias("station_id"), matched_type.alias("matched_type"),
                                matched_status.alias("matched_status"))
            .where(F.col("matched_type") | F.col("matched_status")))


def current_shapes(shapes: DataFrame) -> DataFrame:
    """Per gauge id the boundary row with the latest ``loaded_at`` (the last duplicate wins)."""
    return latest_by(shapes, ["nrfa_station_id"], "loaded_at")


def catchment_match(stations: DataFrame, shapes_current: DataFrame) -> DataFrame:
    """Stations joined to boundaries on the exact gauge id; NULL, blank and unmatched drop out."""
    return (stations.where(F.col("nrfa_station_id").isNotNull())
            .select(F.col("id").alias("station_id"), "nrfa_station_id")
            .join(shapes_current.select("nrfa_station_id", "area_km2"), "nrfa_station_id", "inner")
            .select("station_id", "nrfa_station_id", "area_km2"))


def tidal_catchments(mapping: DataFrame, shapes_current: DataFrame) -> DataFrame:
    """Per tidal station: sorted member gauge ids with a boundary and their plain area sum."""
    pairs = mapping.select("station_id", "nrfa_station_id").distinct()
    shp = shapes_current.select("nrfa_station_id", "area_km2", F.lit(True).alias("has_shape"))
    with_area = pairs.join(shp, "nrfa_station_id", "left")
    member = F.when(F.col("has_shape"), F.col("nrfa_station_id"))
    return (with_area.groupBy("station_id")
            .agg(F.array_sort(F.collect_set(member)).alias("members"),
                 F.sum("area_km2").alias("total_area_km2")))


def primary_catchment(mapping: DataFrame) -> DataFrame:
    """The smallest mapped gauge id per station, compared as a string."""
    return mapping.groupBy("station_id").agg(F.min("nrfa_station_id").alias("nrfa_station_id"))


def boundary_fallback(stations: DataFrame, shapes_current: DataFrame, mapping: DataFrame) -> DataFrame:
    """Boundaries to show per station: its own if its trimmed gauge id matches, else its tidal ones."""
    ids = shapes_current.select(F.col("nrfa_station_id").alias("cid")).distinct()
    st = stations.select(F.col("id").alias("station_id"),
                         F.trim("nrfa_station_id").alias("gauge"))
    own = (st.where(F.length("gauge") > 0)
           .join(ids, F.col("gauge") == F.col("cid"), "inner")
           .select("station_id", F.col("cid").alias("nrfa_station_id"), F.lit("own").alias("source")))
    rest = st.join(own.select("station_id"), "station_id", "left_anti")
    tidal = (rest.join(mapping.select("station_id", "nrfa_station_id").distinct(), "station_id", "inner")
             .join(ids, F.col("nrfa_station_id") == F.col("cid"), "left_semi")
             .select("station_id", "nrfa_station_id", F.lit("tidal").alias("source")))
    return own.unionByName(tidal)


def measures_per_station(river_stations: DataFrame, measures: DataFrame) -> DataFrame:
    """Measures whose own station id is the station; 0 when none."""
    counts = measures.groupBy(F.col("station_id").alias("id")).agg(F.count("id").alias("n"))
    return (river_stations.join(counts, "id", "left")
            .select(F.col("id").alias("station_id"), "label", "river_name",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("num_measures")))


def parameter_inventory(river_stations: DataFrame, measures: DataFrame) -> DataFrame:
    """Measures and stations per (parameter, period name, statistic, unit); NULL is a value."""
    m = measures.join(river_stations.select(F.col("id").alias("station_id")), "station_id", "left_semi")
    return (m.groupBy("parameter", "period_name", "value_type", "unit_name")
            .agg(F.count(F.lit(1)).alias("num_measures"),
                 F.count_distinct("station_id").alias("num_stations")))


def measures_of(stations: DataFrame, measures: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """(station_id, parameter) for current measures of the given parameters.

    A measure belongs to a station through its own ``station_id`` or by being
    listed in the station's ``measure_ids``.
    """
    m = measures.where(F.col("parameter").isin(list(parameters)))
    by_own = m.select("station_id", "parameter").where(F.col("station_id").isNotNull())
    by_list = (stations.select(F.col("id").alias("station_id"), F.explode("measure_ids").alias("mid"))
               .join(m.select(F.col("id").alias("mid"), "parameter"), "mid", "inner")
               .select("station_id", "parameter"))
    return by_own.unionByName(by_list).distinct()
