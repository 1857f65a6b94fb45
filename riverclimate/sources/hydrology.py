"""Gauge feeds: stations, measures and readings.

Two entry points exist for each feed:

* ``read_*_pages`` parse landed JSON pages (``{"items": [...]}``) in the shape
  the monitoring service returns, where references may be ``{"@id": uri}`` or
  a bare URI and names may be a string or a list of variants.  Parsing goes
  through ``VARIANT`` so either shape is read without a Python parser.
* ``load_*`` take the flattened landing tables (one row per item per fetch)
  and produce the current tables, quarantining invalid rows with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.functions.text import merge_names
from riverclimate.operators.common import insert_if_absent, latest_by, split_valid
from riverclimate.sources.pages import page_items, read_pages

STATION_COLUMNS = ["id", "label", "river_name", "lat", "long", "nrfa_station_id", "location"]
MEASURE_COLUMNS = ["id", "label", "parameter", "parameter_name", "period", "period_name",
                   "value_type", "unit_name", "station_id"]


# --------------------------------------------------------------------------
# Landed JSON pages
# --------------------------------------------------------------------------

def _get(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def _ref(v: Column) -> Column:
    """A reference given as ``{"@id": uri}`` or as the bare uri."""
    return F.coalesce(F.try_variant_get(v, "$['@id']", "string"), F.try_variant_get(v, "$", "string"))


def _ref_list(v: Column, path: str) -> Column:
    """A list of references; a lone reference counts as a one-item list, absent as empty."""
    arr = F.try_variant_get(v, path, "array<variant>")
    single = F.try_variant_get(v, path, "variant")
    listed = F.transform(arr, _ref)
    lone = F.when(single.isNotNull(), F.array(_ref(single)))
    return F.filter(F.coalesce(listed, lone, F.array().cast("array<string>")), lambda x: x.isNotNull())


def _names(v: Column, path: str) -> Column:
    """Name variants: a string, or a list of strings; absent gives an empty list."""
    arr = F.try_variant_get(v, path, "array<string>")
    one = F.try_variant_get(v, path, "string")
    return F.coalesce(arr, F.when(one.isNotNull(), F.array(one)), F.array().cast("array<string>"))


def station_items(items: DataFrame) -> DataFrame:
    """Station items -> landing rows (names kept as variant lists)."""
    v = F.col("v")
    return items.select(
        _get(v, "$['@id']").alias("id"),
        _names(v, "$.label").alias("label"),
        _names(v, "$.riverName").alias("river_name"),
        _get(v, "$.lat", "double").alias("lat"),
        _get(v, "$.long", "double").alias("long"),
        _ref_list(v, "$.type").alias("types"),
        _ref_list(v, "$.status").alias("statuses"),
        _ref_list(v, "$.measures").alias("measure_ids"),
        _get(v, "$.nrfaStationID").alias("nrfa_station_id"),
        "fetched_at",
    )


def read_station_pages(spark: SparkSession, paths: str | list[str], lines: bool = False) -> DataFrame:
    """Landing rows of the stations in landed pages."""
    return station_items(page_items(read_pages(spark, paths, lines)))


def measure_items(items: DataFrame) -> DataFrame:
    """Measure items -> landing rows."""
    v = F.col("v")
    return items.select(
        _get(v, "$['@id']").alias("id"),
        _get(v, "$.label").alias("label"),
        _get(v, "$.parameter").alias("parameter"),
        _get(v, "$.parameterName").alias("parameter_name"),
        _get(v, "$.period", "int").alias("period"),
        _get(v, "$.periodName").alias("period_name"),
        _get(v, "$.valueType").alias("value_type"),
        _get(v, "$.unitName").alias("unit_name"),
        _ref(F.try_variant_get(v, "$.station", "variant")).alias("station_id"),
        "fetched_at",
    )


def read_measure_pages(spark: SparkSession, paths: str | list[str], first_only: bool = False, lines: bool = False) -> DataFrame:
    """Landing rows of the measures in landed pages; ``first_only`` keeps the first item of each page."""
    pages = read_pages(spark, paths, lines)
    if first_only:
        first = F.try_variant_get(F.try_parse_json("page"), "$.items[0]", "variant")
        return measure_items(pages.select(first.alias("v"), "fetched_at").where("v is not null"))
    return measure_items(page_items(pages))


def reading_items(items: DataFrame) -> DataFrame:
    """Reading items -> (measure_id, date_time, value, quality, fetched_at)."""
    v = F.col("v")
    return items.select(
        _ref(F.try_variant_get(v, "$.measure", "variant")).alias("measure_id"),
        _get(v, "$.dateTime").try_cast("timestamp_ntz").alias("date_time"),
        _get(v, "$.value", "double").alias("value"),
        _get(v, "$.quality").alias("quality"),
        "fetched_at",
    )


def read_reading_pages(spark: SparkSession, paths: str | list[str], lines: bool = False) -> DataFrame:
    """Landing rows of the readings in landed pages."""
    return reading_items(page_items(read_pages(spark, paths, lines)))


def latest_readings(readings: DataFrame) -> DataFrame:
    """The ``latest`` view of a reading feed: the newest reading of every measure."""
    row = F.struct("date_time", "value", "quality")
    return (readings.groupBy("measure_id").agg(F.max_by(row, "date_time").alias("r"))
            .select("measure_id", "r.*"))


# --------------------------------------------------------------------------
# Landing tables -> current tables
# --------------------------------------------------------------------------

def validate_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reject reading rows that name no measure or no time."""
    return split_valid(raw, [(F.col("measure_id").isNull(), "missing measure"), (F.col("date_time").isNull(), "missing time")])


def validate_stations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reject station rows without an id or with non-numeric coordinates."""
    return split_valid(raw, [
        (F.col("id").isNull() | (F.length(F.trim("id")) == 0), "missing id"),
        (F.isnan("lat") | F.isnan("long"), "coordinate is not a number"),
    ])


def current_station_rows(raw: DataFrame) -> DataFrame:
    """Each valid station's row from its latest fetch, with all landing columns."""
    valid, _ = validate_stations(raw)
    return latest_by(valid, ["id"], "fetched_at")


def stations_from_rows(rows: DataFrame) -> DataFrame:
    """Landing rows -> the stations table shape (merged names, point location)."""
    return rows.select(
        "id",
        merge_names(F.col("label")).alias("label"),
        merge_names(F.col("river_name")).alias("river_name"),
        F.col("lat").cast("double").alias("lat"),
        F.col("long").cast("double").alias("long"),
        "nrfa_station_id",
        F.when(F.col("lat").isNotNull() & F.col("long").isNotNull(),
               F.struct(F.col("long").alias("lon"), F.col("lat").alias("lat"))).alias("location"),
    )


def load_station_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current stations, rejected rows).

    The latest fetch of a station replaces every column, also by NULL.  Name
    variants are joined with ``' / '``; strings are kept exactly as given.
    """
    valid, rejected = validate_stations(raw)
    current = latest_by(valid, ["id"], "fetched_at")
    return stations_from_rows(current), rejected


def current_stations(raw: DataFrame) -> DataFrame:
    return load_station_feed(raw)[0]


def station_types(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Distinct (station_id, type_uri) over every fetch; grows only."""
    pairs = (raw.where(F.col("id").isNotNull())
             .select(F.col("id").alias("station_id"), F.explode("types").alias("type_uri"))
             .where(F.col("type_uri").isNotNull() & (F.col("type_uri") != "")))
    return insert_if_absent(stored, pairs.distinct(), ["station_id", "type_uri"])


def station_statuses(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every (station_id, status_uri) ever reported, with the first fetch listing it.

    Statuses accumulate: one dropped from a later fetch stays, and a station
    may hold several at once.  Stored pairs keep their stored ``first_seen``.
    """
    pairs = (raw.where(F.col("id").isNotNull())
             .select(F.col("id").alias("station_id"), F.explode("statuses").alias("status_uri"),
                     "fetched_at")
             .where(F.col("status_uri").isNotNull() & (F.col("status_uri") != ""))
             .groupBy("station_id", "status_uri").agg(F.min("fetched_at").alias("first_seen")))
    return insert_if_absent(stored, pairs, ["station_id", "status_uri"])


def validate_measures(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(raw, [
        (F.col("id").isNull() | (F.length(F.trim("id")) == 0), "missing id"),
        (F.col("parameter").isNull(), "missing parameter"),
        (F.col("period").isNull(), "missing period"),
    ])


def load_measure_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current measures, rejected rows); the latest fetch replaces the whole row."""
    valid, rejected = validate_measures(raw)
    current = latest_by(valid, ["id"], "fetched_at")
    return current.select(*MEASURE_COLUMNS), rejected


def current_measures(raw: DataFrame) -> DataFrame:
    return load_measure_feed(raw)[0]
