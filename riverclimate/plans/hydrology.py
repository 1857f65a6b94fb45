"""Gauge jobs: current stations and measures, readings loads and station series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverclimate.functions.numeric import round_half_away
from riverclimate.io import read_table
from riverclimate.operators import ingest, stations, trends
from riverclimate.plans import tables
from riverclimate.sources import hydrology

RIVER_FLOW_TYPE = "http://hydro.example.org/def/core/RiverFlow"
ACTIVE_STATUSES = ["http://hydro.example.org/def/core/statusActive",
                   "http://hydro.example.org/def/core/statusSuspended"]
#: Fetch time that splits the landed readings into a stored table and a batch of updates.
UPDATE_CUTOFF = "2025-06-01T00:00:00Z"


def load_station_feed(spark: SparkSession, base: str) -> DataFrame:
    """The current stations table, one row per station."""
    return tables.current_stations(spark, base)


def station_types_table(spark: SparkSession, base: str) -> DataFrame:
    return hydrology.station_types(read_table(spark, base, "hydro_stations"))


def station_statuses_history(spark: SparkSession, base: str) -> DataFrame:
    return hydrology.station_statuses(read_table(spark, base, "hydro_stations"))


def load_measure_feed(spark: SparkSession, base: str) -> DataFrame:
    return tables.current_measures(spark, base)


def stations_on_river(spark: SparkSession, base: str, text: str = tables.RIVER_TEXT) -> DataFrame:
    return stations.stations_on_river(tables.current_stations(spark, base), text)


def station_display_labels(spark: SparkSession, base: str) -> DataFrame:
    return stations.display_labels(tables.current_stations(spark, base))


def stations_by_status(spark: SparkSession, base: str, type_uri: str = RIVER_FLOW_TYPE,
                       statuses: list[str] | None = None) -> DataFrame:
    return stations.by_type_or_status(tables.station_rows(spark, base), type_uri,
                                      ACTIVE_STATUSES if statuses is None else statuses)


def measures_per_station(spark: SparkSession, base: str) -> DataFrame:
    return stations.measures_per_station(tables.river_stations(spark, base), tables.current_measures(spark, base))


def parameter_inventory(spark: SparkSession, base: str) -> DataFrame:
    return stations.parameter_inventory(tables.river_stations(spark, base), tables.current_measures(spark, base))


def readings_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The denormalised readings table for the loading window."""
    return tables.readings(spark, base)


def readings_partial_upsert(spark: SparkSession, base: str, cutoff: str = UPDATE_CUTOFF) -> DataFrame:
    """Stored readings from fetches before ``cutoff`` merged with the batch fetched after it."""
    raw = read_table(spark, base, "hydro_readings")
    measures = tables.current_measures(spark, base)
    rows = tables.station_rows(spark, base)
    before = raw.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp"))
    after = raw.where(F.col("fetched_at") >= F.lit(cutoff).cast("timestamp"))
    target, _ = ingest.readings_backfill(before, measures, rows, tables.WINDOW_START, tables.WINDOW_END)
    attrs = ingest.measure_attributes(measures, rows)
    batch = ingest.latest_reading_per_key(ingest.window_filter(after, tables.WINDOW_START, tables.WINDOW_END))
    updates, _ = ingest.denormalise(batch, attrs)
    merged = ingest.partial_upsert(target, updates.select(*ingest.READINGS_COLUMNS, "fetched_at"))
    return merged.select("measure_id", "date_time", "value", "quality", "station_id", "parameter",
                         "period", "period_name")


def measure_coverage(spark: SparkSession, base: str) -> DataFrame:
    return ingest.coverage(tables.readings(spark, base))


def missing_reading_ranges(spark: SparkSession, base: str) -> DataFrame:
    cov = ingest.coverage(tables.readings(spark, base))
    return (ingest.missing_ranges(tables.current_measures(spark, base), cov, tables.WINDOW_START, tables.WINDOW_END)
            .withColumnRenamed("r_measure", "measure_id"))


def reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Holes inside the stored series, which the first and last date of a measure don't show."""
    return ingest.reading_gaps(tables.readings(spark, base))


def river_warming_trend(spark: SparkSession, base: str) -> DataFrame:
    """How fast the water at each station warms, free of the seasons."""
    return trends.seasonal_trend(trends.daily_means(tables.readings(spark, base, "TEMPERATURE"), "mean_c"), "mean_c")


def river_flow_status(spark: SparkSession, base: str) -> DataFrame:
    """How low the river runs at each gauge, against its own record."""
    return trends.flow_status(trends.daily_means(tables.readings(spark, base, "FLOW"), "flow"))


def measure_readings_report(spark: SparkSession, base: str) -> DataFrame:
    return ingest.rows_loaded_report(tables.current_measures(spark, base), tables.readings(spark, base),
                                     read_table(spark, base, "hydro_readings"),
                                     tables.WINDOW_START, tables.WINDOW_END)


def series_timestamp_plausibility(spark: SparkSession, base: str) -> DataFrame:
    return ingest.timestamp_plausibility(read_table(spark, base, "hydro_readings"))


def _river_temperature(spark: SparkSession, base: str) -> DataFrame:
    r = tables.readings(spark, base, "TEMPERATURE")
    st = tables.river_stations(spark, base).select(F.col("id").alias("station_id"), "label")
    return r.join(st, "station_id", "inner")


def station_daily_water_temp(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean 15-minute water temperature at river stations, grouped by label."""
    r = _river_temperature(spark, base).where(F.col("period_name") == "15min")
    return (r.groupBy(F.col("label").alias("station"), F.to_date("date_time").alias("day"))
            .agg(round_half_away(F.avg("value"), 2).alias("avg_water_temp_c")))


def recent_river_days(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """River-wide daily water temperature for the latest ``days`` days with readings."""
    r = _river_temperature(spark, base)
    daily = (r.groupBy(F.to_date("date_time").alias("day"))
             .agg(round_half_away(F.avg("value"), 2).alias("mean_water_temp_c"),
                  round_half_away(F.max("value"), 2).alias("max_water_temp_c"),
                  F.count_distinct("station_id").alias("reporting_stations")))
    return daily.orderBy(F.col("day").desc()).limit(days)


def daily_water_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Unrounded daily mean, min and max of every water temperature reading."""
    r = tables.readings(spark, base, "TEMPERATURE").where(F.col("value").isNotNull())
    return (r.groupBy(F.to_date("date_time").alias("day"))
            .agg(F.avg("value").alias("mean_c"), F.min("value").alias("min_c"), F.max("value").alias("max_c")))


def station_water_series(spark: SparkSession, base: str) -> DataFrame:
    """Every water temperature reading of every station, ordered by station and time."""
    r = tables.readings(spark, base, "TEMPERATURE").where(F.col("station_id").isNotNull())
    return (r.select("station_id", "measure_id", "date_time", "value", "quality")
            .orderBy("station_id", "date_time", "measure_id"))


def station_parameters(spark: SparkSession, base: str) -> DataFrame:
    return (tables.readings(spark, base).groupBy("station_id", "parameter")
            .agg(F.count(F.lit(1)).alias("n_readings")))


def series_sizes(spark: SparkSession, base: str) -> DataFrame:
    st = tables.current_stations(spark, base).select(F.col("id").alias("station_id"), "label", "river_name")
    r = tables.readings(spark, base).join(st, "station_id", "inner")
    return (r.where(F.col("label").isNotNull() & F.col("river_name").isNotNull() & F.col("parameter").isNotNull())
            .groupBy("label", "river_name", "parameter").agg(F.count(F.lit(1)).alias("n_rows")))


def series_header(spark: SparkSession, base: str) -> DataFrame:
    """Per station series: river, the station's sorted parameters, unit of the earliest reading."""
    st = tables.current_stations(spark, base).select(F.col("id").alias("station_id"), "river_name")
    # The first time per unit is kept in hash tables of a few rows; the least of structs would sort all readings.
    first = tables.readings(spark, base).groupBy("station_id", "parameter", "unit_name").agg(F.min("date_time").alias("date_time"))
    earliest = F.min(F.struct(F.col("date_time"), F.col("unit_name").isNull().alias("nul"), F.col("unit_name")))
    per = first.join(st, "station_id").groupBy("station_id", "parameter", "river_name").agg(earliest.alias("e"))
    of_station = F.array_sort(F.collect_set("parameter").over(Window.partitionBy("station_id")))
    return per.select("station_id", "parameter", "river_name", of_station.alias("parameters"), F.col("e.unit_name").alias("unit_name"))


# Reference SQL (DuckDB, over views named after the stored tables).
CURRENT_STATIONS_CTE = """
valid_stations AS (
  SELECT * FROM hydro_stations
  WHERE id IS NOT NULL AND length(trim(id)) > 0 AND NOT coalesce(isnan(lat) OR isnan(long), false)
), station_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM valid_stations) WHERE rn = 1
), stations AS (
  SELECT id,
         CASE WHEN len(label) > 0 THEN array_to_string(label, ' / ') END AS label,
         CASE WHEN len(river_name) > 0 THEN array_to_string(river_name, ' / ') END AS river_name,
         lat, long, nrfa_station_id, measure_ids, types, statuses
  FROM station_rows
), river_stations AS (SELECT * FROM stations WHERE contains(lower(river_name), 'wendle'))"""

CURRENT_MEASURES_CTE = """
measures AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM hydro_measures
    WHERE id IS NOT NULL AND length(trim(id)) > 0 AND parameter IS NOT NULL AND period IS NOT NULL) WHERE rn = 1
)"""

READINGS_CTE = f"""
{CURRENT_STATIONS_CTE}, {CURRENT_MEASURES_CTE},
listing AS (SELECT m AS measure_id, min(id) AS listing_station FROM (
  SELECT id, unnest(measure_ids) AS m FROM station_rows) GROUP BY 1),
attrs AS (SELECT m.id AS measure_id, coalesce(l.listing_station, m.station_id) AS station_id,
                 m.parameter, m.period, m.period_name, m.value_type, m.unit_name
          FROM measures m LEFT JOIN listing l ON l.measure_id = m.id),
latest AS (SELECT measure_id, date_time, value, quality FROM (
             SELECT *, row_number() OVER (PARTITION BY measure_id, date_time ORDER BY fetched_at DESC) AS rn
             FROM hydro_readings WHERE CAST(date_time AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2026-01-01')
           WHERE rn = 1),
readings AS (SELECT l.measure_id, l.date_time, l.value, l.quality, a.station_id, a.parameter, a.period,
                    a.period_name, a.value_type, a.unit_name
             FROM latest l JOIN attrs a USING (measure_id))"""

LOAD_STATION_FEED_SQL = f"""
WITH {CURRENT_STATIONS_CTE}
SELECT id, label, river_name, lat, long, nrfa_station_id,
       CASE WHEN lat IS NOT NULL AND long IS NOT NULL THEN {{'lon': long, 'lat': lat}} END AS location
FROM stations
"""

STATION_TYPES_TABLE_SQL = """
SELECT DISTINCT id AS station_id, t AS type_uri FROM (SELECT id, unnest(types) AS t FROM hydro_stations)
WHERE id IS NOT NULL AND t IS NOT NULL AND t <> ''
"""

STATION_STATUSES_HISTORY_SQL = """
SELECT id AS station_id, s AS status_uri, min(fetched_at) AS first_seen
FROM (SELECT id, fetched_at, unnest(statuses) AS s FROM hydro_stations)
WHERE id IS NOT NULL AND s IS NOT NULL AND s <> '' GROUP BY 1, 2
"""

LOAD_MEASURE_FEED_SQL = f"""
WITH {CURRENT_MEASURES_CTE}
SELECT id, label, parameter, parameter_name, period, period_name, value_type, unit_name, station_id FROM measures
"""

STATIONS_ON_RIVER_SQL = f"""
WITH {CURRENT_STATIONS_CTE}
SELECT id AS station_id, label, river_name FROM river_stations
"""

STATION_DISPLAY_LABELS_SQL = f"""
WITH {CURRENT_STATIONS_CTE}
SELECT id AS station_id,
       CASE WHEN label IS NOT NULL THEN label || ' (' || coalesce(river_name, 'unknown') || ')' END AS display_label
FROM stations
"""

STATIONS_BY_STATUS_SQL = f"""
WITH {CURRENT_STATIONS_CTE}
SELECT * FROM (
  SELECT id AS station_id,
    coalesce(list_contains(types, 'http://hydro.example.org/def/core/RiverFlow'), false) AS matched_type,
    coalesce(list_has_any(statuses, ['http://hydro.example.org/def/core/statusActive',
                                     'http://hydro.example.org/def/core/statusSuspended']), false) AS matched_status
  FROM station_rows) WHERE matched_type OR matched_status
"""

MEASURES_PER_STATION_SQL = f"""
WITH {CURRENT_STATIONS_CTE}, {CURRENT_MEASURES_CTE}
SELECT s.id AS station_id, s.label, s.river_name,
       CAST((SELECT count(*) FROM measures m WHERE m.station_id = s.id) AS BIGINT) AS num_measures
FROM river_stations s
"""

PARAMETER_INVENTORY_SQL = f"""
WITH {CURRENT_STATIONS_CTE}, {CURRENT_MEASURES_CTE}
SELECT parameter, period_name, value_type, unit_name, CAST(count(*) AS BIGINT) AS num_measures,
       CAST(count(DISTINCT station_id) AS BIGINT) AS num_stations
FROM measures WHERE station_id IN (SELECT id FROM river_stations) GROUP BY ALL
"""

READINGS_BACKFILL_SQL = f"""
WITH {READINGS_CTE}
SELECT * FROM readings
"""

MEASURE_COVERAGE_SQL = f"""
WITH {READINGS_CTE}
SELECT measure_id, CAST(min(date_time) AS DATE) AS first_date, CAST(max(date_time) AS DATE) AS last_date,
       CAST(count(*) AS BIGINT) AS n_readings
FROM readings GROUP BY 1
"""

MISSING_READING_RANGES_SQL = f"""
WITH {READINGS_CTE},
cov AS (SELECT measure_id, CAST(min(date_time) AS DATE) AS lo, CAST(max(date_time) AS DATE) AS hi
        FROM readings GROUP BY 1),
m AS (SELECT measures.id AS measure_id, cov.lo, cov.hi FROM measures LEFT JOIN cov ON cov.measure_id = measures.id)
SELECT measure_id, DATE '2021-01-01' AS range_start, DATE '2026-01-01' AS range_end FROM m WHERE lo IS NULL
UNION ALL
SELECT measure_id, DATE '2021-01-01', least(CAST(lo + INTERVAL 7 DAY AS DATE), DATE '2026-01-01')
FROM m WHERE lo IS NOT NULL AND DATE '2021-01-01' < lo
UNION ALL
SELECT measure_id, greatest(CAST(hi - INTERVAL 7 DAY AS DATE), DATE '2021-01-01'), DATE '2026-01-01'
FROM m WHERE hi IS NOT NULL AND DATE '2026-01-01' > hi
"""

MEASURE_READINGS_REPORT_SQL = f"""
WITH {READINGS_CTE},
corr AS (SELECT measure_id, count(*) FILTER (WHERE nf > 1) AS n_corrected FROM (
           SELECT measure_id, date_time, count(DISTINCT fetched_at) AS nf FROM hydro_readings
           WHERE CAST(date_time AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2026-01-01' GROUP BY 1, 2)
         GROUP BY 1)
SELECT m.id AS measure_id,
       CAST((SELECT count(*) FROM readings r WHERE r.measure_id = m.id) AS BIGINT) AS rows_loaded,
       CAST(coalesce((SELECT n_corrected FROM corr c WHERE c.measure_id = m.id), 0) AS BIGINT) AS n_corrected
FROM measures m
"""

SERIES_TIMESTAMP_PLAUSIBILITY_SQL = """
SELECT measure_id, count(*) FILTER (WHERE year(date_time) NOT BETWEEN 1990 AND 2030) = 0 AS plausible,
       CAST(count(*) FILTER (WHERE year(date_time) NOT BETWEEN 1990 AND 2030) AS BIGINT) AS bad_rows,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM hydro_readings GROUP BY 1
"""

STATION_DAILY_WATER_TEMP_SQL = f"""
WITH {READINGS_CTE}
SELECT s.label AS station, CAST(r.date_time AS DATE) AS day, CAST(round(CAST(avg(r.value) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_water_temp_c
FROM readings r JOIN river_stations s ON s.id = r.station_id
WHERE r.parameter = 'TEMPERATURE' AND r.period_name = '15min' GROUP BY 1, 2
"""

RECENT_RIVER_DAYS_SQL = f"""
WITH {READINGS_CTE}
SELECT CAST(r.date_time AS DATE) AS day, CAST(round(CAST(avg(r.value) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_water_temp_c,
       CAST(round(CAST(max(r.value) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_water_temp_c, CAST(count(DISTINCT r.station_id) AS BIGINT) AS reporting_stations
FROM readings r JOIN river_stations s ON s.id = r.station_id
WHERE r.parameter = 'TEMPERATURE' GROUP BY 1 ORDER BY day DESC LIMIT 30
"""

DAILY_WATER_ENVELOPE_SQL = f"""
WITH {READINGS_CTE}
SELECT CAST(date_time AS DATE) AS day, avg(value) AS mean_c, min(value) AS min_c, max(value) AS max_c
FROM readings WHERE parameter = 'TEMPERATURE' AND value IS NOT NULL GROUP BY 1
"""

STATION_WATER_SERIES_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, measure_id, date_time, value, quality FROM readings
WHERE parameter = 'TEMPERATURE' AND station_id IS NOT NULL
"""

STATION_PARAMETERS_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, parameter, CAST(count(*) AS BIGINT) AS n_readings FROM readings GROUP BY 1, 2
"""

SERIES_SIZES_SQL = f"""
WITH {READINGS_CTE}
SELECT s.label, s.river_name, r.parameter, CAST(count(*) AS BIGINT) AS n_rows
FROM readings r JOIN stations s ON s.id = r.station_id
WHERE s.label IS NOT NULL AND s.river_name IS NOT NULL AND r.parameter IS NOT NULL GROUP BY 1, 2, 3
"""

SERIES_HEADER_SQL = f"""
WITH {READINGS_CTE},
j AS (SELECT r.*, s.river_name FROM readings r JOIN stations s ON s.id = r.station_id),
per AS (SELECT station_id, parameter, river_name, unit_name FROM (
          SELECT *, row_number() OVER (PARTITION BY station_id, parameter
                                       ORDER BY date_time, unit_name IS NULL, unit_name) AS rn FROM j)
        WHERE rn = 1),
params AS (SELECT station_id, list_sort(list(DISTINCT parameter)) AS parameters FROM j GROUP BY 1)
SELECT per.station_id, per.parameter, per.river_name, params.parameters, per.unit_name
FROM per JOIN params USING (station_id)
"""

READING_GAPS_SQL = f"""
WITH {READINGS_CTE},
follow AS (SELECT measure_id, period, date_time AS gap_start, lead(date_time) OVER (PARTITION BY measure_id ORDER BY date_time) AS gap_end
           FROM readings WHERE period > 0)
SELECT measure_id, gap_start, gap_end,
       CAST(ceil((epoch_us(gap_end) - epoch_us(gap_start)) / (period * 1e6)) AS BIGINT) - 1 AS missing_readings
FROM follow WHERE gap_end > gap_start + to_seconds(period)
"""

RIVER_WARMING_TREND_SQL = f"""
WITH {READINGS_CTE},
daily AS (SELECT station_id, CAST(date_time AS DATE) AS day, avg(value) AS v FROM readings
          WHERE parameter = 'TEMPERATURE' AND station_id IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2),
m AS (SELECT station_id, year(day) AS y, month(day) AS m, avg(v) AS v FROM daily GROUP BY 1, 2, 3),
span AS (SELECT station_id, CAST(min(y) AS INTEGER) AS first_year, CAST(max(y) AS INTEGER) AS last_year FROM m GROUP BY 1)
SELECT station_id, median((b.v - a.v) / (b.y - a.y)) AS trend_c_per_year, count(*) AS n_pairs, any_value(first_year) AS first_year, any_value(last_year) AS last_year
FROM m a JOIN m b USING (station_id, m) JOIN span USING (station_id) WHERE b.y > a.y GROUP BY 1
"""

RIVER_FLOW_STATUS_SQL = f"""
WITH {READINGS_CTE},
daily AS (SELECT station_id, CAST(date_time AS DATE) AS day, avg(value) AS f FROM readings
          WHERE parameter = 'FLOW' AND station_id IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2),
s AS (SELECT station_id, count(*) AS n_days, max(day) AS last_day, arg_max(f, day) AS last_flow, quantile_cont(f, 0.05) AS q95,
             quantile_cont(f, 0.5) AS q50, quantile_cont(f, 0.9) AS q10 FROM daily GROUP BY 1)
SELECT s.*, (SELECT count(*) FROM daily d WHERE d.station_id = s.station_id AND d.f > s.last_flow + 1e-9 * abs(s.last_flow)) / n_days AS days_above_share FROM s
"""

REFERENCE_SQL = {
    "reading_gaps": READING_GAPS_SQL,
    "river_warming_trend": RIVER_WARMING_TREND_SQL,
    "river_flow_status": RIVER_FLOW_STATUS_SQL,
    "series_header": SERIES_HEADER_SQL,
    "load_station_feed": LOAD_STATION_FEED_SQL,
    "station_types_table": STATION_TYPES_TABLE_SQL,
    "station_statuses_history": STATION_STATUSES_HISTORY_SQL,
    "load_measure_feed": LOAD_MEASURE_FEED_SQL,
    "stations_on_river": STATIONS_ON_RIVER_SQL,
    "station_display_labels": STATION_DISPLAY_LABELS_SQL,
    "stations_by_status": STATIONS_BY_STATUS_SQL,
    "measures_per_station": MEASURES_PER_STATION_SQL,
    "parameter_inventory": PARAMETER_INVENTORY_SQL,
    "readings_backfill": READINGS_BACKFILL_SQL,
    "measure_coverage": MEASURE_COVERAGE_SQL,
    "missing_reading_ranges": MISSING_READING_RANGES_SQL,
    "measure_readings_report": MEASURE_READINGS_REPORT_SQL,
    "series_timestamp_plausibility": SERIES_TIMESTAMP_PLAUSIBILITY_SQL,
    "station_daily_water_temp": STATION_DAILY_WATER_TEMP_SQL,
    "recent_river_days": RECENT_RIVER_DAYS_SQL,
    "daily_water_envelope": DAILY_WATER_ENVELOPE_SQL,
    "station_water_series": STATION_WATER_SERIES_SQL,
    "station_parameters": STATION_PARAMETERS_SQL,
    "series_sizes": SERIES_SIZES_SQL,
}
