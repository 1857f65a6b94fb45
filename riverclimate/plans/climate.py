"""Weather jobs: air temperature trends, summer heat, envelopes and species exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.operators import climate
from riverclimate.plans import tables

SUMMER_START, SUMMER_END = "2024-06-01", "2024-08-31"
AS_OF, TRAILING_DAYS = "2026-01-01T00:00:00", 90


def species_heat_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Site-hours each fish species spent in its stress band and above its lethal limit."""
    return climate.species_exposure(tables.air_observations(spark, base), read_table(spark, base, "fish_species"))


def summer_exceedance(spark: SparkSession, base: str) -> DataFrame:
    """Per year, summer site-hours at or above 26, 30 and 33 degrees C."""
    return climate.summer_exceedance(tables.air_observations(spark, base))


def exceedance_long_form(spark: SparkSession, base: str) -> DataFrame:
    """Summer exceedance as (year, threshold label, hours)."""
    return climate.exceedance_long(summer_exceedance(spark, base))


def annual_air_trend(spark: SparkSession, base: str) -> DataFrame:
    """Annual mean and maximum air temperature and observation count."""
    return climate.annual_trend(tables.air_observations(spark, base))


def hourly_air_envelope(spark: SparkSession, base: str, start: str = SUMMER_START,
                        end: str = SUMMER_END) -> DataFrame:
    """Mean, min and max air temperature across sites for each hour of a range."""
    obs = climate.in_range(tables.air_observations(spark, base), start, end)
    return climate.hourly_envelope(obs)


def daily_air_envelope(spark: SparkSession, base: str, start: str | None = SUMMER_START,
                       end: str | None = SUMMER_END) -> DataFrame:
    """Daily mean, min and max over all site-hours of each day in a range."""
    obs = climate.in_range(tables.air_observations(spark, base), start, end)
    return climate.daily_envelope(obs)


def rolling_30_row_air_mean(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 30-row mean of the daily air mean over the summer range."""
    return climate.rolling_row_mean(daily_air_envelope(spark, base), 30)


def observation_coverage(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the air temperature observations."""
    return climate.coverage_summary(tables.air_observations(spark, base))


def site_air_series_range(spark: SparkSession, base: str, start: str | None = "2020-01-01",
                          end: str | None = "2020-12-31") -> DataFrame:
    """Each site's air temperature series within optional inclusive bounds."""
    obs = climate.in_range(tables.air_observations(spark, base), start, end)
    return obs.select("site_id", "validity_time", F.col("t").alias("screen_temperature_c"))


def site_climate_join(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """Hourly temperature with rainfall per site over a trailing period."""
    return climate.site_climate(tables.air_observations(spark, base), tables.rain_hours(spark, base), as_of, days)


def site_daily_climate(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """Daily mean temperature and rainfall per site, empty days kept."""
    return climate.site_daily(site_climate_join(spark, base, as_of, days))


# Reference SQL (DuckDB, over views named after the stored tables): an
# independent statement of each job's result, used by the tests.
AIR_OBSERVATIONS_CTE = """
obs AS (
  SELECT site_id, validity_time,
         any_value(CASE WHEN isnan(screen_temperature_c) THEN NULL ELSE screen_temperature_c END) AS t
  FROM site_temperature GROUP BY site_id, validity_time
), v AS (SELECT * FROM obs WHERE t IS NOT NULL)"""

SPECIES_HEAT_EXPOSURE_SQL = f"""
WITH {AIR_OBSERVATIONS_CTE}
SELECT s.common_name, s.stress_temp_max_c, s.lethal_temp_max_c,
  CAST((SELECT count(*) FROM v WHERE v.t >= s.stress_temp_max_c AND v.t < s.lethal_temp_max_c) AS BIGINT)
    AS stress_site_hours,
  CAST((SELECT count(*) FROM v WHERE v.t >= s.lethal_temp_max_c) AS BIGINT) AS lethal_site_hours,
  (SELECT CAST(round(CAST(max(t) AS DECIMAL(38,10)), 1) AS DOUBLE) FROM v) AS max_observed_air_c
FROM fish_species s WHERE EXISTS (SELECT 1 FROM v)
"""

SUMMER_EXCEEDANCE_SQL = f"""
WITH {AIR_OBSERVATIONS_CTE}
SELECT CAST(year(validity_time) AS INTEGER) AS yr,
  CAST(count(*) FILTER (WHERE t >= 26) AS BIGINT) AS hours_above_26c,
  CAST(count(*) FILTER (WHERE t >= 30) AS BIGINT) AS hours_above_30c,
  CAST(count(*) FILTER (WHERE t >= 33) AS BIGINT) AS hours_above_33c
FROM obs WHERE month(validity_time) BETWEEN 5 AND 9 GROUP BY 1
"""

EXCEEDANCE_LONG_FORM_SQL = f"""
WITH e AS ({SUMMER_EXCEEDANCE_SQL})
SELECT yr, '≥26°C' AS threshold, hours_above_26c AS hours FROM e
UNION ALL SELECT yr, '≥30°C', hours_above_30c FROM e
UNION ALL SELECT yr, '≥33°C', hours_above_33c FROM e
"""

ANNUAL_AIR_TREND_SQL = f"""
WITH {AIR_OBSERVATIONS_CTE}
SELECT CAST(year(validity_time) AS INTEGER) AS yr, CAST(round(CAST(avg(t) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_annual_air_temp_c,
  CAST(round(CAST(max(t) AS DECIMAL(38,10)), 1) AS DOUBLE) AS max_air_temp_c, CAST(count(*) AS BIGINT) AS obs_count
FROM v GROUP BY 1
"""

HOURLY_AIR_ENVELOPE_SQL = f"""
WITH {AIR_OBSERVATIONS_CTE}
SELECT validity_time, avg(t) AS mean_c, min(t) AS min_c, max(t) AS max_c, CAST(count(*) AS BIGINT) AS n_sites
FROM v WHERE validity_time >= TIMESTAMP '2024-06-01 00:00:00' AND validity_time <= TIMESTAMP '2024-08-31 00:00:00'
GROUP BY 1
"""

DAILY_AIR_ENVELOPE_SQL = f"""
WITH {AIR_OBSERVATIONS_CTE}
SELECT CAST(validity_time AS DATE) AS day, avg(t) AS mean_c, min(t) AS min_c, max(t) AS max_c
FROM v WHERE validity_time >= TIMESTAMP '2024-06-01 00:00:00' AND validity_time <= TIMESTAMP '2024-08-31 00:00:00'
GROUP BY 1
"""

ROLLING_30_ROW_AIR_MEAN_SQL = f"""
WITH d AS ({DAILY_AIR_ENVELOPE_SQL})
SELECT day, mean_c,
  CASE WHEN count(mean_c) OVER w = 30 THEN avg(mean_c) OVER w END AS rolling_mean_30
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

OBSERVATION_COVERAGE_SQL = f"""
WITH {AIR_OBSERVATIONS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT site_id) AS BIGINT) AS n_sites,
  min(validity_time) AS first_time, max(validity_time) AS last_time,
  CAST(round(CAST(avg(t) AS DECIMAL(38,10)), 1) AS DOUBLE) AS mean_c, CAST(round(CAST(max(t) AS DECIMAL(38,10)), 1) AS DOUBLE) AS max_c
FROM v
"""

SITE_AIR_SERIES_RANGE_SQL = f"""
WITH {AIR_OBSERVATIONS_CTE}
SELECT site_id, validity_time, t AS screen_temperature_c FROM obs
WHERE validity_time >= TIMESTAMP '2020-01-01 00:00:00' AND validity_time <= TIMESTAMP '2020-12-31 00:00:00'
"""

SITE_CLIMATE_JOIN_SQL = f"""
WITH {AIR_OBSERVATIONS_CTE},
rain AS (
  SELECT site_id, validity_time,
         any_value(CASE WHEN isnan(rainfall_mm_1h) THEN NULL ELSE rainfall_mm_1h END) AS rainfall_mm_1h
  FROM site_precipitation GROUP BY site_id, validity_time)
SELECT o.site_id, o.validity_time, o.t AS screen_temperature_c, r.rainfall_mm_1h
FROM obs o JOIN rain r USING (site_id, validity_time)
WHERE o.validity_time >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 90 DAY
"""

SITE_DAILY_CLIMATE_SQL = f"""
WITH j AS ({SITE_CLIMATE_JOIN_SQL}),
d AS (SELECT site_id, CAST(validity_time AS DATE) AS day, avg(screen_temperature_c) AS mean_temp_c,
             sum(rainfall_mm_1h) AS rain FROM j GROUP BY 1, 2),
span AS (SELECT site_id, min(day) AS d0, max(day) AS d1 FROM d GROUP BY 1),
cal AS (SELECT site_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT c.site_id, c.day, d.mean_temp_c, coalesce(d.rain, 0.0) AS rainfall_mm
FROM cal c LEFT JOIN d USING (site_id, day)
"""

REFERENCE_SQL = {
    "species_heat_exposure": SPECIES_HEAT_EXPOSURE_SQL,
    "summer_exceedance": SUMMER_EXCEEDANCE_SQL,
    "exceedance_long_form": EXCEEDANCE_LONG_FORM_SQL,
    "annual_air_trend": ANNUAL_AIR_TREND_SQL,
    "hourly_air_envelope": HOURLY_AIR_ENVELOPE_SQL,
    "daily_air_envelope": DAILY_AIR_ENVELOPE_SQL,
    "rolling_30_row_air_mean": ROLLING_30_ROW_AIR_MEAN_SQL,
    "observation_coverage": OBSERVATION_COVERAGE_SQL,
    "site_air_series_range": SITE_AIR_SERIES_RANGE_SQL,
    "site_climate_join": SITE_CLIMATE_JOIN_SQL,
    "site_daily_climate": SITE_DAILY_CLIMATE_SQL,
}
