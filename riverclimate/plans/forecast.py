"""Water temperature model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.operators import forecast
from riverclimate.plans import spatial, tables
from riverclimate.plans.hydrology import READINGS_CTE as _READINGS_CTE
from riverclimate.plans.spatial import NEAREST_MET_SITE_SQL as _NEAREST_SQL


def _water_daily(spark: SparkSession, base: str) -> DataFrame:
    r = tables.readings(spark, base, "TEMPERATURE").where(
        F.col("station_id").isNotNull() & F.col("value").isNotNull())
    return r.groupBy("station_id", F.to_date("date_time").alias("day")).agg(F.avg("value").alias("water_temp_c"))


def _air_daily(spark: SparkSession, base: str) -> DataFrame:
    obs = tables.air_observations(spark, base).where(F.col("t").isNotNull())
    air = obs.groupBy("site_id", F.to_date("validity_time").alias("day")).agg(F.avg("t").alias("air_temp_c"))
    rain = (tables.rain_hours(spark, base)
            .groupBy("site_id", F.to_date("validity_time").alias("day"))
            .agg(F.sum("rainfall_mm_1h").alias("rain")))
    return air.join(rain, ["site_id", "day"], "left").select(
        "site_id", "day", "air_temp_c", F.coalesce("rain", F.lit(0.0)).alias("precip_mm"))


def water_model_training_table(spark: SparkSession, base: str) -> DataFrame:
    """Per station and day: observed water mean with the nearest site's air and rain."""
    return forecast.training_table(_water_daily(spark, base), spatial.nearest_met_site(spark, base),
                                   _air_daily(spark, base))


def station_air_water_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Per station: daily water against the nearest site's air on the days both exist."""
    near = spatial.nearest_met_site(spark, base)
    train = forecast.training_table(_water_daily(spark, base), near, _air_daily(spark, base))
    return forecast.air_water_comparison(train, near)


def water_temperature_forecast(spark: SparkSession, base: str, horizon: int = 7) -> DataFrame:
    return forecast.forecast(water_model_training_table(spark, base), horizon)


def walk_forward_backtest(spark: SparkSession, base: str, horizon: int = 7) -> DataFrame:
    return forecast.walk_forward(water_model_training_table(spark, base), horizon)


def walk_forward_accuracy(spark: SparkSession, base: str, horizon: int = 7) -> DataFrame:
    """Held-out accuracy of the walk-forward forecasts per station."""
    return forecast.accuracy(walk_forward_backtest(spark, base, horizon))


def water_species_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Station-days of daily mean water temperature in each species' stress band or above its lethal limit."""
    from riverclimate.operators.climate import species_water_exposure

    return species_water_exposure(_water_daily(spark, base), read_table(spark, base, "fish_species"))


def thermal_stress_events(spark: SparkSession, base: str) -> DataFrame:
    """Spells of consecutive days on which a station's water reached a species' stress limit.

    A day counts by its highest reading. Days of a spell share the difference
    between the day and its rank, as ranks grow by one each day.
    """
    r = tables.readings(spark, base, "TEMPERATURE").where(F.col("station_id").isNotNull() & ~F.isnan("value"))
    daily = r.groupBy("station_id", F.to_date("date_time").alias("day")).agg(F.max("value").alias("t_max"))
    species = read_table(spark, base, "fish_species").select("species_rank", "common_name", "stress_temp_max_c", "lethal_temp_max_c")
    hot = daily.join(species, F.col("t_max") >= F.col("stress_temp_max_c"))
    rank = F.row_number().over(Window.partitionBy("station_id", "species_rank").orderBy("day"))
    return (hot.withColumn("spell", F.date_sub("day", rank))
            .groupBy("station_id", "species_rank", "common_name", "lethal_temp_max_c", "spell")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).cast("int").alias("n_days"),
                 F.max("t_max").alias("peak_c"))
            .select("station_id", "species_rank", "common_name", "start_day", "end_day", "n_days", "peak_c",
                    (F.col("peak_c") >= F.col("lethal_temp_max_c")).alias("lethal")))


def station_water_heat_days(spark: SparkSession, base: str) -> DataFrame:
    """Per station and species: days whose highest water temperature reading reaches its limits."""
    from riverclimate.operators.climate import species_heat_days

    r = tables.readings(spark, base, "TEMPERATURE").where(
        F.col("station_id").isNotNull() & F.col("value").isNotNull())
    daily = r.groupBy("station_id", F.to_date("date_time").alias("day")).agg(F.max("value").alias("t_max"))
    return species_heat_days(daily, read_table(spark, base, "fish_species"), "station_id")


# Reference SQL (DuckDB).  The models use DuckDB's own regression
# aggregates (as window functions for the walk-forward form), independent of
# the running sums the jobs use.

WATER_MODEL_TRAINING_TABLE_SQL = f"""
WITH {_READINGS_CTE},
water AS (SELECT station_id, CAST(date_time AS DATE) AS day, avg(value) AS water_temp_c FROM readings
          WHERE parameter = 'TEMPERATURE' AND station_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
nearest AS ({_NEAREST_SQL}),
obs AS (SELECT site_id, validity_time,
               any_value(CASE WHEN isnan(screen_temperature_c) THEN NULL ELSE screen_temperature_c END) AS t
        FROM site_temperature GROUP BY 1, 2),
air AS (SELECT site_id, CAST(validity_time AS DATE) AS day, avg(t) AS air_temp_c FROM obs
        WHERE t IS NOT NULL GROUP BY 1, 2),
rainh AS (SELECT site_id, validity_time,
                 any_value(CASE WHEN isnan(rainfall_mm_1h) THEN NULL ELSE rainfall_mm_1h END) AS r
          FROM site_precipitation GROUP BY 1, 2),
rain AS (SELECT site_id, CAST(validity_time AS DATE) AS day, sum(r) AS rain FROM rainh GROUP BY 1, 2)
SELECT w.station_id, w.day, n.site_id, w.water_temp_c, a.air_temp_c, coalesce(rn.rain, 0.0) AS precip_mm
FROM water w JOIN nearest n ON n.station_id = w.station_id AND n.site_id IS NOT NULL
JOIN air a ON a.site_id = n.site_id AND a.day = w.day
LEFT JOIN rain rn ON rn.site_id = n.site_id AND rn.day = w.day
"""

_LAGGED_SQL = f"""
WITH t AS ({WATER_MODEL_TRAINING_TABLE_SQL})
SELECT t.*, l.air_temp_c AS air_lag2_c FROM t LEFT JOIN t l
  ON l.station_id = t.station_id AND l.day = t.day - INTERVAL 2 DAY
"""

STATION_AIR_WATER_COMPARISON_SQL = f"""
WITH t AS ({WATER_MODEL_TRAINING_TABLE_SQL}),
n AS ({_NEAREST_SQL})
SELECT t.station_id, n.site_id, n.site_name, n.dist_m, CAST(count(*) AS BIGINT) AS days_compared,
       avg(water_temp_c) AS mean_water_temp_c, avg(air_temp_c) AS mean_air_temp_c,
       avg(water_temp_c - air_temp_c) AS mean_water_minus_air_c,
       CASE WHEN count(*) >= 2 AND var_pop(water_temp_c) > 1e-12 * (1 + avg(water_temp_c) ^ 2)
                 AND var_pop(air_temp_c) > 1e-12 * (1 + avg(air_temp_c) ^ 2)
            THEN corr(water_temp_c, air_temp_c) END AS air_water_corr
FROM t JOIN n ON n.station_id = t.station_id
GROUP BY t.station_id, n.site_id, n.site_name, n.dist_m
"""

WATER_TEMPERATURE_FORECAST_SQL = f"""
WITH t AS ({_LAGGED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day DESC) AS from_end FROM t),
m AS (SELECT station_id,
             CASE WHEN count(*) >= 2 AND var_pop(air_lag2_c) > 1e-12 * (1 + avg(air_lag2_c) ^ 2)
                  THEN regr_intercept(water_temp_c, air_lag2_c) END AS a,
             CASE WHEN count(*) >= 2 AND var_pop(air_lag2_c) > 1e-12 * (1 + avg(air_lag2_c) ^ 2)
                  THEN regr_slope(water_temp_c, air_lag2_c) END AS b
      FROM r WHERE from_end > 7 AND air_lag2_c IS NOT NULL GROUP BY 1)
SELECT r.station_id, r.day, m.a + m.b * r.air_lag2_c AS forecast_water_temp_c, m.a, m.b
FROM r LEFT JOIN m USING (station_id) WHERE r.from_end <= 7 AND r.air_lag2_c IS NOT NULL
"""

WALK_FORWARD_BACKTEST_SQL = f"""
WITH t AS ({_LAGGED_SQL}),
f AS (SELECT station_id, day, water_temp_c, air_lag2_c,
             count(air_lag2_c) OVER w AS n,
             var_pop(air_lag2_c) OVER w AS vx, avg(air_lag2_c) OVER w AS mx,
             regr_slope(CASE WHEN air_lag2_c IS NOT NULL THEN water_temp_c END, air_lag2_c) OVER w AS b,
             regr_intercept(CASE WHEN air_lag2_c IS NOT NULL THEN water_temp_c END, air_lag2_c) OVER w AS a
      FROM t WINDOW w AS (PARTITION BY station_id ORDER BY day
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 7 DAY PRECEDING))
SELECT station_id, day, water_temp_c AS actual_c,
       CASE WHEN n >= 2 AND vx > 1e-12 * (1 + mx * mx) THEN a + b * air_lag2_c END AS forecast_c
FROM f WHERE air_lag2_c IS NOT NULL
"""

THERMAL_STRESS_EVENTS_SQL = f"""
WITH {_READINGS_CTE},
daily AS (SELECT station_id, CAST(date_time AS DATE) AS day, max(value) AS t_max FROM readings
          WHERE parameter = 'TEMPERATURE' AND station_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2),
hot AS (SELECT station_id, species_rank, common_name, lethal_temp_max_c, day, t_max,
               lag(day) OVER (PARTITION BY station_id, species_rank ORDER BY day) AS before
        FROM daily JOIN fish_species ON t_max >= stress_temp_max_c),
numbered AS (SELECT *, sum(CASE WHEN before = day - 1 THEN 0 ELSE 1 END)
                       OVER (PARTITION BY station_id, species_rank ORDER BY day) AS spell FROM hot)
SELECT station_id, species_rank, common_name, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS n_days,
       max(t_max) AS peak_c, max(t_max) >= any_value(lethal_temp_max_c) AS lethal
FROM numbered GROUP BY station_id, species_rank, common_name, spell
"""

REFERENCE_SQL = {"thermal_stress_events": THERMAL_STRESS_EVENTS_SQL, 
    "water_model_training_table": WATER_MODEL_TRAINING_TABLE_SQL,
    "water_temperature_forecast": WATER_TEMPERATURE_FORECAST_SQL,
    "walk_forward_backtest": WALK_FORWARD_BACKTEST_SQL,
    "station_air_water_comparison": STATION_AIR_WATER_COMPARISON_SQL,
}

WALK_FORWARD_ACCURACY_SQL = f"""
WITH b AS ({WALK_FORWARD_BACKTEST_SQL})
SELECT station_id, CAST(count(*) AS BIGINT) AS n_forecasts, avg(abs(forecast_c - actual_c)) AS mae_c,
       avg(forecast_c - actual_c) AS bias_c, sqrt(avg((forecast_c - actual_c) ^ 2)) AS rmse_c
FROM b WHERE forecast_c IS NOT NULL GROUP BY 1
"""

WATER_SPECIES_EXPOSURE_SQL = f"""
WITH {_READINGS_CTE},
water AS (SELECT station_id, CAST(date_time AS DATE) AS day, avg(value) AS t FROM readings
          WHERE parameter = 'TEMPERATURE' AND station_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2)
SELECT s.common_name, s.stress_temp_max_c, s.lethal_temp_max_c,
       CAST((SELECT count(*) FROM water w WHERE w.t >= s.stress_temp_max_c AND w.t < s.lethal_temp_max_c) AS BIGINT)
         AS stress_station_days,
       CAST((SELECT count(*) FROM water w WHERE w.t >= s.lethal_temp_max_c) AS BIGINT) AS lethal_station_days
FROM fish_species s
"""

STATION_WATER_HEAT_DAYS_SQL = f"""
WITH {_READINGS_CTE},
d AS (SELECT station_id, CAST(date_time AS DATE) AS day, max(value) AS t_max FROM readings
      WHERE parameter = 'TEMPERATURE' AND station_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
o AS (SELECT station_id, CAST(count(*) AS BIGINT) AS days_observed,
             CAST(round(CAST(max(t_max) AS DECIMAL(38,10)), 1) AS DOUBLE) AS hottest_day_max_c FROM d GROUP BY 1)
SELECT d.station_id, s.common_name, s.stress_temp_max_c, s.lethal_temp_max_c, o.days_observed,
       CAST(count(*) FILTER (WHERE d.t_max >= s.stress_temp_max_c) AS BIGINT) AS stress_days,
       CAST(count(*) FILTER (WHERE d.t_max >= s.lethal_temp_max_c) AS BIGINT) AS lethal_days,
       o.hottest_day_max_c
FROM d JOIN fish_species s ON d.t_max >= least(s.stress_temp_max_c, s.lethal_temp_max_c)
JOIN o ON o.station_id = d.station_id
GROUP BY d.station_id, s.common_name, s.stress_temp_max_c, s.lethal_temp_max_c, o.days_observed, o.hottest_day_max_c
"""

REFERENCE_SQL["walk_forward_accuracy"] = WALK_FORWARD_ACCURACY_SQL
REFERENCE_SQL["station_water_heat_days"] = STATION_WATER_HEAT_DAYS_SQL
REFERENCE_SQL["water_species_exposure"] = WATER_SPECIES_EXPOSURE_SQL


def thermal_stress_warnings(spark: SparkSession, base: str) -> DataFrame:
    """For each station with a forecast and each species: the forecast peak, the limit it reaches and the first stressful day.

    Forecasts are gathered by station, so the ten species meet one row of each.
    """
    days = (water_temperature_forecast(spark, base).where(F.col("forecast_water_temp_c").isNotNull()).groupBy("station_id")
            .agg(F.max("forecast_water_temp_c").alias("peak_forecast_c"), F.collect_list(F.struct("day", "forecast_water_temp_c")).alias("days")))
    species = read_table(spark, base, "fish_species").select("species_rank", "common_name", "stress_temp_max_c", "lethal_temp_max_c")
    stressful = F.filter("days", lambda d: d["forecast_water_temp_c"] >= F.col("stress_temp_max_c"))
    return days.crossJoin(species).select(
        "station_id", "species_rank", "common_name", "peak_forecast_c",
        F.when(F.col("peak_forecast_c") >= F.col("lethal_temp_max_c"), "lethal").when(F.col("peak_forecast_c") >= F.col("stress_temp_max_c"), "stress")
        .otherwise("none").alias("warning"), F.array_min(F.transform(stressful, lambda d: d["day"])).alias("first_stress_day"))


THERMAL_STRESS_WARNINGS_SQL = f"""
WITH f AS (SELECT * FROM ({WATER_TEMPERATURE_FORECAST_SQL}) WHERE forecast_water_temp_c IS NOT NULL)
SELECT station_id, species_rank, common_name, max(forecast_water_temp_c) AS peak_forecast_c,
       CASE WHEN max(forecast_water_temp_c) >= any_value(lethal_temp_max_c) THEN 'lethal' WHEN max(forecast_water_temp_c) >= any_value(stress_temp_max_c) THEN 'stress'
            ELSE 'none' END AS warning, min(day) FILTER (WHERE forecast_water_temp_c >= stress_temp_max_c) AS first_stress_day
FROM f CROSS JOIN fish_species GROUP BY 1, 2, 3
"""
REFERENCE_SQL["thermal_stress_warnings"] = THERMAL_STRESS_WARNINGS_SQL


def warning_track_record(spark: SparkSession, base: str) -> DataFrame:
    """How often week-ahead heat warnings came true, were missed or were false alarms."""
    return forecast.warning_record(walk_forward_backtest(spark, base), read_table(spark, base, "fish_species"))


WARNING_TRACK_RECORD_SQL = f"""
WITH b AS MATERIALIZED (SELECT * FROM ({WALK_FORWARD_BACKTEST_SQL}) WHERE NOT isnan(forecast_c) AND NOT isnan(actual_c)),
l AS (SELECT species_rank, 'stress' AS level, common_name, stress_temp_max_c AS t FROM fish_species
      UNION ALL SELECT species_rank, 'lethal', common_name, lethal_temp_max_c FROM fish_species)
SELECT species_rank, level, common_name, count(*) FILTER (WHERE forecast_c >= t AND actual_c >= t) AS hits,
       count(*) FILTER (WHERE forecast_c < t AND actual_c >= t) AS misses, count(*) FILTER (WHERE forecast_c >= t AND actual_c < t) AS false_alarms,
       count(*) FILTER (WHERE forecast_c < t AND actual_c < t) AS quiet
FROM l LEFT JOIN b ON true GROUP BY ALL
"""
REFERENCE_SQL["warning_track_record"] = WARNING_TRACK_RECORD_SQL
