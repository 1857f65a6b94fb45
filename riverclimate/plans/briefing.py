"""The duty officer's briefing: one line per river station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.plans import forecast, spatial, tables


def _names(wanted: Column) -> Column:
    """Names of the species for which ``wanted`` holds, in the order of their rank."""
    return F.transform(F.array_sort(F.collect_list(F.when(wanted, F.struct("species_rank", "common_name")))), lambda s: s["common_name"])


def _listed(names: Column) -> Column:
    return F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise("no species")


def station_briefing(spark: SparkSession, base: str) -> DataFrame:
    """Newest water temperature, next week's peak, species at risk and a week of rain upstream, per station with a temperature."""
    last = (tables.readings(spark, base, "TEMPERATURE").where("station_id is not null and value is not null and not isnan(value)")
            .groupBy("station_id").agg(F.max(F.struct("date_time", "value")).alias("last"))
            .select("station_id", F.col("last.date_time").alias("last_reading_at"), F.col("last.value").alias("water_temp_c")))
    species = read_table(spark, base, "fish_species").select("species_rank", "common_name", "stress_temp_max_c")
    stressed = last.join(species, F.col("stress_temp_max_c") <= F.col("water_temp_c")).groupBy("station_id").agg(_names(F.lit(True)).alias("stressed"))
    ahead = (forecast.thermal_stress_warnings(spark, base).groupBy("station_id")
             .agg(F.max("peak_forecast_c").alias("peak_forecast_c"), _names(F.col("warning") != "none").alias("at_risk_next_week")))
    gauges = spatial.station_catchment_match(spark, base).select("station_id", "nrfa_station_id")
    week = (last.join(gauges, "station_id")
            .select("station_id", "nrfa_station_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("ago"), F.to_date("last_reading_at").alias("day"))
            .withColumn("day", F.expr("date_sub(day, ago)")))
    rain = spatial.catchment_daily_rainfall(spark, base, gauges, week.select("day").distinct())
    fallen = week.join(rain, ["nrfa_station_id", "day"]).groupBy("station_id").agg(F.sum("mm").alias("rain_7d_mm"))
    stations = tables.current_stations(spark, base).select(F.col("id").alias("station_id"), "label")
    facts = (stations.join(last, "station_id").join(stressed, "station_id", "left").join(ahead, "station_id", "left").join(fallen, "station_id", "left")
             .withColumn("stressed_now", F.coalesce("stressed", F.array().cast("array<string>"))))
    text = F.concat(
        F.coalesce("label", "station_id"), F.lit(": water at "), F.format_number("water_temp_c", 1), F.lit(" °C on "), F.date_format("last_reading_at", "d MMMM yyyy 'at' HH:mm"),
        F.lit(", stressful for "), _listed(F.col("stressed_now")), F.lit(". "),
        F.when(F.col("peak_forecast_c").isNull(), "No forecast for next week. ").otherwise(F.concat(
            F.lit("Next week's peak is "), F.format_number("peak_forecast_c", 1), F.lit(" °C, a risk to "), _listed(F.col("at_risk_next_week")), F.lit(". "))),
        F.when(F.col("rain_7d_mm").isNull(), "Rain upstream is not known.").otherwise(F.concat(
            F.format_number("rain_7d_mm", 1), F.lit(" mm of rain fell upstream in the week to then."))))
    return facts.select("station_id", "label", "last_reading_at", "water_temp_c", "stressed_now", "peak_forecast_c", "at_risk_next_week", "rain_7d_mm",
                        text.alias("briefing"))
