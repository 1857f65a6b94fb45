"""Hourly weather roll-ups: trends, summer exceedance, envelopes and heat exposure.

Observations are site-hours: one row per ``(site_id, validity_time)``.  The
landed series may repeat a row; repeats are copies and count once.  NaN is
read as NULL so that it never passes a threshold (in Spark ``NaN >= 26`` is
true).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverclimate.functions.numeric import round_half_away
from riverclimate.functions.text import nan_to_null

SITE_HOUR = ["site_id", "validity_time"]
#: Summer months, May to September inclusive.
SUMMER_MONTHS = (5, 9)
#: Exceedance thresholds in degrees C with their display labels.
EXCEEDANCE_THRESHOLDS = [(26, "≥26°C"), (30, "≥30°C"), (33, "≥33°C")]


def _ts(d: str | dt.date) -> Column:
    day = d if isinstance(d, dt.date) else dt.date.fromisoformat(d)
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def observations(temperature: DataFrame, value: str = "screen_temperature_c",
                 extra: tuple[str, ...] = (), sites: DataFrame | None = None) -> DataFrame:
    """Site-hours with ``t`` (NaN as NULL); repeated rows collapse to one, of the given ``sites`` alone."""
    cols = [F.col(c) for c in SITE_HOUR] + [nan_to_null(F.col(value)).alias("t")]
    cols += [nan_to_null(F.col(c)).alias(c) for c in extra]
    rows = temperature if sites is None else temperature.join(sites.select("site_id"), "site_id", "left_semi")
    return rows.select(*cols).dropDuplicates(SITE_HOUR)


def in_range(df: DataFrame, start: str | dt.date | None, end: str | dt.date | None,
             col: str = "validity_time") -> DataFrame:
    """Keep ``start 00:00 <= t <= end 00:00``; either bound may be absent.

    The end date is compared as midnight, so the last day keeps only its
    00:00 row.
    """
    if start is not None:
        df = df.where(F.col(col) >= _ts(start))
    if end is not None:
        df = df.where(F.col(col) <= _ts(end))
    return df


def annual_trend(obs: DataFrame) -> DataFrame:
    """Per calendar year: mean (2 places), max (1 place) and count of valued site-hours."""
    return (obs.where(F.col("t").isNotNull())
            .groupBy(F.year("validity_time").alias("yr"))
            .agg(round_half_away(F.avg("t"), 2).alias("mean_annual_air_temp_c"),
                 round_half_away(F.max("t"), 1).alias("max_air_temp_c"),
                 F.count("t").alias("obs_count")))


def summer_exceedance(obs: DataFrame) -> DataFrame:
    """Per year, summer site-hours at or above each threshold (inclusive, cumulative)."""
    summer = obs.where(F.month("validity_time").between(*SUMMER_MONTHS))
    return (summer.groupBy(F.year("validity_time").alias("yr"))
            .agg(*[F.count_if(F.col("t") >= th).cast("bigint").alias(f"hours_above_{th}c")
                   for th, _ in EXCEEDANCE_THRESHOLDS]))


def exceedance_long(exceedance: DataFrame) -> DataFrame:
    """Melt the threshold columns into ``(yr, threshold label, hours)`` rows."""
    melted = exceedance.unpivot("yr", [f"hours_above_{th}c" for th, _ in EXCEEDANCE_THRESHOLDS],
                                "column", "hours")
    labels = F.create_map(*[x for th, label in EXCEEDANCE_THRESHOLDS
                            for x in (F.lit(f"hours_above_{th}c"), F.lit(label))])
    return melted.select("yr", labels[F.col("column")].alias("threshold"), "hours")


def temperature_histogram(obs: DataFrame) -> DataFrame:
    """``(t, n)``: how many site-hours had each exact temperature.

    Aggregating before the threshold join turns the species x site-hour
    product into species x distinct temperatures, and the aggregation is
    combined map-side.
    """
    return obs.where(F.col("t").isNotNull()).groupBy("t").agg(F.count(F.lit(1)).alias("n"))


def species_exposure(obs: DataFrame, species: DataFrame) -> DataFrame:
    """Per species: site-hours in its stress band and at or above its lethal limit.

    Stress is ``stress <= t < lethal``; lethal is ``t >= lethal``.  Only
    temperatures at or above a species' lower limit meet it in the join, so
    the join emits the hot tail of the histogram, not every temperature.  The
    species table is a fixed ten-row dimension and is broadcast.
    """
    hist = temperature_histogram(obs)
    sp = species.select("common_name", "stress_temp_max_c", "lethal_temp_max_c")
    lower = F.least(F.col("stress_temp_max_c"), F.col("lethal_temp_max_c"))
    hot = hist.join(F.broadcast(sp), F.col("t") >= lower, "inner")
    counts = hot.groupBy("common_name").agg(
        F.sum(F.when((F.col("t") >= F.col("stress_temp_max_c")) & (F.col("t") < F.col("lethal_temp_max_c")),
                     F.col("n")).otherwise(0)).alias("stress_site_hours"),
        F.sum(F.when(F.col("t") >= F.col("lethal_temp_max_c"), F.col("n")).otherwise(0)).alias("lethal_site_hours"))
    # The overall maximum is one row; it is attached to every species by a
    # join on a constant key (no observations at all gives no rows).
    top = (hist.agg(round_half_away(F.max("t"), 1).alias("max_observed_air_c"))
           .where(F.col("max_observed_air_c").isNotNull()).withColumn("__one", F.lit(1)))
    return (sp.join(counts, "common_name", "left").withColumn("__one", F.lit(1))
            .join(F.broadcast(top), "__one", "inner")
            .select("common_name", "stress_temp_max_c", "lethal_temp_max_c",
                    F.coalesce("stress_site_hours", F.lit(0)).cast("bigint").alias("stress_site_hours"),
                    F.coalesce("lethal_site_hours", F.lit(0)).cast("bigint").alias("lethal_site_hours"),
                    "max_observed_air_c"))


def species_heat_days(daily_max: DataFrame, species: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and species: days whose maximum reaches the stress limit and the lethal limit.

    ``daily_max`` holds ``(key, day, t_max)``, one row per key and day.  A day
    is a stress day when its maximum is at or above the species' stress limit
    (lethal days included) and a lethal day at or above the lethal limit.
    Days are first reduced to a histogram of distinct maxima per key, so the
    threshold join meets distinct values, not every day, and only maxima at or
    above a species' lower limit meet it.  A pair with no such day gives no
    row; ``days_observed`` tells how many valued days the key had.
    """
    hist = (daily_max.where(F.col("t_max").isNotNull())
            .groupBy(key, "t_max").agg(F.count(F.lit(1)).alias("n")))
    observed = hist.groupBy(key).agg(F.sum("n").alias("days_observed"),
                                     round_half_away(F.max("t_max"), 1).alias("hottest_day_max_c"))
    sp = species.select("common_name", "stress_temp_max_c", "lethal_temp_max_c")
    lower = F.least(F.col("stress_temp_max_c"), F.col("lethal_temp_max_c"))
    hot = hist.join(F.broadcast(sp), F.col("t_max") >= lower, "inner")
    counts = hot.groupBy(key, "common_name", "stress_temp_max_c", "lethal_temp_max_c").agg(
        F.sum(F.when(F.col("t_max") >= F.col("stress_temp_max_c"), F.col("n")).otherwise(0))
        .cast("bigint").alias("stress_days"),
        F.sum(F.when(F.col("t_max") >= F.col("lethal_temp_max_c"), F.col("n")).otherwise(0))
        .cast("bigint").alias("lethal_days"))
    return counts.join(observed, key, "inner").select(
        key, "common_name", "stress_temp_max_c", "lethal_temp_max_c",
        F.col("days_observed").cast("bigint").alias("days_observed"), "stress_days", "lethal_days",
        "hottest_day_max_c")


def hourly_envelope(obs: DataFrame) -> DataFrame:
    """Per hour: mean, min and max across sites and the number of sites with a value."""
    return (obs.where(F.col("t").isNotNull()).groupBy("validity_time")
            .agg(F.avg("t").alias("mean_c"), F.min("t").alias("min_c"), F.max("t").alias("max_c"),
                 F.count("t").alias("n_sites")))


def daily_envelope(obs: DataFrame) -> DataFrame:
    """Per calendar day: mean, min and max over all site-hours (not a mean of site means)."""
    return (obs.where(F.col("t").isNotNull()).groupBy(F.to_date("validity_time").alias("day"))
            .agg(F.avg("t").alias("mean_c"), F.min("t").alias("min_c"), F.max("t").alias("max_c")))


def rolling_row_mean(daily: DataFrame, rows: int = 30, key: str = "day", value: str = "mean_c",
                     partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Trailing mean over the last ``rows`` rows (not days); NULL until all are present.

    The day series has one row per day, so even the unpartitioned form sorts
    a table whose size is bounded by the number of days, not observations.
    """
    w = Window.partitionBy(*partition_by).orderBy(key).rowsBetween(-(rows - 1), 0)
    full = F.count(F.col(value)).over(w) == rows
    return daily.select(*partition_by, key, value,
                        F.when(full, F.avg(value).over(w)).alias(f"rolling_mean_{rows}"))


def coverage_summary(obs: DataFrame) -> DataFrame:
    """One row: rows, sites, time span, mean and max (1 place) of valued site-hours."""
    v = obs.where(F.col("t").isNotNull())
    return v.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("site_id").alias("n_sites"),
                 F.min("validity_time").alias("first_time"), F.max("validity_time").alias("last_time"),
                 round_half_away(F.avg("t"), 1).alias("mean_c"), round_half_away(F.max("t"), 1).alias("max_c"))


def trailing(df: DataFrame, as_of: str | dt.datetime, days: int, col: str = "validity_time") -> DataFrame:
    """Rows with ``col >= as_of - days``; no upper bound."""
    t0 = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(as_of)
    return df.where(F.col(col) >= F.lit(t0 - dt.timedelta(days=days)).cast("timestamp_ntz"))


def precipitation_hours(precip: DataFrame) -> DataFrame:
    """Site-hours of the precipitation table with NaN read as NULL; repeats collapse."""
    cols = ["rainfall_mm_1h", "snowfall_mm_1h", "snow_depth_cm", "relative_humidity_pct"]
    return precip.select(*SITE_HOUR, *[nan_to_null(F.col(c)).alias(c) for c in cols]).dropDuplicates(SITE_HOUR)


def site_climate(obs: DataFrame, rain: DataFrame, as_of: str | dt.datetime | None = None,
                 days: int = 90) -> DataFrame:
    """Temperature with rainfall per site-hour (inner join), optionally over a trailing period."""
    if as_of is not None:
        obs = trailing(obs, as_of, days)
        rain = trailing(rain, as_of, days)
    return (obs.select(*SITE_HOUR, F.col("t").alias("screen_temperature_c"))
            .join(rain.select(*SITE_HOUR, "rainfall_mm_1h"), SITE_HOUR, "inner"))


def site_daily(joined: DataFrame) -> DataFrame:
    """Daily mean temperature and rainfall per site, empty days between first and last kept.

    Each site's calendar is generated from its own first and last day, so the
    fill is a per-site ``explode(sequence)`` followed by an equi-join, with no
    global calendar or cross join.
    """
    daily = (joined.groupBy("site_id", F.to_date("validity_time").alias("day"))
             .agg(F.avg("screen_temperature_c").alias("mean_temp_c"),
                  F.sum("rainfall_mm_1h").alias("rain")))
    span = daily.groupBy("site_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = span.select("site_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    return (days.join(daily, ["site_id", "day"], "left")
            .select("site_id", "day", "mean_temp_c",
                    F.coalesce("rain", F.lit(0.0)).alias("rainfall_mm")))


def species_water_exposure(water_daily: DataFrame, species: DataFrame) -> DataFrame:
    """Per species: station-days whose mean water temperature is in its stress band or above its lethal limit.

    ``water_daily`` is ``(station_id, day, water_temp_c)``.  As with air
    exposure, days are first counted per distinct temperature, and only
    temperatures at or above a species' lower limit meet the ten-row species
    table.
    """
    hist = (water_daily.where(F.col("water_temp_c").isNotNull())
            .groupBy(F.col("water_temp_c").alias("t")).agg(F.count(F.lit(1)).alias("n")))
    sp = species.select("common_name", "stress_temp_max_c", "lethal_temp_max_c")
    hot = hist.join(F.broadcast(sp), F.col("t") >= F.least("stress_temp_max_c", "lethal_temp_max_c"))
    counts = hot.groupBy("common_name").agg(
        F.sum(F.when((F.col("t") >= F.col("stress_temp_max_c")) & (F.col("t") < F.col("lethal_temp_max_c")),
                     F.col("n")).otherwise(0)).alias("stress_station_days"),
        F.sum(F.when(F.col("t") >= F.col("lethal_temp_max_c"), F.col("n")).otherwise(0)).alias("lethal_station_days"))
    return sp.join(counts, "common_name", "left").select(
        "common_name", "stress_temp_max_c", "lethal_temp_max_c",
        F.coalesce("stress_station_days", F.lit(0)).cast("bigint").alias("stress_station_days"),
        F.coalesce("lethal_station_days", F.lit(0)).cast("bigint").alias("lethal_station_days"))
