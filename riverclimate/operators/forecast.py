"""Air-to-water temperature model: training table, forecast and walk-forward check.

The model for a station is the least-squares line ``water = a + b * air_lag2``
where ``air_lag2`` is the station's air temperature two calendar days before.
It is fitted for every station in one grouped aggregation from running sums,
so no per-station loop or Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Relative variance below which the air series counts as constant.
_FLAT = 1e-12


def training_table(water_daily: DataFrame, nearest: DataFrame, air_daily: DataFrame) -> DataFrame:
    """Per (station, day): observed water mean beside its nearest site's air and rain."""
    return (water_daily.join(nearest.where(F.col("site_id").isNotNull()).select("station_id", "site_id"),
                             "station_id", "inner")
            .join(air_daily, ["site_id", "day"], "inner")
            .select("station_id", "day", "site_id", "water_temp_c", "air_temp_c", "precip_mm"))


def with_air_lag(train: DataFrame, lag_days: int = 2) -> DataFrame:
    """Add ``air_lag2_c``: the station's air temperature ``lag_days`` calendar days earlier."""
    lagged = train.select("station_id", F.date_add("day", lag_days).alias("day"),
                          F.col("air_temp_c").alias("air_lag2_c"))
    return train.join(lagged, ["station_id", "day"], "left")


def _fit(n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column) -> tuple[Column, Column]:
    mx = F.try_divide(sx, n)
    my = F.try_divide(sy, n)
    vx = F.try_divide(sxx, n) - mx * mx
    cxy = F.try_divide(sxy, n) - mx * my
    ok = (n >= 2) & (vx > _FLAT * (F.lit(1.0) + mx * mx))
    b = F.when(ok, F.try_divide(cxy, vx))
    a = F.when(ok, my - b * mx)
    return a, b


def forecast(train: DataFrame, horizon: int = 7) -> DataFrame:
    """Fit on all but each station's last ``horizon`` rows and forecast those rows' days."""
    t = with_air_lag(train)
    order = Window.partitionBy("station_id").orderBy(F.col("day").desc())
    t = t.withColumn("from_end", F.row_number().over(order))
    fit_rows = t.where((F.col("from_end") > horizon) & F.col("air_lag2_c").isNotNull())
    x, y = F.col("air_lag2_c"), F.col("water_temp_c")
    sums = fit_rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
    a, b = _fit(F.col("n"), F.col("sx"), F.col("sy"), F.col("sxx"), F.col("sxy"))
    model = sums.select("station_id", a.alias("a"), b.alias("b"))
    target = t.where((F.col("from_end") <= horizon) & F.col("air_lag2_c").isNotNull())
    return (target.join(model, "station_id", "left")
            .select("station_id", "day", (F.col("a") + F.col("b") * F.col("air_lag2_c")).alias("forecast_water_temp_c"),
                    "a", "b"))


def walk_forward(train: DataFrame, horizon: int = 7) -> DataFrame:
    """For every row on day ``d``: the model fitted on rows with ``day <= d - horizon``.

    Running sums over a range frame ending ``horizon`` days back give each
    day its own model without refitting, and nothing later than the cut-off
    can reach it.
    """
    t = with_air_lag(train).withColumn("dn", F.datediff("day", F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("station_id").orderBy("dn").rangeBetween(Window.unboundedPreceding, -horizon)
    usable = F.col("air_lag2_c").isNotNull()
    x = F.when(usable, F.col("air_lag2_c"))
    y = F.when(usable, F.col("water_temp_c"))
    n = F.count(x).over(w)
    s = {k: F.coalesce(F.sum(e).over(w), F.lit(0.0)) for k, e in
         {"sx": x, "sy": y, "sxx": x * x, "sxy": x * y}.items()}
    a, b = _fit(n, s["sx"], s["sy"], s["sxx"], s["sxy"])
    out = t.where(usable).select("station_id", "day", F.col("water_temp_c").alias("actual_c"),
                                 (a + b * F.col("air_lag2_c")).alias("forecast_c"))
    return out


def accuracy(backtest: DataFrame) -> DataFrame:
    """Per station: forecasts made, mean absolute error, bias (forecast - actual) and RMSE."""
    err = F.col("forecast_c") - F.col("actual_c")
    scored = backtest.where(F.col("forecast_c").isNotNull())
    return scored.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.avg(F.abs(err)).alias("mae_c"), F.avg(err).alias("bias_c"),
        F.sqrt(F.avg(err * err)).alias("rmse_c"))


def air_water_comparison(train: DataFrame, nearest: DataFrame) -> DataFrame:
    """Per station: how its daily water temperature tracks the air at its nearest weather site.

    Over the days the training table pairs: the number of days, both means,
    the mean of water minus air, and the Pearson correlation of the two
    series.  The correlation is NULL with fewer than two days or when either
    series is constant (relative variance under ``_FLAT``).
    """
    def varying(c: str) -> Column:
        return F.var_pop(c) > _FLAT * (F.lit(1.0) + F.avg(c) * F.avg(c))

    n = F.count(F.lit(1))
    g = train.groupBy("station_id").agg(
        n.alias("days_compared"),
        F.avg("water_temp_c").alias("mean_water_temp_c"),
        F.avg("air_temp_c").alias("mean_air_temp_c"),
        F.avg(F.col("water_temp_c") - F.col("air_temp_c")).alias("mean_water_minus_air_c"),
        F.when((n >= 2) & varying("water_temp_c") & varying("air_temp_c"),
               F.corr("water_temp_c", "air_temp_c")).alias("air_water_corr"))
    return g.join(nearest.select("station_id", "site_id", "site_name", "dist_m"), "station_id", "inner").select(
        "station_id", "site_id", "site_name", "dist_m", "days_compared", "mean_water_temp_c", "mean_air_temp_c",
        "mean_water_minus_air_c", "air_water_corr")


def warning_record(forecasts: DataFrame, species: DataFrame) -> DataFrame:
    """Per species and limit: station-days warned of and hot, hot only, warned of only, and neither.

    All four follow from how often the forecast, the actual value and the
    lower of the two reach a limit. So each value is counted once, and only
    meets the limits that it reaches.
    """
    both = F.col("forecast_c").isNotNull() & ~F.isnan("forecast_c") & F.col("actual_c").isNotNull() & ~F.isnan("actual_c")
    kinds = {"warned": F.col("forecast_c"), "hot": F.col("actual_c"), "hits": F.least("forecast_c", "actual_c"), "days": F.lit(float("inf"))}
    reached = (forecasts.where(both).select(F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("c")) for k, v in kinds.items()])).alias("v"))
               .groupBy("v.kind", "v.c").count())
    limits = species.select("species_rank", "common_name", F.explode(F.array(
        F.struct(F.lit("stress").alias("level"), F.col("stress_temp_max_c").alias("limit")),
        F.struct(F.lit("lethal").alias("level"), F.col("lethal_temp_max_c").alias("limit")))).alias("l")).select("species_rank", "common_name", "l.*")
    n = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("count"))), F.lit(0)) for k in kinds}
    return (limits.join(reached, F.col("c") >= F.col("limit"), "left").groupBy("species_rank", "level", "common_name")
            .agg(n["hits"].alias("hits"), (n["hot"] - n["hits"]).alias("misses"), (n["warned"] - n["hits"]).alias("false_alarms"),
                 (n["days"] - n["hot"] - n["warned"] + n["hits"]).alias("quiet")))
