"""Fish population runs supplied by a population model, and species limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverclimate.functions.numeric import round_half_away

RUN_KEY = ["nrfa_station_id", "species", "scenario"]


def distinct_run_days(runs: DataFrame) -> DataFrame:
    """One row per (reach, species, scenario, day); repeated rows are copies."""
    return runs.dropDuplicates(RUN_KEY + ["day"])


def run_slice(runs: DataFrame, species: Sequence[str] | None = None, scenario: str | None = None) -> DataFrame:
    """Run days filtered by a species list and a scenario.

    An absent parameter does not filter; an empty species list selects nothing.
    """
    out = runs
    if species is not None:
        out = out.where(F.col("species").isin(list(species))) if species else out.where(F.lit(False))
    if scenario is not None:
        out = out.where(F.col("scenario") == scenario)
    return out.select(*RUN_KEY, "day", "run_date", "population", "temp", "thermal_deaths")


def scenario_outcomes(runs: DataFrame, species: DataFrame) -> DataFrame:
    """Per run: first and last population, total heat deaths, final tolerance, species limits.

    Runs may stop early, so the last day is the greatest day present.
    """
    out = (runs.groupBy(*RUN_KEY)
           .agg(F.min_by("population", "day").alias("initial_pop"),
                F.max_by("population", "day").alias("final_pop"),
                F.sum("thermal_deaths").alias("thermal_deaths"),
                round_half_away(F.max_by("avg_thermal_tol", "day"), 4).alias("thermal_tol")))
    limits = species.select(F.col("common_name").alias("species"),
                            F.col("stress_temp_max_c").alias("stress_c"),
                            F.col("lethal_temp_max_c").alias("lethal_c"))
    return out.join(F.broadcast(limits), "species", "left").select(
        *RUN_KEY, "initial_pop", "final_pop", F.col("thermal_deaths").cast("bigint").alias("thermal_deaths"),
        "thermal_tol", "stress_c", "lethal_c")


def population_change(outcomes: DataFrame) -> DataFrame:
    """Percent change from first to last day (1 place); NULL when the first day is 0."""
    pct = F.try_divide((F.col("final_pop") - F.col("initial_pop")) * 100.0, F.col("initial_pop"))
    return outcomes.select(*RUN_KEY, "initial_pop", "final_pop",
                           round_half_away(F.when(F.col("initial_pop") != 0, pct), 1).alias("pct_change"))


def forecast_vs_actual(outcomes: DataFrame, actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    """Runs driven by forecast and by observed temperature side by side, with their errors."""
    both = outcomes.where(F.col("scenario").isin(actual, forecast))
    g = (both.groupBy("nrfa_station_id", "species")
         .pivot("scenario", [actual, forecast])
         .agg(F.first("final_pop").alias("final_pop"), F.first("thermal_deaths").alias("thermal_deaths"),
              F.first("stress_c").alias("stress_c"), F.first("lethal_c").alias("lethal_c")))
    return g.select(
        "nrfa_station_id", "species",
        F.coalesce(f"{actual}_stress_c", f"{forecast}_stress_c").alias("stress_c"),
        F.coalesce(f"{actual}_lethal_c", f"{forecast}_lethal_c").alias("lethal_c"),
        F.col(f"{actual}_final_pop").alias("actual_final_pop"),
        F.col(f"{forecast}_final_pop").alias("forecast_final_pop"),
        F.col(f"{actual}_thermal_deaths").alias("actual_thermal_deaths"),
        F.col(f"{forecast}_thermal_deaths").alias("forecast_thermal_deaths"),
        (F.col(f"{forecast}_final_pop") - F.col(f"{actual}_final_pop")).alias("pop_error"),
        (F.col(f"{forecast}_thermal_deaths") - F.col(f"{actual}_thermal_deaths")).alias("death_error"))


def thermal_bands(species: DataFrame) -> DataFrame:
    """Each species' thermal tolerance bands, most heat-sensitive first.

    Beside the stated limits: the headroom from the top of the optimum band to
    the stress limit and from the stress limit to the lethal limit (NULL when
    either limit is missing).  Ordered by lethal limit, then rank; a missing
    lethal limit sorts last.
    """
    return (species.select(
        "species_rank", "common_name", "scientific_name", "species_group", "optimum_temp_min_c",
        "optimum_temp_max_c", "stress_temp_max_c", "lethal_temp_max_c", "lethal_metric",
        (F.col("stress_temp_max_c") - F.col("optimum_temp_max_c")).alias("stress_headroom_c"),
        (F.col("lethal_temp_max_c") - F.col("stress_temp_max_c")).alias("lethal_headroom_c"))
        .orderBy(F.col("lethal_temp_max_c").asc_nulls_last(), F.col("species_rank").asc_nulls_last(),
                 "common_name"))
