"""Fish population jobs over supplied model runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riverclimate.io import read_table
from riverclimate.operators import ecology


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return ecology.distinct_run_days(read_table(spark, base, "population_runs"))


def scenario_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return ecology.scenario_outcomes(_runs(spark, base), read_table(spark, base, "fish_species"))


def population_change(spark: SparkSession, base: str) -> DataFrame:
    return ecology.population_change(scenario_outcomes(spark, base))


def forecast_vs_actual_population(spark: SparkSession, base: str) -> DataFrame:
    return ecology.forecast_vs_actual(scenario_outcomes(spark, base))


def population_run_slice(spark: SparkSession, base: str, species: Sequence[str] | None = ("Reed Chub", "Dusky Trout"),
                         scenario: str | None = "+3C") -> DataFrame:
    """Run days of the given species and scenario; None does not filter."""
    return ecology.run_slice(_runs(spark, base), species, scenario)


def species_thermal_bands(spark: SparkSession, base: str) -> DataFrame:
    """The species list with its tolerance bands, most heat-sensitive first."""
    return ecology.thermal_bands(read_table(spark, base, "fish_species"))


# Reference SQL (DuckDB).
SPECIES_THERMAL_BANDS_SQL = """
SELECT species_rank, common_name, scientific_name, species_group, optimum_temp_min_c, optimum_temp_max_c,
       stress_temp_max_c, lethal_temp_max_c, lethal_metric,
       stress_temp_max_c - optimum_temp_max_c AS stress_headroom_c,
       lethal_temp_max_c - stress_temp_max_c AS lethal_headroom_c
FROM fish_species
"""

RUNS_CTE = """
runs AS (SELECT DISTINCT ON (nrfa_station_id, species, scenario, day) * FROM population_runs),
outcomes AS (
  SELECT r.nrfa_station_id, r.species, r.scenario,
         arg_min(population, day) AS initial_pop, arg_max(population, day) AS final_pop,
         CAST(sum(thermal_deaths) AS BIGINT) AS thermal_deaths,
         CAST(round(CAST(arg_max(avg_thermal_tol, day) AS DECIMAL(38,10)), 4) AS DOUBLE) AS thermal_tol
  FROM runs r GROUP BY 1, 2, 3
), scored AS (
  SELECT o.*, f.stress_temp_max_c AS stress_c, f.lethal_temp_max_c AS lethal_c
  FROM outcomes o LEFT JOIN fish_species f ON f.common_name = o.species
)"""

SCENARIO_OUTCOMES_SQL = f"""
WITH {RUNS_CTE}
SELECT nrfa_station_id, species, scenario, initial_pop, final_pop, thermal_deaths, thermal_tol, stress_c, lethal_c
FROM scored
"""

POPULATION_CHANGE_SQL = f"""
WITH {RUNS_CTE}
SELECT nrfa_station_id, species, scenario, initial_pop, final_pop,
       CASE WHEN initial_pop <> 0 THEN
         CAST(round(CAST((final_pop - initial_pop) * 100.0 / initial_pop AS DECIMAL(38,10)), 1) AS DOUBLE) END
         AS pct_change
FROM scored
"""

FORECAST_VS_ACTUAL_POPULATION_SQL = f"""
WITH {RUNS_CTE},
a AS (SELECT * FROM scored WHERE scenario = 'actual'), f AS (SELECT * FROM scored WHERE scenario = 'forecast')
SELECT coalesce(a.nrfa_station_id, f.nrfa_station_id) AS nrfa_station_id, coalesce(a.species, f.species) AS species,
       coalesce(a.stress_c, f.stress_c) AS stress_c, coalesce(a.lethal_c, f.lethal_c) AS lethal_c,
       a.final_pop AS actual_final_pop, f.final_pop AS forecast_final_pop,
       a.thermal_deaths AS actual_thermal_deaths, f.thermal_deaths AS forecast_thermal_deaths,
       f.final_pop - a.final_pop AS pop_error, f.thermal_deaths - a.thermal_deaths AS death_error
FROM a FULL OUTER JOIN f ON a.nrfa_station_id = f.nrfa_station_id AND a.species = f.species
"""

POPULATION_RUN_SLICE_SQL = f"""
WITH {RUNS_CTE}
SELECT nrfa_station_id, species, scenario, day, run_date, population, temp, thermal_deaths FROM runs
WHERE species IN ('Reed Chub', 'Dusky Trout') AND scenario = '+3C'
"""

REFERENCE_SQL = {
    "species_thermal_bands": SPECIES_THERMAL_BANDS_SQL,
    "scenario_outcomes": SCENARIO_OUTCOMES_SQL,
    "population_change": POPULATION_CHANGE_SQL,
    "forecast_vs_actual_population": FORECAST_VS_ACTUAL_POPULATION_SQL,
    "population_run_slice": POPULATION_RUN_SLICE_SQL,
}
