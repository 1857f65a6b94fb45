"""Fish survey and tolerance study jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.operators import climate, surveys


def species_tolerance_studies(spark: SparkSession, base: str) -> DataFrame:
    """Each fish species beside its thermal tolerance studies."""
    return surveys.tolerance_studies(read_table(spark, base, "fish_species"), read_table(spark, base, "thermal_tolerance"))


def survey_counts_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Fish caught per survey site, species and year."""
    return surveys.counts_by_site(read_table(spark, base, "survey_counts"), read_table(spark, base, "survey_sites"))


def fish_catch_after_heat(spark: SparkSession, base: str) -> DataFrame:
    """Yearly catch density of each species beside the hot site-hours of the summer before.

    Summer hours are counted by temperature first, so the species' limits meet distinct temperatures only.
    """
    species = read_table(spark, base, "fish_species").select("species_rank", "common_name", "scientific_name", "stress_temp_max_c")
    catches = read_table(spark, base, "survey_counts").dropDuplicates(["survey_id", "latin_name"]).where("all_runs is not null and survey_area > 0 and not isnan(survey_area)")
    density = (catches.join(species, catches["latin_name"] == species["scientific_name"]).groupBy("species_rank", "event_date_year", "common_name", "stress_temp_max_c")
               .agg(F.count_distinct("survey_id").alias("n_surveys"), (F.sum("all_runs") / F.sum("survey_area") * 100).alias("fish_per_100_m2")))
    summers = (climate.observations(read_table(spark, base, "site_temperature").where(F.month("validity_time").between(5, 9))).where("t is not null")
               .groupBy((F.year("validity_time") + 1).alias("event_date_year"), "t").count()
               .groupBy("event_date_year").agg(F.sum("count").alias("hours"), F.collect_list(F.struct("t", "count")).alias("temperatures")))
    stressful = F.aggregate(F.filter("temperatures", lambda x: x["t"] >= F.col("stress_temp_max_c")), F.lit(0).cast("bigint"), lambda n, x: n + x["count"])
    return density.join(summers, "event_date_year", "left").select(
        "species_rank", "event_date_year", "common_name", "n_surveys", "fish_per_100_m2", F.coalesce("hours", F.lit(0)).cast("bigint").alias("summer_site_hours"),
        F.coalesce(stressful, F.lit(0)).cast("bigint").alias("stress_site_hours"))


# Reference SQL (DuckDB).
SPECIES_TOLERANCE_STUDIES_SQL = """
SELECT s.common_name, s.scientific_name, s.stress_temp_max_c, s.lethal_temp_max_c, t.* EXCLUDE (species_name)
FROM fish_species s JOIN (SELECT DISTINCT * FROM thermal_tolerance) t
  ON lower(trim(s.scientific_name)) = lower(trim(t.species_name))
"""
SURVEY_COUNTS_BY_SITE_SQL = """
SELECT c.site_id, c.latin_name, c.event_date_year, CAST(sum(c.all_runs) AS BIGINT) AS total_count, count(*) AS n_surveys,
       any_value(s.area_name) AS area_name, any_value(s.easting) AS easting, any_value(s.northing) AS northing
FROM (SELECT DISTINCT * FROM survey_counts) c JOIN survey_sites s USING (site_id)
GROUP BY ALL
"""

FISH_CATCH_AFTER_HEAT_SQL = """
WITH c AS (SELECT DISTINCT ON (survey_id, latin_name) * FROM survey_counts),
t AS (SELECT DISTINCT site_id, validity_time, screen_temperature_c AS t FROM site_temperature
      WHERE month(validity_time) BETWEEN 5 AND 9 AND screen_temperature_c IS NOT NULL AND NOT isnan(screen_temperature_c)),
d AS (SELECT species_rank, event_date_year, common_name, stress_temp_max_c, count(DISTINCT survey_id) AS n_surveys,
             sum(all_runs) / sum(survey_area) * 100 AS fish_per_100_m2
      FROM c JOIN fish_species ON latin_name = scientific_name WHERE all_runs IS NOT NULL AND survey_area > 0 GROUP BY ALL)
SELECT species_rank, event_date_year, common_name, n_surveys, fish_per_100_m2,
       (SELECT count(*) FROM t WHERE year(validity_time) = event_date_year - 1) AS summer_site_hours,
       (SELECT count(*) FROM t WHERE year(validity_time) = event_date_year - 1 AND t >= stress_temp_max_c) AS stress_site_hours
FROM d
"""

REFERENCE_SQL = {"species_tolerance_studies": SPECIES_TOLERANCE_STUDIES_SQL, "survey_counts_by_site": SURVEY_COUNTS_BY_SITE_SQL,
                 "fish_catch_after_heat": FISH_CATCH_AFTER_HEAT_SQL}
