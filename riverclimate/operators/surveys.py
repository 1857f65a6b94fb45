"""Fish survey counts and thermal tolerance literature joined to their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tolerance_studies(species: DataFrame, tolerance: DataFrame) -> DataFrame:
    """Species beside every tolerance study of theirs, once each; names match without regard to case or padding."""
    sp = species.select("common_name", "scientific_name", "stress_temp_max_c", "lethal_temp_max_c")
    same = F.lower(F.trim("scientific_name")) == F.lower(F.trim("species_name"))
    return sp.join(tolerance.dropDuplicates(["study_id"]), same, "inner").drop("species_name")


def counts_by_site(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Survey counts summed per site, species and year, with the site's name and position.

    A survey counts each taxon once; repeated rows are copies. Counts are
    aggregated before the join, so the site table meets one row per (site,
    species, year) rather than every survey.
    """
    agg = (counts.dropDuplicates(["survey_id", "latin_name"]).groupBy("site_id", "latin_name", "event_date_year")
           .agg(F.sum("all_runs").alias("total_count"), F.count(F.lit(1)).alias("n_surveys")))
    return agg.join(sites.select("site_id", "area_name", "easting", "northing"), "site_id", "inner")
