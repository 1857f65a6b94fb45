"""Outage jobs: the snapshot table, the current state and a page of incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.operators import climate, spatial
from riverclimate.operators.common import latest_by
from riverclimate.plans import tables
from riverclimate.plans.lineage import cut_lineage
from riverclimate.sources import outages
from riverclimate.streaming.faults import CURRENT_COLUMNS


def load_fault_feed(spark: SparkSession, base: str) -> DataFrame:
    return outages.load_fault_feed(read_table(spark, base, "power_faults"))[0]


def current_fault_state(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the current state: the latest snapshot of every incident."""
    snaps = read_table(spark, base, "power_faults").where(F.col("incident_reference").isNotNull())
    return latest_by(snaps.select(*CURRENT_COLUMNS), ["incident_reference"], "polled_at")


def fault_page(spark: SparkSession, base: str, zone: str = "North", offset: int = 0, limit: int = 100) -> DataFrame:
    page = outages.fault_page(current_fault_state(spark, base), F.col("operating_zone") == zone, offset, limit)
    return page.select("incident_reference", "position", "creation_datetime", "status_id")


def load_interruption_feed(spark: SparkSession, base: str) -> DataFrame:
    """Past supply interruptions, typed and renamed, one row per incident and restoration stage."""
    table, _ = outages.load_interruption_feed(read_table(spark, base, "interruptions"))
    return table.dropDuplicates(["incident_reference", "restoration_stage"])


def outage_weather(spark: SparkSession, base: str, zone: str = "Europe/London") -> DataFrame:
    """Each past incident with the weather at its place and hour, from the nearest site that has a temperature for that hour.

    The hour is that of the incident's first stage on the clock of ``zone``, on
    which the weather is recorded.  Incidents without a place or such a site stay.
    """
    stages = load_interruption_feed(spark, base)
    first = stages.groupBy("incident_reference").agg(F.min_by(F.struct(
        "cause_code", "exceptional_event", "start_date_time", F.col("spatial_coordinates.lat").alias("p_lat"),
        F.col("spatial_coordinates.lon").alias("p_lon")), "restoration_stage").alias("s")).select("incident_reference", "s.*")
    local = F.from_utc_timestamp("start_date_time", zone)
    incidents = first.withColumn("validity_time", F.date_trunc("hour", local).cast("timestamp_ntz"))
    placed = incidents.where("p_lat is not null and p_lon is not null and not isnan(p_lat) and not isnan(p_lon)")
    sites = tables.located_sites(spark, base).select("site_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    hours = placed.select("validity_time").distinct()
    reporting = (climate.observations(read_table(spark, base, "site_temperature").join(hours, "validity_time", "left_semi"))
                 .where("t is not null").withColumnRenamed("t", "screen_temperature_c").join(sites, "site_id"))
    nearest = spatial.nearest_site(placed.select(F.col("incident_reference").alias("probe_id"), "p_lat", "p_lon", "validity_time"), reporting,
                                   "validity_time", ("screen_temperature_c",))
    rain = tables.rain_hours(spark, base).select("site_id", "validity_time", "rainfall_mm_1h")
    return (incidents.join(nearest.withColumnRenamed("probe_id", "incident_reference"), "incident_reference", "left")
            .join(rain, ["site_id", "validity_time"], "left")
            .select("incident_reference", "cause_code", "exceptional_event", "site_id", "dist_m", "screen_temperature_c", "rainfall_mm_1h"))


def _weather_bands(temperature: str, rainfall: str) -> Column:
    """The bands an hour lies in: five degrees wide, and whole millimetres of rain, of which 0 is dry."""
    bands = F.array(F.struct(F.lit("temperature").alias("variable"), (F.floor(F.col(temperature) / 5) * 5).cast("int").alias("band")),
                    F.struct(F.lit("rainfall").alias("variable"), F.ceil(F.nanvl(rainfall, F.lit(None).cast("double"))).cast("int").alias("band")))
    return F.explode(F.filter(bands, lambda b: b["band"].isNotNull()))


def outage_risk_by_weather(spark: SparkSession, base: str) -> DataFrame:
    """Interruptions per site-hour in each band of temperature and rainfall, against the cause's average.

    Hot or wet hours are rare, so counts of incidents alone would tell how
    often such weather comes and not what it does.
    """
    incidents = (outage_weather(spark, base).where("site_id is not null")
                 .select("cause_code", _weather_bands("screen_temperature_c", "rainfall_mm_1h").alias("b"))
                 .groupBy("cause_code", "b.variable", "b.band").agg(F.count("*").alias("n_incidents"), F.lit(0).cast("bigint").alias("site_hours")))
    incidents = cut_lineage(incidents)
    sites = tables.located_sites(spark, base).select("site_id")
    hours = (tables.air_observations(spark, base).where("t is not null").join(sites, "site_id", "left_semi")
             .join(tables.rain_hours(spark, base).select("site_id", "validity_time", "rainfall_mm_1h"), ["site_id", "validity_time"], "left")
             .select(_weather_bands("t", "rainfall_mm_1h").alias("b")).groupBy("b.variable", "b.band").agg(F.count("*").alias("site_hours")))
    # Every cause gets all bands; both are short lists.
    causes = incidents.select("cause_code").distinct().select("cause_code", F.explode(F.array(F.lit("temperature"), F.lit("rainfall"))).alias("variable"))
    bands = causes.join(hours, "variable").withColumn("n_incidents", F.lit(0).cast("bigint"))
    counts = incidents.unionByName(bands).groupBy("cause_code", "variable", "band").agg(F.sum("n_incidents").alias("n_incidents"), F.sum("site_hours").alias("site_hours"))
    cause = Window.partitionBy("cause_code", "variable")
    average = F.sum("n_incidents").over(cause) / F.sum("site_hours").over(cause)
    risk = F.when(average > 0, F.col("n_incidents") / F.col("site_hours") / average)
    return counts.select("cause_code", "variable", "band", "n_incidents", "site_hours", risk.alias("relative_risk"))


def supply_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Customers interrupted and customer minutes lost per licence area and regulatory year, and the part of exceptional events."""
    stages = load_interruption_feed(spark, base)
    minutes = (F.unix_micros("end_date_time") - F.unix_micros("start_date_time")) / 60e6
    lost = F.when(minutes >= 0, minutes * F.col("customers_restored"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    return stages.groupBy("licence_area", "regulatory_year").agg(
        F.count_distinct("incident_reference").alias("n_incidents"), F.coalesce(F.sum("customers_restored"), F.lit(0)).alias("customers_interrupted"),
        total(lost).alias("customer_minutes_lost"), total(F.when(F.col("exceptional_event") == "Y", lost)).alias("exceptional_minutes_lost"))


# Reference SQL (DuckDB).
_STAGES_CTE = """stages AS (
  SELECT DISTINCT ON (incident_reference, restoration_stage) * FROM interruptions
  WHERE incident_reference IS NOT NULL AND length(trim(incident_reference)) > 0
)"""

OUTAGE_WEATHER_SQL = f"""
WITH {_STAGES_CTE},
incidents AS (
  SELECT DISTINCT ON (incident_reference) incident_reference, cause_code, ee_coding AS exceptional_event, spatial_coordinates.lat AS lat,
         spatial_coordinates.lon AS lon, date_trunc('hour', start_date_time AT TIME ZONE 'Europe/London') AS h
  FROM stages ORDER BY incident_reference, restoration_stage
),
sites AS (SELECT * FROM met_sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
obs AS (SELECT DISTINCT site_id, validity_time, screen_temperature_c AS t FROM site_temperature
        WHERE screen_temperature_c IS NOT NULL AND NOT isnan(screen_temperature_c)),
pairs AS (
  SELECT i.incident_reference, o.site_id, o.t, o.validity_time,
         2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(s.latitude - i.lat) / 2), 2)
           + cos(radians(i.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - i.lon) / 2), 2)))) AS d
  FROM incidents i JOIN obs o ON o.validity_time = i.h JOIN sites s ON s.site_id = o.site_id WHERE i.lat IS NOT NULL AND i.lon IS NOT NULL
),
best AS (SELECT DISTINCT ON (incident_reference) * FROM pairs ORDER BY incident_reference, d, site_id)
SELECT i.incident_reference, i.cause_code, i.exceptional_event, b.site_id, b.d AS dist_m, b.t AS screen_temperature_c,
       CASE WHEN NOT isnan(r.rainfall_mm_1h) THEN r.rainfall_mm_1h END AS rainfall_mm_1h
FROM incidents i LEFT JOIN best b ON b.incident_reference = i.incident_reference
LEFT JOIN (SELECT DISTINCT ON (site_id, validity_time) * FROM site_precipitation) r ON r.site_id = b.site_id AND r.validity_time = b.validity_time
"""

SUPPLY_RELIABILITY_SQL = f"""
WITH {_STAGES_CTE},
timed AS (SELECT *, CASE WHEN end_date_time >= start_date_time
                         THEN customers_restored * (epoch_us(end_date_time) - epoch_us(start_date_time)) / 60e6 END AS lost FROM stages)
SELECT licence_area, regulatory_year, count(DISTINCT incident_reference) AS n_incidents,
       CAST(coalesce(sum(customers_restored), 0) AS BIGINT) AS customers_interrupted, coalesce(sum(lost), 0.0) AS customer_minutes_lost,
       coalesce(sum(lost) FILTER (WHERE ee_coding = 'Y'), 0.0) AS exceptional_minutes_lost
FROM timed GROUP BY ALL
"""

OUTAGE_RISK_BY_WEATHER_SQL = f"""
WITH i AS MATERIALIZED (SELECT cause_code, screen_temperature_c AS t, rainfall_mm_1h AS r FROM ({OUTAGE_WEATHER_SQL}) WHERE site_id IS NOT NULL),
h AS MATERIALIZED (SELECT o.t, CASE WHEN NOT isnan(p.rainfall_mm_1h) THEN p.rainfall_mm_1h END AS r
  FROM (SELECT site_id, validity_time, any_value(screen_temperature_c) AS t FROM site_temperature GROUP BY 1, 2) o
  JOIN met_sites s ON s.site_id = o.site_id AND NOT isnan(s.latitude) AND NOT isnan(s.longitude)
  LEFT JOIN site_precipitation p ON p.site_id = o.site_id AND p.validity_time = o.validity_time WHERE NOT isnan(o.t)),
hb AS (SELECT 'temperature' AS variable, CAST(floor(t / 5) * 5 AS INTEGER) AS band, count(*) AS site_hours FROM h GROUP BY 2
       UNION ALL SELECT 'rainfall', CAST(ceil(r) AS INTEGER), count(*) FROM h WHERE r IS NOT NULL GROUP BY 2),
ib AS (SELECT cause_code, 'temperature' AS variable, CAST(floor(t / 5) * 5 AS INTEGER) AS band FROM i
       UNION ALL SELECT cause_code, 'rainfall', CAST(ceil(r) AS INTEGER) FROM i WHERE r IS NOT NULL),
n AS (SELECT c.cause_code, hb.variable, hb.band, hb.site_hours,
             (SELECT count(*) FROM ib WHERE ib.cause_code IS NOT DISTINCT FROM c.cause_code AND ib.variable = hb.variable AND ib.band = hb.band) AS n_incidents
      FROM (SELECT DISTINCT cause_code FROM i) c CROSS JOIN hb)
SELECT cause_code, variable, band, n_incidents, site_hours,
       n_incidents / site_hours / nullif(sum(n_incidents) OVER w / sum(site_hours) OVER w, 0) AS relative_risk
FROM n WINDOW w AS (PARTITION BY cause_code, variable)
"""

LOAD_FAULT_FEED_SQL = """
SELECT DISTINCT ON (incident_reference, polled_at) incident_reference, polled_at, power_cut_type, creation_datetime,
       no_customers_affected, status_id, geopoint.lon AS lon, geopoint.lat AS lat, operating_zone
FROM power_faults WHERE incident_reference IS NOT NULL AND length(trim(incident_reference)) > 0
"""

FAULT_PAGE_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_reference ORDER BY polled_at DESC) AS rn
    FROM power_faults WHERE incident_reference IS NOT NULL) WHERE rn = 1
)
SELECT incident_reference,
       CAST(row_number() OVER (ORDER BY creation_datetime DESC NULLS LAST, incident_reference) AS INTEGER) AS position,
       creation_datetime, status_id
FROM cur WHERE operating_zone = 'North'
ORDER BY creation_datetime DESC NULLS LAST, incident_reference LIMIT 100
"""

REFERENCE_SQL = {"load_fault_feed": LOAD_FAULT_FEED_SQL, "fault_page": FAULT_PAGE_SQL, "outage_weather": OUTAGE_WEATHER_SQL,
                 "supply_reliability": SUPPLY_RELIABILITY_SQL, "outage_risk_by_weather": OUTAGE_RISK_BY_WEATHER_SQL}
