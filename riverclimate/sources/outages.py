"""Power-outage feeds: polled live-fault snapshots and interruption records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType, TimestampType)

from riverclimate.operators.common import split_valid
from riverclimate.sources.pages import page_items, read_pages

POINT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])

#: Live-fault snapshot fields as stored, after renaming from the portal's names.
FAULT_SCHEMA = StructType([
    StructField("incident_reference", StringType()),
    StructField("polled_at", TimestampType()),
    StructField("power_cut_type", StringType()),
    StructField("creation_datetime", TimestampType()),
    StructField("no_calls_reported", IntegerType()),
    StructField("no_customers_affected", IntegerType()),
    StructField("postcodes_affected", StringType()),
    StructField("incident_description", StringType()),
    StructField("incident_category", StringType()),
    StructField("incident_type", IntegerType()),
    StructField("incident_priority", IntegerType()),
    StructField("status_id", IntegerType()),
    StructField("restored_datetime", TimestampType()),
    StructField("estimated_restoration_date", TimestampType()),
    StructField("geopoint", POINT),
    StructField("operating_zone", StringType()),
])

#: Portal field name -> stored name, for the live-fault feed.
FAULT_RENAMES = {
    "incidentreference": "incident_reference", "powercuttype": "power_cut_type",
    "creationdatetime": "creation_datetime", "nocallsreported": "no_calls_reported",
    "nocustomeraffected": "no_customers_affected", "postcodesaffected": "postcodes_affected",
    "incidentdescription": "incident_description", "incidentcategory": "incident_category",
    "incidenttype": "incident_type", "incidentpriority": "incident_priority", "statusid": "status_id",
    "restoreddatetime": "restored_datetime", "estimatedrestorationdate": "estimated_restoration_date",
    "geopoint": "geopoint", "operatingzone": "operating_zone",
}

#: Portal field name -> stored name, for interruption records; fixes the
#: misspelt stage field and gives two coded fields readable names.
INTERRUPTION_RENAMES = {
    "incident_reference": "incident_reference", "restoration_stage": "restoration_stage",
    "start_date_time": "start_date_time", "end_date_time": "end_date_time",
    "customers_restored": "customers_restored", "reinteruption_stage": "reinterruption_stage",
    "mei_code": "mei_code", "cause_code": "cause_code", "cont_cause_code": "cont_cause_code",
    "damage": "damage", "ee_coding": "exceptional_event", "incident_count": "incident_count",
    "licence_area": "licence_area", "regulatory_year": "regulatory_year", "substation": "substation",
    "sitefunctionallocation": "site_functional_location", "spatial_coordinates": "spatial_coordinates",
}

INTERRUPTION_TYPES = {
    "incident_reference": "string", "restoration_stage": "int", "start_date_time": "timestamp",
    "end_date_time": "timestamp", "customers_restored": "int", "reinterruption_stage": "string",
    "mei_code": "string", "cause_code": "string", "cont_cause_code": "string", "damage": "int",
    "exceptional_event": "string", "incident_count": "int", "licence_area": "string",
    "regulatory_year": "string", "substation": "string", "site_functional_location": "string",
    "spatial_coordinates": "struct<lon:double,lat:double>",
}


def _missing_reference():
    return F.col("incident_reference").isNull() | (F.length(F.trim("incident_reference")) == 0)


def load_fault_feed(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot table, rejected rows): one row per (incident, poll time), with lon/lat."""
    valid, rejected = split_valid(snapshots, [(_missing_reference(), "missing incident_reference")])
    table = valid.dropDuplicates(["incident_reference", "polled_at"]).select(
        "incident_reference", "polled_at", "power_cut_type", "creation_datetime", "no_customers_affected",
        "status_id", F.col("geopoint.lon").alias("lon"), F.col("geopoint.lat").alias("lat"), "operating_zone")
    return table, rejected


def read_fault_pages(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Live-fault pages ``{"total_count": n, "results": [...]}`` -> typed snapshot rows.

    Either the portal's names or the stored names are accepted for each field.
    """
    items = page_items(read_pages(spark, paths), "results")
    cols = []
    for field in FAULT_SCHEMA.fields:
        names = [k for k, v in FAULT_RENAMES.items() if v == field.name] + [field.name]
        typ = field.dataType.simpleString()
        given = [F.try_variant_get("v", f"$.{n}", typ) for n in names]
        # The portal's items don't say when they were polled; their page does.
        cols.append(F.coalesce(*given, *(["fetched_at"] if field.name == "polled_at" else [])).alias(field.name))
    return items.select(*cols)


def read_interruption_pages(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Interruption pages ``{"results": [...]}`` -> records in the portal's field names, as text."""
    items = page_items(read_pages(spark, paths), "results")
    cols = [F.try_variant_get("v", f"$.{k}", "string").alias(k) for k in INTERRUPTION_RENAMES
            if k != "spatial_coordinates"]
    cols.append(F.try_variant_get("v", "$.spatial_coordinates", "struct<lon:double,lat:double>")
                .alias("spatial_coordinates"))
    return items.select(*cols)


def load_interruption_feed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed interruption table, rejected rows) from records in the portal's field names.

    Field names are matched ignoring case; each value is cast to its declared
    type and a value that does not cast becomes NULL.  Records without an
    incident reference are rejected.
    """
    by_lower = {c.lower(): c for c in records.columns}
    cols = []
    for portal, name in INTERRUPTION_RENAMES.items():
        src = by_lower.get(portal) or by_lower.get(name)
        typ = INTERRUPTION_TYPES[name]
        if src is None:
            cols.append(F.lit(None).cast(typ).alias(name))
        elif typ.startswith("struct"):
            cols.append(F.col(src).cast(typ).alias(name))
        else:
            cols.append(F.col(src).try_cast(typ).alias(name))
    typed = records.select(*cols)
    return split_valid(typed, [(_missing_reference(), "missing incident_reference")])


def fault_page(current: DataFrame, where=None, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of incidents, newest first then by reference, with 1-based positions.

    Ordering with a limit plans as a top-k (each task keeps its best
    ``offset + limit`` rows), so numbering afterwards touches only the page.
    """
    from pyspark.sql import Window

    rows = current if where is None else current.where(where)
    order = [F.col("creation_datetime").desc_nulls_last(), F.col("incident_reference").asc()]
    top = rows.orderBy(*order).limit(offset + limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col("position") > offset)
