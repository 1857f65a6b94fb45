"""Incremental loading of gauge readings.

The stored ``readings`` table has one row per ``(measure_id, date_time)`` and
carries copies of its measure's attributes so that analysis never joins back
to the measures.  Loads are pure DataFrame functions: they take the stored
table (or nothing) and return the new table, which callers write to a new
location, never over their own input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverclimate.operators.common import latest_by

READING_KEY = ["measure_id", "date_time"]
READINGS_COLUMNS = ["measure_id", "date_time", "value", "quality", "station_id", "parameter",
                    "period", "period_name", "value_type", "unit_name"]
MEASURE_ATTRIBUTES = ["parameter", "period", "period_name", "value_type", "unit_name"]


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def measure_attributes(measures: DataFrame, stations: DataFrame) -> DataFrame:
    """Per current measure: the attributes copied onto its readings.

    ``station_id`` is the smallest current station whose ``measure_ids`` lists
    the measure, falling back to the measure's own station.
    """
    listing = (stations.select(F.col("id").alias("listing_station"),
                               F.explode("measure_ids").alias("measure_id"))
               .groupBy("measure_id").agg(F.min("listing_station").alias("listing_station")))
    return (measures.select(F.col("id").alias("measure_id"), F.col("station_id").alias("own_station"),
                            *MEASURE_ATTRIBUTES)
            .join(listing, "measure_id", "left")
            .select("measure_id", F.coalesce("listing_station", "own_station").alias("station_id"),
                    *MEASURE_ATTRIBUTES))


def window_filter(readings: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Readings whose calendar date lies in ``[start, end]``.

    The bounds are applied to the raw timestamp so they reach the Parquet scan
    as pushed filters.
    """
    lo = dt.datetime.combine(_as_date(start), dt.time())
    hi = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time())
    return readings.where((F.col("date_time") >= F.lit(lo).cast("timestamp_ntz"))
                          & (F.col("date_time") < F.lit(hi).cast("timestamp_ntz")))


def latest_reading_per_key(raw: DataFrame, order: str = "fetched_at") -> DataFrame:
    """One row per (measure, time): value and quality of the latest fetch, NULL included."""
    return (raw.groupBy(*READING_KEY)
            .agg(F.max_by(F.struct("value", "quality", order), order).alias("r"))
            .select(*READING_KEY, "r.value", "r.quality", F.col(f"r.{order}").alias(order)))


def denormalise(readings: DataFrame, attributes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings with measure attributes, readings of unknown measures).

    ``attributes`` is a per-measure dimension; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and falls back to
    a sort-merge join otherwise.
    """
    known = readings.join(attributes, "measure_id", "inner")
    unknown = readings.join(attributes.select("measure_id"), "measure_id", "left_anti")
    return known, unknown


def rows_to_merge(landed: DataFrame, measures: DataFrame, stored: DataFrame, fetched_since: dt.datetime,
                  start: str | dt.date, end: str | dt.date, buffer_days: int = 7) -> DataFrame:
    """Landed rows fetched since then, and earlier ones inside the ranges that a measure lacks."""
    ranges = missing_ranges(measures, coverage(stored), start, end, buffer_days)
    day = F.to_date("date_time")
    late = F.col("fetched_at") >= F.lit(fetched_since)
    missing = landed.where(~late).join(
        ranges,
        (landed["measure_id"] == ranges["r_measure"]) & day.between(ranges["range_start"], ranges["range_end"]),
        "left_semi")
    return landed.where(late).unionByName(missing)


def readings_backfill(raw: DataFrame, measures: DataFrame, stations: DataFrame,
                      start: str | dt.date = "2021-01-01", end: str | dt.date = "2026-01-01",
                      stored: DataFrame | None = None, buffer_days: int = 7,
                      fetched_since: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(readings table, quarantined readings) for the window ``[start, end]``.

    Without ``stored`` every landed row in the window is loaded.  With a stored
    table they are merged into it, so corrections of any age are applied, and
    stopping and running again, or running twice, leaves the same table.

    ``fetched_since``, the time up to which the stored table has all landed
    rows, saves reading them again: then only later fetches are merged, and
    those inside the missing ranges of each measure (head and tail, each with
    a ``buffer_days`` overlap).
    """
    attrs = measure_attributes(measures, stations)
    landed = window_filter(raw, start, end)
    if stored is not None and fetched_since is not None:
        landed = rows_to_merge(landed, measures, stored, fetched_since, start, end, buffer_days)
    latest = latest_reading_per_key(landed)
    known, unknown = denormalise(latest, attrs)
    fresh = known.select(*READINGS_COLUMNS, "fetched_at")
    if stored is None:
        return fresh.drop("fetched_at"), unknown
    return partial_upsert(stored, fresh), unknown


def partial_upsert(target: DataFrame, updates: DataFrame, order: str = "fetched_at",
                   changing: tuple[str, ...] = ("value", "quality")) -> DataFrame:
    """Merge updates into stored readings.

    On a key clash only the ``changing`` columns change, and they change even
    to NULL; every other column keeps the stored value.  New keys enter with
    their own columns.  Among several updates of one key the one with the
    greatest ``order`` wins.
    """
    cols = [c for c in target.columns]
    upd = latest_by(updates, READING_KEY, order) if order in updates.columns else updates
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("t_present"))
    u = upd.select(*[F.col(c).alias(f"u_{c}") for c in cols if c in upd.columns],
                   F.lit(True).alias("u_present"))
    cond = (t["t_measure_id"] == u["u_measure_id"]) & (t["t_date_time"] == u["u_date_time"])
    j = t.join(u, cond, "full_outer")
    out = []
    for c in cols:
        if c in changing:
            out.append(F.when(F.col("u_present"), F.col(f"u_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        elif f"u_{c}" in j.columns:
            out.append(F.when(F.col("t_present"), F.col(f"t_{c}")).otherwise(F.col(f"u_{c}")).alias(c))
        else:
            out.append(F.col(f"t_{c}").alias(c))
    return j.select(*out)


def coverage(readings: DataFrame) -> DataFrame:
    """First and last stored date (and row count) per measure with stored readings."""
    return (readings.groupBy("measure_id")
            .agg(F.to_date(F.min("date_time")).alias("first_date"),
                 F.to_date(F.max("date_time")).alias("last_date"),
                 F.count(F.lit(1)).alias("n_readings")))


def missing_ranges(measures: DataFrame, cov: DataFrame, start: str | dt.date = "2021-01-01",
                   end: str | dt.date = "2026-01-01", buffer_days: int = 7) -> DataFrame:
    """Date ranges still to fetch per measure, assuming stored coverage is contiguous.

    No coverage gives ``(start, end)``.  Otherwise a head range
    ``(start, least(lo + buffer, end))`` when ``start < lo`` and a tail range
    ``(greatest(hi - buffer, start), end)`` when ``end > hi``.  Holes inside
    the coverage are not found, and the two ranges may overlap.
    """
    s = F.lit(_as_date(start))
    e = F.lit(_as_date(end))
    m = measures.select(F.col("id").alias("r_measure")).join(
        cov.select(F.col("measure_id").alias("r_measure"), "first_date", "last_date"), "r_measure", "left")
    lo, hi = F.col("first_date"), F.col("last_date")
    none = F.struct(s.alias("range_start"), e.alias("range_end"))
    head = F.when(s < lo, F.struct(s.alias("range_start"),
                                   F.least(F.date_add(lo, buffer_days), e).alias("range_end")))
    tail = F.when(e > hi, F.struct(F.greatest(F.date_sub(hi, buffer_days), s).alias("range_start"),
                                   e.alias("range_end")))
    ranges = F.when(lo.isNull(), F.array(none)).otherwise(F.array_compact(F.array(head, tail)))
    return (m.select("r_measure", F.explode(ranges).alias("r"))
            .select("r_measure", "r.range_start", "r.range_end"))


def rows_loaded_report(measures: DataFrame, readings: DataFrame, landed: DataFrame,
                       start: str | dt.date = "2021-01-01", end: str | dt.date = "2026-01-01") -> DataFrame:
    """Rows stored per current measure (0 when none) and keys landed more than once."""
    loaded = readings.groupBy("measure_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    corrected = (window_filter(landed, start, end)
                 .groupBy(*READING_KEY).agg((F.min("fetched_at") < F.max("fetched_at")).alias("again"))
                 .groupBy("measure_id").agg(F.count_if("again").alias("n_corrected")))
    return (measures.select(F.col("id").alias("measure_id"))
            .join(loaded, "measure_id", "left").join(corrected, "measure_id", "left")
            .select("measure_id", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.coalesce("n_corrected", F.lit(0)).cast("bigint").alias("n_corrected")))


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Holes inside each series: readings that follow each other more than the measure's period apart.

    Readings are compared within a day, and the ends of the days with each
    other, so that a series with very many readings is no task of its own.
    """
    series = readings.where("period > 0").select("measure_id", F.col("period").cast("bigint").alias("period"), "date_time",
                                                 F.to_date("date_time").alias("day"))
    in_day = Window.partitionBy("measure_id", "day").orderBy("date_time")
    within = series.select("measure_id", "period", F.col("date_time").alias("gap_start"), F.lead("date_time").over(in_day).alias("gap_end"))
    days = series.groupBy("measure_id", "day").agg(F.any_value("period").alias("period"), F.min("date_time").alias("first"), F.max("date_time").alias("last"))
    between = days.select("measure_id", "period", F.col("last").alias("gap_start"),
                          F.lead("first").over(Window.partitionBy("measure_id").orderBy("day")).alias("gap_end"))
    apart = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
    # The last missing time lies before the end of the gap, never on it.
    missing = F.expr("(apart - 1) div (period * 1000000)")
    return (within.unionByName(between).withColumn("apart", apart).where("apart > period * 1000000")
            .select("measure_id", "gap_start", "gap_end", missing.alias("missing_readings")))


def monthly_summary(readings: DataFrame) -> DataFrame:
    """Per measure and month: readings stored, those with a number, and the mean of these."""
    number = F.nanvl("value", F.lit(None).cast("double"))
    return (readings.groupBy("measure_id", F.trunc(F.to_date("date_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.count(number).alias("n_values"), F.avg(number).alias("mean_value")))


def timestamp_plausibility(readings: DataFrame, first_year: int = 1990, last_year: int = 2030) -> DataFrame:
    """Flag a series whose timestamps include any year outside ``[first_year, last_year]``."""
    bad = ~F.year("date_time").between(first_year, last_year)
    return (readings.groupBy("measure_id")
            .agg(F.count_if(bad).alias("bad_rows"),
                 F.min("date_time").alias("first_time"), F.max("date_time").alias("last_time"))
            .select("measure_id", (F.col("bad_rows") == 0).alias("plausible"),
                    F.col("bad_rows").cast("bigint").alias("bad_rows"), "first_time", "last_time"))


def write_readings(readings: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store readings clustered by station and time.

    Range partitioning on ``(station_id, date_time)`` and sorting inside each
    file gives tight row-group statistics, so a station or time filter skips
    most of the table. Without ``partitions``, adaptive execution sizes the files.
    """
    by = ["station_id", "date_time"]
    ranged = readings.repartitionByRange(partitions, *by) if partitions else readings.repartitionByRange(*by)
    (ranged.sortWithinPartitions("station_id", "date_time")
     .write.mode("errorifexists").parquet(path))
