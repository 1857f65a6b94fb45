"""Spatial jobs: distances to the river, nearest sites, catchment membership and areas."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverclimate.functions.text import nan_to_null
from riverclimate.functions.numeric import round_half_away
from riverclimate.functions.geo import with_osgb
from riverclimate.io import read_table
from riverclimate.operators import areas, boundaries, climate, overlaps, polygons, spatial, stations, trends
from riverclimate.plans import tables
from riverclimate.plans.lineage import cut_lineage
from riverclimate.sources import exports

STATION_BUFFER_M = 1000.0
CORRIDOR_M = 5000.0


def _river_segments(spark: SparkSession, base: str, name: str = tables.RIVER) -> DataFrame:
    return spatial.line_segments(tables.river_links(spark, base, name))


def _projected_stations(spark: SparkSession, base: str) -> DataFrame:
    return spatial.project_points(tables.current_stations(spark, base), "long", "lat")


def stations_within(spark: SparkSession, base: str, buffer_m: float, name: str = tables.RIVER) -> DataFrame:
    """``(station_id, dist_m)`` for located current stations within ``buffer_m`` of the river."""
    pts = _projected_stations(spark, base).withColumnRenamed("id", "station_id")
    return spatial.points_near_lines(pts, "station_id", _river_segments(spark, base, name), buffer_m)


def stations_near_river(spark: SparkSession, base: str, buffer_m: float = STATION_BUFFER_M) -> DataFrame:
    """Stations within the buffer of the river's lines, nearest first."""
    near = stations_within(spark, base, buffer_m)
    st = tables.current_stations(spark, base).select(F.col("id").alias("station_id"), "label")
    return near.join(st, "station_id").select("station_id", "label", "dist_m").orderBy("dist_m", "station_id")


def site_river_distance(spark: SparkSession, base: str, name: str = tables.RIVER) -> DataFrame:
    """Distance from every located weather site to the nearest point of the river."""
    sites = spatial.project_points(tables.located_sites(spark, base), "longitude", "latitude")
    d = spatial.nearest_line_distance(sites.select("site_id", "px", "py"), "site_id",
                                      _river_segments(spark, base, name))
    return d.join(sites.select("site_id", "site_name"), "site_id").select("site_id", "site_name", "dist_m")


def corridor_sites(spark: SparkSession, base: str, within_m: float = CORRIDOR_M,
                   name: str = tables.RIVER) -> DataFrame:
    """``(site_id, dist_m)`` for located weather sites within ``within_m`` of the river.

    One grid join with cells of the corridor width finds them, with their
    exact distance; sites farther out are never searched for.
    """
    sites = spatial.project_points(tables.located_sites(spark, base), "longitude", "latitude")
    return spatial.points_near_lines(sites.select("site_id", "px", "py"), "site_id",
                                     _river_segments(spark, base, name), within_m)


def corridor_weather(spark: SparkSession, base: str, within_m: float = CORRIDOR_M) -> DataFrame:
    """Hourly temperature of sites within ``within_m`` of the river, with their distance."""
    near = corridor_sites(spark, base, within_m).select("site_id", F.col("dist_m").alias("dist_to_river_m"))
    obs = tables.air_observations(spark, base, sites=near)
    return obs.join(near, "site_id", "inner").select(
        "site_id", "validity_time", F.col("t").alias("screen_temperature_c"), "dist_to_river_m")


def corridor_species_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Species heat exposure over the corridor sites only."""
    obs = corridor_weather(spark, base).select("site_id", "validity_time", F.col("screen_temperature_c").alias("t"))
    return climate.species_exposure(obs, read_table(spark, base, "fish_species")).select(
        "common_name", "stress_site_hours", "lethal_site_hours", "max_observed_air_c")


def nearest_met_site(spark: SparkSession, base: str) -> DataFrame:
    """The closest weather site to every current station by great-circle distance."""
    st = tables.current_stations(spark, base)
    probes = (st.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
              .select(F.col("id").alias("probe_id"), F.col("lat").alias("p_lat"), F.col("long").alias("p_lon")))
    sites = tables.located_sites(spark, base)
    best = spatial.nearest_site(probes, sites.select("site_id", F.col("latitude").alias("s_lat"),
                                                     F.col("longitude").alias("s_lon")))
    return (st.select(F.col("id").alias("station_id"))
            .join(best.withColumnRenamed("probe_id", "station_id"), "station_id", "left")
            .join(sites.select("site_id", "site_name"), "site_id", "left")
            .select("station_id", "site_id", "site_name", round_half_away("dist_m", 0).alias("dist_m")))


def snap_sites_to_stations(spark: SparkSession, base: str) -> DataFrame:
    """Each located site snapped to the nearest located station in squared degrees."""
    st = tables.current_stations(spark, base).where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    sites = tables.located_sites(spark, base)
    best = spatial.nearest_point_planar(
        sites.select(F.col("site_id").alias("probe_id"), F.col("longitude").alias("px"), F.col("latitude").alias("py")),
        st.select(F.col("id").alias("cand_id"), F.col("long").alias("cx0"), F.col("lat").alias("cy0")))
    return best.select(F.col("probe_id").alias("site_id"), F.col("cand_id").alias("station_id"), F.col("sq").alias("sq_deg"))


def sites_in_catchments(spark: SparkSession, base: str) -> DataFrame:
    """Every (catchment, site) where the located site lies inside the catchment."""
    return _sites_inside(spark, base, tables.parsed_shapes(spark, base))


def _sites_inside(spark: SparkSession, base: str, shapes: DataFrame) -> DataFrame:
    sites = tables.located_sites(spark, base).select("site_id", F.col("longitude").alias("lon"),
                                                     F.col("latitude").alias("lat"))
    return polygons.points_in_polygons(sites, shapes)


def load_catchments(spark: SparkSession, base: str) -> DataFrame:
    """Current boundaries with typed geometry (NULL when unparseable) and part/ring counts."""
    s = tables.shapes(spark, base)
    n_rings = F.aggregate(F.col("geometry"), F.lit(0), lambda acc, p: acc + F.size(p))
    return s.select("nrfa_station_id", "area_km2", "geometry",
                    F.when(F.col("geometry").isNotNull(), F.size("geometry")).alias("n_parts"),
                    F.when(F.col("geometry").isNotNull(), n_rings).alias("n_rings"))


def catchment_areas(spark: SparkSession, base: str) -> DataFrame:
    s = tables.parsed_shapes(spark, base)
    return (polygons.planar_areas(s).join(s.select("nrfa_station_id", F.col("area_km2").alias("stated_area_km2")),
                                          "nrfa_station_id")
            .select("nrfa_station_id", "computed_area_km2", "stated_area_km2"))


def reproject_catchments(spark: SparkSession, base: str) -> DataFrame:
    v = polygons.vertices(tables.parsed_shapes(spark, base))
    return with_osgb(v, "lon", "lat").select("nrfa_station_id", "part", "ring", "vertex", "easting", "northing")


def catchment_geojson_export(spark: SparkSession, base: str) -> DataFrame:
    s = tables.parsed_shapes(spark, base)
    props = F.struct("nrfa_station_id", "area_km2")
    return s.select("nrfa_station_id", exports.polygon_feature(F.col("geometry"), props).alias("feature"))


def _sum_up(spark: SparkSession, base: str, table: str, values: Sequence[str], reduce: Callable[[DataFrame], DataFrame], together: str = "validity_time",
            keep: Callable[[DataFrame], DataFrame] = lambda rows: rows, catchments: DataFrame | None = None) -> DataFrame:
    """``reduce`` over the site-hours in each catchment, with the catchment's id and stated area.

    ``keep`` chooses the table's rows; ``catchments`` names those to look at, all by default.
    """
    shapes = tables.shapes(spark, base)
    if catchments is not None:
        shapes = shapes.join(catchments.select("nrfa_station_id"), "nrfa_station_id", "left_semi")
    known = areas.numbered(shapes.select("nrfa_station_id", "area_km2"))
    holders = areas.areas_by_site(_sites_inside(spark, base, shapes.where("geometry is not null")), known)
    found = areas.sum_up(keep(read_table(spark, base, table)), holders, values, together, reduce)
    return found.join(F.broadcast(known), "area").drop("area")


def catchment_hourly_temperature(spark: SparkSession, base: str,
                                 keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Hourly air temperature per catchment from the sites inside it (unweighted)."""
    hourly = lambda rows: rows.groupBy("area", "day", "validity_time").agg(
        F.count(F.lit(1)).alias("sites_reporting"), F.avg("screen_temperature_c").alias("mean_air_temp_c"),
        F.max("screen_temperature_c").alias("max_air_temp_c"), F.min("screen_temperature_c").alias("min_air_temp_c"),
        F.avg("surface_temperature_c").alias("mean_surface_temp_c"), F.avg("feels_like_temperature_c").alias("mean_feels_like_temp_c"))
    values = ["screen_temperature_c", "surface_temperature_c", "feels_like_temperature_c"]
    return _sum_up(spark, base, "site_temperature", values, hourly, keep=keep).select(
        "nrfa_station_id", "validity_time", "sites_reporting", "area_km2", "mean_air_temp_c", "max_air_temp_c",
        "min_air_temp_c", "mean_surface_temp_c", "mean_feels_like_temp_c")


def catchment_hourly_rainfall(spark: SparkSession, base: str, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                              catchments: DataFrame | None = None) -> DataFrame:
    """Hourly rainfall per catchment from the sites inside it."""
    hourly = lambda rows: rows.groupBy("area", "day", "validity_time").agg(
        F.count(F.lit(1)).alias("sites_reporting"), F.avg("rainfall_mm_1h").alias("mean_rainfall_mm_1h"),
        F.sum("rainfall_mm_1h").alias("total_rainfall_mm_1h"), F.max("rainfall_mm_1h").alias("max_rainfall_mm_1h"),
        F.avg("snowfall_mm_1h").alias("mean_snowfall_mm_1h"))
    return _sum_up(spark, base, "site_precipitation", ["rainfall_mm_1h", "snowfall_mm_1h"], hourly, keep=keep, catchments=catchments).select(
        "nrfa_station_id", "validity_time", "sites_reporting", "area_km2", "mean_rainfall_mm_1h",
        "total_rainfall_mm_1h", "max_rainfall_mm_1h", "mean_snowfall_mm_1h")


def catchment_daily_rainfall(spark: SparkSession, base: str, catchments: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """``(nrfa_station_id, day, mm)``: the hourly mean rainfall of some catchments added up by day, of the given ``days`` alone."""
    daily = lambda rows: (rows.groupBy("area", "day", "validity_time").agg(F.avg("rainfall_mm_1h").alias("mm"))
                          .groupBy("area", "day").agg(F.sum("mm").alias("mm")))
    keep = lambda rows: rows if days is None else rows.join(days, F.to_date("validity_time") == F.col("day"), "left_semi")
    return _sum_up(spark, base, "site_precipitation", ["rainfall_mm_1h"], daily, "day", keep, catchments).select("nrfa_station_id", "day", "mm")


def catchment_climate(spark: SparkSession, base: str, as_of: str = "2026-01-01T00:00:00", days: int = 90) -> DataFrame:
    recent = lambda rows: climate.trailing(rows, as_of, days)
    t, r = catchment_hourly_temperature(spark, base, recent), catchment_hourly_rainfall(spark, base, recent)
    return t.join(r.select("nrfa_station_id", "validity_time", "mean_rainfall_mm_1h", "total_rainfall_mm_1h"),
                  ["nrfa_station_id", "validity_time"], "inner").select(
        "nrfa_station_id", "validity_time", "mean_air_temp_c", "max_air_temp_c", "min_air_temp_c",
        "mean_rainfall_mm_1h", "total_rainfall_mm_1h")


def catchment_daily(hourly: DataFrame) -> DataFrame:
    """Daily catchment climate; days missing a temperature aggregate are dropped."""
    d = (hourly.groupBy("nrfa_station_id", F.to_date("validity_time").alias("day"))
         .agg(F.avg("mean_air_temp_c").alias("mean_temp_c"), F.min("min_air_temp_c").alias("min_temp_c"),
              F.max("max_air_temp_c").alias("max_temp_c"),
              F.coalesce(F.sum("total_rainfall_mm_1h"), F.lit(0.0)).alias("rainfall_mm")))
    return d.where(F.col("mean_temp_c").isNotNull() & F.col("min_temp_c").isNotNull()
                   & F.col("max_temp_c").isNotNull())


def catchment_daily_climate(spark: SparkSession, base: str) -> DataFrame:
    return catchment_daily(catchment_climate(spark, base))


def catchment_species_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per catchment and species: hours whose catchment-mean air reaches the stress band or lethal limit."""
    sp = read_table(spark, base, "fish_species").select("common_name", "stress_temp_max_c", "lethal_temp_max_c")
    t, stress, lethal = F.col("t"), F.col("stress_temp_max_c"), F.col("lethal_temp_max_c")

    def hours(rows: DataFrame) -> DataFrame:
        # Hours that are hot for no species stay, with no name: their catchments are reported, too.
        return (rows.groupBy("area", "day", "validity_time").agg(F.avg("screen_temperature_c").alias("t")).where(t.isNotNull())
                .join(F.broadcast(sp), t >= F.least(stress, lethal), "left").groupBy("area", "common_name")
                .agg(F.count_if((t >= stress) & (t < lethal)).alias("stress"), F.count_if(t >= lethal).alias("lethal"))
                .groupBy("area").agg(F.collect_list(F.struct("common_name", "stress", "lethal")).alias("hot")))

    found = _sum_up(spark, base, "site_temperature", ["screen_temperature_c"], hours)
    own = F.filter("hot", lambda h: h["common_name"] == F.col("common_name"))
    # Every catchment meets the fixed ten-row species list.
    return found.crossJoin(F.broadcast(sp.select("common_name"))).withColumn("own", F.get(own, F.lit(0))).select(
        "nrfa_station_id", "common_name", F.coalesce("own.stress", F.lit(0)).cast("bigint").alias("stress_hours"),
        F.coalesce("own.lethal", F.lit(0)).cast("bigint").alias("lethal_hours"))


def catchment_heat_days(spark: SparkSession, base: str) -> DataFrame:
    """Per catchment and species: days whose hottest site-hour inside the catchment reaches its limits.

    The daily maximum is taken over every site-hour of the sites inside the
    catchment, so it equals the maximum of the hourly catchment maxima.
    """
    hottest = lambda rows: rows.groupBy("area", "day").agg(F.max("screen_temperature_c").alias("t_max"))
    daily = _sum_up(spark, base, "site_temperature", ["screen_temperature_c"], hottest, "day")
    return climate.species_heat_days(daily, read_table(spark, base, "fish_species"), "nrfa_station_id")


def catchment_annual_air_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per catchment and year: mean and highest air temperature of all site-hours of the sites inside it."""
    t = F.col("screen_temperature_c")
    # Days are summed up first, by the tasks that have them, so few rows of each catchment are shuffled.
    yearly = lambda rows: (rows.where(t.isNotNull()).groupBy("area", F.year("day").alias("yr"))
                           .agg(F.sum(t).alias("total"), F.max(t).alias("top"), F.count(t).alias("n")))
    return _sum_up(spark, base, "site_temperature", ["screen_temperature_c"], yearly, "day").select(
        "nrfa_station_id", "yr", round_half_away(F.col("total") / F.col("n"), 2).alias("mean_annual_air_temp_c"),
        round_half_away("top", 1).alias("max_air_temp_c"), F.col("n").alias("obs_count"))


def station_catchment_match(spark: SparkSession, base: str) -> DataFrame:
    cur = stations.current_shapes(read_table(spark, base, "catchment_shapes"))
    return stations.catchment_match(tables.current_stations(spark, base), cur)


def tidal_station_catchments(spark: SparkSession, base: str) -> DataFrame:
    cur = stations.current_shapes(read_table(spark, base, "catchment_shapes"))
    return stations.tidal_catchments(read_table(spark, base, "station_catchments"), cur)


def primary_catchment(spark: SparkSession, base: str) -> DataFrame:
    return stations.primary_catchment(read_table(spark, base, "station_catchments"))


def station_boundary_fallback(spark: SparkSession, base: str) -> DataFrame:
    cur = stations.current_shapes(read_table(spark, base, "catchment_shapes"))
    return stations.boundary_fallback(tables.current_stations(spark, base), cur,
                                      read_table(spark, base, "station_catchments"))


def match_funnel(spark: SparkSession, base: str, buffer_m: float = 2000.0) -> DataFrame:
    """Stations near the river; of those, flow gauges; of those, matched to a boundary."""
    near = stations_within(spark, base, buffer_m).select("station_id")
    flow = stations.measures_of(tables.station_rows(spark, base), tables.current_measures(spark, base), ["FLOW"])
    matched = station_catchment_match(spark, base).select("station_id")
    tagged = (near.join(flow.select("station_id").distinct().withColumn("is_flow", F.lit(True)), "station_id", "left")
              .join(matched.distinct().withColumn("is_matched", F.lit(True)), "station_id", "left"))
    is_flow = F.coalesce("is_flow", F.lit(False))
    return tagged.agg(F.count(F.lit(1)).alias("near_river"),
                      F.count_if(is_flow).cast("bigint").alias("flow_gauges"),
                      F.count_if(is_flow & F.coalesce("is_matched", F.lit(False))).cast("bigint").alias("matched"))


def select_stations_to_load(spark: SparkSession, base: str, sample_size: int = 5,
                            buffer_m: float = STATION_BUFFER_M) -> DataFrame:
    """A national temperature sample plus temperature and flow stations near the river."""
    rows = tables.station_rows(spark, base)
    cand = stations.measures_of(rows, tables.current_measures(spark, base), ["TEMPERATURE", "FLOW"])
    cand = cand.join(rows.select(F.col("id").alias("station_id")), "station_id", "left_semi")
    temp = cand.where(F.col("parameter") == "TEMPERATURE").select("station_id").distinct()
    sample = temp.orderBy("station_id").limit(sample_size).withColumn("selected_by", F.lit("sample"))
    near = stations_within(spark, base, buffer_m).join(cand.select("station_id").distinct(), "station_id", "left_semi")
    river = (near.select("station_id").join(sample.select("station_id"), "station_id", "left_anti")
             .withColumn("selected_by", F.lit("river")))
    return sample.unionByName(river)


# Reference SQL (DuckDB).  The nearest-site statements are brute force over
# every pair, independent of the grid search used by the jobs.
_STATIONS_CTE = """
valid_stations AS (
  SELECT * FROM hydro_stations
  WHERE id IS NOT NULL AND length(trim(id)) > 0 AND NOT coalesce(isnan(lat) OR isnan(long), false)
), stations AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM valid_stations) WHERE rn = 1
), shapes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY nrfa_station_id ORDER BY loaded_at DESC) AS rn
    FROM catchment_shapes) WHERE rn = 1
), sites AS (
  SELECT * FROM met_sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
)"""

NEAREST_MET_SITE_SQL = f"""
WITH {_STATIONS_CTE},
pairs AS (
  SELECT s.id AS station_id, m.site_id, m.site_name,
         2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin(radians(m.latitude - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(m.latitude)) * pow(sin(radians(m.longitude - s.long) / 2), 2))))
           AS d
  FROM stations s JOIN sites m ON s.lat IS NOT NULL AND s.long IS NOT NULL
), best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY d, site_id) AS rn FROM pairs) WHERE rn = 1
)
SELECT s.id AS station_id, b.site_id, b.site_name, CAST(round(CAST(b.d AS DECIMAL(38,10)), 0) AS DOUBLE) AS dist_m
FROM stations s LEFT JOIN best b ON b.station_id = s.id
"""

SNAP_SITES_TO_STATIONS_SQL = f"""
WITH {_STATIONS_CTE},
pairs AS (
  SELECT m.site_id, s.id AS station_id,
         (s.lat - m.latitude) * (s.lat - m.latitude) + (s.long - m.longitude) * (s.long - m.longitude) AS sq_deg
  FROM sites m JOIN stations s ON s.lat IS NOT NULL AND s.long IS NOT NULL
)
SELECT site_id, station_id, sq_deg FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY sq_deg, station_id) AS rn FROM pairs) WHERE rn = 1
"""

STATION_CATCHMENT_MATCH_SQL = f"""
WITH {_STATIONS_CTE}
SELECT s.id AS station_id, s.nrfa_station_id, c.area_km2
FROM stations s JOIN shapes c ON c.nrfa_station_id = s.nrfa_station_id
"""

TIDAL_STATION_CATCHMENTS_SQL = f"""
WITH {_STATIONS_CTE},
pairs AS (SELECT DISTINCT station_id, nrfa_station_id FROM station_catchments)
SELECT p.station_id,
       list_sort(coalesce(list(p.nrfa_station_id) FILTER (WHERE c.nrfa_station_id IS NOT NULL), [])) AS members,
       sum(c.area_km2) AS total_area_km2
FROM pairs p LEFT JOIN shapes c ON c.nrfa_station_id = p.nrfa_station_id GROUP BY 1
"""

PRIMARY_CATCHMENT_SQL = """
SELECT station_id, min(nrfa_station_id) AS nrfa_station_id FROM station_catchments GROUP BY 1
"""

STATION_BOUNDARY_FALLBACK_SQL = f"""
WITH {_STATIONS_CTE},
own AS (SELECT s.id AS station_id, c.nrfa_station_id, 'own' AS source
        FROM stations s JOIN shapes c ON length(trim(s.nrfa_station_id)) > 0
                                     AND trim(s.nrfa_station_id) = c.nrfa_station_id)
SELECT * FROM own
UNION ALL
SELECT DISTINCT m.station_id, m.nrfa_station_id, 'tidal' AS source
FROM station_catchments m
WHERE m.station_id IN (SELECT id FROM stations) AND m.station_id NOT IN (SELECT station_id FROM own)
  AND m.nrfa_station_id IN (SELECT nrfa_station_id FROM shapes)
"""

REFERENCE_SQL = {
    "nearest_met_site": NEAREST_MET_SITE_SQL,
    "snap_sites_to_stations": SNAP_SITES_TO_STATIONS_SQL,
    "station_catchment_match": STATION_CATCHMENT_MATCH_SQL,
    "tidal_station_catchments": TIDAL_STATION_CATCHMENTS_SQL,
    "primary_catchment": PRIMARY_CATCHMENT_SQL,
    "station_boundary_fallback": STATION_BOUNDARY_FALLBACK_SQL,
}


def dissolve_tidal_catchments(spark: SparkSession, base: str) -> DataFrame:
    """Union of the catchments mapped to each tidal station, with its true area."""
    members = read_table(spark, base, "station_catchments").select(F.col("station_id").alias("grp"), F.col("nrfa_station_id").alias("id")).distinct()
    # The shapes are read several times and so are the unions.
    unions = cut_lineage(boundaries.union_geometry(members, cut_lineage(tables.parsed_shapes(spark, base)))).withColumnRenamed("grp", "station_id")
    sizes = polygons.planar_areas(unions, "station_id").withColumnRenamed("computed_area_km2", "union_area_km2")
    return unions.join(sizes, "station_id", "left").select("station_id", "n_members", F.coalesce("union_area_km2", F.lit(0.0)).alias("union_area_km2"), "geometry")


def catchment_overlap_share(spark: SparkSession, base: str, min_km2: float = 1e-9) -> DataFrame:
    """Per ordered pair of overlapping catchments: overlap area and its share of the first."""
    shapes = cut_lineage(areas.numbered(tables.parsed_shapes(spark, base).where("nrfa_station_id is not null")))
    sizes = F.broadcast(polygons.planar_areas(shapes, "area").join(shapes.select("area", "nrfa_station_id"), "area"))
    a, b = (sizes.select(F.col("area").alias(k), F.col("nrfa_station_id").alias(f"{k}_id"), F.col("computed_area_km2").alias(f"{k}_km2")) for k in "ab")
    found = overlaps.shared_areas(shapes, "area").where(F.col("area_km2") > min_km2).join(a, "a").join(b, "b")
    # Each pair is found once and listed in both orders.
    orders = F.array(*[F.struct(F.col(f"{p}_id").alias("a_id"), F.col(f"{q}_id").alias("b_id"), F.col(f"{p}_km2").alias("km2")) for p, q in ("ab", "ba")])
    return found.select(F.col("area_km2").alias("overlap_km2"), F.explode(orders).alias("o")).select(
        "o.a_id", "o.b_id", "overlap_km2", F.least(F.lit(1.0), F.try_divide("overlap_km2", "o.km2")).alias("share_of_a"))


def station_climate_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Daily climate per station from its own catchment, its primary tidal one, or its nearest site."""
    from riverclimate.plans import climate as climate_jobs

    st = tables.current_stations(spark, base).select(
        F.col("id").alias("station_id"), F.trim("nrfa_station_id").alias("gauge"))
    prim = primary_catchment(spark, base).withColumnRenamed("nrfa_station_id", "primary")
    cand = st.join(prim, "station_id", "left").select(
        "station_id", F.coalesce(F.when(F.length("gauge") > 0, F.col("gauge")), F.col("primary")).alias("candidate"))
    hourly = catchment_climate(spark, base)
    has_climate = hourly.select(F.col("nrfa_station_id").alias("candidate")).distinct()
    chosen = cand.join(has_climate, "candidate", "left_semi")
    daily_c = catchment_daily(hourly).withColumnRenamed("nrfa_station_id", "candidate")
    from_catchment = chosen.join(daily_c, "candidate").select(
        "station_id", F.lit("catchment").alias("source"), F.col("candidate").alias("source_id"), "day",
        "mean_temp_c", "rainfall_mm")
    rest = cand.join(chosen.select("station_id"), "station_id", "left_anti")
    near = nearest_met_site(spark, base).where(F.col("site_id").isNotNull()).select("station_id", "site_id")
    daily_s = climate_jobs.site_daily_climate(spark, base)
    from_site = rest.join(near, "station_id").join(daily_s, "site_id").select(
        "station_id", F.lit("site").alias("source"), F.col("site_id").cast("string").alias("source_id"), "day",
        "mean_temp_c", "rainfall_mm")
    return from_catchment.unionByName(from_site)


def upstream_rain_and_flow(spark: SparkSession, base: str) -> DataFrame:
    """Daily flow at each gauge with a catchment, beside that day's rain on the catchment and the rain of the seven days before."""
    gauges = station_catchment_match(spark, base).select("station_id", "nrfa_station_id")
    value = nan_to_null(F.col("value"))
    flow = (tables.readings(spark, base, "FLOW").where(value.isNotNull()).join(gauges, "station_id")
            .groupBy("station_id", "nrfa_station_id", F.to_date("date_time").alias("day")).agg(F.avg("value").alias("mean_flow"), F.max("value").alias("max_flow")))
    # Days with flow alone are listed without rain, so that each has the days before it.
    rain = (catchment_daily_rainfall(spark, base, gauges).unionByName(flow.select("nrfa_station_id", "day", F.lit(None).cast("double").alias("mm")))
            .repartition("nrfa_station_id").groupBy("nrfa_station_id", "day").agg(F.sum("mm").alias("rain_mm")))
    before = Window.partitionBy("nrfa_station_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    recent = rain.withColumn("rain_prev_7d_mm", F.sum("rain_mm").over(before))
    return flow.join(recent, ["nrfa_station_id", "day"], "left").select(
        "station_id", "day", "nrfa_station_id", "mean_flow", "max_flow", "rain_mm", "rain_prev_7d_mm")


def rain_to_flow_lag(spark: SparkSession, base: str) -> DataFrame:
    """How many hours after rain on its catchment each gauge's flow responds: the correlation at each lag up to two days."""
    hour = lambda time: F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / 3600)
    gauges = station_catchment_match(spark, base).select("station_id", "nrfa_station_id")
    flow = (tables.readings(spark, base, "FLOW").where((F.col("period") <= 3600) & nan_to_null(F.col("value")).isNotNull()).join(gauges, "station_id")
            .groupBy("station_id", "nrfa_station_id", hour("date_time").alias("hour")).agg(F.avg("value").alias("flow")))
    rain = (catchment_hourly_rainfall(spark, base, catchments=gauges).where("mean_rainfall_mm_1h is not null and validity_time = date_trunc('HOUR', validity_time)")
            .select("nrfa_station_id", hour("validity_time").alias("hour"), F.col("mean_rainfall_mm_1h").alias("rain")))
    return trends.lagged_correlation(flow, rain)


# Reference SQL over catchments and the river corridor.  Beside the tables it reads ``catchment_sites``, the (nrfa_station_id,
# site_id) of sites inside catchments, and ``corridor``, the (site_id, dist_m) of sites near the river: DuckDB has no geometry to find them.
_CATCHMENT_CTE = """
t AS (SELECT DISTINCT site_id, validity_time, CASE WHEN NOT isnan(screen_temperature_c) THEN screen_temperature_c END AS t,
             CASE WHEN NOT isnan(surface_temperature_c) THEN surface_temperature_c END AS surface,
             CASE WHEN NOT isnan(feels_like_temperature_c) THEN feels_like_temperature_c END AS feels FROM site_temperature),
r AS (SELECT DISTINCT site_id, validity_time, rainfall_mm_1h AS rain, snowfall_mm_1h AS snow FROM site_precipitation),
stated AS (SELECT nrfa_station_id, arg_max(area_km2, loaded_at) AS area_km2 FROM catchment_shapes GROUP BY 1),
warmth AS (SELECT nrfa_station_id, validity_time, count(*) AS sites_reporting, any_value(area_km2) AS area_km2, avg(t) AS mean_air_temp_c,
                  max(t) AS max_air_temp_c, min(t) AS min_air_temp_c, avg(surface) AS mean_surface_temp_c, avg(feels) AS mean_feels_like_temp_c
           FROM t JOIN catchment_sites USING (site_id) JOIN stated USING (nrfa_station_id) GROUP BY 1, 2),
rain AS (SELECT nrfa_station_id, validity_time, count(*) AS sites_reporting, any_value(area_km2) AS area_km2, avg(rain) AS mean_rainfall_mm_1h,
                sum(rain) AS total_rainfall_mm_1h, max(rain) AS max_rainfall_mm_1h, avg(snow) AS mean_snowfall_mm_1h
         FROM r JOIN catchment_sites USING (site_id) JOIN stated USING (nrfa_station_id) GROUP BY 1, 2),
hourly AS (SELECT w.nrfa_station_id, w.validity_time, mean_air_temp_c, max_air_temp_c, min_air_temp_c, mean_rainfall_mm_1h, total_rainfall_mm_1h
           FROM warmth w JOIN rain r ON r.nrfa_station_id = w.nrfa_station_id AND r.validity_time = w.validity_time
           WHERE w.validity_time >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY),
daily AS (SELECT nrfa_station_id, CAST(validity_time AS DATE) AS day, avg(mean_air_temp_c) AS mean_temp_c, min(min_air_temp_c) AS min_temp_c,
                 max(max_air_temp_c) AS max_temp_c, coalesce(sum(total_rainfall_mm_1h), 0) AS rainfall_mm FROM hourly GROUP BY 1, 2
          HAVING avg(mean_air_temp_c) IS NOT NULL)"""

CATCHMENT_SQL = {
    "catchment_hourly_temperature": f"WITH {_CATCHMENT_CTE} SELECT * FROM warmth",
    "catchment_hourly_rainfall": f"WITH {_CATCHMENT_CTE} SELECT * FROM rain",
    "catchment_climate": f"WITH {_CATCHMENT_CTE} SELECT * FROM hourly",
    "catchment_daily_climate": f"WITH {_CATCHMENT_CTE} SELECT * FROM daily",
    "catchment_annual_air_trend": f"""WITH {_CATCHMENT_CTE} SELECT nrfa_station_id, CAST(year(validity_time) AS INTEGER) AS yr,
        CAST(round(CAST(avg(t) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_annual_air_temp_c,
        CAST(round(CAST(max(t) AS DECIMAL(38,10)), 1) AS DOUBLE) AS max_air_temp_c, count(t) AS obs_count
        FROM t JOIN catchment_sites USING (site_id) WHERE t IS NOT NULL GROUP BY 1, 2""",
    "catchment_species_exposure": f"""WITH {_CATCHMENT_CTE} SELECT nrfa_station_id, common_name,
        count(*) FILTER (WHERE mean_air_temp_c >= stress_temp_max_c AND mean_air_temp_c < lethal_temp_max_c) AS stress_hours,
        count(*) FILTER (WHERE mean_air_temp_c >= lethal_temp_max_c) AS lethal_hours
        FROM warmth CROSS JOIN fish_species WHERE mean_air_temp_c IS NOT NULL GROUP BY 1, 2""",
    "corridor_weather": f"WITH {_CATCHMENT_CTE} SELECT site_id, validity_time, t AS screen_temperature_c, dist_m AS dist_to_river_m FROM t JOIN corridor USING (site_id)",
    "corridor_species_exposure": f"""WITH {_CATCHMENT_CTE}, near AS (SELECT t FROM t JOIN corridor USING (site_id) WHERE t IS NOT NULL)
        SELECT common_name, count(*) FILTER (WHERE t >= stress_temp_max_c AND t < lethal_temp_max_c) AS stress_site_hours,
        count(*) FILTER (WHERE t >= lethal_temp_max_c) AS lethal_site_hours, CAST(round(CAST(max(t) AS DECIMAL(38,10)), 1) AS DOUBLE) AS max_observed_air_c
        FROM fish_species CROSS JOIN near GROUP BY 1""",
    "station_climate_fallback": f"""WITH {_CATCHMENT_CTE},
        gauged AS (SELECT id AS station_id, coalesce(nullif(trim(arg_max(coalesce(nrfa_station_id, ''), fetched_at)), ''),
                          (SELECT min(m.nrfa_station_id) FROM station_catchments m WHERE m.station_id = id)) AS gauge
                   FROM hydro_stations WHERE NOT coalesce(isnan(lat) OR isnan(long), false) GROUP BY id),
        chosen AS (SELECT * FROM gauged WHERE gauge IN (SELECT nrfa_station_id FROM hourly))
        SELECT station_id, 'catchment' AS source, gauge AS source_id, day, mean_temp_c, rainfall_mm
        FROM chosen JOIN daily ON daily.nrfa_station_id = gauge
        UNION ALL SELECT station_id, 'site', CAST(site_id AS VARCHAR), day, mean_temp_c, rainfall_mm
        FROM gauged JOIN nearest USING (station_id) JOIN site_days USING (site_id) WHERE station_id NOT IN (SELECT station_id FROM chosen)""",
    "upstream_rain_and_flow": f"""WITH {_CATCHMENT_CTE},
        wet AS (SELECT nrfa_station_id, CAST(validity_time AS DATE) AS day, sum(mean_rainfall_mm_1h) AS mm FROM rain GROUP BY 1, 2),
        f AS (SELECT b.station_id, CAST(date_time AS DATE) AS day, g.nrfa_station_id, avg(value) AS mean_flow, max(value) AS max_flow
              FROM backfill b JOIN gauges g ON g.station_id = b.station_id WHERE parameter = 'FLOW' AND value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3)
        SELECT f.*, (SELECT sum(mm) FROM wet WHERE wet.nrfa_station_id = f.nrfa_station_id AND wet.day = f.day) AS rain_mm,
               (SELECT sum(mm) FROM wet WHERE wet.nrfa_station_id = f.nrfa_station_id AND wet.day BETWEEN f.day - 7 AND f.day - 1) AS rain_prev_7d_mm FROM f""",
    "rain_to_flow_lag": f"""WITH {_CATCHMENT_CTE},
        f AS (SELECT b.station_id, g.nrfa_station_id, date_trunc('hour', date_time) AS h, avg(value) AS flow FROM backfill b JOIN gauges g ON g.station_id = b.station_id
              WHERE parameter = 'FLOW' AND period <= 3600 AND NOT isnan(value) GROUP BY 1, 2, 3),
        lags AS (SELECT DISTINCT station_id, nrfa_station_id, CAST(unnest(range(49)) AS INTEGER) AS lag_h FROM f),
        c AS (SELECT l.station_id, l.lag_h, l.nrfa_station_id, count(mean_rainfall_mm_1h) AS n_hours,
                     CASE WHEN min(flow) FILTER (WHERE mean_rainfall_mm_1h IS NOT NULL) < max(flow) FILTER (WHERE mean_rainfall_mm_1h IS NOT NULL)
                           AND min(mean_rainfall_mm_1h) < max(mean_rainfall_mm_1h) THEN corr(flow, mean_rainfall_mm_1h) END AS correlation
              FROM lags l JOIN f ON f.station_id = l.station_id
              LEFT JOIN rain r ON r.nrfa_station_id = l.nrfa_station_id AND r.validity_time = f.h - to_hours(l.lag_h) GROUP BY 1, 2, 3)
        SELECT *, correlation IS NOT NULL AND row_number() OVER (PARTITION BY station_id ORDER BY round(correlation, 9) DESC NULLS LAST, lag_h) = 1 AS is_best FROM c""",
}
