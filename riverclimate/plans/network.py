"""River network jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.operators import network
from riverclimate.plans import tables
from riverclimate.sources import exports


def load_river_network(spark: SparkSession, base: str) -> DataFrame:
    """The links table: one row per link, NaN lengths as NULL."""
    return tables.links(spark, base)


def named_river_links(spark: SparkSession, base: str, name: str = tables.RIVER) -> DataFrame:
    return tables.river_links(spark, base, name).select(
        "id", "watercourse_name", "watercourse_name_alternative", "length", "start_node", "end_node")


def connector_links(spark: SparkSession, base: str, max_gap_length: float = 1000.0) -> DataFrame:
    return network.connectors(tables.links(spark, base), max_gap_length).select(
        "id", "length", "start_node", "end_node")


def _bridged(spark: SparkSession, base: str, name: str = tables.RIVER) -> DataFrame:
    return network.gap_bridged(tables.links(spark, base), name)


def gap_bridged_river(spark: SparkSession, base: str, name: str = tables.RIVER) -> DataFrame:
    return _bridged(spark, base, name).select("id", "watercourse_name", "length", "start_node", "end_node", "bridged")


def river_nodes(spark: SparkSession, base: str, name: str = tables.RIVER) -> DataFrame:
    return network.node_degrees(_bridged(spark, base, name))


def link_components(spark: SparkSession, base: str) -> DataFrame:
    return network.link_components(tables.links(spark, base))


def river_network_summary(spark: SparkSession, base: str, name: str = tables.RIVER) -> DataFrame:
    return network.network_summary(tables.river_links(spark, base, name))


def whole_river_geometry(spark: SparkSession, base: str) -> DataFrame:
    return network.whole_river_geometry(tables.links(spark, base))


def river_geojson_export(spark: SparkSession, base: str, name: str = tables.RIVER) -> DataFrame:
    """The gap-bridged river as one GeoJSON feature per link."""
    b = _bridged(spark, base, name).where(F.col("geometry").isNotNull())
    props = F.struct("id", "watercourse_name", "length")
    return b.select("id", exports.line_feature(F.col("geometry"), props).alias("feature"))


def export_links_wkt(spark: SparkSession, base: str) -> DataFrame:
    """The links table with line geometry as well-known text."""
    return tables.links(spark, base).select(
        "id", "watercourse_name", "length", "start_node", "end_node",
        F.when(F.col("geometry").isNotNull(), exports.linestring_wkt(F.col("geometry"))).alias("geometry_wkt"))


# Reference SQL (DuckDB).  The gap-bridged river and the components are
# stated as recursive queries with set semantics, independent of the
# star-contraction used by the jobs.
LINKS_CTE = """
links AS (
  SELECT id, any_value(watercourse_name) AS watercourse_name,
         any_value(watercourse_name_alternative) AS watercourse_name_alternative,
         any_value(CASE WHEN isnan(length) THEN NULL ELSE length END) AS length,
         any_value(start_node) AS start_node, any_value(end_node) AS end_node
  FROM river_links GROUP BY id
), named AS (
  SELECT * FROM links WHERE watercourse_name = 'River Wendle' OR watercourse_name_alternative = 'River Wendle'
), conn AS (
  SELECT * FROM links WHERE watercourse_name IS NULL AND watercourse_name_alternative IS NULL AND length <= 1000
)"""

NAMED_RIVER_LINKS_SQL = f"""
WITH {LINKS_CTE}
SELECT id, watercourse_name, watercourse_name_alternative, length, start_node, end_node FROM named
"""

CONNECTOR_LINKS_SQL = f"""
WITH {LINKS_CTE}
SELECT id, length, start_node, end_node FROM conn
"""

BRIDGED_CTE = f"""
{LINKS_CTE}, bridged_ids AS (
  WITH RECURSIVE reach(id, start_node, end_node) AS (
    SELECT id, start_node, end_node FROM named
    UNION
    SELECT c.id, c.start_node, c.end_node FROM conn c JOIN reach r
      ON c.start_node IN (r.start_node, r.end_node) OR c.end_node IN (r.start_node, r.end_node)
  ) SELECT DISTINCT id FROM reach
), bridged AS (
  SELECT l.*, l.id NOT IN (SELECT id FROM named) AS bridged FROM links l WHERE l.id IN (SELECT id FROM bridged_ids)
)"""

GAP_BRIDGED_RIVER_SQL = f"""
WITH {BRIDGED_CTE}
SELECT id, watercourse_name, length, start_node, end_node, bridged FROM bridged
"""

RIVER_NODES_SQL = f"""
WITH {BRIDGED_CTE}
SELECT node_id, CAST(count(*) AS BIGINT) AS degree FROM (
  SELECT start_node AS node_id FROM bridged UNION ALL SELECT end_node FROM bridged)
WHERE node_id IS NOT NULL GROUP BY 1
"""

RIVER_NETWORK_SUMMARY_SQL = f"""
WITH {LINKS_CTE}
SELECT CAST(count(*) AS BIGINT) AS total_links,
       CAST(round(CAST(sum(length) / 1000 AS DECIMAL(38,10)), 1) AS DOUBLE) AS total_length_km,
       CAST(count(DISTINCT watercourse_name) AS BIGINT) AS distinct_named_rivers
FROM named
"""

LINK_COMPONENTS_SQL = f"""
WITH {LINKS_CTE},
edges AS (SELECT id, start_node AS a, end_node AS b FROM links WHERE start_node IS NOT NULL AND end_node IS NOT NULL),
adj AS (SELECT a AS x, b AS y FROM edges UNION SELECT b, a FROM edges),
reach AS (
  WITH RECURSIVE r(node, other) AS (
    SELECT x, x FROM adj
    UNION
    SELECT r.node, adj.y FROM r JOIN adj ON adj.x = r.other
  ) SELECT node, min(other) AS comp FROM r GROUP BY node
)
SELECT reach.comp AS component_id, CAST(count(DISTINCT node) AS BIGINT) AS node_count,
       CAST((SELECT count(DISTINCT e.id) FROM edges e JOIN reach r2 ON r2.node = e.a WHERE r2.comp = reach.comp)
            AS BIGINT) AS link_count
FROM reach GROUP BY reach.comp
"""

WHOLE_RIVER_GEOMETRY_SQL = """
WITH links AS (SELECT id, any_value(watercourse_name) AS watercourse_name, any_value(geometry) AS geometry
               FROM river_links GROUP BY id)
SELECT watercourse_name, CAST(count(*) AS BIGINT) AS n_links,
       CAST(coalesce(sum(len(geometry)), 0) AS BIGINT) AS n_vertices,
       coalesce(list(geometry ORDER BY id) FILTER (WHERE geometry IS NOT NULL), []) AS geometry
FROM links WHERE watercourse_name IS NOT NULL GROUP BY 1
"""

REFERENCE_SQL = {
    "whole_river_geometry": WHOLE_RIVER_GEOMETRY_SQL,
    "named_river_links": NAMED_RIVER_LINKS_SQL,
    "connector_links": CONNECTOR_LINKS_SQL,
    "gap_bridged_river": GAP_BRIDGED_RIVER_SQL,
    "river_nodes": RIVER_NODES_SQL,
    "river_network_summary": RIVER_NETWORK_SUMMARY_SQL,
    "link_components": LINK_COMPONENTS_SQL,
}
