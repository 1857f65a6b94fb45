"""River network: named rivers, short connectors, gap bridging and components.

Links are edges between ``start_node`` and ``end_node`` and are treated as
undirected.  Rivers are long chains, so a frontier search would need one
round per link; connected components are found instead with the alternating
large-star / small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014), which needs a number of rounds
logarithmic in the chain length.  Each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverclimate.functions.numeric import round_half_away
from riverclimate.functions.text import nan_to_null
from riverclimate.operators.common import join_spread
from riverclimate.plans.lineage import cut_lineage

LINK_COLUMNS = ["id", "watercourse_name", "watercourse_name_alternative", "form", "flow_direction",
                "fictitious", "length", "start_node", "end_node", "geometry"]


def clean_links(raw: DataFrame) -> DataFrame:
    """One row per link id (repeats are copies) with NaN lengths read as NULL."""
    return raw.dropDuplicates(["id"]).select(
        *[nan_to_null(F.col(c)).alias(c) if c == "length" else F.col(c) for c in LINK_COLUMNS])


def named_links(links: DataFrame, name: str) -> DataFrame:
    """Links whose primary or alternative name equals ``name`` exactly (case-sensitive)."""
    return links.where((F.col("watercourse_name") == name) | (F.col("watercourse_name_alternative") == name))


def connectors(links: DataFrame, max_gap_length: float = 1000.0) -> DataFrame:
    """Unnamed links no longer than ``max_gap_length``; a NULL length never passes."""
    return links.where(F.col("watercourse_name").isNull() & F.col("watercourse_name_alternative").isNull()
                       & (F.col("length") <= max_gap_length))


def _undirected(edges: DataFrame) -> DataFrame:
    """Normalised edge set ``(hi, lo)`` with ``hi > lo``; self-loops dropped."""
    return (edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())


def _large_star(e: DataFrame, rows: int) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("mn")).select("u", F.least("u", "mn").alias("m"))
    # At most one row per directed edge, so no dedup here: the small star's
    # final distinct removes repeated pairs, saving a shuffle per round.
    return (join_spread(both, m, "u", 2 * rows).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")))


def _small_star(e: DataFrame, rows: int) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    neigh = (join_spread(e, m, "hi", rows).where(F.col("lo") != F.col("m"))
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return neigh.unionByName(m.select("hi", F.col("m").alias("lo"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge points from a node straight to a root.

    That is: no node has two targets and no target has a target of its own.
    Both conditions are read off one grouping of the edge ends by node, so a
    round costs a single shuffle to test (partially aggregated map-side).
    """
    ends = (e.select(F.col("hi").alias("n"), F.lit(1).alias("out"), F.lit(0).alias("inn"))
            .unionByName(e.select(F.col("lo").alias("n"), F.lit(0).alias("out"), F.lit(1).alias("inn"))))
    per_node = ends.groupBy("n").agg(F.sum("out").alias("out"), F.max("inn").alias("inn"))
    return per_node.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inn") > 0))).isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an edge list ``(a, b)``; root = least node of its component.

    Every round brings nodes nearer to their roots until all point at one, so
    there is no bound on the rounds.
    """
    e = cut_lineage(_undirected(edges))
    rows = e.count()  # neither star makes more edges than it gets
    while True:
        e = cut_lineage(_small_star(_large_star(e, rows), rows))
        if _is_star_forest(e):
            roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
            return e.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(roots)


def link_components(links: DataFrame) -> DataFrame:
    """Per component of links with both nodes: smallest node id, node count and link count."""
    usable = cut_lineage(links.where(F.col("start_node").isNotNull() & F.col("end_node").isNotNull()).select("id", "start_node", "end_node"))
    roots = component_roots(usable.select(F.col("start_node").alias("a"), F.col("end_node").alias("b")))
    ends = usable.select("id", F.explode(F.array("start_node", "end_node")).alias("node"))
    labelled = (join_spread(ends, roots, "node", 2 * usable.count(), "left")
                .select("id", "node", F.coalesce("root", "node").alias("component_id")))
    return (labelled.groupBy("component_id")
            .agg(F.count_distinct("node").alias("node_count"), F.count_distinct("id").alias("link_count")))


def gap_bridged(links: DataFrame, name: str, max_gap_length: float = 1000.0) -> DataFrame:
    """Named links plus every connector reachable from them through connectors.

    A connector enters when it shares a node (either end, either direction)
    with a link already in the set, so dead-end spurs enter; the length limit
    applies to each connector, not to a path.  Equivalently: label the
    components of the connector subgraph once, then take every connector
    whose component touches a node of a named link.  NULL nodes never match.
    """
    named = named_links(links, name)
    conn = connectors(links, max_gap_length)
    ends = cut_lineage(conn.select("id", "start_node", "end_node"))
    rows = 2 * ends.count()
    roots = component_roots(ends.select(F.col("start_node").alias("a"), F.col("end_node").alias("b")))
    conn_nodes = (join_spread(ends.select("id", F.explode(F.array("start_node", "end_node")).alias("node"))
                              .where(F.col("node").isNotNull()), roots, "node", rows, "left")
                  .select("id", F.coalesce("root", "node").alias("root")))
    named_nodes = (named.select(F.explode(F.array("start_node", "end_node")).alias("node"))
                   .where(F.col("node").isNotNull()).distinct()
                   .join(roots, "node", "left")
                   .select(F.coalesce("root", "node").alias("root")).distinct())
    reached = join_spread(conn_nodes, named_nodes, "root", rows, "left_semi").select("id").distinct()
    bridged = conn.join(reached, "id", "left_semi")
    return (named.withColumn("bridged", F.lit(False))
            .unionByName(bridged.withColumn("bridged", F.lit(True))))


def node_degrees(links: DataFrame) -> DataFrame:
    """Distinct non-NULL nodes of the links, with how many link ends touch each."""
    ends = links.select(F.explode(F.array("start_node", "end_node")).alias("node_id"))
    return ends.where(F.col("node_id").isNotNull()).groupBy("node_id").agg(F.count(F.lit(1)).alias("degree"))


def network_summary(links: DataFrame) -> DataFrame:
    """One row: link count, total length in km (1 place) and distinct primary names."""
    return links.agg(F.count(F.lit(1)).alias("total_links"),
                     round_half_away(F.sum("length") / 1000.0, 1).alias("total_length_km"),
                     F.count_distinct("watercourse_name").alias("distinct_named_rivers"))


def whole_river_geometry(links: DataFrame) -> DataFrame:
    """Per primary name: link count and a multi-line of the link lines ordered by link id.

    Lines are kept as given; they are not split or merged at crossings.
    """
    named = links.where(F.col("watercourse_name").isNotNull())
    line = F.when(F.col("geometry").isNotNull(), F.struct("id", "geometry"))
    g = (named.groupBy("watercourse_name")
         .agg(F.count(F.lit(1)).alias("n_links"), F.array_sort(F.collect_list(line)).alias("lines")))
    geometry = F.transform("lines", lambda s: s["geometry"])
    return g.select("watercourse_name", "n_links",
                    F.aggregate(F.col("lines"), F.lit(0).cast("bigint"),
                                lambda acc, s: acc + F.size(s["geometry"])).alias("n_vertices"),
                    geometry.alias("geometry"))
