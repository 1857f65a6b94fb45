"""Gap bridging and components on a made-up network."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverclimate.operators import common, network

SCHEMA = ("id string, watercourse_name string, watercourse_name_alternative string, form string, "
          "flow_direction string, fictitious string, length double, start_node string, end_node string, "
          "geometry array<struct<lon:double,lat:double>>")


def _link(i, name, alt, length, a, b):
    return (i, name, alt, "f", "d", "false", length, a, b, None)


def _links(spark, rows):
    return network.clean_links(spark.createDataFrame(rows, SCHEMA))


def test_gap_bridging_cases(spark):
    rows = [
        _link("n1", "River Main", None, 100.0, "a", "b"),
        _link("n2", "Mill Reach", "River Main", 100.0, "c", "d"),      # matched by alternative name
        _link("c1", None, None, 1000.0, "b", "c"),                     # exactly the limit: bridges
        _link("c2", None, None, 1001.0, "d", "e"),                     # over the limit
        _link("c3", None, None, 10.0, "d", "x"),                       # dead-end spur
        _link("c4", None, None, 10.0, "x", "y"),
        _link("c5", None, None, 10.0, "y", "x"),                       # loop of connectors
        _link("c6", None, None, 10.0, None, "a"),                      # NULL start, touches a
        _link("c7", None, None, 10.0, "q", "r"),                       # unreachable
        _link("c8", None, None, None, "a", "z"),                       # NULL length is not a connector
        _link("t1", "river main", None, 10.0, "b", "m"),               # other case: not named
        _link("c9", None, None, 10.0, "m", "k"),                       # behind an unmatched name
    ]
    out = {r["id"]: r["bridged"] for r in network.gap_bridged(_links(spark, rows), "River Main").collect()}
    assert out == {"n1": False, "n2": False, "c1": True, "c3": True, "c4": True, "c5": True, "c6": True}


def test_long_chain_is_one_component(spark):
    n = 300
    rows = [_link(f"l{i:04d}", None, None, 10.0, f"v{i:04d}", f"v{i + 1:04d}") for i in range(n)]
    rows.append(_link("iso", None, None, 10.0, "w1", "w2"))
    rows.append(_link("self", None, None, 10.0, "s", "s"))
    rows.append(_link("nul", None, None, 10.0, None, "v0000"))
    comps = {r["component_id"]: (r["node_count"], r["link_count"])
             for r in network.link_components(_links(spark, rows)).collect()}
    assert comps == {"v0000": (n + 1, n), "w1": (2, 1), "s": (1, 1)}


def test_chain_of_connectors_bridges_end_to_end(spark):
    n = 150
    rows = [_link("named", "River Main", None, 10.0, "v0000", "start")]
    rows += [_link(f"c{i:04d}", None, None, 500.0, f"v{i:04d}", f"v{i + 1:04d}") for i in range(n)]
    out = network.gap_bridged(_links(spark, rows), "River Main")
    assert out.count() == n + 1


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return {min(g): g for g in groups.values()}


def test_components_equal_union_find_on_random_graphs(spark):
    import random

    rng = random.Random(7)
    rows, edges = [], []
    for g in range(40):
        n = rng.randint(1, 60)
        nodes = [f"g{g:02d}_{i:03d}" for i in range(n)]
        shape = g % 4
        for j in range(rng.randint(0, 2 * n)):
            if shape == 0:      # random edges
                a, b = rng.choice(nodes), rng.choice(nodes)
            elif shape == 1:    # stars around a few hubs
                a, b = nodes[rng.randint(0, min(2, n - 1))], rng.choice(nodes)
            elif shape == 2:    # chains in shuffled order
                i = rng.randint(0, max(n - 2, 0))
                a, b = nodes[i], nodes[min(i + 1, n - 1)]
            else:               # both directions and repeats
                a, b = rng.choice(nodes), rng.choice(nodes)
                rows.append(_link(f"r{g}_{j}", None, None, 1.0, b, a))
            rows.append(_link(f"e{g}_{j}", None, None, 1.0, a, b))
            edges.append((a, b))
        rows.append(_link(f"nul{g}", None, None, 1.0, None, nodes[0]))
    want = _union_find_components(edges)
    links = _links(spark, rows)
    got = {r["node"]: r["root"] for r in network.component_roots(
        links.where("start_node is not null").selectExpr("start_node as a", "end_node as b")).collect()}
    multi = {root: members for root, members in want.items() if len(members) > 1}
    assert {n: r for n, r in got.items()} == {n: root for root, members in multi.items() for n in members}
    comps = {r["component_id"]: r["node_count"] for r in network.link_components(links).collect()}
    assert comps == {root: len(members) for root, members in want.items()}


def test_heavy_nodes_are_spread_over_tasks(spark, monkeypatch):
    """A made-up star of many leaves, chains that end in it, and pairs of their own."""
    monkeypatch.setattr(common, "HEAVY_ROWS", 100)
    monkeypatch.setattr(common, "HEAVY_KEYS", 20)
    star = [("n500", f"n{i:05}") for i in range(1000, 5000)]
    chains = [(f"n{i:05}", f"m{i:05}") for i in range(1000, 1400)]
    pairs = [(f"x{i}", f"y{i}") for i in range(300)]
    edges = spark.createDataFrame(star + chains + pairs, "a string, b string").repartition(8)
    roots = {r["node"]: r["root"] for r in network.component_roots(edges).collect()}
    least = min(x for pair in star + chains for x in pair)
    assert roots == {x: least for pair in star + chains for x in pair} | {x: pair[0] for pair in pairs for x in pair}

    table = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    joined = common.join_spread(edges, table, "a", edges.count())
    assert joined.count() == edges.count() and joined.where("a = 'n500' and n != 4000").isEmpty()
    tasks = [r["count"] for r in joined.where("a = 'n500'").groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) >= 8 and max(tasks) < 2 * 4000 / 8
