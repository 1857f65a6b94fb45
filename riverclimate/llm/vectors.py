"""Nearest vectors by inner product, through a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverclimate.llm.tables import stored, uniform

#: Rows of one leaf, and queries, that meet in one group.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 1024


@dataclass
class Tree:
    """Centres of a k-means tree; ``children`` of a leaf are empty, and ``leaf`` numbers it."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def grow(self, points: np.ndarray, rng: np.random.Generator, branches: int, leaf_points: int) -> int:
        """Add the node of ``points`` and all below it; returns its number."""
        node = len(self.centres)
        self.centres.append(points.mean(axis=0))
        self.children.append([])
        self.leaf.append(-1)
        parts = k_means(points, branches, rng) if len(points) > leaf_points else []
        if len(parts) > 1:
            self.children[node] = [self.grow(p, rng, branches, leaf_points) for p in parts]
        else:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        return node

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Leaf of each point, going down to the nearest centre."""
        out, stack = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
                continue
            centres = np.stack([self.centres[c] for c in self.children[node]])
            nearest = distances(points[rows], centres).argmin(axis=1)
            stack += [(c, rows[nearest == i]) for i, c in enumerate(self.children[node]) if (nearest == i).any()]
        return out

    def visit(self, point: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order: the open branch with the nearest centre is always next."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield self.leaf[node]
                continue
            centres = np.stack([self.centres[c] for c in self.children[node]])
            for far, child in zip(distances(point[None], centres)[0].tolist(), self.children[node], strict=True):
                heapq.heappush(queue, (far, child))


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances less the points' own squared length, which no choice depends on."""
    return (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> list[np.ndarray]:
    """The points in up to ``k`` non-empty parts."""
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        centres = np.stack([points[nearest == i].mean(axis=0) for i in range(len(centres)) if (nearest == i).any()])
    nearest = distances(points, centres).argmin(axis=1)
    return [points[nearest == i] for i in range(len(centres)) if (nearest == i).any()]


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
        return near[np.lexsort([ids[near], -scores[near]])][:k]
    return np.lexsort([ids, -scores])[:k]


def _best(scores: str, ids: str, k: int, *by: str) -> tuple[Column, Column]:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(scores), ids))
    return rank, rank <= k


def _block(column: str, blocks: Column) -> Column:
    return F.floor(uniform(23, F.col(column)) * blocks).cast("int")


def _blocks_by_leaf(rows: DataFrame, size: int) -> Column:
    """How many blocks of about ``size`` rows each leaf needs; NULL for leaves without rows, which drops what would meet none."""
    pairs = [F.lit(x) for r in rows.groupBy("leaf").count().collect() for x in (r["leaf"], -(-r["count"] // size))]
    return F.element_at(F.create_map(*pairs), F.col("leaf"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, id_column: str = "vec_id",
                    vector_column: str = "embedding", sample_rows: int = 20_000, trial_queries: int = 200,
                    branches: int = 8, leaf_points: int = 64) -> DataFrame:
    """The ``k`` nearest other rows of each query row: ``query_id, rank, vec_id, score``.

    ``score`` is the inner product in double precision; ties go to smaller
    ids. Vectors get one more component that makes all equally long, after
    which the nearest by distance are the largest by inner product. The tree
    is fitted on ``sample_rows`` rows at most; every row is indexed in it.
    Leaves are visited best first. ``trial_queries`` queries are also compared
    with all rows, and the number of visits is the least that finds the share
    ``recall`` of their true neighbours.

    Equal vectors are searched once and stand for their ``k + 1`` smallest
    ids, which are all that can be among the nearest. Rows whose id or vector
    is NULL, or whose vector is empty, zero, of another length than most or
    holds a NULL, NaN or infinite component, take no part. Repeated ids count
    once for each different vector.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col("vector")
    usable = (vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"),
                             is_query.alias("is_query"))
              .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
              # Adding zero turns -0.0 into 0.0, which compares equal but groups apart.
              .withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0))).distinct())
    usable = stored(usable)
    size = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], empty)
    usable = usable.where(F.size("vector") == size["n"])

    by_part = Window.partitionBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")
    least = usable.withColumn("r", F.row_number().over(by_part)).where(F.col("r") <= k + 1)
    least = least.withColumn("r", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("r") <= k + 1)
    distinct = stored(least.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    summary = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x)).alias("m")).first()

    # Fitted on a bounded sample: the rows with the smallest hashes of their ids.
    sample = distinct.where(uniform(5, F.col("first_id")) < min(1.0, 1.2 * sample_rows / summary["n"])).select("vector").limit(sample_rows)
    longest = summary["m"]

    def levelled(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(longest - (x ** 2).sum(axis=1), 0))])

    tree = Tree()
    tree.grow(levelled(np.array([r["vector"] for r in sample.toLocalIterator()])), np.random.default_rng(11), branches, leaf_points)
    plan = vectors.sparkSession.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf_of(batch: pd.Series) -> pd.Series:
        return pd.Series(plan.value.assign(levelled(np.stack(batch.to_numpy()))) if len(batch) else [], dtype="int32")

    index = stored(distinct.select("first_id", "ids", "vector", leaf_of("vector").alias("leaf")))
    queries = stored(usable.where("is_query").groupBy("vector").agg(F.min("vec_id").alias("query_key")))

    # Trial: exact neighbours of a few queries over all rows, a few per task and then a few in all.
    trial = [(r["query_key"], r["vector"]) for r in queries.orderBy(F.xxhash64("query_key"), "query_key").limit(trial_queries).collect()]
    if not trial:
        return vectors.sparkSession.createDataFrame([], empty)
    matrix = np.array([x for _, x in trial])

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            scores, ids = matrix @ np.stack(rows["vector"].to_numpy()).T, rows["first_id"].to_numpy()
            for i, row in enumerate(scores):
                top = _top(row, ids, k)
                yield pd.DataFrame({"trial": i, "score": row[top], "first_id": ids[top], "leaf": rows["leaf"].to_numpy()[top]})

    _, kept = _best("score", "first_id", k, "trial")
    near = index.select("first_id", "vector", "leaf").mapInPandas(exact, "trial int, score double, first_id bigint, leaf int")
    truth = near.withColumn("kept", kept).where("kept").select("trial", "leaf").toPandas()
    order = {i: {leaf: n for n, leaf in enumerate(tree.visit(levelled(matrix[i:i + 1])[0]), 1)} for i in range(len(trial))}
    needed = np.sort([order[t][leaf] for t, leaf in truth.itertuples(index=False)])
    visits = int(needed[int(np.ceil(recall * len(needed))) - 1])

    @F.pandas_udf("array<int>")
    def visited(batch: pd.Series) -> pd.Series:
        points = levelled(np.stack(batch.to_numpy())) if len(batch) else []
        return pd.Series([[x for x, _ in zip(plan.value.visit(p), range(visits), strict=False)] for p in points], dtype=object)

    asked = stored(queries.select("query_key", "vector", F.explode(visited("vector")).alias("leaf")))
    # Both maps have an entry per leaf. A leaf with many rows or many queries is dealt over several groups.
    blocks, query_blocks = (_blocks_by_leaf(index, BLOCK_ROWS), _blocks_by_leaf(asked, BLOCK_QUERIES))
    asked = (asked.withColumn("query_block", _block("query_key", query_blocks))
             .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))
    held = (index.withColumn("block", _block("first_id", blocks))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), query_blocks - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids = right["first_id"].to_numpy()
            for key, row in zip(left["query_key"], np.stack(left["vector"].to_numpy()) @ np.stack(right["vector"].to_numpy()).T, strict=True):
                top = _top(row, ids, k + 1)
                found.append(pd.DataFrame({"query_key": key, "score": row[top], "first_id": ids[top], "ids": right["ids"].to_numpy()[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_key": [], "score": [], "first_id": [], "ids": []})

    cell = ["leaf", "block", "query_block"]
    found = (asked.groupBy(*cell).cogroup(held.groupBy(*cell))
             .applyInPandas(search, "query_key bigint, score double, first_id bigint, ids array<bigint>"))
    _, kept = _best("score", "first_id", k + 1, "query_key")
    found = found.withColumn("kept", kept).where("kept").select("query_key", "score", F.explode("ids").alias("vec_id"))
    _, kept = _best("score", "vec_id", k + 1, "query_key")
    found = found.withColumn("kept", kept).where("kept").drop("kept")
    found = found.groupBy("query_key").agg(F.collect_list(F.struct(F.negative("score").alias("less"), "vec_id")).alias("near"))
    ids = usable.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").join(queries, "vector").select("query_id", "query_key")
    own = F.filter(F.array_sort("near"), lambda x: x["vec_id"] != F.col("query_id"))
    return (ids.join(found, "query_key").select("query_id", F.posexplode(F.slice(own, 1, k)).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.negative("hit.less").alias("score")))
