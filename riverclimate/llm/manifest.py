"""A Merkle manifest of a table: one root for all rows, and for each row a proof that it belongs to it.

Rows are leaves of a tree per group, and the groups' roots are leaves of a tree
above them. The leaves of a tree are cut into aligned blocks, each hashed in
one task. Then blocks exchange roots in butterfly rounds: those whose numbers
differ in one digit swap what they have, and each hashes the ancestor itself.
So after the last round every block holds the root and its own upper proof, and
nothing has to be sent down the tree again.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverclimate.llm.tables import group_key, stored

#: Tree levels inside a block; with two children to a node it holds 4096 leaves.
LEVELS = 12
#: Where a step of a proof has the digest of the node below; around it stand those of its siblings.
OWN = "*"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as ``-`` if NULL and otherwise its UTF-8 length, a colon and its text."""
    texts = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in fields]
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``place`` of each leaf in its group from 0 and the ``size`` of the group, counted per range of the sorted leaves, so that no task holds a group."""
    rows = leaves.withColumn("row", F.monotonically_increasing_id())  # sets repeated leaves apart
    by = ["in_group", "by", "digest", "row"]
    ranged = stored(rows.repartitionByRange(*by).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("in_group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("in_group", "part").count().select("in_group", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
                                                               F.sum("count").over(Window.partitionBy("in_group")).alias("size"))
    inside = F.row_number().over(Window.partitionBy("in_group", "part").orderBy(*by[1:]))
    return (ranged.withColumn("inside", inside).join(starts, ["in_group", "part"])
            .withColumn("place", F.col("start") + F.col("inside") - 1).drop("start", "inside", "part", "row"))


def _levels(digests: list[str], fanout: int, fixed: int | None) -> list[list[str]]:
    """Digests level by level up to a single one, or through ``fixed`` levels."""
    levels = [digests]
    while len(levels) <= fixed if fixed is not None else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_digest("".join(last[i:i + fanout])) for i in range(0, len(last), fanout)])
    return levels


def _butterfly(blocks: DataFrame, fanout: int) -> DataFrame:
    """``in_group, block, blocks, steps, subroot`` from ``in_group, block, blocks, digest``.

    In round r, blocks whose numbers differ in digit r alone swap roots, hash
    their common ancestor and add a step to their proofs. Numbers are filled up
    to a power of the fanout by blocks that have nothing of their own but pass
    on what they receive, so the last blocks have partners in every round.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    rounds = next(r for r in range(64) if fanout ** r >= most)
    width = F.lit(1).cast("long")
    for r in range(rounds):
        width = F.when(F.col("blocks") > fanout ** r, F.lit(fanout ** (r + 1)).cast("long")).otherwise(width)
    numbers = F.when(F.col("block") == F.col("blocks") - 1, F.sequence("block", width - 1)).otherwise(F.array("block"))
    grid = (blocks.withColumn("number", F.explode(numbers))
            .select("in_group", "blocks", F.col("number").alias("block"), F.when(F.col("number") == F.col("block"), F.col("digest")).alias("digest"),
                    F.array().cast("array<string>").alias("steps")))
    for r in range(rounds):
        unit = fanout ** r
        digit = F.expr(f"(block div {unit}L) % {fanout}L")
        partners = Window.partitionBy("in_group", F.col("block") - digit * unit)
        met = F.collect_list(F.when(F.col("digest").isNotNull(), F.struct(digit.alias("digit"), "digest"))).over(partners)
        grid = grid.withColumn("met", F.sort_array(met)).withColumn("digit", digit)
        digests = F.array_join(F.transform("met", lambda x: x["digest"]), "")
        step = F.array_join(F.transform("met", lambda x: F.when(x["digit"] == F.col("digit"), F.lit(OWN)).otherwise(x["digest"])), "")
        runs = F.col("blocks") > unit  # a tree that has its root already stays as it is
        grid = grid.select("in_group", "blocks", "block",
                           F.when(runs, F.when(F.size("met") > 0, F.sha2(digests.cast("binary"), 256))).otherwise(F.col("digest")).alias("digest"),
                           F.when(runs, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps"))
    return grid.where("block < blocks").withColumnRenamed("digest", "subroot")


def _trees(leaves: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """Leaves (``in_group, by, digest`` and more) with their block and place, and the result of the butterfly for each block."""
    full = fanout ** levels
    placed = stored(_numbered(leaves).withColumn("block", F.expr(f"place div {full}L")).withColumn("blocks", F.expr(f"(size - 1) div {full}L + 1")).drop("size"))

    def block_root(rows: pd.DataFrame) -> pd.DataFrame:
        tree = _levels(rows.sort_values("place")["digest"].tolist(), fanout, levels if rows["blocks"].iat[0] > 1 else None)
        return rows.head(1)[["in_group", "block", "blocks"]].assign(digest=tree[-1][0])

    blocks = (placed.select("in_group", "block", "blocks", "place", "digest").groupBy("in_group", "block")
              .applyInPandas(block_root, "in_group string, block bigint, blocks bigint, digest string"))
    return placed, _butterfly(stored(blocks), fanout)


def _proofs(placed: DataFrame, blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``placed`` with ``subroot, root`` of its block, the ``proof`` of each leaf, and the root that its claimed digest leads to."""
    schema = ", ".join([*(f"`{c}` {t}" for c, t in placed.dtypes), "subroot string, root string, proof array<string>, folded_root string"])

    def proofs(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows, block = rows.sort_values("place", ignore_index=True), block.iloc[0]
        tree = _levels(rows["digest"].tolist(), fanout, levels if block["blocks"] > 1 else None)
        found, folded = [], []
        for i, digest in enumerate(rows["claimed"]):
            proof = []
            for level in tree[:-1]:
                first = i - i % fanout
                proof.append("".join([*level[first:i], OWN, *level[i + 1:first + fanout]]))
                i //= fanout
            proof += block["steps"].tolist()
            for step in proof:
                digest = _digest(step.replace(OWN, digest))
            found.append(proof)
            folded.append(digest)
        return rows.assign(subroot=block["subroot"], root=block["root"], proof=found, folded_root=folded)

    return placed.groupBy("in_group", "block").cogroup(blocks.groupBy("in_group", "block")).applyInPandas(proofs, schema)


def row_proofs(leaves: DataFrame, group_column: str, id_column: str, digest_column: str, claimed_column: str | None = None,
               fanout: int = 2, levels: int = LEVELS) -> DataFrame:
    """``id_column, digest, subroot, root, proof, folded_root`` for each row of ``leaves``.

    The leaves of a group stand in order of their ids, NULL first, equal ids by
    digest. Every ``fanout`` consecutive nodes, or what is left at the end,
    become the SHA-256 of their joined digests, until one node remains: the
    ``subroot``. The groups, by value with NULL first, lead to ``root`` in the
    same way. Each step of a ``proof`` holds the siblings of a node on the way
    up, with ``*`` for the node itself. ``folded_root`` is where
    ``claimed_column``, a digest computed later or elsewhere, leads to by the
    proof; it equals the root only if nothing was changed.

    Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    id_type = leaves.schema[id_column].dataType
    rows = stored(leaves.select(group_key(group_column).alias("in_group"), F.col(id_column).alias("by"), F.col(digest_column).alias("digest"),
                                F.col(claimed_column or digest_column).alias("claimed")))
    placed, blocks = _trees(rows, fanout, levels)
    blocks = stored(blocks)
    tops = blocks.where("block = 0").select(F.lit("").alias("in_group"), F.col("in_group").alias("by"), F.col("subroot").alias("digest"),
                                            F.col("subroot").alias("claimed"))
    groups, above = _trees(tops, fanout, levels)
    groups = _proofs(groups, above.withColumn("root", F.col("subroot")), fanout, levels)
    blocks = (blocks.join(groups.select(F.col("by").alias("in_group"), "root", "proof"), "in_group")
              .withColumn("steps", F.concat("steps", "proof")).drop("proof"))
    # Numbers with NULLs among them would lose digits in pandas, so ids travel as text.
    proofs = _proofs(placed.withColumn("by", F.col("by").cast("string")), blocks, fanout, levels)
    return proofs.select(F.col("by").cast(id_type).alias(id_column), "digest", "subroot", "root", "proof", "folded_root")
