"""Merkle proofs compared with a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from riverclimate.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def test_leaf_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(5, None, "é-")], "id long, a string, b string")
    got = row.select(manifest.leaf_digest(F.col("id"), F.col("a"), F.col("b"))).first()[0]
    assert got == digest("1:5-3:é-")


@pytest.mark.parametrize(("fanout", "levels"), [(2, 12), (2, 1), (3, 1), (4, 2)])
def test_proofs_lead_to_the_root_unless_a_row_changed(spark, fanout, levels):
    # Made-up rows: groups of 1 to 29 leaves, a NULL group, repeated and NULL ids, ids that a float can't hold.
    sizes = {None: 7, "": 1, "de": 29, "é": 10}
    rows = [(g, 2 ** 60 + i if i else None, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += [("de", 2 ** 60 + 3, digest("again")), rows[-1]]
    claimed = {r: digest("changed") for r in rows[::5]}
    leaves = spark.createDataFrame([(*r, claimed.get(r, r[2]), "x") for r in rows], "lang string, id long, leaf string, found string, root string")
    got = manifest.row_proofs(leaves, "lang", "id", "leaf", "found", fanout, levels).collect()
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: tree_root([d for _, _, d in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))], fanout)
                for g in groups}
    root = tree_root([subroots[g] for g in groups], fanout)
    assert sorted((r["id"] or 0, r["digest"]) for r in got) == sorted((r[1] or 0, r[2]) for r in rows)
    of_leaf = {r[2]: r for r in rows}
    for r in got:
        row = of_leaf[r["digest"]]
        assert (r["subroot"], r["root"]) == (subroots[row[0]], root)
        at = r["digest"]
        for step in r["proof"]:
            at = digest(step.replace(manifest.OWN, at))
        assert at == root and (r["folded_root"] == root) == (row not in claimed)


def test_no_rows_have_no_proofs(spark):
    leaves = spark.createDataFrame([], "lang string, id long, leaf string")
    assert manifest.row_proofs(leaves, "lang", "id", "leaf").count() == 0
