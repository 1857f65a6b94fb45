"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverclimate.llm.tables import stored
from riverclimate.operators.network import component_roots

BITS = 64
#: Node pairs that are followed at once; more wait on a stack.
FRONTIER = 1 << 18


def text_fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted; 0 for a text without words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    width = min(shingle, len(words))
    starts = [0, *ends[:-1].tolist()][:len(words) - width + 1]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[width - 1:] - 1).tolist(), strict=True)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``text_fingerprint`` as a signed long."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([text_fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))

    return hashed(text)


def trie_links(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int, budget: int) -> Iterator[np.ndarray]:
    """Pairs of positions in sorted ``keys`` whose keys differ in 1 to ``budget`` bits.

    ``keys`` is a binary trie: a node is a run of keys with one prefix. From
    the nodes given by ``starts`` and ``ends``, at ``depth``, pairs of nodes go
    down together. Each bit in which their branches differ costs one of the
    budget, and a pair that has overspent is dropped with all below it.
    """
    ones = [np.concatenate([[0], np.cumsum(keys >> np.uint64(BITS - 1 - d) & np.uint64(1), dtype=np.int64)]) for d in range(depth, BITS)]
    stack = [(depth, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        at, pairs = stack.pop()
        a, b, c, d, spent = pairs
        single = (b - a == 1) & (d - c == 1)
        if single.any():
            x, y = a[single], c[single]
            near = (x < y) & (np.bitwise_count(keys[x] ^ keys[y]) <= budget)
            yield np.stack([x[near], y[near]], axis=1)
            a, b, c, d, spent = pairs[:, ~single]
        if at == BITS or not len(a):
            continue
        count = ones[at - depth]
        ab, cd = b - (count[b] - count[a]), d - (count[d] - count[c])
        same = a == c
        down = np.concatenate([np.stack([a, ab, c, cd, spent]), np.stack([ab, b, cd, d, spent]),
                               np.stack([a, ab, cd, d, spent + 1]),
                               np.stack([ab, b, c, cd, spent + 1])[:, ~same]], axis=1)
        down = down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= budget)]
        stack += [(at + 1, down[:, i:i + FRONTIER]) for i in range(0, down.shape[1], FRONTIER)]


def _star_edges(size: int, links: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Members and their group's first member, for the groups that the links join."""
    root = np.arange(size)
    for pairs in links:
        while len(pairs):
            x, y = root[pairs[:, 0]], root[pairs[:, 1]]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
            pairs = pairs[root[pairs[:, 0]] != root[pairs[:, 1]]]
    members = np.flatnonzero(root != np.arange(size))
    return members, root[members]


def fingerprint_links(prints: DataFrame, budget: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that join all distinct ``fingerprint`` values within ``budget`` bits, directly or by steps.

    Two values that differ in at most ``budget`` bits agree in one of
    ``budget + 1`` blocks. For each block the bits are turned so that it comes
    first; the values that share it form one node of the trie, and the self-join
    goes down from there. A task holds the values of one block at a time, and
    gives one edge per value, not one per pair.
    """
    blocks = budget + 1
    widths = [BITS // blocks + (i < BITS % blocks) for i in range(blocks)]
    turns = [sum(widths[:i]) for i in range(blocks)]
    turned = [F.struct(F.lit(i).alias("turn"), F.shiftrightunsigned(F.col("fingerprint"), BITS - w).alias("block")
                       if not t else F.shiftrightunsigned(F.shiftleft("fingerprint", t), BITS - w).alias("block"))
              for i, (t, w) in enumerate(zip(turns, widths, strict=True))]
    keyed = prints.select("fingerprint", F.explode(F.array(*turned)).alias("at")).select("fingerprint", "at.turn", "at.block")

    def joined(turn: int, values: np.ndarray) -> pd.DataFrame:
        t = np.uint64(turns[turn])
        keys = values.view(np.uint64)
        keys = keys << t | keys >> (np.uint64(BITS) - t) if t else keys
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        head = keys >> np.uint64(BITS - widths[turn])
        starts = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]]))
        ends = np.concatenate([starts[1:], [len(keys)]])
        some = ends - starts > 1
        members, roots = _star_edges(len(keys), trie_links(keys, starts[some], ends[some], widths[turn], budget))
        return pd.DataFrame({"a": values[members], "b": values[roots]})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            turn, block = held["turn"].to_numpy(), held["block"].to_numpy()
            open_block = (turn == turn[-1]) & (block == block[-1])
            done, held = held[~open_block], held[open_block]
            for i, part in done.groupby("turn"):
                yield joined(i, part["fingerprint"].to_numpy())
        if held is not None and len(held):
            yield joined(int(held["turn"].iloc[0]), held["fingerprint"].to_numpy())

    return (keyed.repartition("turn", "block").sortWithinPartitions("turn", "block")
            .mapInPandas(join, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, budget: int = 2, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. Texts without words (NULL, empty, blank) have fingerprint 0
    and are linked like any other. Repeated rows give repeated rows; NULL ids
    take the component of their fingerprint and never name one, unless no
    other id is there. An empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(fingerprint_links(distinct, budget))
    named = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
