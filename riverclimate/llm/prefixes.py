"""A prefix trie of conversations, for what they share from their first turn on.

Conversations are cut into shards by id. In a shard, each (position, turn) has
a bitset of the conversations with that turn there. A walk down the trie meets
the parent's bitset with these postings: what is left is a child, its popcount
the number of members. Nodes of the shards are then merged by a digest of their
prefix. Only digests of turns leave the scan, never texts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverclimate.llm.tables import stored

#: Conversations and turns after which a shard is full; the conversation that fills it is still taken whole.
SHARD_CONVERSATIONS, SHARD_TURNS = 8192, 500_000
#: Ids in one row of an end list.
ENDS = 256
WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
_LOCAL = ("part int, shard int, at int, last int, above int, node binary, depth int, words int, members int, "
          "first_id bigint, inner boolean, ends array<bigint>")


class PrefixTrie(NamedTuple):
    """``nodes`` has a row per node. ``ends`` lists the conversations that end at a node, ascending over the rows of the node by ``first_id``."""

    nodes: DataFrame
    ends: DataFrame


def shard_trie(ids: list[int], turns: list[list[bytes]], words: dict[bytes, int]) -> pd.DataFrame:
    """Nodes of one shard in the order of a depth-first walk; ``ids`` ascend.

    ``at`` numbers the nodes, those below a node end before ``last``, and
    ``above`` is the parent.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    lengths: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(turns):
        bit = 1 << i
        lengths[len(conversation)] |= bit
        for place, turn in enumerate(conversation):
            postings[place, turn] |= bit
    rows = []
    waiting = [((1 << len(ids)) - 1, 0, -1, ROOT, 0)]
    while waiting:
        members, depth, above, node, weight = waiting.pop()
        at, ended = len(rows), members & lengths.get(depth, 0)
        first = (members & -members).bit_length() - 1
        rest, ends = members ^ ended, []
        rows.append((at, above, node, depth, weight, members.bit_count(), ids[first], rest != 0, ends))
        while ended:
            low = ended & -ended
            ends.append(ids[low.bit_length() - 1])
            ended ^= low
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, turn]
            rest ^= child
            waiting.append((child, depth + 1, at, hashlib.sha256(node + turn).digest()[:16], words[turn]))
    out = pd.DataFrame(rows, columns=["at", "above", "node", "depth", "words", "members", "first_id", "inner", "ends"])
    size = [1] * len(rows)
    for at in range(len(rows) - 1, 0, -1):
        size[rows[at][1]] += size[at]
    return out.assign(last=out["at"] + size)


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tries of the shards of one partition, whose rows come ordered by conversation and turn."""
    ids: list[int] = []
    turns: list[list[bytes]] = []
    words: dict[bytes, int] = {}
    part = shard = held = 0

    def built() -> pd.DataFrame:
        return shard_trie(ids, turns, words).assign(part=part, shard=shard)[[c.split()[0] for c in _LOCAL.split(", ")]]

    for batch in batches:
        for part, conversation, turn, n in zip(batch["part"], batch["conversation"], batch["turn_key"], batch["words"], strict=True):
            if not ids or ids[-1] != conversation:
                if len(ids) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield built()
                    ids, turns, words, held, shard = [], [], {}, 0, shard + 1
                ids.append(conversation)
                turns.append([])
            if turn is not None:
                turns[-1].append(turn)
                words[turn] = n
                held += 1
    if ids:
        yield built()


def _subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """What one shard adds to each of its nodes.

    A node of several shards counts in the one that holds its smallest member,
    so children, leaves and words are each counted once.
    """
    nodes = nodes.sort_values("at", ignore_index=True)
    own = (nodes["first_id"] == nodes["conv_id"]).to_numpy()
    last, above = nodes["last"].to_numpy(), nodes["above"].to_numpy()

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values.astype("int64"))])
        return sums[last] - sums[:-1]

    words = nodes["words"].to_numpy("int64")
    return pd.DataFrame({
        "node": nodes["node"], "depth": nodes["depth"], "conv_id": nodes["conv_id"], "n_convs": nodes["n_convs"],
        "parent_conv_id": nodes["conv_id"].to_numpy()[np.maximum(above, 0)],
        "n_children": np.bincount(above[own & (above >= 0)], minlength=len(nodes)),
        "n_leaves": below(own & ~nodes["parted"].to_numpy(bool)),
        "saved_tokens": below(words * nodes["members"].to_numpy("int64") - words * own)})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text") -> PrefixTrie:
    """The trie of all conversations, each the sequence of its (role, text) in order of turn.

    A node has ``node``, a digest of its prefix; ``conv_id``, its smallest
    member; ``depth``; ``parent_conv_id``, the smallest member of its parent,
    NULL for the root; ``n_convs``, ``n_children``, and ``n_leaves``, the nodes
    without children in its subtree, itself included; and ``saved_tokens``, the
    words that need not be read again in its subtree if each shared turn is
    read once.

    NULL turns come first; turns with one number are ordered by digest, and
    repeated rows are turns of their own. NULL role or text counts as empty.
    Rows without a conversation id are left out. ``conversations`` may name ids
    that have no turns. No conversations give no nodes, not even a root. A
    single conversation must fit in the memory of a task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    digest = F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conversation"), F.col(turn_column).alias("turn"),
        F.unhex(F.substring(digest, 1, 32)).alias("turn_key"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    if conversations is not None:
        named = conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conversation"))
        # A row without a turn makes the conversation known; beside others it adds nothing.
        rows = rows.unionByName(named.distinct(), allowMissingColumns=True)
    ordered = (stored(rows).repartitionByRange("conversation").sortWithinPartitions("conversation", "turn", "turn_key")
               .select(F.spark_partition_id().alias("part"), "conversation", "turn_key", "words"))
    local = stored(ordered.mapInPandas(_shards, _LOCAL))
    same = Window.partitionBy("node")
    merged = local.drop("ends").select("*", F.min("first_id").over(same).alias("conv_id"), F.sum("members").over(same).alias("n_convs"),
                                       F.max("inner").over(same).alias("parted"))
    parts = merged.groupBy("part", "shard").applyInPandas(
        _subtrees, "node binary, depth int, conv_id bigint, n_convs bigint, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
    alike = [F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")]
    nodes = parts.groupBy("node").agg(*alike, *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    nodes = nodes.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    starts = F.sequence(F.lit(1), F.size("ends"), F.lit(ENDS))
    ends = (local.where(F.size("ends") > 0).select("node", F.explode(F.transform(starts, lambda i: F.slice("ends", i, ENDS))).alias("ids"))
            .select("node", F.col("ids")[0].alias("first_id"), "ids"))
    return PrefixTrie(nodes, ends)


def end_list_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the SHA-256 of each node's comma-joined end list, read row by row however long it is."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, hashed = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, text in zip(batch["node"], batch["ids"], strict=True):
                if key == node:
                    hashed.update(b"," + text.encode())
                    continue
                if node is not None:
                    done.append((node, hashed.hexdigest()))
                node, hashed = key, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, hashed.hexdigest())], columns=["node", "ends_sha256"])

    lists = ends.select("node", "first_id", F.array_join("ids", ",").alias("ids"))
    return lists.repartition("node").sortWithinPartitions("node", "first_id").mapInPandas(digests, "node binary, ends_sha256 string")
