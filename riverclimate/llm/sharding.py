"""Training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverclimate.llm.tables import free_name, group_key, uniform, with_position


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 17, id_column: str = "doc_id",
                       source_column: str = "source") -> DataFrame:
    """Deal all rows into ``shards`` shards by proportional stratified interleaving.

    Each source's rows are shuffled by a seeded hash of their id and ranked.
    The rank over the source's size, moved by a fixed phase per source, places
    a row in [0, 1); sorting all rows by that fraction spreads every source
    evenly, and cutting the order into equal runs gives each shard every
    source's share, to within two rows. Shard sizes differ by one row at most.

    Returns the rows with ``shard`` (from 0) and ``slot`` (gapless from 0 in
    the shard); columns of these names are replaced. A NULL source is a source
    of its own, NULL ids and repeated rows each get a place of their own, and
    an empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    rank, size, place, rows = (free_name(docs, x) for x in ("source_rank", "source_rows", "place", "all_rows"))
    source, key = group_key(source_column), F.col(id_column)
    ranked = with_position(docs, rank, size, uniform(seed, key), [key], source)
    fraction = (F.col(rank) + uniform(seed + 1, source)) / F.col(size)
    placed = with_position(ranked, place, rows, fraction, [F.xxhash64(F.lit(seed), source), key])
    shard = F.expr(f"`{place}` * {int(shards)} div `{rows}`")
    first = F.expr(f"(shard * `{rows}` + {int(shards) - 1}) div {int(shards)}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col(place) - first)
            .select(*docs.columns, "shard", "slot"))
