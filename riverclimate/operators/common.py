"""Small relational helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it has more rows than this, and more than one part in ``HEAVY_KEYS`` of all. So heavy keys are few, whatever the data.
HEAVY_ROWS, HEAVY_KEYS = 100_000, 1000


def join_spread(left: DataFrame, right: DataFrame, key: str, rows: int, how: str = "inner") -> DataFrame:
    """Join ``left``, of which a few keys may hold much, to ``right``, which has one row per key.

    Rows of heavy keys stay where they are and meet their partners, at most
    ``HEAVY_KEYS``, by broadcast; only the others are shuffled by key. ``rows``
    is the number of rows of ``left`` or more.
    """
    limit = max(HEAVY_ROWS, rows // HEAVY_KEYS)
    if rows <= limit:
        return left.join(right, key, how)
    heavy = left.groupBy(key).count().where(F.col("count") > limit).select(key)
    marked = left.join(F.broadcast(heavy.withColumn("__heavy", F.lit(True))), key, "left")
    few = F.broadcast(right.join(F.broadcast(heavy), key, "left_semi"))
    return (marked.where("__heavy").drop("__heavy").join(few, key, how)
            .unionByName(marked.where("__heavy is null").drop("__heavy").join(right, key, how)))


def latest_by(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Expressed as ``max_by`` over a struct of the whole row, so Spark combines
    partial results map-side before the shuffle instead of sorting every row
    of a key in one task (as a ``row_number`` window would).  Rows tied on
    ``order`` must be copies of each other; any one of them is returned.
    """
    order_c = F.col(order) if isinstance(order, str) else order
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy(*keys)
            .agg(F.max_by(row, order_c).alias("__row"))
            .select("__row.*"))


def distinct_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows that repeat a key; the repeats are copies, so any one is kept."""
    return df.dropDuplicates(list(keys))


def split_valid(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) by a list of (failure condition, reason).

    Rejected rows keep all their columns plus ``reason``, the first failed
    check, so a bad record is quarantined instead of failing the job.
    """
    reason = F.lit(None).cast("string")
    for cond, text in reversed(list(checks)):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(text)).otherwise(reason)
    tagged = df.withColumn("__reason", reason)
    valid = tagged.where(F.col("__reason").isNull()).drop("__reason")
    rejected = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return valid, rejected


def require_valid(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> DataFrame:
    """Strict mode: the job fails on the first row that fails a check, naming the reason."""
    guard = F.lit(True)
    for cond, text in checks:
        guard = guard & F.when(F.coalesce(cond, F.lit(False)),
                               F.raise_error(F.lit(f"invalid record: {text}"))).otherwise(F.lit(True))
    return df.where(guard)


def insert_if_absent(target: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Grow ``target`` by the update rows whose key it lacks; nothing is ever removed."""
    fresh = updates.dropDuplicates(list(keys))
    if target is None:
        return fresh
    added = fresh.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(added)


def whole_row_upsert(target: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every column of clashing keys by the update (also by NULL); add new keys."""
    if target is None:
        return updates
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))
