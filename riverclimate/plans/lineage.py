"""Cutting lineage in iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverclimate.session import checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Loops (nearest-neighbour rounds, component labelling) would otherwise grow
    their plans with every round and recompute earlier rounds after a lost
    executor.  The folder comes from ``spark.checkpoint.dir``.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
