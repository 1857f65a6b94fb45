"""Helpers shared by the corpus jobs: stored intermediates, free column names, global positions."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverclimate.session import checkpoint_dir

#: Bands per group, and cells per band, over which positions are counted.
BANDS = 256


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage, so an executor lost later costs a read and not the work
    above, and later scans read only the columns they need.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_place(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a value of its own for each row, the same in every scan: its file and place there.

    Only a table read from Parquet has one; any other is stored first.
    """
    try:
        source = df.metadataColumn("_metadata")
        return df.select("*", F.struct(source["file_path"].alias("file"), source["row_index"].alias("row")).alias(name))
    except AnalysisException:
        return with_row_place(stored(df), name)


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def uniform(*values: Column | int) -> Column:
    """A number in [0, 1) that depends on the values alone."""
    h = F.xxhash64(*[v if isinstance(v, Column) else F.lit(v) for v in values])
    return F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))


def group_key(column: str) -> Column:
    """The column as text that is never NULL; NULL differs from every value."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def with_position(df: DataFrame, name: str, total: str, unit: Column, order: list[Column],
                  group: Column | None = None) -> DataFrame:
    """Number the rows of each group from 0 in the order of ``unit``, then ``order``.

    ``unit`` lies in [0, 1) and is spread about evenly within a group. Rows are
    ranked inside small cells of it, and each cell starts where the counts of
    the cells before it end. So no task holds a group, however large, and the
    counts that meet in one task number ``BANDS`` at most. ``total`` gets the
    size of the group.
    """
    g, c, r, first = (free_name(df, x) for x in ("group_key", "cell", "row_in_cell", "first_in_cell"))
    cell = F.least(F.floor(unit * (BANDS * BANDS)), F.lit(BANDS * BANDS - 1)).cast("int")
    rows = df.select("*", (F.lit("") if group is None else group).alias(g), cell.alias(c))
    band = F.shiftright(c, 8)
    cells = rows.groupBy(g, c).agg(F.count(F.lit(1)).alias("n")).withColumn("band", band)
    inside = Window.partitionBy(g, "band").orderBy(c).rowsBetween(Window.unboundedPreceding, -1)
    bands = cells.groupBy(g, "band").agg(F.sum("n").alias("n_band"))
    before = Window.partitionBy(g).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(g, "band", F.coalesce(F.sum("n_band").over(before), F.lit(0)).alias("band_start"),
                         F.sum("n_band").over(Window.partitionBy(g)).alias(total))
    starts = (cells.withColumn("start", F.coalesce(F.sum("n").over(inside), F.lit(0)))
              .join(bands, [g, "band"])
              .select(g, c, (F.col("start") + F.col("band_start")).alias(first), total))
    ranked = rows.withColumn(r, F.row_number().over(Window.partitionBy(g, c).orderBy(unit, *order)))
    return (ranked.join(starts, [g, c])
            .select(*[ranked[x] for x in df.columns], (F.col(first) + F.col(r) - 1).alias(name), total))
