"""Text chunking for search over extracted documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chunk_text(docs: DataFrame, size: int = 1000, overlap: int = 200, id_col: str = "doc_id",
               text_col: str = "text", keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Split each text into ordered chunks of ``size`` code points overlapping by ``overlap``.

    Chunk ``k`` starts at code point ``k * (size - overlap)``; chunks are made
    while the start lies inside the text.  Empty or NULL text gives none.  The
    whole text is chunked; nothing is trimmed or normalised.
    """
    step = size - overlap
    if step <= 0:
        raise ValueError("overlap must be smaller than size")
    n = F.length(text_col)
    starts = F.when(n > 0, F.sequence(F.lit(0), F.floor((n - 1) / step).cast("int")))
    exploded = docs.select(id_col, text_col, *keep, F.explode(starts).alias("chunk_index"))
    return exploded.select(
        id_col, F.col("chunk_index").cast("int").alias("chunk_index"),
        F.substring(F.col(text_col), F.col("chunk_index") * step + 1, F.lit(size)).alias("chunk_text"),
        *keep)
