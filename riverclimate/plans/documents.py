"""Document jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverclimate.io import read_table
from riverclimate.operators.documents import chunk_text


def document_chunks(spark: SparkSession, base: str, size: int = 1000, overlap: int = 200) -> DataFrame:
    return chunk_text(read_table(spark, base, "documents"), size, overlap)


# Reference SQL (DuckDB): chunk k starts at code point k * 800.
DOCUMENT_CHUNKS_SQL = """
SELECT doc_id, CAST(k AS INTEGER) AS chunk_index, substring(text, k * 800 + 1, 1000) AS chunk_text, source
FROM (SELECT doc_id, text, source, unnest(range(0, CAST(ceil(length(text) / 800.0) AS BIGINT))) AS k
      FROM documents WHERE text IS NOT NULL AND length(text) > 0)
"""

REFERENCE_SQL = {"document_chunks": DOCUMENT_CHUNKS_SQL}
