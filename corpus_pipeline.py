"""Documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns where every token goes. The output of
a stage is written before the next begins, so a failure costs one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.llm import jobs, packing, passages, quality, simhash
from riverclimate.llm.tables import free_name, with_row_place
from riverclimate.session import checkpoint_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the co-trained classifiers score as poor."""
    model = quality.fit_quality(docs, read_table(spark, base_dir, "labels"))
    score = free_name(docs, "quality_score")
    return quality.with_quality(docs, model, score).where(F.col(score) >= jobs.LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, or without an id if none has any.

    Rows count as documents of their own, whether they repeat an id or have none.
    """
    row = free_name(docs, "row")
    rows = with_row_place(docs, row)
    ranked = rows.select("text", F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", F.col(row).alias("row")).alias("row_order"))
    groups = simhash.near_duplicate_groups(ranked, id_column="row_order")
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove passages that a document with a smaller id has; a character cut in two goes as a whole."""
    # Other columns may have any name, those of the result included.
    named = docs.toDF(*[c if c.lower() in ("doc_id", "text", "n_chars") else f"given_{i}" for i, c in enumerate(docs.columns)])
    kept = passages.without_repeats(named, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    kept = kept.withColumn("text", text).withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))
    return kept.select(named.columns).toDF(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return jobs.replace_personal_data(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and place every piece in a sequence."""
    return packing.packed_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared checkpoint folder and read again."""
    docs = read_table(spark, base_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
