"""Corpus jobs over a folder of tables: ``(spark, base_dir) -> DataFrame`` with the settings used in production."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverclimate.io import read_table
from riverclimate.llm import manifest, packing, passages, pieces, prefixes, quality, secret_scan, sharding, simhash, sketches, surrogates, vectors, warc

#: Setting that holds the secret key of surrogates; without it each run draws a new one.
KEY_SETTING = "spark.riverclimate.surrogateKey"
#: Probability of good quality below which a document is rejected.
LEAST_QUALITY = 0.5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def replace_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with surrogates for personal data and secrets, and ``n_chars`` of the new text."""
    key = docs.sparkSession.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    changed = surrogates.with_surrogates(docs, key)
    return changed.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def surrogate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, their personal data and secrets replaced."""
    return replace_personal_data(read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back; equal payloads are stored once."""
    return warc.archived_pages(read_table(spark, base_dir, "pages")).drop("payload")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and whether it is accepted."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, base_dir, "labels"))
    return (quality.with_quality(docs, model, "quality").select("doc_id", "quality")
            .withColumn("accepted", F.col("quality") >= LEAST_QUALITY))


def training_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """All documents dealt into shards with equal row counts and the same mixture of sources."""
    placed = sharding.interleaved_shards(read_table(spark, base_dir, "documents"), shards)
    return placed.select("doc_id", (F.octet_length(_text()) + 16).cast("long").alias("size"),
                         F.crc32(_text().cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as sentencepiece ids and decoded again, by count and digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = read_table(spark, base_dir, "documents").select("doc_id", pieces.pieces_and_text(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What all documents keep when passages of 50 bytes that an earlier document has are removed."""
    kept = passages.without_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", F.octet_length(_text()).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vectors.nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 4096."""
    return packing.packed_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def version_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of documents and edited versions, and how alike these and the next documents are."""
    prints = sketches.edited_fingerprints(versions)
    return prints.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                         "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, and the words saved by reading shared openings once."""
    trie = prefixes.prefix_trie(turns, conversations)
    ended = prefixes.end_list_digests(trie.ends)
    return trie.nodes.join(ended, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def document_leaf(n_chars: Column | None = None) -> Column:
    """Digest of a document's row in the manifest, optionally with another ``n_chars``."""
    return manifest.leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang")], F.col("n_chars") if n_chars is None else n_chars, F.col("text"))


def verified_documents(leaves: DataFrame) -> DataFrame:
    """Check the leaves found (``doc_id, lang, leaf, found_leaf``) against a manifest of the original ones, with a tree per language."""
    proofs = manifest.row_proofs(leaves, "lang", "doc_id", "leaf", "found_leaf")
    siblings = F.translate(F.array_join("proof", ""), manifest.OWN, "")
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where all documents hold secrets, with a digest of those that follow a listed format."""
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken")).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = secret_scan.spans_text(F.filter("found", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *[of_kind(kind) for kind in ("assign", "access", "hex")],
                        F.sha2(listed.cast("binary"), 256).alias("base_sha256"), secret_scan.spans_text(F.col("found")).alias("spans"))
