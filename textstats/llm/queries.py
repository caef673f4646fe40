"""The operators of this package applied to a folder of corpus tables.

Each function takes ``(spark, folder)``, runs its operator over a whole table
and returns one row per document, page or piece with digests of the real output
(checksums of texts and token ids), so that runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textstats.llm import (bit_mixing, bpe, language, line_quality, packing, shards, simhash, site_style, term_audit,
                           toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; one row each, with digests of the ids and the decoded text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def _fold(column: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col(column).cast("string")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them; fold 0 is held out."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    model = toxicity.learn(docs, labels.where(_fold("doc_id", 5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; fold 2 is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.where(_fold("doc_id", 4) != 2))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = line_quality.learn(docs, _table(spark, folder, "labels"))
    return line_quality.assess(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "content_share")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = site_style.main_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes; equal texts lie together unless they are too many for one."""
    docs, text = _table(spark, folder, "documents"), F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash"))
    return shards.assign(rows, ["size", "text_crc32"], 40, group_col="text_hash").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them; fold 2 is held out."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _fold("doc_id", 7) == 2
    model = bit_mixing.learn(docs.where(~held_out))
    return bit_mixing.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "bits_per_byte")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that each source overuses."""
    return term_audit.divergence(_table(spark, folder, "documents"))
