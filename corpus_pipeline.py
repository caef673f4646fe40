"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the next stage's documents; the
last one returns packed sequences. A run writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textstats.llm import line_quality, packing, simhash, toxicity
from textstats.llm.queries import tokenizer_file
from textstats.session import work_path


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier clean than toxic. Null and empty texts hold nothing toxic and stay."""
    model = toxicity.learn(docs, _labels(spark, folder))
    return toxicity.score(docs, model).where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts have too few words and go."""
    return line_quality.keep_good(docs, line_quality.learn(docs, _labels(spark, folder)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates. Null and empty texts count as equal."""
    return simhash.keep_one_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024; one row per piece. A null text is its end id alone."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
