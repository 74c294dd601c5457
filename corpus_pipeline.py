"""From raw documents to token ids, in stages that are each stored as a table.

Every stage takes the session, the documents that the stage before kept and
the folder of the corpus tables. All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldhouse.llm import decontamination, near_duplicates, piece_encoding, quality_votes, secret_scan
from fieldhouse.llm.queries import piece_model
from fieldhouse.session import checkpoint_root


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the weighted quality rules reject."""
    return quality_votes.keep_good(docs)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return near_duplicates.keep_first(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def masked_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mask in place of every secret and count the characters anew."""
    ratios = secret_scan.learn_ratios(secret_scan.labelled_samples(docs))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")  # no name can clash with the spans
    masked = secret_scan.masked(F.col("text"), F.col("spans"))
    new = {"text": masked, "n_chars": F.char_length(masked).cast("long")}
    return secret_scan.find_secrets(rows, ratios).select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    return piece_encoding.with_pieces(docs, piece_model())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", different_documents),
    ("benchmark decontamination", unseen_benchmarks),
    ("secret scan", masked_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's table stays in
    the shared checkpoint folder."""
    out = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
