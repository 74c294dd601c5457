"""Jobs over a folder of corpus tables: each function takes the session and
the folder and returns one operator's result for the whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fieldhouse.llm import (
    balanced_shards, decontamination, lattice_score, merkle_manifest, near_duplicates, piece_encoding, quality_votes,
    secret_scan, source_divergence, source_mixture, toxicity, warc,
)
from fieldhouse.session import checkpoint_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def piece_model() -> str:
    """Model file in the folder that the environment variable TOKENIZER_DIR
    names, on the driver and on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text per document."""
    return piece_encoding.ids_digest(_table(spark, folder, "documents"), piece_model())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures, posterior quality and the verdict per document."""
    return quality_votes.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score per document, learned from the labels outside one fold of three."""
    docs = _table(spark, folder, "documents")
    lexicon = toxicity.learn(docs, _table(spark, folder, "labels").where(~_held_out(3, 1)))
    return toxicity.score(docs, lexicon).withColumn("held_out", _held_out(3, 1))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the overlap."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the smallest id among its exact and near copies."""
    return near_duplicates.classes(_table(spark, folder, "documents")).select("doc_id", "class_id")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities per document, learned outside one fold of seven."""
    scored = lattice_score.score(_table(spark, folder, "documents"), ~_held_out(7, 2), piece_model())
    return scored.withColumn("held_out", _held_out(7, 2))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to new WARC archives and read every record back."""
    archives = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    index = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_records(index, archives).drop("payload")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot per document, with 24 shards of nearly equal bytes."""
    return balanced_shards.shard(_table(spark, folder, "documents")).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    docs = _table(spark, folder, "documents")
    ratios = secret_scan.learn_ratios(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs.select("doc_id", "text"), ratios)
    of_kind = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    fixed = F.filter("spans", lambda x: x["kind"] < len(secret_scan.FORMS))
    return found.select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(secret_scan.spelled(fixed).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spelled(F.col("spans")).alias("spans"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each two sources of a language differ, and each source's typical terms."""
    return source_divergence.divergence(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when the sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    return source_mixture.taken_words(
        _table(spark, folder, "documents"), lambda names: {name: i % 3 + 1 for i, name in enumerate(names)})


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest proof per document, checked with a wrong n_chars in every seventh."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = merkle_manifest.record_digest([F.col(c) for c in columns])
    wrong = merkle_manifest.record_digest([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns])
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    return merkle_manifest.proofs(_table(spark, folder, "documents"), leaf, F.when(changed, wrong).otherwise(leaf))
