"""The operators applied to whole tables: one function of (spark, folder with the Parquet
tables) for each, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (byte_bpe, clustering, decontamination, html_text, line_dedup, near_dedup, nearest, quality,
                         resampling, sketches, token_files, url_filter)

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
# Split pattern of the byte-level vocabularies: contractions, letters, digits, other marks,
# and white space that leaves one space to the next word.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_dedup.near_duplicate_groups(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", sketches.hex_digits("fingerprint"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each repeated line kept once."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE round trip of every document."""
    return byte_bpe.encode_documents(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"), BYTE_BPE_PATTERN)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt without the held-out fold."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vec_id."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"))


def document_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text and to the next one."""
    return sketches.edited_fingerprints(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read every document back from them."""
    files = token_files.new_folder(spark)
    token_files.write_token_files(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), END_ID, files)
    return token_files.read_token_files(spark, files)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of the documents whose words are most like the benchmark's."""
    return resampling.resampled_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    return decontamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, and how tight the clusters are."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings"))
