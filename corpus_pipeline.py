"""From raw documents to a tokenised training mix, stage by stage.

Every stage is a function of (spark, docs, folder with the Parquet tables) and works on all
that the one before it kept. ``run`` writes each result to the cluster's shared storage as
Parquet and reads it again, so a lost executor never costs more than one stage.

An empty table passes through all stages. Null texts count as empty, rows without a doc_id
are never dropped for being bad or a copy, repeated rows are treated alike, and columns
beside those of documents pass through up to the last stage, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import byte_bpe, line_dedup, mixing, near_dedup, quality, queries
from tessera.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of every repeated line."""
    return line_dedup.drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source to its target weight, in training order."""
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, checked by decoding them. Sorting by
    ``position`` gives the training order, whatever order Spark reads the files in."""
    ordered = mixing.in_written_order(docs)
    return byte_bpe.encode_documents(ordered, queries.vocabulary("byte_bpe_50k.tiktoken"), queries.BYTE_BPE_PATTERN,
                                     keep_ids=True, keep=["position"])


STAGES = [
    ("quality", keep_good),
    ("lines", drop_lines),
    ("copies", drop_copies),
    ("mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
