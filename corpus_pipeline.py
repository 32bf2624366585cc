"""From raw documents to packed training sequences, stage by stage.

Each stage is written as a table before the next one reads it, so a stage that fails can be run again from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.llm.contamination import without_passages
from snapcast.llm.near_copies import near_copy_groups
from snapcast.llm.packing import document_pieces, pack
from snapcast.llm.quality import quality_score, train_on_labels
from snapcast.llm.secrets import find_secrets, labelled_strings, redacted, train
from snapcast.llm.tables import free_name, kept
from snapcast.session import scratch_path
from snapcast.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of being good, as the labels mark it, is at least 0.3."""
    weights = train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(weights, F.col("text")) >= 0.3)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of exact and near copies. Documents without an id stay.

    Different texts with the same id are documents of their own."""
    row = free_name(docs, "row")
    keyed = docs.where("doc_id is not null").withColumn(row, F.struct("doc_id", F.xxhash64("text").alias("print")))
    chosen = near_copy_groups(keyed, row).where(F.col(row) == F.col("group_id")).select(row).distinct()
    one_each = keyed.join(chosen, row, "left_semi").dropDuplicates([row])
    return one_each.select(docs.columns).unionByName(docs.where("doc_id is null"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each secret in their text replaced by a mark, with the length to match."""
    secrets = free_name(docs, "secrets")
    found = find_secrets(docs, train(labelled_strings(docs)), to=secrets)
    clean = F.when(F.size(secrets) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumn("text", redacted(F.col("text"), F.col(secrets))).withColumn("n_chars", clean).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in pieces, each with its place in a sequence of 1024 tokens."""
    return pack(kept(document_pieces(docs)))


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("benchmark passages", uncontaminated_documents),
    ("secrets", redacted_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written to the shared checkpoint folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
