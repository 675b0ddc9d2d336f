"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage is a function (spark, docs, folder) -> DataFrame.  Its result is
stored as Parquet in the shared folder and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtier.llm.line_dedup import drop_repeated_lines
from flowtier.llm.packing import pack_documents
from flowtier.llm.quality import apply_quality_rules
from flowtier.llm.secrets import redact_secrets
from flowtier.llm.simhash import keep_first_of_group
from flowtier.llm.texts import documents
from flowtier.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject poor documents and cut lines that fill whole hosts."""
    return apply_quality_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that an earlier document has."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_first_of_group(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact secrets."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
