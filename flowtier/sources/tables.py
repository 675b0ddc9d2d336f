"""Access to the parquet tables of a data folder.

Every table lives in ``<folder>/<name>.parquet``.  Readers return lazy
DataFrames, so filters and column selections reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "flows", "capture_lines", "label_tiers", "response_policy", "model_runs",
    "flow_predictions", "epoch_history", "feature_scores", "network_weights", "embeddings",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy handles on the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
