"""Run reports on storage: importance (CSV), metrics (JSON), history (JSON), logs.

Readers use fixed schemas, so a report reads back with the types it was
written with; a missing history or action log reads as an empty table.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession

from flowtier.session import lasting_dir

IMPORTANCE_SCHEMA = "feature string, importance double"
HISTORY_SCHEMA = (
    "run_id string, epoch int, train_loss double, val_loss double, train_acc double, val_acc double"
)
ACTION_LOG_SCHEMA = (
    "ordinal long, flow_key long, flow_id string, risk_tier int, risk_label string, "
    "action string, description string, confidence double"
)


# JSON keeps only milliseconds of a timestamp by default.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def new_version(spark: SparkSession, folder: str, job: str) -> str:
    """A new folder for what ``job`` stores about the tables in ``folder``.

    It takes the place of the job's earlier ones, which stay on storage: see
    ``latest_version``.
    """
    return f"{_versions(spark, folder, job)}/{time.time_ns():020d}"


def latest_version(spark: SparkSession, folder: str, job: str) -> str | None:
    """The newest complete folder from ``new_version``, or None."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{_versions(spark, folder, job)}/*/done/_SUCCESS")
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    names = [f.getPath().getParent().getParent().toString() for f in found or ()]
    return max(names, default=None)


def finish_version(spark: SparkSession, path: str) -> None:
    """Mark a folder from ``new_version`` as complete."""
    spark.range(1).coalesce(1).write.parquet(f"{path}/done")


def _versions(spark: SparkSession, folder: str, job: str) -> str:
    return f"{lasting_dir(spark)}/flowtier/{job}/{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def write_importance(spark: SparkSession, rows, path: str) -> None:
    """Importance as one CSV file with a header: feature,importance."""
    df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(rows, IMPORTANCE_SCHEMA)
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_importance(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(IMPORTANCE_SCHEMA).option("header", True).csv(path)


def write_json_record(spark: SparkSession, text: str, path: str) -> None:
    """One JSON document (the metrics record) as a single text line."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def write_metrics(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_history(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Per-epoch history; an absent history is an empty table."""
    if not _exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).json(path)


def write_action_log(log: DataFrame, path: str) -> None:
    """The whole log as parquet, replacing the previous run's log."""
    log.write.mode("overwrite").parquet(path)


def read_action_log(spark: SparkSession, path: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], ACTION_LOG_SCHEMA)
    return spark.read.schema(ACTION_LOG_SCHEMA).parquet(path)


SUMMARY_SCHEMA = (
    "model_kind string, trained_at timestamp, accuracy double, f1_weighted double, "
    "confusion array<array<bigint>>, n_test bigint, n_features int, n_epochs_trained int, "
    "best_val_loss double, run_id string"
)


def write_run_reports(importance: DataFrame, summary: DataFrame, history: DataFrame, path: str) -> None:
    """Write importance (CSV with header), summary (JSON) and history (JSON) per run.

    Each report is one write partitioned by run, so every run gets its own
    folder and a run without history simply has no history folder.
    """
    importance.select("feature", "importance", "run_id").write.mode("overwrite").partitionBy(
        "run_id").option("header", True).csv(f"{path}/importance")
    summary.write.mode("overwrite").partitionBy("run_id").option("timestampFormat", MICROSECONDS).json(f"{path}/metrics")
    history.write.mode("overwrite").partitionBy("run_id").json(f"{path}/history")


def read_run_reports(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the three reports back with fixed schemas (history may be absent)."""
    imp = spark.read.schema(f"{IMPORTANCE_SCHEMA}, run_id string").option("header", True).csv(
        f"{path}/importance")
    summ = spark.read.schema(SUMMARY_SCHEMA).option("timestampFormat", MICROSECONDS).json(f"{path}/metrics")
    hist = read_history(spark, f"{path}/history")
    return imp, summ, hist
