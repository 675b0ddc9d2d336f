"""Feature importance reports: shares, top features and cumulative coverage.

Each run has one row per model feature (84), so the per-run windows here
are bounded by the feature count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RUN = "run_id"


def normalize_importance(scores: DataFrame) -> DataFrame:
    """share = importance / the run's total (0 when the total is 0)."""
    s = scores.dropDuplicates([RUN, "feature"])
    total = F.sum("importance").over(Window.partitionBy(RUN))
    return s.select(
        RUN, "feature",
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("importance") / total).alias("share"),
    )


def top_features(scores: DataFrame, k: int = 15) -> DataFrame:
    """Per run, ranks 1..k of features by importance, descending."""
    s = scores.dropDuplicates([RUN, "feature"])
    order = Window.partitionBy(RUN).orderBy(F.desc("importance"), F.col("feature"))
    return s.select(
        RUN, F.row_number().over(order).cast("int").alias("rank"), "feature", "importance"
    ).filter(F.col("rank") <= k)


def cumulative_importance(scores: DataFrame, k: int = 50) -> DataFrame:
    """Per run, the top k shares with their running total (not rescaled)."""
    shares = normalize_importance(scores)
    order = Window.partitionBy(RUN).orderBy(F.desc("share"), F.col("feature"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return shares.select(
        RUN, F.row_number().over(order).cast("int").alias("rank"), "feature", "share",
        F.sum("share").over(running).alias("cumulative"),
    ).filter(F.col("rank") <= k)
