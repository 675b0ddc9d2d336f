"""Class weights that counter the skew between risk tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def tier_counts(df: DataFrame, tier_col: str = "risk_tier") -> DataFrame:
    """Rows per tier present (a partial aggregate; one row per tier)."""
    return df.groupBy(tier_col).agg(F.count(F.lit(1)).cast("long").alias("n"))


def _all_tiers():
    # The count table has one row per tier present, so this window is tiny.
    return Window.partitionBy(F.lit(0))


def balanced_weights(counts: DataFrame, tier_col: str = "risk_tier") -> DataFrame:
    """weight = N / (K · n) for N rows in K present tiers."""
    w = _all_tiers()
    return counts.select(
        F.col(tier_col).cast("int").alias(tier_col),
        "n",
        (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).alias("weight"),
    )


def smoothed_weights(counts: DataFrame, tier_col: str = "risk_tier") -> DataFrame:
    """weight ∝ 1/√n, rescaled so the K present tiers' weights sum to K."""
    w = _all_tiers()
    inv = 1.0 / F.sqrt(F.col("n").cast("double"))
    return counts.select(
        F.col(tier_col).cast("int").alias(tier_col),
        "n",
        (inv * F.count(F.lit(1)).over(w) / F.sum(inv).over(w)).alias("weight"),
    )
