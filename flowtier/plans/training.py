"""Shared preparation of the training jobs: sample, split, scale, balance.

Both classifiers start the same way: clean flows (one per key), an exact
per-label sample, a tier-stratified train/test split and the 84-feature
vectors.  Only the scaler differs: robust scaling for the forest, signed
logarithm plus standardisation for the network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtier.operators.clean import KEY
from flowtier.operators.evaluation import confusion_counts, overall_metrics, tier_stats
from flowtier.operators.features import labelled_feature_matrix
from flowtier.operators.policy import with_risk_tier
from flowtier.operators.sampling import materialize, stratified_sample_of, stratified_split_of
from flowtier.operators.scaling import (
    _constants, network_scale_column, network_scaler_fit, robust_scale_column, robust_scaler_fit,
)
from flowtier.schema import SEED


@dataclass(frozen=True)
class Split:
    """Sampled clean flows with tier, split and raw feature vector."""

    rows: DataFrame  # flow_key, label, risk_tier, split, features
    clean: DataFrame  # every clean flow: flow_key, label, risk_tier, features


def prepare(flows: DataFrame, label_tiers: DataFrame, fraction: float = 0.2,
            test_share: float = 0.2, seed: int = SEED) -> Split:
    lf = labelled_feature_matrix(flows)
    tiered = with_risk_tier(lf, label_tiers).select(KEY, "label", "risk_tier", "features")
    narrow = materialize(tiered.select(KEY, "label", "risk_tier"))
    sample = materialize(stratified_sample_of(narrow, "label", fraction, seed).select(KEY, "risk_tier"))
    split = stratified_split_of(sample, "risk_tier", test_share, seed)
    # The sampled rows feed the scaler fit, the scaling, oversampling and
    # every epoch, so they are written once to the shared checkpoint folder.
    rows = materialize(split.select(KEY, "split").join(tiered, KEY))
    if rows.filter(F.col("split") == "train").limit(1).count() == 0:
        raise ValueError("no clean flows to train on: every flow has a missing or non-finite measurement")
    return Split(rows=rows, clean=tiered)


def fit_scaler(kind: str, fit_rows: DataFrame, col: str = "features") -> tuple[list[float], list[float]]:
    """Fit a robust or network scaler; return per-feature centres and scales."""
    if kind == "robust":
        return _constants(robust_scaler_fit(fit_rows, col), "median")
    return _constants(network_scaler_fit(fit_rows, col), "mean")


def scale(kind: str, df: DataFrame, centres, scales, col: str = "features", out: str = "scaled") -> DataFrame:
    fn = robust_scale_column if kind == "robust" else network_scale_column
    return df.withColumn(out, fn(col, centres, scales))


def evaluate(scored: DataFrame, run_id: str = "job") -> DataFrame:
    """accuracy, macro_recall and f1_weighted of scored test rows.

    ``scored`` has actual tier ``risk_tier`` and ``prediction``.
    """
    ev = scored.select(
        F.lit(run_id).alias("run_id"), F.col("risk_tier").alias("actual"),
        F.col("prediction").alias("predicted"),
    )
    cm = confusion_counts(ev)
    return overall_metrics(cm), tier_stats(cm), cm
