"""A trained classifier stored with its scaler and ordered feature list.

A saved model folder holds ``meta.json`` (kind, scaler kind, feature order),
``scaler/`` (one row per feature: centre and scale) and the model itself
(a forest in ``trees/`` or network weights in ``weights/``).  Scoring
always goes through the stored scaler, so batch, streaming and the training
job give a row the same scores.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtier.functions.scalar import argmax_first
from flowtier.operators.features import feature_vector
from flowtier.operators.scaling import network_scale_column, robust_scale_column


@dataclass
class FlowModel:
    kind: str  # "forest" or "network"
    scaler: str  # "robust" or "network"
    features: list[str]
    centres: list[float]
    scales: list[float]
    model: object = None
    extra: dict = field(default_factory=dict)

    # -- scoring -----------------------------------------------------------
    def scaled_column(self, col: str = "features"):
        if self.scaler == "robust":
            return robust_scale_column(col, self.centres, self.scales)
        return network_scale_column(col, self.centres, self.scales)

    def score_vectors(self, df: DataFrame, col: str = "features") -> DataFrame:
        """Add probability, prediction and confidence for raw feature vectors."""
        scaled = df.withColumn("_scaled", self.scaled_column(col))
        if self.kind == "forest":
            from flowtier.ml.forest import predict_proba

            out = predict_proba(self.model, scaled, "_scaled")
        else:
            from flowtier.ml.network import predict_proba

            out = predict_proba(self.model, scaled, "_scaled")
        return out.drop("_scaled").withColumn(
            "prediction", argmax_first("probability")
        ).withColumn("confidence", F.array_max("probability"))

    def score_flows(self, flows: DataFrame) -> DataFrame:
        """Score raw flow rows: ratios derived, absent or non-finite features 0."""
        vec = feature_vector(flows.columns, self.features)
        return self.score_vectors(flows.withColumn("features", vec))

    # -- storage -----------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"kind": self.kind, "scaler": self.scaler, "features": self.features,
                "extra": self.extra}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/meta")
        rows = [(i + 1, f, c, s) for i, (f, c, s) in enumerate(zip(self.features, self.centres, self.scales))]
        spark.createDataFrame(rows, "position int, feature string, centre double, scale double").write.mode(
            "overwrite").parquet(f"{path}/scaler")
        if self.kind == "forest":
            from flowtier.ml.forest import save_forest

            save_forest(spark, self.model, f"{path}/trees")
        else:
            from flowtier.ml.network import save_weights

            save_weights(spark, self.model, f"{path}/weights")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FlowModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        sc = spark.read.parquet(f"{path}/scaler").orderBy("position").collect()
        if meta["kind"] == "forest":
            from flowtier.ml.forest import load_forest

            model = load_forest(spark, f"{path}/trees")
        else:
            from flowtier.ml.network import load_weights

            model = load_weights(spark, f"{path}/weights")
        return FlowModel(
            kind=meta["kind"], scaler=meta["scaler"], features=[r["feature"] for r in sc],
            centres=[r["centre"] for r in sc], scales=[r["scale"] for r in sc],
            model=model, extra=meta.get("extra", {}),
        )
