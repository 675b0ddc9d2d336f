"""Jobs that apply networks from the ``network_weights`` table; none of them trains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtier.ml import stored_networks as sn
from flowtier.operators.clean import KEY, distinct_flows
from flowtier.operators.evaluation import RUN
from flowtier.operators.features import feature_vector
from flowtier.operators.policy import with_policy
from flowtier.plans.tables_jobs import capture_file_ingest
from flowtier.schema import DOUBLE_MEASUREMENTS, PORT
from flowtier.sources.reports import finish_version, latest_version, new_version
from flowtier.sources.tables import Tables

RESPONSE_LOG = "capture_responses"


def capture_response_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every newly captured flow with the latest stored network; return the stored response log.

    The log takes the place of the previous one for these tables (see
    ``stored_responses``).  Malformed lines are quarantined.
    """
    t = Tables(spark, folder)
    run_id = sn.latest_run(t.network_weights, t.model_runs)
    model = sn.load_network(t.network_weights, run_id)
    measurements = [F.col("measurements")[i].alias(c) for i, c in enumerate(DOUBLE_MEASUREMENTS)]
    flows = capture_file_ingest(spark, folder).select("file_name", "line_no", *measurements, PORT)
    vectors = flows.select("file_name", "line_no", feature_vector(flows.columns, model.features).alias("features"))
    scored = with_policy(model.score_vectors(vectors), t.response_policy, "prediction")
    path = new_version(spark, folder, RESPONSE_LOG)
    scored.select("file_name", "line_no", F.lit(run_id).alias(RUN), "probability", "prediction", "confidence",
                  "risk_label", "action").write.parquet(f"{path}/log")
    finish_version(spark, path)
    return stored_responses(spark, folder)


def stored_responses(spark: SparkSession, folder: str) -> DataFrame | None:
    """The log that ``capture_response_job`` stored last for these tables, or None."""
    path = latest_version(spark, folder, RESPONSE_LOG)
    return spark.read.parquet(f"{path}/log") if path else None


def tested_vectors(t: Tables) -> DataFrame:
    """The model inputs of every distinct flow that a stored network was tested on, per run."""
    tested = t.flow_predictions.select(RUN, KEY).distinct().join(t.network_weights.select(RUN).distinct(), RUN, "left_semi")
    vectors = distinct_flows(t.flows, feature_vector(t.flows.columns).alias("features"))
    # Spark takes an array for as small as one value; without the hint it would send all vectors through the driver.
    return tested.join(vectors.hint("merge"), KEY).select(RUN, "features")


def gradient_importance_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored network, each feature's share of the loss gradient over the flows it was tested on."""
    t = Tables(spark, folder)
    return sn.gradient_importance(t.network_weights, tested_vectors(t))
