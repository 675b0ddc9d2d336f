"""Preparation plans stay in the JVM and never funnel the flow table into one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowtier.operators.sampling import stratified_sample_of
from flowtier.plans import report_jobs as rj
from flowtier.plans import tables_jobs as tj

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# Jobs whose plans may hold a single-partition step over a small table bounded
# by design: per-partition offsets of the ordinal, per-port totals, per-run
# ranks, and split quotas over the per-tier counts.
BOUNDED_SINGLE_PARTITION = {"assign_flow_ids", "port_tier_profile", "model_run_comparison",
                            "action_log", "stratified_split"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", [
    ("clean_flows", tj.clean_flows), ("feature_matrix", tj.feature_matrix),
    ("derive_features", tj.derive_features), ("tier_distribution", tj.tier_distribution),
    ("ingest_audit", tj.ingest_audit), ("nullify_non_finite", tj.nullify_non_finite),
    ("network_input_matrix", tj.network_input_matrix), ("stratified_split", tj.stratified_split),
    ("capture_file_ingest", tj.capture_file_ingest), ("assign_flow_ids", tj.assign_flow_ids),
    ("port_tier_profile", tj.port_tier_profile), ("confusion_matrix", rj.confusion_matrix),
    ("weighted_log_loss", rj.weighted_log_loss), ("model_run_comparison", rj.model_run_comparison),
    ("action_log", rj.action_log),
])
def test_plan_shape(spark, sf001, name, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in text, name


def test_flow_scan_prunes_columns(spark, sf001):
    text = plan_text(tj.tier_distribution(spark, sf001))
    flows_scan = [line for line in text.splitlines() if "flows.parquet" in line][0]
    for unused in ("capture_file", "observed_at", "ingested_at"):
        assert unused not in flows_scan.split("Location")[0]


def test_a_sample_is_drawn_by_stratum_and_bucket(spark):
    df = spark.range(1000).select(F.col("id").alias("flow_key"), F.lit("one").alias("label"))
    sample = stratified_sample_of(df, "label", 0.2)
    assert "_b#" in plan_text(sample).split("SortMergeJoin [")[1].split("]")[0]
    assert sample.count() == 200
