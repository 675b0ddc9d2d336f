"""Networks from a weight table against a plain forward pass.  All weights and flows are made up for the tests."""

from __future__ import annotations

import math
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowtier.plans import stored_network_jobs as jobs
from flowtier.plans import tables_jobs
from flowtier.sources.tables import Tables

SIZES = [84, 512, 256, 128, 4]


def tensors(seed):
    rng = np.random.default_rng(seed)
    found = {"input.mean": rng.normal(size=(1, 84)), "input.scale": rng.random((1, 84)) + 0.5, "loss.weight": rng.random((1, 4)) + 0.5}
    for i in range(4):
        found[f"layer{i + 1}.weight"] = rng.normal(size=(SIZES[i + 1], SIZES[i])) / math.sqrt(SIZES[i])
        found[f"layer{i + 1}.bias"] = rng.normal(size=(1, SIZES[i + 1]))
        if i < 3:
            for name in ("scale", "shift", "mean"):
                found[f"norm{i + 1}.{name}"] = rng.normal(size=(1, SIZES[i + 1]))
            found[f"norm{i + 1}.variance"] = rng.random((1, SIZES[i + 1])) + 0.1
    return found


def outputs(t, scaled):
    """The four outputs for one scaled input vector."""
    h = scaled
    for i in range(1, 5):
        h = t[f"layer{i}.weight"] @ h + t[f"layer{i}.bias"][0]
        if i < 4:
            n = {k: t[f"norm{i}.{k}"][0] for k in ("scale", "shift", "mean", "variance")}
            h = (h - n["mean"]) / np.sqrt(n["variance"] + 1e-5) * n["scale"] + n["shift"]
            h = h * np.array([0.5 * (1 + math.erf(v / math.sqrt(2))) for v in h])
    return h


def scaled(t, x):
    return (np.sign(x) * np.log1p(np.abs(x)) - t["input.mean"][0]) / t["input.scale"][0]


def softmax(z):
    e = np.exp(z - z.max())
    return e / e.sum()


@pytest.fixture(scope="module")
def runs():
    return {"first": tensors(1), "second": tensors(2)}


@pytest.fixture(scope="module")
def weights(spark, runs):
    rows = [(r, t, i, row.tolist()) for r, ts in runs.items() for t, m in ts.items() for i, row in enumerate(m)]
    return spark.createDataFrame(rows + rows[:40], "run_id string, tensor string, row_no int, values array<double>")


def test_response_log_replaces_the_previous_one(spark, sf0001):
    assert tables_jobs.capture_file_ingest(spark, sf0001).count() == jobs.capture_response_job(spark, sf0001).count()
    log = jobs.capture_response_job(spark, sf0001)
    assert log.groupBy("file_name", "line_no").count().filter("count > 1").isEmpty()
    assert log.filter(F.col("action").isNull() | (F.abs(F.aggregate("probability", F.lit(0.0), lambda a, p: a + p) - 1) > 1e-9)).isEmpty()
    assert log.exceptAll(jobs.stored_responses(spark, sf0001)).isEmpty()


def test_attribution_of_stored_runs(spark, sf0001):
    stored = {r[0] for r in Tables(spark, sf0001).network_weights.select("run_id").distinct().collect()}
    rows = jobs.gradient_importance_run(spark, sf0001).groupBy("run_id").agg(F.sum("importance"), F.count("*")).collect()
    assert {r[0] for r in rows} == stored and all(abs(r[1] - 1) < 1e-9 and r[2] == 84 for r in rows)


def test_tested_flows_are_not_broadcast(spark, sf0001):
    plan = jobs.tested_vectors(Tables(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [flow_key" in plan


SCORE = """
import sys
from pyspark.sql import SparkSession
from flowtier.plans import forest_job, model_jobs
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "4").getOrCreate()
spark.sparkContext.setCheckpointDir(sys.argv[1])
def fail(*args, **kwargs):
    raise AssertionError("trained")
forest_job.train = fail
print("scored", model_jobs.score_forest(spark, sys.argv[2]).count())
"""
