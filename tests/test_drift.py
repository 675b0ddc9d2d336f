"""Distribution distances and running totals against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flowtier.operators.drift import capture_drift
from flowtier.operators.quantiles import largest_distance, running_totals
from flowtier.plans import tables_jobs
from flowtier.schema import DOUBLE_MEASUREMENTS, MEASUREMENTS, PORT
from flowtier.sources.tables import Tables


def distance(old, new):
    if not old or not new:
        return None
    return max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in {*old, *new})


def test_distances_with_ties(spark):
    rng = random.Random(1)
    rows = [(g, float(rng.randint(-3, 3)), rng.random() < 0.4) for g in range(3) for _ in range(200)]
    rows += [(3, 1.0, True), (3, None, False), (4, 0.0, True), (4, -0.0, False), (5, None, True)]
    df = spark.createDataFrame(rows, "g int, v double, new boolean")
    got = {r["g"]: r for r in largest_distance(df, "g", "v", "new").collect()}
    assert set(got) == {0, 1, 2, 3, 4} and got[4]["distance"] == 0
    for g, r in got.items():
        old, new = ([v for k, v, n in rows if k == g and n == side and v is not None] for side in (False, True))
        assert (r["n_stored"], r["n_new"]) == (len(old), len(new)) and r["distance"] == pytest.approx(distance(old, new))


def test_running_totals_over_many_partitions(spark):
    counts = spark.range(3000).select((F.col("id") % 2).alias("g"), F.col("id").alias("v"), (F.col("id") % 7).alias("n"))
    sums = {0: 0, 1: 0}
    for r in running_totals(counts, "g", "v", ["n"]).orderBy("v").collect():
        sums[r["g"]] += r["n"]
        assert r["upto_n"] == sums[r["g"]]


def test_capture_drift_equals_plain_python(spark, sf0001):
    t = Tables(spark, sf0001)
    flows = {r["flow_key"]: r for r in t.flows.collect()}.values()
    captured = tables_jobs.capture_file_ingest(spark, sf0001)
    lines = captured.collect()
    got = {r["feature"]: r for r in capture_drift(t.flows, captured).collect()}
    assert sorted(got) == sorted(MEASUREMENTS)
    for name in (*DOUBLE_MEASUREMENTS[:3], "flow_bytes_per_s", "idle_min", PORT):
        old = [r[name] for r in flows]
        new = [r[PORT] if name == PORT else r["measurements"][DOUBLE_MEASUREMENTS.index(name)] for r in lines]
        old, new = ([v for v in side if v is not None and abs(v) < float("inf")] for side in (old, new))
        assert (got[name]["n_stored"], got[name]["n_new"]) == (len(old), len(new))
        assert got[name]["distance"] == pytest.approx(distance(old, new))
