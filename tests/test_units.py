"""Operator behaviour on small tables built here, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtier.functions import scalar as fx
from flowtier.operators import evaluation, history, identity, sampling, scaling, weights
from flowtier.operators.policy import with_risk_tier


def one(spark, expr, schema="x double", rows=((1.0,),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_safe_divide(spark):
    df = spark.createDataFrame([(6.0, 3.0), (1.0, 0.0), (0.0, 0.0), (1.0, None)], "a double, b double")
    assert [r[0] for r in df.select(fx.safe_divide("a", "b")).collect()] == [2.0, 0.0, 0.0, None]


def test_signed_log_softmax_argmax(spark):
    got = one(spark, fx.signed_log1p("x"), rows=[(-1.0,), (0.0,), (1.0,)])
    assert [round(v, 6) for v in got] == [-0.693147, 0.0, 0.693147]
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],), ([0.1, 0.4, 0.4, 0.1],)], "s array<double>")
    sm = df.select(fx.softmax("s")).first()[0]
    assert [round(v, 6) for v in sm] == [0.032059, 0.087144, 0.236883, 0.643914]
    tops = df.select(fx.argmax_first("s"), F.array_max("s")).collect()
    assert (tops[1][0], tops[1][1]) == (1, 0.4)


def test_non_finite(spark):
    vals = [(float("inf"),), (float("-inf"),), (float("nan"),), (None,), (-1.0,)]
    assert one(spark, fx.finite_or_null("x"), rows=vals) == [None, None, None, None, -1.0]
    assert one(spark, fx.zero_non_finite("x"), rows=vals) == [0.0, 0.0, 0.0, 0.0, -1.0]


def test_digests(spark):
    ports = spark.createDataFrame([(80,), (443,), (None,)], "destination_port long")
    got = [r[0] for r in ports.select(identity.port_hash()).collect()]
    assert got == ["48449a14a4ff7d79", "6d05621ab7cb7b4f", None]
    ords = spark.createDataFrame([(0,), (1,)], "ordinal long")
    assert [r[0] for r in ords.select(identity.flow_id()).collect()] == [
        "793654bf0fdc820092ee", "184578a328bd3a7c40cc"]
    assert ords.select(identity.session_id()).first()[0] == "0061c0a646336ba3"


def test_ordinal_is_gap_free_across_many_partitions(spark):
    rows = [(f"f{f:02d}.csv", line, f * 1000 + line) for f in (3, 1, 2) for line in range(2, 400)]
    df = spark.createDataFrame(rows, "capture_file string, line_no long, flow_key long").repartition(7)
    got = identity.with_ordinal(df, ["capture_file", "line_no", "flow_key"], partitions=5)
    got = {r["flow_key"]: r["ordinal"] for r in got.collect()}
    expect = {k: i for i, (_, _, k) in enumerate(sorted(rows))}
    assert got == expect


def test_sample_sizes_exact(spark):
    rows = []
    key = 0
    for label, n in [("a", 1), ("b", 2), ("c", 3), ("d", 11), (None, 4)]:
        for _ in range(n):
            rows.append((key, label))
            key += 1
    df = spark.createDataFrame(rows, "flow_key long, label string")
    got = dict(sampling.stratified_sample_of(df, "label", 0.2).groupBy("label").count().collect())
    assert got == {"c": 1, "d": 2}
    rows2 = [(i, "p" if i < 5 else "q") for i in range(12)]
    df2 = spark.createDataFrame(rows2, "flow_key long, label string")
    got2 = dict(sampling.stratified_sample_of(df2, "label", 0.5).groupBy("label").count().collect())
    assert got2 == {"p": 2, "q": 4}


def test_sample_independent_of_partitioning(spark):
    df = spark.createDataFrame([(i, f"l{i % 3}") for i in range(500)], "flow_key long, label string")
    a = {r[0] for r in sampling.stratified_sample_of(df.repartition(1), "label").collect()}
    b = {r[0] for r in sampling.stratified_sample_of(df.repartition(9), "label").collect()}
    assert a == b and len(a) == 33 + 33 + 33


def test_split_quotas(spark):
    rows = []
    key = 0
    for tier, n in [(0, 64), (1, 16), (2, 4), (3, 16)]:
        for _ in range(n):
            rows.append((key, tier))
            key += 1
    df = spark.createDataFrame(rows, "flow_key long, risk_tier int")
    out = sampling.stratified_split_of(df, "risk_tier", 0.2)
    test = dict(out.filter("split = 'test'").groupBy("risk_tier").count().collect())
    assert test == {0: 13, 1: 3, 2: 1, 3: 3}
    assert out.count() == 100


def test_robust_scaler_examples(spark):
    df = spark.createDataFrame([([float(v), float(z)],) for v, z in zip([1, 2, 3, 4, 10, 20], [0, 0, 0, 0, 0, 1])],
                               "features array<double>")
    fit = scaling.robust_scaler_fit(df, names=["a", "b"]).collect()
    assert (fit[0]["median"], fit[0]["scale"]) == (3.5, 6.25)
    assert fit[1]["scale"] == 1.0
    scaled = scaling.robust_scale_apply(df, scaling.robust_scaler_fit(df, names=["a", "b"]))
    vals = sorted(r[0] for r in scaled.select(F.col("scaled")[0]).collect())
    assert round(vals[-1], 2) == 2.64
    assert max(r[0] for r in scaled.select(F.col("scaled")[1]).collect()) == 1.0


def test_approx_quartiles_within_rank_error(spark):
    vals = list(np.random.default_rng(3).normal(size=2001))
    df = spark.createDataFrame([([float(v)],) for v in vals], "features array<double>")
    fit = scaling.approx_robust_scaler_fit(df, names=["a"]).first()
    s = sorted(vals)
    n = len(s)
    for p, got in [(0.25, fit["q1"]), (0.5, fit["median"]), (0.75, fit["q3"])]:
        rank = s.index(got)
        assert abs(rank - p * (n - 1)) <= 0.01 * n


def test_class_weights(spark):
    counts = spark.createDataFrame([(0, 64), (1, 16), (2, 4), (3, 16)], "risk_tier int, n long")
    b = {r[0]: r[2] for r in weights.balanced_weights(counts).collect()}
    assert b == {0: 0.390625, 1: 1.5625, 2: 6.25, 3: 1.5625}
    s = {r[0]: r[2] for r in weights.smoothed_weights(counts).collect()}
    for t, v in {0: 4 / 9, 1: 8 / 9, 2: 16 / 9, 3: 8 / 9}.items():
        assert math.isclose(s[t], v)


def test_tier_mapping_is_exact(spark):
    lt = spark.createDataFrame([("DDoS", 3), ("BENIGN", 0)], "label string, risk_tier int")
    df = spark.createDataFrame([("DDoS",), ("ddos",), ("Unlisted Attack",), (None,)], "label string")
    got = with_risk_tier(df, lt, flag_col="m").select("label", "risk_tier", "m").collect()
    assert sorted(got, key=str) == sorted(
        [("DDoS", 3, True), ("ddos", 0, False), ("Unlisted Attack", 0, False), (None, 0, False)], key=str)


def _log(spark, n):
    return spark.createDataFrame([(i,) for i in range(n)], "ordinal long")


VAL_LOSS = [0.027959, 0.023083, 0.016489, 0.019760, 0.018247, 0.020040, 0.016483, 0.017881, 0.014785,
            0.013996, 0.014372, 0.013102, 0.012584, 0.014006, 0.015938, 0.015549, 0.020145, 0.013135]


@pytest.mark.parametrize("patience,stop", [(5, 18), (8, None)])
def test_training_curves_stop_rule(spark, patience, stop):
    h = spark.createDataFrame([("r", i + 1, 0.1, v, 0.9, 0.9) for i, v in enumerate(VAL_LOSS)],
                              "run_id string, epoch int, train_loss double, val_loss double, "
                              "train_acc double, val_acc double")
    runs = spark.createDataFrame([("r", (patience,))], "run_id string, config struct<patience:int>")
    s = history.run_training_summary(h, runs).first()
    assert (s["best_epoch"], s["stop_epoch"], s["n_epochs"]) == (13, stop, 18)


def _cm(spark, matrix):
    rows = [("r", a, p, n) for a, row in enumerate(matrix) for p, n in enumerate(row)]
    return spark.createDataFrame(rows, "run_id string, actual int, predicted int, n long")


@pytest.mark.parametrize("matrix,elevated_f1,acc,macro_f1,weighted_f1", [
    ([[90846, 36, 26, 32], [0, 6351, 0, 1], [10, 0, 623, 0], [4, 0, 0, 15186]],
     0.9719188767550702, 0.9990363789064227, 0.9918009014269773, 0.9990387601783876),
    ([[90481, 37, 283, 139], [0, 6350, 0, 2], [4, 0, 629, 0], [4, 0, 0, 15186]],
     0.8142394822006472, 0.99585377712947, 0.9509631394320823, 0.9960810874155737),
])
def test_recorded_reports_reproduced(spark, matrix, elevated_f1, acc, macro_f1, weighted_f1):
    cm = _cm(spark, matrix)
    ts = {r["risk_tier"]: r for r in evaluation.tier_stats(cm).collect()}
    assert math.isclose(ts[2]["f1"], elevated_f1, rel_tol=1e-12)
    om = evaluation.overall_metrics(cm).first()
    assert math.isclose(om["accuracy"], acc, rel_tol=1e-12)
    assert math.isclose(om["macro_f1"], macro_f1, rel_tol=1e-12)
    assert math.isclose(om["weighted_f1"], weighted_f1, rel_tol=1e-12)
    pct = {r["risk_tier"]: r["pct"] for r in evaluation.tier_support(cm).collect()}
    assert [pct[t] for t in range(4)] == [80.40, 5.62, 0.56, 13.43]


def test_absent_tier_gives_zeros(spark):
    cm = _cm(spark, [[5, 0, 0, 1], [0, 3, 0, 0], [0, 0, 0, 0], [1, 0, 0, 4]])
    t2 = [r for r in evaluation.tier_stats(cm).collect() if r["risk_tier"] == 2][0]
    assert (t2["precision"], t2["recall"], t2["f1"], t2["support"]) == (0.0, 0.0, 0.0, 0)
    shares = [r["share"] for r in evaluation.normalized_confusion(cm).collect() if r["actual"] == 2]
    assert shares == [0.0] * 4


def test_exact_quantiles(spark):
    from flowtier.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(0)
    vals = np.concatenate([rng.normal(size=3000), np.full(2000, 3.0), rng.integers(0, 5, 1000)])
    rng.shuffle(vals)
    df = spark.createDataFrame([(int(i % 2), float(x)) for i, x in enumerate(vals)], "g int, v double")
    q = {r["g"]: r["quantiles"] for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    for g in range(2):
        s = vals[np.arange(len(vals)) % 2 == g]
        for i, p in enumerate((0.25, 0.5, 0.75)):
            assert abs(q[g][i] - np.quantile(s, p)) < 1e-12


def test_ingest_lateness_profile(spark):
    import datetime as dt

    from flowtier.operators.clean import ingest_lateness_profile

    base = dt.datetime(2026, 6, 1, 12, 0, 0)
    rows = [(1, base, base + dt.timedelta(seconds=30)),
            (1, base, base + dt.timedelta(seconds=30)),  # a re-delivered copy
            (2, base, base + dt.timedelta(hours=2)),
            (3, base, base + dt.timedelta(days=2)),
            (4, base + dt.timedelta(days=1), base + dt.timedelta(days=1, seconds=5))]
    df = spark.createDataFrame(rows, "flow_key long, observed_at timestamp, ingested_at timestamp")
    got = ingest_lateness_profile(df).collect()
    assert [(r["n"], r["late_over_hour"], r["late_over_day"]) for r in got] == [(3, 2, 1), (1, 0, 0)]
    assert got[0]["max_late_s"] == 2 * 86400.0 and got[0]["p50_late_s"] == 7200.0


def test_quota_arithmetic_is_exact(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(35)], "flow_key long, risk_tier int")
    out = sampling.stratified_split_of(df, "risk_tier", 0.2)
    assert out.filter("split = 'test'").count() == 7
    assert sampling.expected_test_size(35, 0.2) == 7
    # 0.7 · 5 = 3.5 exactly, rounded half to even: 4.
    five = spark.createDataFrame([(i, "a") for i in range(5)], "flow_key long, label string")
    assert sampling.stratified_sample_of(five, "label", 0.7).count() == 4
    # At very large counts a double product drifts past the integer; decimals do not.
    big = 10**17 + 5
    got = spark.createDataFrame([(big,)], "n long").select(
        F.ceil(sampling._exact_product("n", 0.2)).cast("long")).first()[0]
    assert got == big // 5 and math.ceil(big * 0.2) != got
