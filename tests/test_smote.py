"""Oversampling: exact neighbours match brute force; synthetic rows lie on segments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flowtier.operators import smote


def _data(spark, rng, sizes, dim=5):
    rows = []
    key = 0
    for tier, n in sizes.items():
        base = rng.normal(size=dim) * 5
        for i in range(n):
            v = base + rng.normal(size=dim)
            if i % 7 == 0 and rows:  # repeated vectors under different keys
                v = np.array(rows[-1][2])
            rows.append((key, tier, [float(x) for x in v]))
            key += 1
    return rows, spark.createDataFrame(rows, "flow_key long, risk_tier int, scaled array<double>")


def _brute(rows, k):
    out = {}
    for key, tier, v in rows:
        cand = [(float(np.linalg.norm(np.array(v) - np.array(w))), k2) for k2, t2, w in rows
                if t2 == tier and k2 != key]
        out[key] = sorted(cand)[:k]
    return out


def test_exact_neighbors_match_brute_force(spark):
    rows, df = _data(spark, np.random.default_rng(1), {0: 40, 1: 23, 2: 1})
    nb = smote.exact_neighbors(df, "risk_tier", "flow_key", "scaled", k=3, block_rows=8)
    got = {r["_q"]: [(x["_d"], x["_r"]) for x in r["neighbors"]] for r in nb.collect()}
    want = _brute(rows, 3)
    for key, cand in want.items():
        if not cand:
            assert key not in got
            continue
        assert [c[1] for c in got[key]] == [c[1] for c in cand]
        assert np.allclose([c[0] for c in got[key]], [c[0] for c in cand], atol=1e-9)


def test_oversample_sizes_and_segments(spark):
    rows, df = _data(spark, np.random.default_rng(2), {0: 64, 1: 16, 2: 4, 3: 1})
    out = smote.oversample(df, "risk_tier", "flow_key", "scaled", k=3)
    counts = dict(out.groupBy("risk_tier").count().collect())
    assert counts == {0: 64, 1: 64, 2: 64, 3: 64}
    orig = out.filter(~F.col("synthetic")).count()
    assert orig == 85
    vecs = {}
    for key, tier, v in rows:
        vecs.setdefault(tier, []).append(np.array(v))
    for r in out.filter(F.col("synthetic")).collect():
        x = np.array(r["scaled"])
        pts = vecs[r["risk_tier"]]
        if len(pts) == 1:
            assert np.allclose(x, pts[0])
            continue
        # Some original a and b of the tier with x = a + u (b - a), u in [0, 1).
        ok = False
        for a in pts:
            for b in pts:
                d = b - a
                den = float(d @ d)
                if den == 0:
                    ok = ok or np.allclose(x, a)
                    continue
                u = float((x - a) @ d) / den
                if -1e-9 <= u < 1 and np.allclose(a + u * d, x, atol=1e-8):
                    ok = True
        assert ok


def test_approx_neighbors_mostly_true_neighbors(spark):
    rows, df = _data(spark, np.random.default_rng(4), {1: 300})
    nb = smote.approx_neighbors(df, "risk_tier", "flow_key", "scaled", k=3, window_rows=64)
    want = _brute(rows, 10)
    hits = total = 0
    for r in nb.collect():
        true10 = {k for _, k in want[r["_q"]]}
        for x in r["neighbors"]:
            total += 1
            hits += x["_r"] in true10
    assert hits / total >= 0.9


def test_rows_without_vectors_stay_but_never_seed(spark):
    rows = [(i, 0, [float(i), 0.0]) for i in range(6)] + [(10, 1, [1.0, 1.0]), (11, 1, [2.0, 2.0]),
                                                             (12, 1, None)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    out = smote.oversample(df, "label", "vec_id", "embedding", k=3)
    counts = dict(out.groupBy("label").count().collect())
    assert counts == {0: 6, 1: 6}
    syn = [r["embedding"] for r in out.filter(F.col("synthetic")).collect()]
    assert len(syn) == 3 and all(v is not None and 1.0 <= v[0] <= 2.0 for v in syn)


def test_block_pairs_are_not_shuffled(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(smote, "_met", lambda pairs, k: plans.append(pairs._jdf.queryExecution().executedPlan().toString())
                        or spark.createDataFrame([], smote._CAND))
    _, df = _data(spark, np.random.default_rng(3), {1: 30})
    smote.exact_neighbors(df, "risk_tier", "flow_key", "scaled", block_rows=8)
    assert "CartesianProduct" in plans[0] and "Exchange" not in plans[0]


def test_near_ties_far_from_the_origin_keep_their_order():
    rng = np.random.default_rng(6)
    x = 1e8 + rng.integers(0, 4, (60, 3)) / 8
    nearest = smote._Nearest(np.arange(60), x, 3)
    for part in (slice(0, 25), slice(25, 60)):
        nearest.meet(np.arange(60)[part], x[part])
    for i in range(60):
        want = sorted((float(np.linalg.norm(x[i] - x[j])), j) for j in range(60) if j != i)[:3]
        assert [j for _, j in want] == nearest.key[nearest.row == i].tolist()
