"""The forest against hand-made rows, its storage, and the rows that a node needs to be split."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flowtier.ml import forest as fr


def _rows(spark, n):
    """Tier 3 where both of two values are high, 1 where only the first is, else 0; the third value is constant."""
    a, b = (F.pmod(F.xxhash64("id", F.lit(c)), F.lit(1000)) / 1000.0 for c in "ab")
    rows = spark.range(n).select(F.array(a, b, F.lit(7.0)).alias("scaled"), F.lit(1.0).alias("weight"))
    x, y = F.col("scaled")[0] > 0.5, F.col("scaled")[1] > 0.5
    return rows.withColumn("risk_tier", F.when(x & y, 3).when(x, 1).otherwise(0))


def test_forest_learns_nested_rules_and_survives_storage(spark, tmp_path):
    rows = _rows(spark, 6000)
    model = fr.fit_forest(rows, trees=12, max_depth=8)
    scored = fr.predict_proba(model, _rows(spark, 9000), "scaled").withColumn(
        "hit", F.array_position("probability", F.array_max("probability")) - 1 == F.col("risk_tier"))
    assert scored.count() == 9000 and scored.filter("hit").count() > 8900
    shares = dict(fr.importances(model, ["a", "b", "constant"]))
    assert shares["constant"] == 0 and shares["a"] > 0.2 and shares["b"] > 0.2 and abs(sum(shares.values()) - 1) < 1e-9
    fr.save_forest(spark, model, str(tmp_path / "trees"))
    vectors = np.random.default_rng(1).random((500, 3))
    stored = fr.load_forest(spark, str(tmp_path / "trees"))
    assert np.array_equal(stored.probabilities(vectors), model.probabilities(vectors))


def test_large_trees_are_counted_in_parts(spark, monkeypatch):
    rows = _rows(spark, 3000).withColumn("risk_tier", F.pmod(F.xxhash64("scaled"), F.lit(4)).cast("int"))
    whole = fr.fit_forest(rows, trees=3, max_depth=7)
    monkeypatch.setattr(fr, "NODES_AT_ONCE", 5)
    parts = fr.fit_forest(rows, trees=3, max_depth=7)
    assert whole.n_nodes > 100 and all(np.array_equal(getattr(whole, c), getattr(parts, c)) for c in ("feature", "cut", "left"))


def test_nodes_of_fewer_than_five_rows_are_leaves(spark):
    rows = spark.createDataFrame([([float(i)], i % 2, 1.0) for i in range(40)], "scaled array<double>, risk_tier int, weight double")
    model = fr.fit_forest(rows, trees=20)
    inner = model.left != np.arange(model.n_nodes)
    assert inner.any() and model.votes[inner].sum(axis=1).min() >= 5
