"""Model comparisons on one sample and split, with small models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flowtier.operators import smote


@pytest.mark.parametrize("method", ["exact", "approx"])
def test_synthetic_rows_have_stable_unique_keys(spark, method):
    df = spark.range(60).select("id", F.when(F.col("id") < 40, 0).when(F.col("id") < 59, 1).otherwise(2).alias("g"),
                                F.array(F.col("id") * 1.0, F.lit(0.0)).alias("v"))
    a, b = (smote.oversample(d, "g", "id", "v", method=method, keyed=True) for d in (df, df.repartition(5)))
    assert a.count() == 120 and a.select("id").distinct().count() == 120 and a.exceptAll(b).isEmpty()
    assert a.filter("synthetic != (id < 0)").isEmpty()
