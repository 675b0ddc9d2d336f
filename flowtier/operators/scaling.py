"""Feature scaling fitted with SQL aggregates.

Robust scaling centres each feature on its median and divides by its
interquartile range; network scaling takes the signed logarithm and then
standardises with the population deviation.  A zero spread divides by 1, so
rare flag columns are kept rather than erased.

Fitting explodes the vectors into (position, value) pairs and aggregates per
position, so the final merge of the 84 features runs in parallel tasks.  The
fitted table has one row per feature; applying it inlines the 84 constants
into a single array expression, with no join against the flow table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtier.functions.scalar import signed_log1p
from flowtier.operators.quantiles import exact_quantiles
from flowtier.schema import FEATURES

QUARTILES = [0.25, 0.5, 0.75]


def _long(vectors: DataFrame, col: str) -> DataFrame:
    return vectors.select(F.posexplode(col).alias("_pos", "value"))


def _named(df: DataFrame, names: list[str]) -> DataFrame:
    lookup = F.array(*[F.lit(n) for n in names])
    return df.withColumn("position", (F.col("_pos") + 1).cast("int")).withColumn(
        "feature", F.element_at(lookup, F.col("position"))
    )


def _spread(col: str):
    return F.when(F.col(col) == 0, F.lit(1.0)).otherwise(F.col(col))


def robust_scaler_fit(vectors: DataFrame, col: str = "features", names=FEATURES) -> DataFrame:
    """Exact quartiles per feature, interpolated linearly at p·(n−1).

    Columns: position (1-based), feature, q1, median, q3, scale.
    """
    quartiles = exact_quantiles(_long(vectors, col), "_pos", "value", QUARTILES)
    return _quartile_table(quartiles.withColumnRenamed("quantiles", "_q"), names)


def approx_robust_scaler_fit(
    vectors: DataFrame, col: str = "features", names=FEATURES, accuracy: int = 10_000
) -> DataFrame:
    """Quartiles per feature from a mergeable quantile sketch.

    ``percentile_approx`` returns values of the data whose rank error is at
    most n/accuracy, so memory stays bounded by ``accuracy`` per feature and
    task however large the table is.
    """
    q = _long(vectors, col).groupBy("_pos").agg(
        F.percentile_approx(F.col("value"), QUARTILES, accuracy).alias("_q")
    )
    return _quartile_table(q, names)


def _quartile_table(q: DataFrame, names) -> DataFrame:
    out = _named(q, list(names)).select(
        "position", "feature",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )
    return out.withColumn("scale", F.col("q3") - F.col("q1")).withColumn(
        "scale", _spread("scale")
    ).orderBy("position")


def network_scaler_fit(vectors: DataFrame, col: str = "features", names=FEATURES) -> DataFrame:
    """Mean and population deviation of sign(x)·ln(1+|x|) per feature."""
    y = vectors.select(F.posexplode(F.transform(F.col(col), signed_log1p)).alias("_pos", "value"))
    stats = y.groupBy("_pos").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )
    return (
        _named(stats, list(names))
        .select("position", "feature", "mean", "std")
        .withColumn("scale", _spread("std"))
        .orderBy("position")
    )


def _constants(fit: DataFrame, centre: str) -> tuple[list[float], list[float]]:
    """The fitted centres and scales, one per feature (a bounded table)."""
    rows = fit.select("position", centre, "scale").orderBy("position").collect()
    return [float(r[centre]) for r in rows], [float(r["scale"]) for r in rows]


def robust_scale_column(col: str, centres: list[float], scales: list[float]):
    c = F.array(*[F.lit(v) for v in centres])
    s = F.array(*[F.lit(v) for v in scales])
    return F.transform(F.col(col), lambda x, i: (x - c[i]) / s[i])


def network_scale_column(col: str, centres: list[float], scales: list[float]):
    c = F.array(*[F.lit(v) for v in centres])
    s = F.array(*[F.lit(v) for v in scales])
    return F.transform(F.col(col), lambda x, i: (signed_log1p(x) - c[i]) / s[i])


def robust_scale_apply(vectors: DataFrame, fit: DataFrame, col: str = "features",
                       out: str = "scaled") -> DataFrame:
    """Replace ``col`` by (x − median) / scale per feature, as ``out``."""
    centres, scales = _constants(fit, "median")
    return vectors.withColumn(out, robust_scale_column(col, centres, scales)).drop(col)


def network_scale_apply(vectors: DataFrame, fit: DataFrame, col: str = "features",
                        out: str = "inputs") -> DataFrame:
    """Replace ``col`` by (sign(x)·ln(1+|x|) − mean) / scale, as ``out``."""
    centres, scales = _constants(fit, "mean")
    return vectors.withColumn(out, network_scale_column(col, centres, scales)).drop(col)
