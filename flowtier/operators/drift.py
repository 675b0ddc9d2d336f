"""How far newly delivered captures differ from the stored flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtier.functions.scalar import finite_or_null
from flowtier.operators.clean import KEY, distinct_flows
from flowtier.operators.quantiles import largest_distance
from flowtier.schema import DOUBLE_MEASUREMENTS, PORT


def capture_drift(flows: DataFrame, captured: DataFrame) -> DataFrame:
    """Per measurement, the distance between its distributions in ``flows`` and in ``captured`` rows.

    ``captured`` holds typed capture rows (``measurements`` and the port).
    Values that are null, NaN or infinite are left out, measurement by
    measurement; one without any value has counts of 0 and a null distance.
    """
    names = [*DOUBLE_MEASUREMENTS, PORT]
    stored = distinct_flows(flows, F.array(*(F.col(c).cast("double") for c in names)).alias("values"))
    new = captured.select(F.concat("measurements", F.array(F.col(PORT).cast("double"))).alias("values"))
    both = stored.select("values", F.lit(False).alias("is_new")).unionByName(new.withColumn("is_new", F.lit(True)))
    values = both.select("is_new", F.posexplode("values").alias("position", "value"))
    found = largest_distance(values.withColumn("value", finite_or_null("value")), "position", "value", "is_new")
    features = flows.sparkSession.createDataFrame(list(enumerate(names)), "position int, feature string")
    none = F.lit(0).cast("long")
    return features.join(found, "position", "left").select(
        "feature", F.coalesce("n_stored", none).alias("n_stored"), F.coalesce("n_new", none).alias("n_new"), "distance")
