"""Cleaning: one row per flow key, non-finite measurements, corrupt rows.

A re-delivered slice of sensor exports repeats rows exactly, so a flow key
can occur more than once; all copies are identical.  Every operator here
therefore works on one row per key.  A flow is *clean* when all 78
measurements are present and finite; negative values are kept because the
sensors use −1 as a legitimate marker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtier.functions.scalar import finite_or_null, is_finite
from flowtier.schema import DOUBLE_MEASUREMENTS, MEASUREMENTS, PORT

KEY = "flow_key"


def all_measurements_finite(columns=MEASUREMENTS) -> Column:
    """True when every measurement of the row is present and finite."""
    preds = [F.col(c).isNotNull() if c == PORT else is_finite(c) for c in columns]
    return reduce(lambda a, b: a & b, preds)


def distinct_flows(flows: DataFrame, *columns) -> DataFrame:
    """One row per flow key, with the key and ``columns`` (names or expressions).

    Copies of a key are identical in every column, so after projecting to
    the key and the needed columns, removing duplicate rows leaves one row
    per key.  Projecting first keeps the shuffle as narrow as the result;
    ``distinct`` plans a hash aggregate with a map-side partial step (a key
    repeated inside one input split collapses before the shuffle), where a
    per-key ``first`` would force a sort-based aggregate.  With no columns
    the frame is de-duplicated as it is.
    """
    if not columns:
        return flows.distinct()
    return flows.select(F.col(KEY), *columns).distinct()


def clean(flows: DataFrame, *columns) -> DataFrame:
    """Clean flows, one row per key, with the key and ``columns``.

    ``columns`` are names or expressions over the flow row; they are
    evaluated before the de-duplication, so only they are shuffled.  The
    filter runs first so that corrupt rows never reach the shuffle; since
    copies are identical, filtering first gives the same keys.
    """
    return distinct_flows(flows.filter(all_measurements_finite()), *columns)


def measurement_array(nullify: bool = False) -> Column:
    """The 77 double measurements as one array, in table order."""
    cols = [finite_or_null(c) if nullify else F.col(c) for c in DOUBLE_MEASUREMENTS]
    return F.array(*cols)


def nullify_non_finite(flows: DataFrame) -> DataFrame:
    """Every distinct flow with ±Inf and NaN measurements turned into null.

    Columns: flow_key, measurements (77 doubles), destination_port, label.
    """
    return distinct_flows(
        flows, measurement_array(nullify=True).alias("measurements"), PORT, "label"
    )


def clean_flows(flows: DataFrame) -> DataFrame:
    """One row per clean flow with its source position and measurements.

    Columns: flow_key, capture_file, line_no, measurements, destination_port,
    label.  A null label does not make a row corrupt.
    """
    return clean(
        flows, "capture_file", "line_no", measurement_array().alias("measurements"), PORT, "label"
    )


def ingest_audit(flows: DataFrame) -> DataFrame:
    """Rows per source file and in total: raw, distinct, dropped and clean.

    Counts are pre-aggregated per (file, key) with a partial aggregate, so a
    hot file is split across tasks; the file level and the total come from a
    rollup of that much smaller table.  The total row has a null file name.
    """
    per_key = flows.groupBy("capture_file", KEY).agg(
        F.count(F.lit(1)).alias("raw"),
        F.max(all_measurements_finite().cast("int")).alias("is_clean"),
    )
    return (
        per_key.rollup("capture_file")
        .agg(
            F.sum("raw").cast("long").alias("raw_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.sum(1 - F.coalesce(F.col("is_clean"), F.lit(0))).cast("long").alias("dropped_rows"),
            F.sum(F.coalesce(F.col("is_clean"), F.lit(0))).cast("long").alias("clean_rows"),
        )
    )


def ingest_lateness_profile(flows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per observation day: distinct flows and how late they landed.

    Lateness is ``ingested_at − observed_at`` in seconds.  The median and
    99th percentile come from a mergeable sketch (rank error ≤ n/accuracy),
    and the counts of flows landing more than an hour and more than a day
    late tell how long a streaming watermark must wait to keep late rows.
    """
    d = distinct_flows(flows, "observed_at", "ingested_at")
    late = F.col("ingested_at").cast("double") - F.col("observed_at").cast("double")
    return (
        d.withColumn("_late", late)
        .groupBy(F.to_date("observed_at").alias("observed_day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.percentile_approx("_late", [0.5, 0.99], accuracy).alias("_q"),
            F.max("_late").alias("max_late_s"),
            F.sum((F.col("_late") > 3600).cast("long")).alias("late_over_hour"),
            F.sum((F.col("_late") > 86400).cast("long")).alias("late_over_day"),
        )
        .select(
            "observed_day", "n", F.col("_q")[0].alias("p50_late_s"), F.col("_q")[1].alias("p99_late_s"),
            "max_late_s", "late_over_hour", "late_over_day",
        )
        .orderBy("observed_day")
    )
