"""What a confidence threshold for automatic isolation would do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtier.functions.scalar import bround
from flowtier.operators.evaluation import RUN, evaluated_rows, probability_column
from flowtier.operators.quantiles import running_totals
from flowtier.session import small

ISOLATED_TIER = 3


def isolation_thresholds(predictions: DataFrame, runs: DataFrame, flows: DataFrame, label_tiers: DataFrame) -> DataFrame:
    """Per run and confidence, the isolations with at least that confidence and how many are wrong.

    ``caught_share`` is the share of the run's flows of the isolation tier
    that those isolations catch, 0 if there are none.  A run that isolates
    nothing has no rows.
    """
    kinds = small(runs.select(F.col(RUN).alias("_run"), "score_kind"))
    rows = evaluated_rows(predictions, flows, label_tiers).join(kinds, F.col(RUN) == F.col("_run"), "left")
    rows = rows.select(RUN, "actual", "predicted", bround(F.array_max(probability_column()), 4).alias("confidence"))
    is_tier = F.col("actual") == ISOLATED_TIER
    dangerous = rows.groupBy(F.col(RUN).alias("_run")).agg(F.count_if(is_tier).alias("dangerous"))
    counts = rows.filter(F.col("predicted") == ISOLATED_TIER).groupBy(RUN, (-F.col("confidence")).alias("falling")).agg(
        F.count(F.lit(1)).alias("isolated"), F.count_if(~is_tier).alias("wrong"))
    totals = running_totals(counts, RUN, "falling", ["isolated", "wrong"])
    caught = (F.col("upto_isolated") - F.col("upto_wrong")) / F.nullif("dangerous", F.lit(0))
    return totals.join(dangerous, F.col(RUN) == F.col("_run")).select(
        RUN, (-F.col("falling")).cast("decimal(5,4)").alias("min_confidence"), F.col("upto_isolated").alias("isolated"),
        F.col("upto_wrong").alias("wrong"), F.coalesce(caught, F.lit(0.0)).alias("caught_share"))
