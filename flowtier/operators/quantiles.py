"""Ranks, quantiles and distribution distances from counts per value.

Equal values are counted before anything is shuffled in order.  The counts
are range-partitioned by group and value; a value's rank is what its own
partition holds below it plus the totals of the partitions before.  So no
task holds more than its range, however many distinct values a group has and
however often one value repeats, and no pass depends on another's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowtier.session import materialize


def running_totals(counts: DataFrame, group: str, value: str, amounts: list[str]) -> DataFrame:
    """``counts`` with ``upto_<amount>``: the sum over the group's values up to this one.

    ``counts`` has one row per group and value; neither may be null.
    """
    ranged = materialize(
        counts.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()), "running_totals")
    earlier = Window.partitionBy("_group").orderBy("_before").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and partition that holds some of it: at most groups + partitions rows.
    parts = ranged.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_before")).agg(
        *(F.sum(a).alias(a) for a in amounts))
    parts = parts.select("_group", "_before", *(F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_{a}") for a in amounts))
    within = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumns({f"upto_{a}": F.sum(a).over(within) for a in amounts}).join(
        parts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_before"))
    ).select(*counts.columns, *((F.col(f"upto_{a}") + F.col(f"_{a}")).alias(f"upto_{a}") for a in amounts))


def exact_quantiles(values: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Per group, its ``quantiles`` at ``probs``, interpolated linearly at p·(n−1)."""
    counts = values.groupBy(F.col(group), F.col(value).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, group, "_value", ["_n"])
    sizes = ranked.groupBy(F.col(group).alias("_of")).agg((F.max("upto__n") - 1).alias("_last"))
    ranked = ranked.join(sizes, F.col(group) == F.col("_of"))

    def at(rank):
        return F.max(F.when((F.col("upto__n") > rank) & (F.col("upto__n") - F.col("_n") <= rank), F.col("_value")))

    places = [F.col("_last") * p for p in probs]
    found = ranked.groupBy(group).agg(
        F.first("_last").alias("_last"), F.array(*(at(F.floor(p)) for p in places)).alias("_low"),
        F.array(*(at(F.ceil(p)) for p in places)).alias("_high"))
    between = [F.col("_low")[i] + (p - F.floor(p)) * (F.col("_high")[i] - F.col("_low")[i]) for i, p in enumerate(places)]
    return found.select(group, F.array(*between).alias("quantiles"))


def largest_distance(values: DataFrame, group: str, value: str, is_new: str) -> DataFrame:
    """Per group, how far the distributions of its old and its new values lie apart.

    ``distance`` is the two-sample Kolmogorov–Smirnov statistic: the largest
    difference, over all numbers x, between the shares of values up to x.  It
    is null for a group without old or without new values.  Also returned are
    the numbers of values, ``n_stored`` and ``n_new``.  Null values don't count.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.count_if(~F.col(is_new)).alias("stored"), F.count_if(is_new).alias("new"))
    totals = running_totals(counts, group, value, ["stored", "new"])
    sizes = totals.groupBy(F.col(group).alias("_of")).agg(
        F.max("upto_stored").alias("n_stored"), F.max("upto_new").alias("n_new"))
    apart = F.abs(F.col("upto_stored") / F.nullif("n_stored", F.lit(0)) - F.col("upto_new") / F.nullif("n_new", F.lit(0)))
    return totals.join(sizes, F.col(group) == F.col("_of")).groupBy(group).agg(
        F.first("n_stored").alias("n_stored"), F.first("n_new").alias("n_new"), F.max(apart).alias("distance"))
