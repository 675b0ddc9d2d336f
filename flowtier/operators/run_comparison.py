"""Reports on whether a recorded run may be trusted or replaced: changed responses, and twins of test flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtier.operators.clean import KEY, all_measurements_finite, distinct_flows
from flowtier.operators.evaluation import RUN, evaluated_rows, overall_metrics, with_zero_cells
from flowtier.operators.policy import with_policy
from flowtier.schema import MEASUREMENTS


def run_switch_impact(predictions: DataFrame, flows: DataFrame, label_tiers: DataFrame, policy: DataFrame) -> DataFrame:
    """For each two runs and pair of predicted tiers, the flows that both scored so, and for how many either is right.

    Flows on which all runs say the same are counted together first, so runs
    are paired once for each such pattern instead of once for each flow.
    """
    ev = evaluated_rows(predictions, flows, label_tiers)
    patterns = ev.groupBy(KEY, "actual").agg(F.array_sort(F.collect_list(F.struct(RUN, "predicted"))).alias("calls")).groupBy(
        "calls", "actual").agg(F.count("*").alias("n")).filter(F.size("calls") > 1)
    pairs = patterns.select("actual", "n", "calls", F.posexplode("calls").alias("at", "a")).select(
        "actual", "n", "a", F.explode(F.slice("calls", F.col("at") + 2, F.size("calls"))).alias("b"))
    counts = pairs.groupBy(
        F.col("a")[RUN].alias("run_a"), F.col("b")[RUN].alias("run_b"),
        F.col("a")["predicted"].cast("int").alias("tier_a"), F.col("b")["predicted"].cast("int").alias("tier_b")).agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col("actual") == F.col(x)["predicted"], F.col("n")).otherwise(0)).alias(f"n_{x}_right")
                                 for x in "ab"))
    for x in "ab":
        counts = with_policy(counts, policy, f"tier_{x}").withColumnRenamed("action", f"action_{x}").drop("risk_label", "description")
    return counts.select("run_a", "run_b", "tier_a", "tier_b", "action_a", "action_b", "n", "n_a_right", "n_b_right")


def holdout_leakage(predictions: DataFrame, flows: DataFrame, label_tiers: DataFrame) -> DataFrame:
    """Per run, its test flows with an identical twin outside the test, and its figures with and without them.

    A twin has a label and the same 78 measurements; flows with a missing or
    non-finite one have none.  Measurements are compared by 128 bits of hash.
    Twins are never paired: a test flow has one if more labelled flows share
    its measurements than the run held out.
    """
    values = [F.col(c) + F.lit(0) for c in MEASUREMENTS]  # turns -0.0 into 0.0
    same = F.when(all_measurements_finite(), F.struct(*(F.xxhash64(F.lit(i), *values).alias(f"h{i}") for i in (1, 2))))
    marked = distinct_flows(flows, same.alias("same"), F.col("label").isNotNull().alias("labelled"))
    labelled = marked.filter("labelled and same is not null").groupBy("same").agg(F.count("*").alias("all"))
    held = evaluated_rows(predictions, flows, label_tiers).select(RUN, KEY, "actual", "predicted").join(marked, KEY, "left")
    cells = held.groupBy(RUN, "same", "actual", "predicted").agg(F.count("*").alias("n"), F.count_if("labelled").alias("held"))
    groups = cells.groupBy(RUN, "same").agg(  # at most 16 cells each
        F.sum("held").alias("held"), F.collect_list(F.struct("actual", "predicted", "n")).alias("cells")).join(labelled, "same", "left")
    counts = groups.select(RUN, F.coalesce(F.col("all") > F.col("held"), F.lit(False)).alias("twin"), F.inline("cells")).groupBy(
        RUN, "twin", "actual", "predicted").agg(F.sum("n").alias("n"))

    def figures(rows: DataFrame) -> DataFrame:
        cells = rows.groupBy(RUN, "actual", "predicted").agg(F.sum("n").alias("n"))
        return overall_metrics(with_zero_cells(cells)).select(RUN, "accuracy", "macro_recall")

    unseen = figures(counts.filter("not twin")).toDF(RUN, "accuracy_unseen", "macro_recall_unseen")
    return counts.groupBy(RUN).agg(
        F.sum("n").alias("n_test"), F.sum(F.when(F.col("twin"), F.col("n")).otherwise(0)).alias("n_twins")).join(
        figures(counts), RUN).join(unseen, RUN, "left")
