"""Evaluation of stored predictions against labelled tiers.

Every report is derived from one small aggregate: the confusion counts per
run, 16 cells each.  Scoring rows are joined to their flow's label once,
aggregated with a partial aggregate, and everything after that works on a
table whose size is runs × 16, never on the prediction rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowtier.functions.scalar import argmax_first, bround, softmax
from flowtier.operators.clean import KEY, distinct_flows
from flowtier.operators.policy import with_policy, with_risk_tier
from flowtier.schema import N_TIERS
from flowtier.session import small

RUN = "run_id"


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One row per (run, flow).

    A retried write repeats rows exactly, so a hash ``distinct`` over the
    columns the caller kept is enough.
    """
    return predictions.distinct()


def probability_column(scores: str = "scores", kind: str = "score_kind") -> Column:
    """Tier probabilities: softmax of logits, or the stored probabilities."""
    return F.when(F.col(kind) == "logit", softmax(F.col(scores))).otherwise(F.col(scores))


def prediction_confidence(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per distinct (run, flow): probabilities, predicted tier and confidence."""
    kinds = small(runs.select(F.col(RUN).alias("_run"), "score_kind"))
    p = distinct_predictions(predictions).join(kinds, F.col(RUN) == F.col("_run"), "left")
    p = p.withColumn("probability", probability_column())
    return p.select(
        RUN, KEY, "probability",
        argmax_first("probability").alias("predicted_tier"),
        F.array_max("probability").alias("confidence"),
    )


def evaluated_rows(
    predictions: DataFrame, flows: DataFrame, label_tiers: DataFrame
) -> DataFrame:
    """Distinct (run, flow) rows with the flow's label, actual and predicted tier.

    The label comes from the flow table (one row per key, pruned to two
    columns before the shuffle); the predicted tier is the position of the
    largest score, the first on ties — softmax keeps that position.
    """
    labels = distinct_flows(flows, "label")
    ev = distinct_predictions(predictions).join(labels, KEY, "left")
    ev = with_risk_tier(ev, label_tiers).withColumnRenamed("risk_tier", "actual")
    return ev.withColumn("predicted", argmax_first("scores"))


def _grid(runs: DataFrame) -> DataFrame:
    """All 16 (actual, predicted) cells for each run, without a join."""
    tiers = F.sequence(F.lit(0), F.lit(N_TIERS - 1))
    return runs.select(
        RUN, F.explode(tiers).alias("actual")
    ).select(RUN, "actual", F.explode(tiers).alias("predicted"))


def confusion_counts(ev: DataFrame) -> DataFrame:
    """(run, actual, predicted, n) for every cell, zero cells included."""
    counts = ev.groupBy(RUN, "actual", "predicted").agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    return with_zero_cells(counts)


def with_zero_cells(counts: DataFrame) -> DataFrame:
    """``counts`` (run, actual, predicted, n) with the cells that it lacks."""
    grid = _grid(counts.select(RUN).distinct())
    return grid.join(counts, [RUN, "actual", "predicted"], "left").select(
        RUN,
        F.col("actual").cast("int").alias("actual"),
        F.col("predicted").cast("int").alias("predicted"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def confusion_matrix(predictions, flows, label_tiers) -> DataFrame:
    return confusion_counts(evaluated_rows(predictions, flows, label_tiers))


def _safe(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def tier_stats(cm: DataFrame) -> DataFrame:
    """Per run and tier: support, predicted count, correct, precision, recall, f1."""
    by_actual = cm.groupBy(RUN, F.col("actual").alias("risk_tier")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("correct"),
    )
    by_pred = cm.groupBy(RUN, F.col("predicted").alias("risk_tier")).agg(
        F.sum("n").alias("pred_n")
    )
    s = by_actual.join(by_pred, [RUN, "risk_tier"])
    p = _safe(F.col("correct"), F.col("pred_n"))
    r = _safe(F.col("correct"), F.col("support"))
    s = s.withColumn("precision", p).withColumn("recall", r)
    return s.withColumn(
        "f1", _safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    ).select(
        RUN, F.col("risk_tier").cast("int").alias("risk_tier"),
        F.col("support").cast("long").alias("support"),
        F.col("pred_n").cast("long").alias("pred_n"),
        F.col("correct").cast("long").alias("correct"),
        "precision", "recall", "f1",
    )


def class_report(cm: DataFrame, policy: DataFrame) -> DataFrame:
    """Per run and tier: tier name, precision, recall, F1-score and support."""
    return with_policy(tier_stats(cm), policy).select(
        RUN, "risk_tier", "risk_label", "precision", "recall", "f1", "support"
    )


def overall_metrics(cm: DataFrame) -> DataFrame:
    """Per run: accuracy, macro means over tiers seen, support-weighted means.

    The macro means cover tiers that occur as actual or predicted tier, so a
    tier absent from both neither helps nor hurts.
    """
    s = tier_stats(cm)
    seen = (F.col("support") > 0) | (F.col("pred_n") > 0)

    def macro(m):
        return F.avg(F.when(seen, F.col(m)))

    def weighted(m):
        return _safe(F.sum(F.col(m) * F.col("support")), F.sum("support"))

    return s.groupBy(RUN).agg(
        _safe(F.sum("correct"), F.sum("support")).alias("accuracy"),
        macro("precision").alias("macro_precision"),
        macro("recall").alias("macro_recall"),
        macro("f1").alias("macro_f1"),
        weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"),
        weighted("f1").alias("weighted_f1"),
    )


def tier_support(cm: DataFrame) -> DataFrame:
    """Per run: rows per actual tier with percentage, plus a total row."""
    per = cm.groupBy(RUN, F.col("actual").alias("risk_tier")).agg(F.sum("n").alias("n"))
    total = per.groupBy(RUN).agg(F.sum("n").alias("_total"))
    per = per.join(total, RUN).select(
        RUN, F.col("risk_tier").cast("int").alias("risk_tier"), F.col("n").cast("long").alias("n"),
        bround(_safe(100 * F.col("n"), F.col("_total")), 2).alias("pct"),
    )
    tot = total.select(
        RUN, F.lit(None).cast("int").alias("risk_tier"), F.col("_total").cast("long").alias("n"),
        F.lit(100.0).alias("pct"),
    )
    return per.unionByName(tot)


def prediction_outcomes(cm: DataFrame) -> DataFrame:
    """Per run and actual tier: correctly classified and missed rows."""
    s = tier_stats(cm)
    return s.select(
        RUN, "risk_tier", "correct", (F.col("support") - F.col("correct")).alias("missed")
    )


def prediction_flows(cm: DataFrame, policy: DataFrame) -> DataFrame:
    """Non-empty cells as diagram edges: actual → predicted + 4, with names."""
    names = small(policy.select(F.col("risk_tier").alias("_t"), F.col("risk_label").alias("_name")))
    edges = cm.filter(F.col("n") > 0)
    src = names.select(F.col("_t").alias("_st"), F.col("_name").alias("_sn"))
    dst = names.select(F.col("_t").alias("_dt"), F.col("_name").alias("_dn"))
    edges = edges.join(src, F.col("actual") == F.col("_st"), "left").join(
        dst, F.col("predicted") == F.col("_dt"), "left"
    )
    return edges.select(
        RUN,
        F.col("actual").cast("int").alias("source"),
        (F.col("predicted") + 4).cast("int").alias("target"),
        F.concat(F.lit("True: "), F.col("_sn")).alias("source_name"),
        F.concat(F.lit("Pred: "), F.col("_dn")).alias("target_name"),
        "n",
    )


def normalized_confusion(cm: DataFrame) -> DataFrame:
    """Each cell as a share of its actual tier's row total, to 3 places."""
    row = Window.partitionBy(RUN, "actual")
    return cm.select(
        RUN, "actual", "predicted",
        bround(F.col("n") / F.greatest(F.sum("n").over(row), F.lit(1)), 3).alias("share"),
    )


def misclassified_flows(
    predictions: DataFrame, runs: DataFrame, flows: DataFrame, label_tiers: DataFrame
) -> DataFrame:
    """Wrongly classified held-out flows with label, tiers and confidence."""
    ev = evaluated_rows(predictions, flows, label_tiers).filter(
        F.col("actual") != F.col("predicted")
    )
    kinds = small(runs.select(F.col(RUN).alias("_run"), "score_kind"))
    ev = ev.join(kinds, F.col(RUN) == F.col("_run"), "left")
    return ev.select(
        RUN, KEY, "label", "actual", "predicted",
        F.array_max(probability_column()).alias("confidence"),
    )


def weighted_log_loss(
    predictions: DataFrame, runs: DataFrame, flows: DataFrame, label_tiers: DataFrame,
    floor: float = 1e-15,
) -> DataFrame:
    """Per run: class-weighted cross-entropy of the scores, and accuracy.

    Tier weights are ∝ 1/√n over the run's actual tiers, summing to their
    number.  Rows are reduced to (run, tier) sums first; the weighting then
    works on at most four rows per run: Σ_t w_t·S_t / Σ_t w_t·n_t.
    """
    ev = evaluated_rows(predictions, flows, label_tiers)
    kinds = small(runs.select(F.col(RUN).alias("_run"), "score_kind"))
    ev = ev.join(kinds, F.col(RUN) == F.col("_run"), "left").withColumn(
        "probability", probability_column()
    )
    p_true = F.element_at(F.col("probability"), F.col("actual") + 1)
    nll = -F.log(F.greatest(p_true, F.lit(floor)))
    per = ev.groupBy(RUN, "actual").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(nll).alias("s"),
        F.sum((F.col("actual") == F.col("predicted")).cast("long")).alias("ok"),
    )
    run = Window.partitionBy(RUN)
    inv = 1.0 / F.sqrt(F.col("n").cast("double"))
    per = per.withColumn("w", inv * F.count(F.lit(1)).over(run) / F.sum(inv).over(run))
    return per.groupBy(RUN).agg(
        (F.sum(F.col("w") * F.col("s")) / F.sum(F.col("w") * F.col("n"))).alias("loss"),
        (F.sum("ok") / F.sum("n")).alias("accuracy"),
    )


def confusion_arrays(cm: DataFrame) -> DataFrame:
    """Per run: the matrix as 4 arrays (actual 0–3) of 4 counts (predicted 0–3)."""
    rows = cm.groupBy(RUN, "actual").agg(
        F.array_sort(F.collect_list(F.struct("predicted", "n"))).alias("_cells")
    ).select(RUN, "actual", F.transform("_cells", lambda c: c["n"]).alias("_row"))
    return rows.groupBy(RUN).agg(
        F.array_sort(F.collect_list(F.struct("actual", "_row"))).alias("_rows")
    ).select(RUN, F.transform("_rows", lambda r: r["_row"]).alias("confusion"))


def run_summary(
    runs: DataFrame, cm: DataFrame, history: DataFrame
) -> DataFrame:
    """One record per run: rounded accuracy and weighted F1, matrix, counts,
    and for network runs the epochs trained and the best validation loss."""
    om = overall_metrics(cm).select(RUN, "accuracy", "weighted_f1")
    n_test = cm.groupBy(RUN).agg(F.sum("n").cast("long").alias("n_test"))
    hist = history.dropDuplicates([RUN, "epoch"]).groupBy(RUN).agg(
        F.count(F.lit(1)).cast("int").alias("n_epochs_trained"),
        bround(F.min("val_loss"), 5).alias("best_val_loss"),
    )
    out = (
        runs.select(RUN, "model_kind", "trained_at", "n_features")
        .join(om, RUN, "left")
        .join(confusion_arrays(cm), RUN, "left")
        .join(n_test, RUN, "left")
        .join(hist, RUN, "left")
    )
    return out.select(
        RUN, "model_kind", "trained_at",
        bround(F.col("accuracy"), 5).alias("accuracy"),
        bround(F.col("weighted_f1"), 5).alias("f1_weighted"),
        "confusion",
        F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"),
        F.col("n_features").cast("int").alias("n_features"),
        "n_epochs_trained", "best_val_loss",
    )


def model_run_comparison(runs: DataFrame, cm: DataFrame) -> DataFrame:
    """Runs with predictions ranked by macro F1-score (ties share a rank)."""
    om = overall_metrics(cm).select(RUN, "accuracy", "macro_f1")
    elevated = tier_stats(cm).filter(F.col("risk_tier") == 2).select(
        RUN, F.col("recall").alias("elevated_recall")
    )
    kinds = small(runs.select(F.col(RUN).alias("_run"), "model_kind"))
    out = om.join(elevated, RUN, "left").join(kinds, F.col(RUN) == F.col("_run"), "left")
    # One row per run: the ranking window is over the run table only.
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("macro_f1"))
    return out.select(
        RUN, "model_kind", "accuracy", "macro_f1", "elevated_recall",
        F.rank().over(order).cast("int").alias("rank"),
    )
