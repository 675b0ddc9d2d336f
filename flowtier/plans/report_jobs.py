"""Jobs over stored classifier runs: evaluation, importance, history, actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtier.operators import actions as act
from flowtier.operators import evaluation as ev
from flowtier.operators import history as hist
from flowtier.operators import importance as imp
from flowtier.operators import run_comparison as rc
from flowtier.operators.thresholds import isolation_thresholds
from flowtier.sources.tables import Tables


def _cm(t: Tables) -> DataFrame:
    return ev.confusion_matrix(t.flow_predictions, t.flows, t.label_tiers)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _cm(Tables(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.class_report(_cm(t), t.response_policy)


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.overall_metrics(_cm(Tables(spark, folder)))


def tier_support(spark: SparkSession, folder: str) -> DataFrame:
    return ev.tier_support(_cm(Tables(spark, folder)))


def prediction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return ev.prediction_outcomes(_cm(Tables(spark, folder)))


def prediction_flows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.prediction_flows(_cm(t), t.response_policy)


def normalized_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return ev.normalized_confusion(_cm(Tables(spark, folder)))


def misclassified_flows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.misclassified_flows(t.flow_predictions, t.model_runs, t.flows, t.label_tiers)


def weighted_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.weighted_log_loss(t.flow_predictions, t.model_runs, t.flows, t.label_tiers)


def prediction_confidence(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.prediction_confidence(t.flow_predictions, t.model_runs)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.run_summary(t.model_runs, _cm(t), t.epoch_history)


def model_run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.model_run_comparison(t.model_runs, _cm(t))


def action_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return act.action_summary(t.flow_predictions, t.response_policy)


def high_risk_targets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return act.high_risk_targets(t.flow_predictions, t.model_runs, t.flows, t.response_policy)


def latest_run_id(runs: DataFrame) -> str:
    """The most recently trained run (ties broken by run id)."""
    row = runs.orderBy(F.desc("trained_at"), F.asc("run_id")).select("run_id").first()
    if row is None:
        raise ValueError("no recorded runs")
    return row["run_id"]


def action_log(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    rid = run_id or latest_run_id(t.model_runs)
    return act.action_log(t.flow_predictions, t.model_runs, t.response_policy, rid)


def action_log_job(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Store a run's response log, its trimmed copy and the count per action; return the stored log.

    The log takes the place of the previous one for these tables (see
    ``stored_action_log``).
    """
    from flowtier.sources import reports

    path = reports.new_version(spark, folder, "action_log")
    reports.write_action_log(action_log(spark, folder, run_id), f"{path}/log")
    log = reports.read_action_log(spark, f"{path}/log")
    act.trim_action_log(log).write.parquet(f"{path}/trimmed")
    act.action_counts(log, Tables(spark, folder).response_policy).write.parquet(f"{path}/counts")
    reports.finish_version(spark, path)
    return log


def stored_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log that ``action_log_job`` stored last for these tables; empty if there is none."""
    from flowtier.sources import reports

    path = reports.latest_version(spark, folder, "action_log")
    return reports.read_action_log(spark, f"{path}/log") if path else spark.createDataFrame([], reports.ACTION_LOG_SCHEMA)


def trim_action_log(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return act.trim_action_log(action_log(spark, folder, run_id))


def preview_action_log(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return act.preview_action_log(action_log(spark, folder, run_id))


def normalize_importance(spark: SparkSession, folder: str) -> DataFrame:
    return imp.normalize_importance(Tables(spark, folder).feature_scores)


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    return imp.top_features(Tables(spark, folder).feature_scores)


def cumulative_importance(spark: SparkSession, folder: str) -> DataFrame:
    return imp.cumulative_importance(Tables(spark, folder).feature_scores)


def training_curves(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hist.training_curves(t.epoch_history, t.model_runs)


def run_training_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hist.run_training_summary(t.epoch_history, t.model_runs)


def model_report_job(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Rebuild every dashboard table of the stored runs and write them out.

    Tables: tier support, class report, overall metrics, confusion counts,
    normalised confusion, outcomes, prediction flows, importance shares, top
    features, cumulative importance and training curves.  The confusion
    counts are computed once and every matrix-based table derives from that
    16-row-per-run table.  Returns one row per written table: name, rows
    and location.
    """
    from flowtier.session import new_output_dir

    t = Tables(spark, folder)
    preds = t.flow_predictions
    scores, hist = t.feature_scores, t.epoch_history
    if run_id is not None:
        preds = preds.filter(F.col("run_id") == run_id)
        scores = scores.filter(F.col("run_id") == run_id)
        hist = hist.filter(F.col("run_id") == run_id)
    out = new_output_dir(spark, "model_report_job")
    cm = ev.confusion_matrix(preds, t.flows, t.label_tiers)
    cm.write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    cm = spark.read.parquet(f"{out}/confusion_matrix")
    tables = {
        "confusion_matrix": cm,
        "tier_support": ev.tier_support(cm),
        "class_report": ev.class_report(cm, t.response_policy),
        "overall_metrics": ev.overall_metrics(cm),
        "normalized_confusion": ev.normalized_confusion(cm),
        "prediction_outcomes": ev.prediction_outcomes(cm),
        "prediction_flows": ev.prediction_flows(cm, t.response_policy),
        "importance_shares": imp.normalize_importance(scores),
        "top_features": imp.top_features(scores, 20),
        "cumulative_importance": imp.cumulative_importance(scores),
        "training_curves": history_curves(hist, t.model_runs),
    }
    rows = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        if name != "confusion_matrix":
            df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, n_rows long, path string")


def history_curves(history: DataFrame, runs: DataFrame) -> DataFrame:
    from flowtier.operators.history import training_curves as curves

    return curves(history, runs)


def report_files_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run's importance, summary and history to files, read them back.

    Returns per run the counts read back; raises if any read-back row differs
    from the written one.
    """
    from flowtier.session import new_output_dir
    from flowtier.sources.reports import read_run_reports, write_run_reports

    t = Tables(spark, folder)
    imp = t.feature_scores.select("run_id", "feature", "importance").distinct()
    summary = ev.run_summary(t.model_runs, _cm(t), t.epoch_history)
    hist = t.epoch_history.distinct()
    out = new_output_dir(spark, "report_files")
    write_run_reports(imp, summary, hist, out)
    imp2, summary2, hist2 = read_run_reports(spark, out)
    for a, b in ((imp, imp2), (hist, hist2)):
        cols = a.columns
        b = b.select(*cols)
        if a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count():
            raise ValueError("a report read back differs from what was written")
    summary2 = summary2.select(*summary.columns)
    if summary.exceptAll(summary2).limit(1).count() or summary2.exceptAll(summary).limit(1).count():
        raise ValueError("the run summary read back differs from what was written")
    n_imp = imp2.groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("n_importance"))
    n_hist = hist2.groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("n_history"))
    found = summary2.select("run_id").distinct().withColumn("summary_found", F.lit(True))
    return (
        t.model_runs.select("run_id")
        .join(n_imp, "run_id", "left").join(n_hist, "run_id", "left").join(found, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("n_importance", F.lit(0)).cast("long").alias("n_importance"),
            F.coalesce("n_history", F.lit(0)).cast("long").alias("n_history"),
            F.coalesce("summary_found", F.lit(False)).alias("summary_found"),
        )
    )


def isolation_threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, what each confidence threshold for isolating devices would catch and get wrong."""
    t = Tables(spark, folder)
    return isolation_thresholds(t.flow_predictions, t.model_runs, t.flows, t.label_tiers)


def run_switch_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Which responses change if one recorded run replaces another, and which run is right."""
    t = Tables(spark, folder)
    return rc.run_switch_impact(t.flow_predictions, t.flows, t.label_tiers, t.response_policy)


def holdout_leakage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, how many test flows training may have seen, and its figures without them."""
    t = Tables(spark, folder)
    return rc.holdout_leakage(t.flow_predictions, t.flows, t.label_tiers)
