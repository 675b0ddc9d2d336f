"""Late and disordered stream input, and what jobs leave on storage.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowtier.operators.quantiles import exact_quantiles
from flowtier.plans import report_jobs, tables_jobs
from flowtier.sources import reports
from flowtier.sources.tables import Tables


def test_timestamps_keep_microseconds(spark, tmp_path):
    at = dt.datetime(2026, 6, 1, 12, 0, 0, 123456)
    summary = spark.createDataFrame([("forest", at, "r")], "model_kind string, trained_at timestamp, run_id string")
    none = spark.createDataFrame([], reports.HISTORY_SCHEMA)
    importance = spark.createDataFrame([("f", 0.5, "r")], "feature string, importance double, run_id string")
    reports.write_run_reports(importance, summary, none, f"{tmp_path}/reports")
    assert reports.read_run_reports(spark, f"{tmp_path}/reports")[1].first()["trained_at"] == at


def test_stored_action_log_is_the_latest(spark, sf0001):
    runs = sorted(r["run_id"] for r in Tables(spark, sf0001).model_runs.select("run_id").distinct().collect())
    for run in runs[:2]:
        log = report_jobs.action_log_job(spark, sf0001, run)
        stored = report_jobs.stored_action_log(spark, sf0001)
        assert stored.count() == log.count() > 0
        assert log.exceptAll(stored).isEmpty() and log.exceptAll(report_jobs.action_log(spark, sf0001, run)).isEmpty()


@pytest.mark.parametrize("values", [[3.0] * 50, [0.0, 1.0] * 25, [0.0] * 100 + [1.0] * 100, [-(1.7 ** i) for i in range(60)], [-1e308, 1e308, 0.0]])
def test_quartiles_of_uneven_values(spark, values):
    import numpy as np

    df = spark.createDataFrame([(1, v) for v in values], "g int, v double")
    got = exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).first()["quantiles"]
    part = np.array(values) / 4
    for q, p in zip(got, (0.25, 0.5, 0.75)):
        assert q / 4 == pytest.approx(np.quantile(part, p))


def test_capture_ingest_returns_stored_rows(spark, sf0001):
    stored = tables_jobs.capture_file_ingest(spark, sf0001)
    assert stored.inputFiles() and stored.filter(F.col("file_name").endswith(".csv")).count() == stored.count()
