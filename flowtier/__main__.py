"""Run one named job: ``python -m flowtier <job> <data-folder> [--out <path>]``.

With ``--out`` the result is written as parquet; otherwise the first rows
are printed.  Works the same under ``spark-submit``; the Spark web UI is
left off.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from flowtier.plans import model_jobs, report_jobs, stored_network_jobs, tables_jobs


def jobs() -> dict:
    out = {}
    for mod in (tables_jobs, report_jobs, model_jobs, stored_network_jobs):
        for name in dir(mod):
            fn = getattr(mod, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
                continue
            if name in ("latest_run_id", "history_curves", "stored_run", "stored_job_log"):
                continue
            out[name] = fn
    return out


def main(argv=None) -> None:
    known = jobs()
    p = argparse.ArgumentParser(prog="flowtier", description="Run a flowtier job on a data folder.")
    p.add_argument("job", choices=sorted(known))
    p.add_argument("folder", help="folder holding <table>.parquet files")
    p.add_argument("--out", help="write the result as parquet here")
    p.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    a = p.parse_args(argv)
    # Batch runs need no web page; the UI stays off.
    spark = (
        SparkSession.builder.appName(f"flowtier-{a.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    df = known[a.job](spark, a.folder)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.rows, truncate=False)


if __name__ == "__main__":
    main()
