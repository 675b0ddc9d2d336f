"""Training curves and early stopping read from per-epoch history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowtier.session import small

RUN = "run_id"
DEFAULT_PATIENCE = 8


def training_curves(history: DataFrame, runs: DataFrame | None = None,
                    default_patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """Per run and epoch: figures, best loss so far, epochs since improvement, stop.

    since_best counts epochs since the running minimum last fell strictly;
    stop marks the first epoch where it reaches the run's patience.  All
    windows are per run, ordered by epoch.
    """
    h = history.dropDuplicates([RUN, "epoch"])
    if runs is not None:
        pat = small(runs.select(F.col(RUN).alias("_run"), F.col("config.patience").alias("_pat")))
        h = h.join(pat, F.col(RUN) == F.col("_run"), "left").drop("_run")
    else:
        h = h.withColumn("_pat", F.lit(None).cast("int"))
    h = h.withColumn("_pat", F.coalesce(F.col("_pat"), F.lit(default_patience)))
    by_epoch = Window.partitionBy(RUN).orderBy("epoch")
    upto = by_epoch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_epoch.rowsBetween(Window.unboundedPreceding, -1)
    prev_best = F.min("val_loss").over(before)
    h = h.withColumn("best_val_loss", F.min("val_loss").over(upto)).withColumn(
        "_improved", prev_best.isNull() | (F.col("val_loss") < prev_best)
    )
    h = h.withColumn(
        "_last", F.max(F.when(F.col("_improved"), F.col("epoch"))).over(upto)
    ).withColumn("since_best", (F.col("epoch") - F.col("_last")).cast("int"))
    first_stop = F.min(F.when(F.col("since_best") >= F.col("_pat"), F.col("epoch"))).over(
        Window.partitionBy(RUN)
    )
    h = h.withColumn("stop", F.coalesce(F.col("epoch") == first_stop, F.lit(False)))
    return h.select(
        RUN, F.col("epoch").cast("int").alias("epoch"), "train_loss", "val_loss",
        "train_acc", "val_acc", "best_val_loss", "since_best", "stop",
    )


def run_training_summary(history: DataFrame, runs: DataFrame | None = None,
                         default_patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """Per run: epochs, first epoch with the lowest loss, that loss, stop epoch."""
    c = training_curves(history, runs, default_patience)
    return c.groupBy(RUN).agg(
        F.count(F.lit(1)).cast("int").alias("n_epochs"),
        F.min_by("epoch", F.struct("val_loss", "epoch")).cast("int").alias("best_epoch"),
        F.min("val_loss").alias("best_val_loss"),
        F.min(F.when(F.col("stop"), F.col("epoch"))).cast("int").alias("stop_epoch"),
    )
