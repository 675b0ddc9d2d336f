"""The flow store: typed flow rows keyed by source file and line.

New capture rows are merged in by key: an incoming row replaces the stored
row with the same (file, line); other stored rows stay.  Merging the same
rows again changes nothing, so a re-delivered file or a retried merge never
duplicates rows.  Keys are (almost) unique, so the merge is one hash
aggregate over the union, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["capture_file", "line_no"]
COLUMNS = ["measurements", "destination_port", "label"]


def store_rows(flows: DataFrame) -> DataFrame:
    """The flow table as store rows (one per key) with origin 'store'."""
    from flowtier.operators.clean import measurement_array

    return flows.select(*KEYS, measurement_array().alias("measurements"), "destination_port", "label").distinct()


def merge(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """Store after merging ``incoming`` (parsed capture rows with ``file_name``)."""
    origin = F.col("origin") if "origin" in store.columns else F.lit("store")
    s = store.select(*KEYS, *COLUMNS, origin.alias("origin"), F.lit(1).alias("_prio"))
    i = incoming.select(
        F.col("file_name").alias("capture_file"), "line_no", *COLUMNS,
        F.lit("capture").alias("origin"), F.lit(0).alias("_prio"),
    )
    both = s.unionByName(i)
    kept = both.groupBy(*KEYS).agg(
        F.min_by(F.struct(*COLUMNS, "origin"), F.struct("_prio", "origin")).alias("_row")
    )
    return kept.select(*KEYS, *[F.col(f"_row.{c}").alias(c) for c in COLUMNS + ["origin"]])
