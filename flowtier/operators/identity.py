"""Identifiers: port pseudonyms, gap-free ordinals and hashed flow IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowtier.functions.scalar import sha256_prefix
from flowtier.operators.clean import KEY, distinct_flows
from flowtier.schema import PORT, SEED
from flowtier.session import materialize


def port_hash(port_col: str = PORT, length: int = 16):
    """First ``length`` hex digits of SHA-256 of the port's decimal text."""
    return sha256_prefix(F.col(port_col).cast("long").cast("string"), length)


def pseudonymize_ports(flows: DataFrame) -> DataFrame:
    """Per distinct flow: destination port and its 16-digit SHA-256 digest."""
    return distinct_flows(flows, PORT).select(
        KEY, PORT, port_hash().alias("destination_port_hash")
    )


def with_ordinal(
    df: DataFrame, order_cols: list[str], name: str = "ordinal", partitions: int | None = None
) -> DataFrame:
    """Add a gap-free 0-based position in the total order of ``order_cols``.

    The order columns must identify a row.  Rows are range-partitioned on
    the order and sorted inside each partition; each row's position is its
    partition's offset plus its index inside the partition.  Only one count
    per partition is aggregated (a table bounded by the partition count,
    hence broadcast), so no task ever holds more than its own range, however
    skewed a file or key is.

    The range bounds come from a sample, so the partitioned rows, with their
    partition id and local index, are written once to the shared folder:
    the offsets and the rows then read the same assignment, and a lost
    executor cannot change it.  Callers pass only the columns they need.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "ordinal",
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local).cast("long"))
        .drop("_pid", "_mid", "_off")
    )


def flow_id(ordinal_col: str = "ordinal", seed: int = SEED):
    """First 20 hex digits of SHA-256 of ``flow_<ordinal>_<seed>``."""
    return sha256_prefix(
        F.concat(F.lit("flow_"), F.col(ordinal_col).cast("string"), F.lit(f"_{seed}")), 20
    )


def session_id(ordinal_col: str = "ordinal"):
    """First 16 hex digits of SHA-256 of ``session_<ordinal>``."""
    return sha256_prefix(F.concat(F.lit("session_"), F.col(ordinal_col).cast("string")), 16)


def assign_flow_ids(flows: DataFrame, seed: int = SEED) -> DataFrame:
    """Every distinct flow's ordinal in source order and its hashed flow ID.

    Source order is capture file, then line (the flow key breaks the tie
    only for malformed input).  IDs are assigned before cleaning, so a
    flow keeps its ID whatever later steps drop.
    """
    base = distinct_flows(flows, "capture_file", "line_no")
    with_ord = with_ordinal(base, ["capture_file", "line_no", KEY])
    return with_ord.select(KEY, "ordinal", flow_id("ordinal", seed).alias("flow_id"))
