"""Exact stratified sampling and splitting that holds up under skew.

Which rows are drawn is decided by a seeded SHA-256 rank key, so the draw
never depends on partitioning or row order, and reruns with the same seed
give the same rows.

A plain window ranking inside each stratum would put a dominant stratum
(benign traffic is over 80% of flows) in one task.  Instead every row gets
a bucket from the first hex digits of its rank key; counts per (stratum,
bucket) are small, and a running sum over them finds, per stratum, the one
boundary bucket where the quota is reached.  Buckets below it are taken
whole, buckets above it not at all, and rows are ranked inside their bucket
only — about n / 65,536 rows per stratum.  The result equals
ranking every stratum by the key and keeping the first ``quota`` rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowtier.operators.clean import KEY, clean
from flowtier.operators.policy import with_risk_tier
from flowtier.schema import SEED
from flowtier.session import materialize as write_and_read

BUCKET_HEX = 4


def rank_key(purpose: str, seed: int, key_col: str = KEY) -> Column:
    """SHA-256 hex of ``<purpose>:<seed>:<key>``: the seeded draw order."""
    return F.sha2(
        F.concat(F.lit(f"{purpose}:{seed}:"), F.col(key_col).cast("string")), 256
    )


def select_quota(
    df: DataFrame,
    stratum: str,
    quotas: DataFrame,
    purpose: str,
    seed: int = SEED,
    key_col: str = KEY,
) -> DataFrame:
    """The first ``quota`` rows of each stratum in rank-key order.

    ``quotas`` has columns (``stratum``, quota).  Strata without a quota or
    with quota 0 contribute nothing.  Keys must be unique.
    """
    scored = df.withColumn("_h", rank_key(purpose, seed, key_col)).withColumn(
        "_b", F.substring("_h", 1, BUCKET_HEX)
    )
    counts = scored.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(stratum).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = counts.withColumn("_through", F.sum("_n").over(running)).withColumn(
        "_before", F.col("_through") - F.col("_n")
    )
    q = quotas.select(F.col(stratum).alias("_s"), F.col("quota").cast("long").alias("_quota"))
    taken = (
        cum.join(q, F.col(stratum).eqNullSafe(F.col("_s")))
        .filter(F.col("_before") < F.col("_quota"))
        .select(
            F.col(stratum).alias("_bs"),
            F.col("_b").alias("_bb"),
            (F.col("_quota") - F.col("_before")).alias("_need"),
        )
    )
    # Joined and ranked by (stratum, bucket): a dominant stratum is spread over
    # up to 65,536 small groups, so no task holds a whole stratum.
    joined = scored.join(taken.hint("merge"), (F.col(stratum) == F.col("_bs")) & (F.col("_b") == F.col("_bb")))
    in_bucket = Window.partitionBy(stratum, "_b").orderBy("_h", key_col)
    ranked = joined.withColumn("_r", F.row_number().over(in_bucket))
    return ranked.filter(F.col("_r") <= F.col("_need")).drop("_h", "_b", "_bs", "_bb", "_need", "_r")


def _exact_fraction(x: float):
    """The fraction as an exact decimal literal (0.2 is 1/5, not a binary double)."""
    return F.lit(Decimal(repr(float(x))))


def _exact_product(col: str, fraction: float):
    """col · fraction in exact decimal arithmetic; a double product drifts at very large counts."""
    return F.col(col).cast("decimal(38,0)") * _exact_fraction(fraction)


def stratified_sample_of(
    df: DataFrame, by: str = "label", fraction: float = 0.2, seed: int = SEED,
    key_col: str = KEY,
) -> DataFrame:
    """Exactly round-half-even(fraction · n) rows of each non-null stratum."""
    base = df.filter(F.col(by).isNotNull())
    sizes = base.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    quotas = sizes.select(by, F.bround(_exact_product("_n", fraction), 0).cast("long").alias("quota"))
    return select_quota(base, by, quotas, "sample", seed, key_col)


def stratified_sample(flows: DataFrame, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """An exact per-label sample of clean flows: columns flow_key, label.

    The narrow (key, label) table of clean flows is read twice (counts,
    then selection), so it is materialised once in the checkpoint folder
    instead of re-reading and re-cleaning the wide flow table.
    """
    base = materialize(clean(flows, "label"))
    return stratified_sample_of(base, "label", fraction, seed)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back."""
    return write_and_read(df, "sample")


def split_quotas(counts: DataFrame, test_share: float, by: str = "risk_tier") -> DataFrame:
    """Test rows per stratum: ceil(share · S) shared by largest remainder.

    Each stratum gets floor(T · n / S); the remaining slots go to the largest
    remainders, ties to the lower stratum.  Integer arithmetic keeps the
    remainders exact.  ``counts`` has one row per stratum (a tiny table).
    """
    whole = Window.partitionBy(F.lit(0))
    total = F.sum("n").over(whole)
    t = F.ceil(total.cast("decimal(38,0)") * _exact_fraction(test_share)).cast("long")
    c = counts.select(by, F.col("n").cast("long").alias("n")).withColumn("_T", t).withColumn(
        "_S", total
    )
    c = c.withColumn("_base", F.expr("(_T * n) div _S")).withColumn(
        "_rem", F.expr("(_T * n) % _S")
    )
    c = c.withColumn("_left", F.col("_T") - F.sum("_base").over(whole))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("_rem"), F.col(by))
    c = c.withColumn("_r", F.row_number().over(order))
    return c.select(
        by, (F.col("_base") + (F.col("_r") <= F.col("_left")).cast("long")).alias("quota")
    )


def stratified_split_of(
    df: DataFrame, by: str = "risk_tier", test_share: float = 0.2, seed: int = SEED,
    key_col: str = KEY, purpose: str = "split", labels: tuple[str, str] = ("test", "train"),
) -> DataFrame:
    """Add ``split`` = 'test' for each stratum's quota of rows, else 'train'."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    quotas = split_quotas(counts, test_share, by)
    test = select_quota(df.select(key_col, by), by, quotas, purpose, seed, key_col).select(
        F.col(key_col).alias("_tk")
    )
    return df.join(test.withColumn("_test", F.lit(True)), F.col(key_col) == F.col("_tk"), "left").select(
        *df.columns,
        F.when(F.col("_test"), F.lit(labels[0])).otherwise(F.lit(labels[1])).alias("split"),
    )


def stratified_split(
    flows: DataFrame, label_tiers: DataFrame, fraction: float = 0.2,
    test_share: float = 0.2, seed: int = SEED,
) -> DataFrame:
    """Sampled clean flows with their tier and 'train' or 'test'."""
    sample = stratified_sample(flows, fraction, seed)
    tiered = materialize(with_risk_tier(sample, label_tiers).select(KEY, "risk_tier"))
    return stratified_split_of(tiered, "risk_tier", test_share, seed)


def expected_test_size(total: int, test_share: float) -> int:
    """ceil(share · S) in exact decimal arithmetic, as the plan computes it."""
    return int(math.ceil(Decimal(total) * Decimal(repr(float(test_share)))))
