"""Risk tiers and response policy.

An attack label maps to a risk tier by exact, case-sensitive lookup; a label
the mapping does not list (or a null label) falls to tier 0.  Each tier calls
for one response action.  Both tables are tiny dimension tables, joined by a
broadcast hash join after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtier.functions.scalar import sha256_prefix
from flowtier.operators.clean import KEY, clean, distinct_flows
from flowtier.schema import N_TIERS, PORT
from flowtier.session import small


def with_risk_tier(
    df: DataFrame,
    label_tiers: DataFrame,
    label_col: str = "label",
    default: int = 0,
    flag_col: str | None = None,
) -> DataFrame:
    """Add ``risk_tier`` from ``label_tiers`` by exact label match.

    Unlisted and null labels get ``default``.  With ``flag_col`` set, a
    boolean column says whether the label matched a listed label exactly.
    """
    lt = small(
        label_tiers.select(
            F.col("label").alias("_lt_label"), F.col("risk_tier").alias("_lt_tier")
        )
    )
    out = df.join(lt, F.col(label_col) == F.col("_lt_label"), "left")
    out = out.withColumn(
        "risk_tier", F.coalesce(F.col("_lt_tier"), F.lit(default)).cast("int")
    )
    if flag_col:
        out = out.withColumn(flag_col, F.col("_lt_label").isNotNull())
    return out.drop("_lt_label", "_lt_tier")


def with_policy(df: DataFrame, policy: DataFrame, tier_col: str = "risk_tier") -> DataFrame:
    """Attach ``risk_label``, ``action`` and ``description`` for ``tier_col``."""
    p = small(
        policy.select(
            F.col("risk_tier").alias("_p_tier"), "risk_label", "action", "description"
        )
    )
    return df.join(p, F.col(tier_col) == F.col("_p_tier"), "left").drop("_p_tier")


def map_risk_tiers(flows: DataFrame, label_tiers: DataFrame) -> DataFrame:
    """Per distinct flow: label, risk_tier and whether the label was listed."""
    base = distinct_flows(flows, "label")
    return with_risk_tier(base, label_tiers, flag_col="label_mapped").select(
        KEY, "label", "risk_tier", "label_mapped"
    )


def apply_response_policy(
    flows: DataFrame, label_tiers: DataFrame, policy: DataFrame
) -> DataFrame:
    """Per distinct flow: its labelled tier and that tier's response."""
    base = with_risk_tier(distinct_flows(flows, "label"), label_tiers)
    return with_policy(base, policy).select(
        KEY, "risk_tier", "risk_label", "action", "description"
    )


def clean_tier_counts(flows: DataFrame, label_tiers: DataFrame) -> DataFrame:
    """Clean flows per labelled tier (tiers without flows are absent)."""
    tiered = with_risk_tier(clean(flows, "label"), label_tiers)
    return tiered.groupBy("risk_tier").agg(F.count(F.lit(1)).cast("long").alias("n"))


def tier_distribution(
    flows: DataFrame, label_tiers: DataFrame, policy: DataFrame
) -> DataFrame:
    """Clean flows per labelled tier with the tier name, in tier order."""
    counts = clean_tier_counts(flows, label_tiers)
    return (
        with_policy(counts, policy)
        .select("risk_tier", "risk_label", "n")
        .orderBy("risk_tier")
    )


def clean_tier_actions(
    flows: DataFrame, label_tiers: DataFrame, policy: DataFrame
) -> DataFrame:
    """How many clean flows fall in each tier and which action each calls for."""
    counts = clean_tier_counts(flows, label_tiers)
    return (
        with_policy(counts, policy)
        .select("risk_tier", "risk_label", "action", "n")
        .orderBy("risk_tier")
    )


def unmapped_label_audit(flows: DataFrame, label_tiers: DataFrame) -> DataFrame:
    """Labels that silently fall to the default tier, with their likely meaning.

    One row per distinct unlisted label (and one for null labels): how many
    distinct flows carry it, and the listed label it equals after trimming
    white space and ignoring case, with that label's tier.  Labels are
    counted first, so the lookup touches one row per label, not per flow.
    """
    per_label = distinct_flows(flows, "label").groupBy("label").agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    listed = small(label_tiers.select(F.col("label").alias("_listed")))
    unlisted = per_label.join(listed, F.col("label") == F.col("_listed"), "left_anti")
    norm = small(
        label_tiers.select(
            F.lower(F.trim(F.col("label"))).alias("_norm"),
            F.col("label").alias("likely_label"),
            F.col("risk_tier").alias("likely_tier"),
        )
    )
    key = F.lower(F.regexp_replace(F.col("label"), r"^\s+|\s+$", ""))
    return (
        unlisted.withColumn("_key", key)
        .join(norm, F.col("_key") == F.col("_norm"), "left")
        .select("label", "n", "likely_label", F.col("likely_tier").cast("int"))
    )


def port_tier_profile(flows: DataFrame, label_tiers: DataFrame) -> DataFrame:
    """Per pseudonymised destination port: clean flows per tier and share.

    Flows are aggregated by raw port first (a partial aggregate absorbs hot
    ports inside each task), and only the few thousand port rows are hashed.
    Two ports cannot share a digest in practice, but the digest level is
    re-aggregated anyway so the result is keyed by digest as promised.
    """
    tiered = with_risk_tier(clean(flows, PORT, "label"), label_tiers)
    tier_cols = [
        F.sum((F.col("risk_tier") == t).cast("long")).alias(f"n_tier{t}")
        for t in range(N_TIERS)
    ]
    by_port = tiered.groupBy(PORT).agg(F.count(F.lit(1)).alias("n"), *tier_cols)
    hashed = by_port.withColumn("destination_port_hash", sha256_prefix(F.col(PORT), 16))
    by_hash = hashed.groupBy("destination_port_hash").agg(
        F.sum("n").cast("long").alias("n"),
        *[F.sum(f"n_tier{t}").cast("long").alias(f"n_tier{t}") for t in range(N_TIERS)],
    )
    # The window spans one row per port value, which is bounded by the port space.
    total = F.sum("n").over(_whole())
    return by_hash.withColumn("share", F.col("n") / total)


def _whole():
    from pyspark.sql.window import Window

    return Window.partitionBy(F.lit(0))
