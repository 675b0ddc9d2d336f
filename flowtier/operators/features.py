"""Derived ratio features and the ordered model feature vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtier.functions.scalar import safe_divide, zero_non_finite
from flowtier.operators.clean import clean
from flowtier.schema import FEATURES


def _col_or(columns: set[str], name: str, default: float) -> Column:
    """The column when the frame has it, else a constant default."""
    return F.col(name) if name in columns else F.lit(float(default))


def ratio_columns(columns) -> dict[str, Column]:
    """The six ratios as expressions; absent inputs take fixed defaults.

    Each ratio is 0.0 when its denominator is 0.  A missing mean defaults to
    1 and any other missing input to 0, so a partial record still scores.
    """
    cols = set(columns)

    def c(name, default=0.0):
        return _col_or(cols, name, default)

    packets = c("total_fwd_packets") + c("total_backward_packets")
    return {
        "iat_cv_flow": safe_divide(c("flow_iat_std"), c("flow_iat_mean", 1.0)),
        "iat_cv_fwd": safe_divide(c("fwd_iat_std"), c("fwd_iat_mean", 1.0)),
        "iat_cv_bwd": safe_divide(c("bwd_iat_std"), c("bwd_iat_mean", 1.0)),
        "fwd_bwd_pkt_ratio": safe_divide(c("total_fwd_packets"), packets),
        "byte_burstiness": safe_divide(c("packet_length_std"), c("packet_length_mean", 1.0)),
        "bytes_per_packet": safe_divide(
            c("total_length_of_fwd_packets") + c("total_length_of_bwd_packets"), packets
        ),
    }


def with_derived(df: DataFrame) -> DataFrame:
    """Add the six ratio columns."""
    return df.withColumns(ratio_columns(df.columns))


def feature_vector(columns, names=FEATURES) -> Column:
    """The features ``names`` as one array<double>; null, NaN, ±Inf or absent become 0.

    The ratios are computed inline, so the vector needs no intermediate
    84-column projection (which would exceed code generation's field limit).
    """
    cols = set(columns)
    ratios = ratio_columns(columns)
    entries = []
    for name in names:
        if name in ratios:
            expr = ratios[name]
        elif name in cols:
            expr = F.col(name)
        else:
            expr = F.lit(0.0)
        entries.append(zero_non_finite(expr))
    return F.array(*entries)


def derive_features(flows: DataFrame) -> DataFrame:
    """Per clean flow: the six ratio features."""
    return clean(flows, *[e.alias(n) for n, e in ratio_columns(flows.columns).items()])


def feature_matrix(flows: DataFrame) -> DataFrame:
    """Per clean flow: the 84 model features as one ordered vector."""
    return clean(flows, feature_vector(flows.columns).alias("features"))


def labelled_feature_matrix(flows: DataFrame) -> DataFrame:
    """Per clean flow: key, label, port and the feature vector."""
    return clean(flows, "label", "destination_port", feature_vector(flows.columns).alias("features"))

