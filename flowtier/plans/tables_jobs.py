"""Jobs over the flow table and the policy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtier.operators import clean as cl
from flowtier.operators import features as ft
from flowtier.operators import identity as ident
from flowtier.operators import policy as pol
from flowtier.operators import sampling as smp
from flowtier.operators import scaling as sc
from flowtier.operators import smote as sm
from flowtier.operators import weights as wt
from flowtier.operators.drift import capture_drift
from flowtier.session import new_output_dir
from flowtier.sources import capture as cap
from flowtier.sources.tables import Tables


def nullify_non_finite(spark: SparkSession, folder: str) -> DataFrame:
    return cl.nullify_non_finite(Tables(spark, folder).flows)


def clean_flows(spark: SparkSession, folder: str) -> DataFrame:
    return cl.clean_flows(Tables(spark, folder).flows)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cl.ingest_audit(Tables(spark, folder).flows)


def pseudonymize_ports(spark: SparkSession, folder: str) -> DataFrame:
    return ident.pseudonymize_ports(Tables(spark, folder).flows)


def assign_flow_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ident.assign_flow_ids(Tables(spark, folder).flows)


def derive_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.derive_features(Tables(spark, folder).flows)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ft.feature_matrix(Tables(spark, folder).flows)


def map_risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pol.map_risk_tiers(t.flows, t.label_tiers)


def apply_response_policy(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pol.apply_response_policy(t.flows, t.label_tiers, t.response_policy)


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pol.tier_distribution(t.flows, t.label_tiers, t.response_policy)


def clean_tier_actions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pol.clean_tier_actions(t.flows, t.label_tiers, t.response_policy)


def unmapped_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pol.unmapped_label_audit(t.flows, t.label_tiers)


def port_tier_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pol.port_tier_profile(t.flows, t.label_tiers)


def robust_scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    return sc.robust_scaler_fit(ft.feature_matrix(Tables(spark, folder).flows))


def approx_robust_scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    return sc.approx_robust_scaler_fit(ft.feature_matrix(Tables(spark, folder).flows))


def robust_scale_apply(spark: SparkSession, folder: str) -> DataFrame:
    fm = ft.feature_matrix(Tables(spark, folder).flows)
    return sc.robust_scale_apply(fm, sc.robust_scaler_fit(fm))


def network_scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    return sc.network_scaler_fit(ft.feature_matrix(Tables(spark, folder).flows))


def network_input_matrix(spark: SparkSession, folder: str) -> DataFrame:
    fm = ft.feature_matrix(Tables(spark, folder).flows)
    return sc.network_scale_apply(fm, sc.network_scaler_fit(fm))


def _clean_tier_counts(spark, folder):
    t = Tables(spark, folder)
    return pol.clean_tier_counts(t.flows, t.label_tiers)


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return wt.balanced_weights(_clean_tier_counts(spark, folder))


def smoothed_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return wt.smoothed_weights(_clean_tier_counts(spark, folder))


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    return smp.stratified_sample(Tables(spark, folder).flows)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return smp.stratified_split(t.flows, t.label_tiers)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return cap.normalize_headers(Tables(spark, folder).capture_lines)


def capture_header_forms(spark: SparkSession, folder: str) -> DataFrame:
    return cap.capture_header_forms(Tables(spark, folder).capture_lines)


def capture_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return cap.capture_rejects(Tables(spark, folder).capture_lines)


def capture_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed rows of all CSV lines, malformed lines apart; return the stored flow rows."""
    lines = Tables(spark, folder).capture_lines
    return cap.store_parsed(cap.parse_lines(cap.csv_lines(lines), lines), f"{new_output_dir(spark, 'capture_ingest')}/flows")


def capture_folder_ingest(spark: SparkSession, captures: str) -> DataFrame:
    """Store the typed rows of all CSV files in the folder ``captures``, malformed lines apart; return the stored flow rows."""
    return cap.store_parsed(cap.read_flows(spark, captures), f"{new_output_dir(spark, 'capture_folder_ingest')}/flows")


def _scaled_tiered(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    fm = ft.labelled_feature_matrix(t.flows)
    fit = sc.robust_scaler_fit(fm.select("features"))
    scaled = sc.robust_scale_apply(fm, fit)
    return pol.with_risk_tier(scaled, t.label_tiers).select(cl.KEY, "risk_tier", "scaled")


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Every tier of robust-scaled clean flows grown to the largest (exact k=3 neighbours)."""
    return sm.oversample(_scaled_tiered(spark, folder), "risk_tier", cl.KEY, "scaled", 3)


def smote_approx_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """As smote_oversample, with neighbours found in windows along random projections."""
    return sm.oversample(
        _scaled_tiered(spark, folder), "risk_tier", cl.KEY, "scaled", 3, method="approx",
    )


def smote_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding classes balanced by interpolating near same-label vectors."""
    emb = Tables(spark, folder).embeddings.dropDuplicates(["vec_id"]).filter(F.col("label").isNotNull())
    return sm.oversample(emb, "label", "vec_id", "embedding", 3)


def flow_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge freshly parsed capture rows into the flow store, twice.

    The store is written as a table; the second merge of the same rows must
    leave it unchanged, and the job returns the store after that merge.
    Capture lines are parsed and stored once, malformed ones apart.
    """
    from flowtier.session import new_output_dir
    from flowtier.sources import flow_store as fs

    t = Tables(spark, folder)
    out = new_output_dir(spark, "flow_store_upsert")
    incoming = cap.store_parsed(cap.parse_lines(cap.csv_lines(t.capture_lines), t.capture_lines), f"{out}/capture")
    fs.merge(fs.store_rows(t.flows), incoming).write.mode("overwrite").parquet(f"{out}/store_1")
    again = fs.merge(spark.read.parquet(f"{out}/store_1"), incoming)
    again.write.mode("overwrite").parquet(f"{out}/store_2")
    return spark.read.parquet(f"{out}/store_2").select(
        "capture_file", "line_no", "destination_port", "label", "origin"
    )


def capture_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every measurement's distribution in new capture lines from that in the stored flows."""
    t = Tables(spark, folder)
    return capture_drift(t.flows, capture_file_ingest(spark, folder))


def ingest_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cl.ingest_lateness_profile(Tables(spark, folder).flows)
