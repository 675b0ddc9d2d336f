"""Column names, feature groups and risk tiers of the flow data model.

The measurement names are the sensor headers in snake_case.  Their order is
fixed: it is the column order of the flow table and the order of the model's
feature vector, so a saved model and a scoring job always agree on it.
"""

from __future__ import annotations

# Timing measurements (23), in table order.
TIMING = [
    "flow_duration",
    "flow_iat_mean", "flow_iat_std", "flow_iat_max", "flow_iat_min",
    "fwd_iat_total", "fwd_iat_mean", "fwd_iat_std", "fwd_iat_max", "fwd_iat_min",
    "bwd_iat_total", "bwd_iat_mean", "bwd_iat_std", "bwd_iat_max", "bwd_iat_min",
    "active_mean", "active_std", "active_max", "active_min",
    "idle_mean", "idle_std", "idle_max", "idle_min",
]

# Structural measurements (18): TCP windows, header lengths and flag counts.
STRUCTURAL = [
    "init_win_bytes_forward", "init_win_bytes_backward", "min_seg_size_forward",
    "fwd_header_length", "bwd_header_length", "fwd_header_length_1",
    "fin_flag_count", "syn_flag_count", "rst_flag_count", "psh_flag_count",
    "ack_flag_count", "urg_flag_count", "cwe_flag_count", "ece_flag_count",
    "fwd_psh_flags", "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags",
]

# Volume measurements (37): packet and byte totals, sizes, rates, subflows,
# bulk figures and the destination port (the only integer measurement).
VOLUME = [
    "total_fwd_packets", "total_backward_packets",
    "total_length_of_fwd_packets", "total_length_of_bwd_packets",
    "fwd_packet_length_max", "fwd_packet_length_min",
    "fwd_packet_length_mean", "fwd_packet_length_std",
    "bwd_packet_length_max", "bwd_packet_length_min",
    "bwd_packet_length_mean", "bwd_packet_length_std",
    "flow_bytes_per_s", "flow_packets_per_s", "fwd_packets_per_s", "bwd_packets_per_s",
    "min_packet_length", "max_packet_length",
    "packet_length_mean", "packet_length_std", "packet_length_variance",
    "down_up_ratio", "average_packet_size",
    "avg_fwd_segment_size", "avg_bwd_segment_size",
    "subflow_fwd_packets", "subflow_fwd_bytes", "subflow_bwd_packets", "subflow_bwd_bytes",
    "fwd_avg_bytes_bulk", "fwd_avg_packets_bulk", "fwd_avg_bulk_rate",
    "bwd_avg_bytes_bulk", "bwd_avg_packets_bulk", "bwd_avg_bulk_rate",
    "act_data_pkt_fwd", "destination_port",
]

PORT = "destination_port"
LABEL = "label"

# All 78 measurements in table and model order.
MEASUREMENTS = TIMING + STRUCTURAL + VOLUME
# The 77 double-typed measurements (everything but the port), in table order.
DOUBLE_MEASUREMENTS = [c for c in MEASUREMENTS if c != PORT]

# The six derived ratios, in model order.
DERIVED = [
    "iat_cv_flow", "iat_cv_fwd", "iat_cv_bwd",
    "fwd_bwd_pkt_ratio", "byte_burstiness", "bytes_per_packet",
]

# The 84 model inputs, in the order of the feature vector.
FEATURES = MEASUREMENTS + DERIVED

# The full sensor header as column names: the 78 measurements and the label.
FULL_HEADER = MEASUREMENTS + [LABEL]

# Risk tiers 0..3.
TIERS = [0, 1, 2, 3]
N_TIERS = len(TIERS)

# Default seed used for sampling, splitting, oversampling and training.
SEED = 42

assert len(TIMING) == 23 and len(STRUCTURAL) == 18 and len(VOLUME) == 37
assert len(FEATURES) == 84
