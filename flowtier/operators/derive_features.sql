-- The six ratio features of each clean flow; 0 for a zero denominator.
WITH dist AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY flow_key ORDER BY capture_file, line_no) AS _r
        FROM flows) WHERE _r = 1
),
clean AS (
    SELECT * FROM dist
    WHERE isfinite(COLUMNS(* EXCLUDE (flow_key, capture_file, line_no, observed_at, ingested_at, destination_port, label))) AND destination_port IS NOT NULL
)
SELECT flow_key, CASE WHEN (flow_iat_mean) = 0 THEN 0.0 ELSE (flow_iat_std) / (flow_iat_mean) END AS iat_cv_flow, CASE WHEN (fwd_iat_mean) = 0 THEN 0.0 ELSE (fwd_iat_std) / (fwd_iat_mean) END AS iat_cv_fwd, CASE WHEN (bwd_iat_mean) = 0 THEN 0.0 ELSE (bwd_iat_std) / (bwd_iat_mean) END AS iat_cv_bwd, CASE WHEN ((total_fwd_packets + total_backward_packets)) = 0 THEN 0.0 ELSE (total_fwd_packets) / ((total_fwd_packets + total_backward_packets)) END AS fwd_bwd_pkt_ratio, CASE WHEN (packet_length_mean) = 0 THEN 0.0 ELSE (packet_length_std) / (packet_length_mean) END AS byte_burstiness, CASE WHEN ((total_fwd_packets + total_backward_packets)) = 0 THEN 0.0 ELSE (total_length_of_fwd_packets + total_length_of_bwd_packets) / ((total_fwd_packets + total_backward_packets)) END AS bytes_per_packet
FROM clean
