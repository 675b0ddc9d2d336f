-- The 84-feature vector of each clean flow, non-finite values as 0.
WITH dist AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY flow_key ORDER BY capture_file, line_no) AS _r
        FROM flows) WHERE _r = 1
),
clean AS (
    SELECT * FROM dist
    WHERE isfinite(COLUMNS(* EXCLUDE (flow_key, capture_file, line_no, observed_at, ingested_at, destination_port, label))) AND destination_port IS NOT NULL
),
fm AS (
    SELECT flow_key, list_transform(
        list_concat(list_value(*COLUMNS(* EXCLUDE (flow_key, capture_file, line_no, observed_at, ingested_at, destination_port, label))), [CAST(destination_port AS DOUBLE)],
            [CASE WHEN (flow_iat_mean) = 0 THEN 0.0 ELSE (flow_iat_std) / (flow_iat_mean) END, CASE WHEN (fwd_iat_mean) = 0 THEN 0.0 ELSE (fwd_iat_std) / (fwd_iat_mean) END, CASE WHEN (bwd_iat_mean) = 0 THEN 0.0 ELSE (bwd_iat_std) / (bwd_iat_mean) END, CASE WHEN ((total_fwd_packets + total_backward_packets)) = 0 THEN 0.0 ELSE (total_fwd_packets) / ((total_fwd_packets + total_backward_packets)) END, CASE WHEN (packet_length_mean) = 0 THEN 0.0 ELSE (packet_length_std) / (packet_length_mean) END, CASE WHEN ((total_fwd_packets + total_backward_packets)) = 0 THEN 0.0 ELSE (total_length_of_fwd_packets + total_length_of_bwd_packets) / ((total_fwd_packets + total_backward_packets)) END]),
        lambda x: CASE WHEN isfinite(x) THEN x ELSE 0.0 END) AS features FROM clean
)
SELECT * FROM fm
