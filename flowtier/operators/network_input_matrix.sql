-- Each clean flow's standardised signed-log feature vector.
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
),
long AS (
    SELECT flow_key, unnest(features) AS v, generate_subscripts(features, 1) AS position FROM fm
),
names AS (
    SELECT generate_subscripts(n, 1) AS position, unnest(n) AS feature FROM (SELECT ['flow_duration','flow_iat_mean','flow_iat_std','flow_iat_max','flow_iat_min','fwd_iat_total','fwd_iat_mean','fwd_iat_std','fwd_iat_max','fwd_iat_min','bwd_iat_total','bwd_iat_mean','bwd_iat_std','bwd_iat_max','bwd_iat_min','active_mean','active_std','active_max','active_min','idle_mean','idle_std','idle_max','idle_min','init_win_bytes_forward','init_win_bytes_backward','min_seg_size_forward','fwd_header_length','bwd_header_length','fwd_header_length_1','fin_flag_count','syn_flag_count','rst_flag_count','psh_flag_count','ack_flag_count','urg_flag_count','cwe_flag_count','ece_flag_count','fwd_psh_flags','bwd_psh_flags','fwd_urg_flags','bwd_urg_flags','total_fwd_packets','total_backward_packets','total_length_of_fwd_packets','total_length_of_bwd_packets','fwd_packet_length_max','fwd_packet_length_min','fwd_packet_length_mean','fwd_packet_length_std','bwd_packet_length_max','bwd_packet_length_min','bwd_packet_length_mean','bwd_packet_length_std','flow_bytes_per_s','flow_packets_per_s','fwd_packets_per_s','bwd_packets_per_s','min_packet_length','max_packet_length','packet_length_mean','packet_length_std','packet_length_variance','down_up_ratio','average_packet_size','avg_fwd_segment_size','avg_bwd_segment_size','subflow_fwd_packets','subflow_fwd_bytes','subflow_bwd_packets','subflow_bwd_bytes','fwd_avg_bytes_bulk','fwd_avg_packets_bulk','fwd_avg_bulk_rate','bwd_avg_bytes_bulk','bwd_avg_packets_bulk','bwd_avg_bulk_rate','act_data_pkt_fwd','destination_port','iat_cv_flow','iat_cv_fwd','iat_cv_bwd','fwd_bwd_pkt_ratio','byte_burstiness','bytes_per_packet'] AS n)
),
y AS (SELECT flow_key, position, sign(v) * ln(1 + abs(v)) AS y FROM long),
fit AS (
    SELECT CAST(y.position AS INTEGER) AS position, names.feature, avg(y) AS mean, stddev_pop(y) AS std,
           CASE WHEN stddev_pop(y) = 0 THEN 1.0 ELSE stddev_pop(y) END AS scale
    FROM y JOIN names USING (position) GROUP BY y.position, names.feature
)
SELECT y.flow_key, list((y.y - f.mean) / f.scale ORDER BY y.position) AS inputs
FROM y JOIN fit f USING (position) GROUP BY y.flow_key
