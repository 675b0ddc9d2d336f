-- Per capture file: header width, missing full-form names, reordering, padding.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(any_value(line), '\r$', '') AS line
    FROM capture_lines WHERE file_name LIKE '%.csv' GROUP BY file_name, line_no
),
hdr AS (
    SELECT file_name, generate_subscripts(f, 1) AS position, unnest(f) AS raw_name
    FROM (SELECT file_name, string_split(line, ',') AS f FROM lines WHERE line_no = 1)
),
hn AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(
                  lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')), '/s$', '_per_s'),
                  '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS base
    FROM hdr
),
names AS (
    SELECT file_name, CAST(position AS INTEGER) AS position, raw_name,
           CASE WHEN row_number() OVER (PARTITION BY file_name, base ORDER BY position) > 1
                THEN base || '_1' ELSE base END AS column_name
    FROM hn
),
full_form AS (SELECT ['flow_duration','flow_iat_mean','flow_iat_std','flow_iat_max','flow_iat_min','fwd_iat_total','fwd_iat_mean','fwd_iat_std','fwd_iat_max','fwd_iat_min','bwd_iat_total','bwd_iat_mean','bwd_iat_std','bwd_iat_max','bwd_iat_min','active_mean','active_std','active_max','active_min','idle_mean','idle_std','idle_max','idle_min','init_win_bytes_forward','init_win_bytes_backward','min_seg_size_forward','fwd_header_length','bwd_header_length','fwd_header_length_1','fin_flag_count','syn_flag_count','rst_flag_count','psh_flag_count','ack_flag_count','urg_flag_count','cwe_flag_count','ece_flag_count','fwd_psh_flags','bwd_psh_flags','fwd_urg_flags','bwd_urg_flags','total_fwd_packets','total_backward_packets','total_length_of_fwd_packets','total_length_of_bwd_packets','fwd_packet_length_max','fwd_packet_length_min','fwd_packet_length_mean','fwd_packet_length_std','bwd_packet_length_max','bwd_packet_length_min','bwd_packet_length_mean','bwd_packet_length_std','flow_bytes_per_s','flow_packets_per_s','fwd_packets_per_s','bwd_packets_per_s','min_packet_length','max_packet_length','packet_length_mean','packet_length_std','packet_length_variance','down_up_ratio','average_packet_size','avg_fwd_segment_size','avg_bwd_segment_size','subflow_fwd_packets','subflow_fwd_bytes','subflow_bwd_packets','subflow_bwd_bytes','fwd_avg_bytes_bulk','fwd_avg_packets_bulk','fwd_avg_bulk_rate','bwd_avg_bytes_bulk','bwd_avg_packets_bulk','bwd_avg_bulk_rate','act_data_pkt_fwd','destination_port','label'] AS f)
SELECT n.file_name, CAST(count(*) AS INTEGER) AS n_columns,
       list_sort(list_filter((SELECT f FROM full_form), lambda x: NOT list_contains(list(n.column_name), x))) AS missing,
       list(list_position((SELECT f FROM full_form), n.column_name) ORDER BY n.position)
           FILTER (WHERE list_position((SELECT f FROM full_form), n.column_name) > 0)
         <> list_sort(list(list_position((SELECT f FROM full_form), n.column_name) ORDER BY n.position)
           FILTER (WHERE list_position((SELECT f FROM full_form), n.column_name) > 0)) AS reordered,
       bool_or(regexp_matches(n.raw_name, '^\s|\s$')) AS padded
FROM names n GROUP BY n.file_name
