"""DuckDB reference queries for the plans that read the packet table."""

from flowwarden.schema import TCP_FLAGS


def _flow_assignment_ctes(partition_col: str) -> str:
    return f"""
    connected AS (
        SELECT *, list_sort([src_ip || ' ' || src_port, dst_ip || ' ' || dst_port]) AS endpoints
        FROM packets
    ),
    marked AS (
        SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER connection) > 120000000
                           OR lag(tcp_flags) OVER connection & 4 > 0, true) AS opens
        FROM connected
        WINDOW connection AS (PARTITION BY {partition_col}, protocol, endpoints
                              ORDER BY ts, source_file, packet_no)
    ),
    numbered AS (
        SELECT *, (sum(opens::INTEGER) OVER so_far)::BIGINT AS flow
        FROM marked
        WINDOW so_far AS (ORDER BY {partition_col}, protocol, endpoints, ts, source_file, packet_no)
    ),
    placed AS (
        SELECT *, row_number() OVER whole AS position,
               first(packet_no) OVER whole AS first_packet_no,
               src_ip = first(src_ip) OVER whole AND src_port = first(src_port) OVER whole
                   AS is_forward,
               epoch_us(ts) - epoch_us(lag(ts) OVER whole) AS gap
        FROM numbered WINDOW whole AS (PARTITION BY flow ORDER BY ts, source_file, packet_no)
    ),
    openers AS (SELECT * FROM placed WHERE position = 1),
    volumes AS (
        SELECT flow, epoch_us(max(ts)) - epoch_us(min(ts)) AS flow_duration,
               count(*) FILTER (is_forward) AS fwd_packets,
               count(*) FILTER (NOT is_forward) AS bwd_packets,
               coalesce(sum(payload_len) FILTER (is_forward), 0)::BIGINT AS fwd_bytes,
               coalesce(sum(payload_len) FILTER (NOT is_forward), 0)::BIGINT AS bwd_bytes,
               count(DISTINCT source_file) AS file_count
        FROM placed GROUP BY flow
    )"""


ASSIGN_PACKETS_TO_FLOWS = f"""
    WITH {_flow_assignment_ctes("source_file")}
    SELECT source_file, packet_no, first_packet_no, position, is_forward FROM placed
"""

_FLAG_COUNTS = ", ".join(
    f"(count(*) FILTER (tcp_flags & {bit} > 0))::INTEGER AS {flag}_flag_count"
    for flag, bit in TCP_FLAGS.items()
)

PACKET_FLOW_FEATURES = f"""
    WITH {_flow_assignment_ctes("source_file")},
    lengths AS (
        SELECT flow, min(payload_len) AS packet_length_min, max(payload_len) AS packet_length_max,
               avg(payload_len) AS packet_length_mean,
               coalesce(stddev_samp(payload_len), 0) AS packet_length_std
        FROM placed GROUP BY flow
    ),
    gaps_and_flags AS (
        SELECT flow, coalesce(min(gap), 0) AS flow_iat_min, coalesce(max(gap), 0) AS flow_iat_max,
               coalesce(avg(gap), 0) AS flow_iat_mean,
               coalesce(stddev_samp(gap), 0) AS flow_iat_std,
               {_FLAG_COUNTS}
        FROM placed GROUP BY flow
    )
    SELECT source_file, first_packet_no, src_ip, src_port, dst_ip, dst_port, protocol, ts,
           flow_duration, fwd_packets::INTEGER AS fwd_packets, bwd_packets::INTEGER AS bwd_packets,
           fwd_bytes, bwd_bytes, lengths.* EXCLUDE (flow),
           (fwd_bytes + bwd_bytes) * 1e6 / nullif(flow_duration, 0) AS flow_bytes_s,
           (fwd_packets + bwd_packets) * 1e6 / nullif(flow_duration, 0) AS flow_packets_s,
           gaps_and_flags.* EXCLUDE (flow),
           if(protocol = 6, flow_duration, 0) AS total_tcp_flow_time
    FROM openers JOIN volumes USING (flow) JOIN lengths USING (flow)
    JOIN gaps_and_flags USING (flow)
"""

TCP_HANDSHAKE_OUTCOMES = f"""
    WITH {_flow_assignment_ctes("source_file")},
    answers AS (SELECT flow, position FROM placed WHERE NOT is_forward AND tcp_flags & 18 = 18),
    acknowledged AS (
        SELECT flow FROM placed JOIN answers USING (flow)
        WHERE is_forward AND tcp_flags & 22 = 16 AND placed.position > answers.position
    ),
    attempts AS (
        SELECT *, CASE WHEN flow IN (FROM acknowledged) THEN 'completed'
                       WHEN flow IN (SELECT flow FROM answers) THEN 'half_open'
                       WHEN flow IN (SELECT flow FROM placed
                                     WHERE NOT is_forward AND tcp_flags & 4 > 0) THEN 'refused'
                       ELSE 'unanswered' END AS outcome
        FROM openers WHERE protocol = 6 AND tcp_flags & 18 = 2
    )
    SELECT src_ip, dst_ip, count(*) AS attempts, count(DISTINCT dst_port) AS port_count,
           count(*) FILTER (outcome = 'completed') AS completed,
           count(*) FILTER (outcome = 'half_open') AS half_open,
           count(*) FILTER (outcome = 'refused') AS refused,
           count(*) FILTER (outcome = 'unanswered') AS unanswered
    FROM attempts GROUP BY src_ip, dst_ip
"""

STREAM_FLOWS_ACROSS_CAPTURES = f"""
    WITH {_flow_assignment_ctes("sensor")}
    SELECT source_file AS first_file, first_packet_no, sensor, src_ip, src_port, dst_ip, dst_port,
           protocol, ts, volumes.* EXCLUDE (flow)
    FROM openers JOIN volumes USING (flow)
"""
