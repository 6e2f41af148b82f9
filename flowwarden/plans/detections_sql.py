"""DuckDB reference queries for the prediction log plans."""

_ATTACK_CTES = """
    attacks AS (SELECT * FROM prediction_log WHERE predicted_class != 'BENIGN'),
    links AS (SELECT * FROM attacks WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL)"""

STREAM_ATTACK_LOG = f"WITH {_ATTACK_CTES} SELECT * FROM attacks"

STREAM_PREDICTION_SUMMARY = """
    SELECT source_file, predicted_class, count(*) AS flow_count FROM prediction_log GROUP BY ALL
"""

STREAM_ATTACK_SUMMARY = f"""
    WITH {_ATTACK_CTES}
    SELECT source_file, src_ip, dst_ip, predicted_class, count(*) AS flow_count
    FROM attacks GROUP BY ALL
"""

STREAM_WINDOWED_CLASS_COUNTS = """
    SELECT date_trunc('minute', processed_at) AS window_start, predicted_class,
           count(*) AS flow_count, avg(confidence) AS mean_confidence,
           min(confidence) AS min_confidence
    FROM prediction_log GROUP BY ALL
"""

STREAM_TARGET_ATTACK_RATES = """
    SELECT date_trunc('minute', processed_at) - to_minutes(back) AS window_start, dst_ip,
           count(*) AS flow_count, count(*) FILTER (predicted_class != 'BENIGN') AS attack_count,
           count(DISTINCT src_ip) FILTER (predicted_class != 'BENIGN') AS attacker_count
    FROM prediction_log, range(5) AS steps(back)
    WHERE dst_ip IS NOT NULL GROUP BY window_start, dst_ip HAVING attack_count > 0
"""

STREAM_ATTACKER_LEDGER = f"""
    WITH {_ATTACK_CTES}
    SELECT src_ip, min(processed_at) AS first_seen, max(processed_at) AS last_seen,
           count(*) AS attack_count, count(DISTINCT dst_ip) AS target_count,
           first(predicted_class ORDER BY processed_at DESC, confidence DESC, predicted_class)
               AS last_class
    FROM attacks WHERE src_ip IS NOT NULL GROUP BY src_ip
"""

STREAM_ATTACK_INCIDENTS = f"""
    WITH {_ATTACK_CTES},
    marked AS (
        SELECT *, epoch_us(processed_at) - epoch_us(lag(processed_at) OVER attack) > 120000000
                      AS opens
        FROM links WINDOW attack AS (PARTITION BY src_ip, dst_ip, predicted_class
                                     ORDER BY processed_at)
    ),
    numbered AS (
        SELECT *, sum(if(opens, 1, 0)) OVER attack AS incident
        FROM marked WINDOW attack AS (PARTITION BY src_ip, dst_ip, predicted_class
                                      ORDER BY processed_at)
    )
    SELECT src_ip, dst_ip, predicted_class, min(processed_at) AS started_at,
           max(processed_at) AS ended_at, count(*) AS flow_count,
           count(DISTINCT dst_port) AS port_count, max(confidence) AS max_confidence
    FROM numbered GROUP BY src_ip, dst_ip, predicted_class, incident
"""

STREAM_SCAN_THEN_ATTACK = f"""
    WITH {_ATTACK_CTES},
    matched AS (
        SELECT *, (
            SELECT min(scan.processed_at) FROM links AS scan
            WHERE scan.predicted_class = 'PORTSCAN'
              AND scan.src_ip = attack.src_ip AND scan.dst_ip = attack.dst_ip
              AND epoch_us(attack.processed_at) - epoch_us(scan.processed_at)
                  BETWEEN 0 AND 3600000000
        ) AS scanned_at
        FROM links AS attack WHERE predicted_class != 'PORTSCAN'
    )
    SELECT src_ip, dst_ip, predicted_class, count(*) AS attack_count,
           min(processed_at) AS first_attack_at, max(processed_at) AS last_attack_at,
           min(scanned_at) AS first_scan_at
    FROM matched WHERE scanned_at IS NOT NULL GROUP BY ALL
"""

TOP_ATTACKERS_BY_CLASS = f"""
    WITH {_ATTACK_CTES}
    SELECT predicted_class, (row_number() OVER busiest)::INTEGER AS position,
           src_ip, count(*) AS flow_count, count(DISTINCT dst_ip) AS target_count,
           count(*) / sum(count(*)) OVER (PARTITION BY predicted_class) AS share
    FROM attacks WHERE src_ip IS NOT NULL GROUP BY predicted_class, src_ip
    WINDOW busiest AS (PARTITION BY predicted_class ORDER BY count(*) DESC, src_ip)
    QUALIFY position <= 10
"""

# The exact counts that approx_source_fanout estimates.
EXACT_SOURCE_FANOUT = """
    SELECT src_ip, count(*) AS flow_count, count(DISTINCT dst_ip) AS host_count,
           count(DISTINCT (dst_ip, dst_port)) AS service_count
    FROM prediction_log
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL GROUP BY src_ip
"""

ATTACK_CAMPAIGN_COMPONENTS = f"""
    WITH RECURSIVE {_ATTACK_CTES},
    edges AS (SELECT src_ip AS a, dst_ip AS b FROM links UNION SELECT dst_ip, src_ip FROM links),
    known AS (
        SELECT a AS host, a AS other FROM edges
        UNION
        SELECT b, other FROM known JOIN edges ON host = a WHERE other < b
    ),
    members AS (SELECT host, min(other) AS campaign FROM known GROUP BY host),
    totals AS (
        SELECT campaign, count(*) AS attack_count
        FROM links JOIN members ON src_ip = host GROUP BY campaign
    )
    SELECT host, campaign, count(*) OVER (PARTITION BY campaign) AS host_count, attack_count
    FROM members JOIN totals USING (campaign)
"""

# A shortest path never visits a host twice, so the host count bounds the recursion depth.
ATTACK_CHAIN_REACH = f"""
    WITH RECURSIVE {_ATTACK_CTES},
    steps AS (SELECT DISTINCT src_ip, dst_ip, processed_at FROM links),
    chains AS (
        SELECT dst_ip AS host, processed_at AS ended_at, 1 AS length
        FROM steps WHERE NOT starts_with(src_ip, '10.')
        UNION
        SELECT dst_ip, processed_at, length + 1
        FROM chains JOIN steps ON src_ip = host AND processed_at >= ended_at
        WHERE length < (SELECT count(DISTINCT dst_ip) FROM steps)
    )
    SELECT host, min(ended_at) AS reached_at, min(length) AS hops
    FROM chains WHERE starts_with(host, '10.') GROUP BY host
"""

COMPACT_PREDICTION_LOG = """
    SELECT *, make_timestamp(epoch_us(processed_at))::DATE AS log_date FROM prediction_log
"""
