"""DuckDB reference queries for the flow inbox and flow topic plans."""

from flowwarden.plans.shared_sql import (
    FEATURE_NAMES,
    FEATURE_VALUES,
    LIVE_MESSAGES,
    live_fields_sql,
    number,
    exact_int_sql,
)
from flowwarden.schema import FEATURES, get_live_headers

INBOX_LINES = rf"""
    split_files AS (
        SELECT *, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l != '') AS lines,
               list_transform(string_split(lines[1], ','), lambda h: trim(h, ' ')) AS headers,
               list_transform(lines[2:], lambda l: string_split(l, ',')) AS records,
               ends_with(file_path, '.csv') AND NOT contains(file_path, '/') AS watched
        FROM inbox_files
    ),
    checked_files AS (
        SELECT *, len(lines) > 0
                  AND len(list_filter(records, lambda r: len(r) > len(headers))) = 0 AS sound
        FROM split_files
    ),
    ledger AS (
        SELECT *, CASE WHEN NOT watched THEN 'ignored'
                       WHEN bool_or(sound) OVER earlier THEN 'duplicate'
                       WHEN NOT sound THEN 'failed' ELSE 'published' END AS status
        FROM checked_files
        WINDOW earlier AS (PARTITION BY file_path ORDER BY arrived_at, delivery_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ),
    data_lines AS (
        SELECT file_path, headers, generate_subscripts(records, 1) AS line_no,
               unnest(records) AS cells
        FROM ledger WHERE status = 'published'
    ),
    inbox_flows AS (
        SELECT file_path AS source_file, line_no,
               {live_fields_sql(lambda key: f"cells[list_position(headers, '{key}')]")}
        FROM data_lines
    )"""

INBOX_FILE_LEDGER = f"""
    WITH {INBOX_LINES}
    SELECT delivery_id, file_path, status,
           CASE WHEN status = 'published' THEN len(records) END AS line_count
    FROM ledger
"""

INFER_INBOX_SCHEMA = rf"""
    WITH {INBOX_LINES},
    files AS (
        SELECT header_name, count(*) AS file_count
        FROM (SELECT unnest(headers) AS header_name FROM ledger WHERE status = 'published')
        GROUP BY header_name
    ),
    filled AS (
        SELECT *, regexp_full_match(cell, '[+-]?\d+') AS digits
        FROM (SELECT unnest(headers) AS header_name, unnest(cells) AS cell FROM data_lines)
        WHERE cell != ''
    )
    SELECT header_name, file_count, count(cell) AS value_count,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN bool_and(digits AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
                WHEN bool_and(digits AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and({number("cell")} IS NOT NULL) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM files LEFT JOIN filled USING (header_name) GROUP BY header_name, file_count
"""

INGEST_INBOX_FLOWS = f"""
    WITH {INBOX_LINES} SELECT * REPLACE ({exact_int_sql("protocol")} AS protocol) FROM inbox_flows
"""

BROKER_DELIVERY = f"""
    WITH {INBOX_LINES}
    SELECT file_path AS source_file, len(records) AS published_count,
           len(records) AS consumed_count, 0::BIGINT AS lost_count, 0::BIGINT AS surplus_count,
           'folder' AS transport
    FROM ledger WHERE status = 'published'
"""

DECODE_FLOW_MESSAGES = f"""
    WITH {LIVE_MESSAGES}
    SELECT * EXCLUDE (sent_at, payload) REPLACE ({exact_int_sql("protocol")} AS protocol) FROM live
"""

_FEATURE_KEYS = [list(get_live_headers(name)) for name in FEATURES]

VALIDATE_FLOW_MESSAGES = f"""
    WITH {LIVE_MESSAGES},
    required AS (
        SELECT *, list_position({FEATURE_NAMES}, feature) AS slot
        FROM (SELECT unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) AS no
              FROM model_bundles WHERE model_name = 'forest')
    ),
    checks AS (
        SELECT msg_offset, readable, feature, no,
               NOT list_has_any(json_keys(object), {_FEATURE_KEYS}[slot]) AS missing,
               NOT missing AND isfinite({FEATURE_VALUES}[slot]) IS NOT TRUE AS invalid
        FROM live JOIN objects USING (msg_offset), required
    )
    SELECT msg_offset,
           CASE WHEN NOT readable THEN 'unreadable' WHEN bool_or(missing) THEN 'missing_feature'
                WHEN bool_or(invalid) THEN 'invalid_value' END AS reason,
           CASE WHEN readable
                THEN coalesce(string_agg(feature, ',' ORDER BY no) FILTER (missing), '')
           END AS missing_features,
           CASE WHEN readable
                THEN coalesce(string_agg(feature, ',' ORDER BY no) FILTER (invalid), '')
           END AS invalid_features
    FROM checks GROUP BY msg_offset, readable HAVING reason IS NOT NULL
"""

STREAM_DROP_RESENT_MESSAGES = f"""
    WITH {LIVE_MESSAGES}
    SELECT source_file, count(*) AS received_count, count(DISTINCT payload) AS kept_count,
           received_count - kept_count AS resent_count
    FROM live WHERE readable GROUP BY source_file
"""

MESSAGE_KEY_CENSUS = f"""
    WITH {LIVE_MESSAGES}
    SELECT entry.key AS message_key, count(*) AS message_count,
           count(*) FILTER (entry.type = 'NULL') AS null_count,
           count(*) / (SELECT count(object) FROM objects) AS coverage,
           min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM objects, json_each(object) AS entry GROUP BY entry.key
"""

PUBLISH_LAG_BY_FILE = f"""
    WITH {LIVE_MESSAGES},
    files AS (
        SELECT source_file, count(*) AS n, list_sort(list(epoch_us(sent_at) - epoch_us(ts))) AS lags
        FROM live WHERE source_file IS NOT NULL AND ts IS NOT NULL GROUP BY source_file
    )
    SELECT source_file, n AS message_count, lags[1] AS min_lag_us,
           lags[(n + 1) // 2] AS median_lag_us, lags[(95 * n + 99) // 100] AS p95_lag_us,
           lags[n] AS max_lag_us
    FROM files
"""

LOST_OFFSET_RANGES = """
    SELECT lag(msg_offset) OVER neighbours + 1 AS first_missing, msg_offset - 1 AS last_missing,
           last_missing - first_missing + 1 AS missing_count,
           lag(sent_at) OVER neighbours AS sent_before, sent_at AS sent_after
    FROM flow_messages WINDOW neighbours AS (ORDER BY msg_offset) QUALIFY missing_count > 0
"""
