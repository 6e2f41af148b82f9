"""DuckDB reference queries for the monitored service plans."""

APPEND_API_EVENTS = """
    SELECT DISTINCT request_id AS id, coalesce(posted.event_type, 'generic_event') AS event_type,
           coalesce(posted.event_source, 'unknown') AS event_source,
           coalesce(posted.message, 'No message') AS message, received_at AS created_at
    FROM api_requests WHERE posted IS NOT NULL
"""

LATEST_API_EVENTS = f"""
    SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC))::INTEGER AS position,
           *
    FROM ({APPEND_API_EVENTS}) QUALIFY position <= 5
"""

UPSERT_API_COUNTERS = """
    WITH changes AS (
        SELECT counter_name, counter_value, updated_at FROM api_counters
        UNION ALL SELECT 'requests', 0, NULL
        UNION ALL SELECT counter_name, count(DISTINCT request_id), max(received_at)
                  FROM api_requests WHERE counter_name IS NOT NULL GROUP BY counter_name
    )
    SELECT counter_name, sum(counter_value)::BIGINT AS counter_value, max(updated_at) AS updated_at,
           (row_number() OVER (ORDER BY counter_name))::INTEGER AS position
    FROM changes GROUP BY counter_name
"""
