"""DuckDB reference queries for the labelled flow plans."""

from flowwarden.plans.shared_sql import TYPED_FLOWS, USABLE_FLOWS
from flowwarden.schema import FEATURES, FLOW_COLUMNS


def _column_profile_sql(position: int, name: str, data_type: str) -> str:
    stats_sql = (
        f"SELECT count(*), min(x), max(x) FROM (SELECT {name}::DOUBLE AS x FROM typed)"
    )
    range_sql = (
        f"{stats_sql} WHERE isfinite(x)"
        if name in FEATURES
        else "SELECT NULL, NULL, NULL"
    )
    return f"""
        SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type, *
        FROM (SELECT count(*) AS row_count, count(*) - count({name}) AS null_count
              FROM labelled_flows),
             ({range_sql}) AS ranges(finite_count, min_value, max_value)"""


_COLUMNS = [(name, data_type) for name, _, data_type in FLOW_COLUMNS] + [
    ("source_file", "string")
]

FLOW_TABLE_PROFILE = f"WITH {TYPED_FLOWS}" + " UNION ALL ".join(
    _column_profile_sql(position, name, data_type)
    for position, (name, data_type) in enumerate(_COLUMNS, 1)
)

FLOW_IDENTITY_PREVIEW = """
    SELECT id, flow_id, src_ip, src_port, dst_ip, dst_port, protocol
    FROM labelled_flows ORDER BY id LIMIT 5
"""

_PROTOCOL_NAME = (
    "CASE protocol WHEN 1 THEN 'ICMP' WHEN 6 THEN 'TCP' WHEN 17 THEN 'UDP' "
    "ELSE protocol::VARCHAR END"
)

PROTOCOL_COUNTS = f"""
    SELECT protocol, {_PROTOCOL_NAME} AS protocol_name, count(*) AS flow_count
    FROM labelled_flows GROUP BY protocol
"""

PROTOCOL_LABEL_COUNTS = f"""
    SELECT {_PROTOCOL_NAME} AS protocol_name, protocol AS protocol_id, raw_label,
           count(*) AS flow_count
    FROM labelled_flows WHERE protocol IN (1, 6, 17) GROUP BY protocol, raw_label
"""

DAY_COUNTS = r"""
    SELECT regexp_extract(source_file, '([^/\\]*)\.csv$', 1) AS day, count(*) AS flow_count
    FROM labelled_flows GROUP BY day
"""

ADHOC_FLOW_SQL = f"""
    WITH {TYPED_FLOWS} SELECT id, flow_id, flow_bytes_s FROM typed WHERE isinf(flow_bytes_s)
"""

INFINITE_RATE_FLOWS = f"""
    WITH {TYPED_FLOWS}
    SELECT id, protocol, flow_duration, flow_bytes_s, flow_packets_s
    FROM typed WHERE isinf(flow_bytes_s) OR isinf(flow_packets_s)
"""

CLEANING_FUNNEL = f"""
    WITH {USABLE_FLOWS},
    confirmed AS (SELECT * FROM typed WHERE attempted_category = -1),
    survivors(step_no, step_name, rows_kept) AS (
        SELECT 0, NULL, count(*) FROM typed
        UNION ALL SELECT 1, 'attempted', count(*) FROM confirmed
        UNION ALL SELECT 2, 'zero_endpoints', count(*) FROM confirmed
                  WHERE src_port != 0 AND dst_port != 0 AND protocol != 0
        UNION ALL SELECT 3, 'other_category', count(*) FROM valid
        UNION ALL SELECT 4, 'infinite_rates', count(*) FROM cleaned
    )
    SELECT step_no, step_name, lag(rows_kept) OVER (ORDER BY step_no) AS rows_in,
           rows_in - rows_kept AS rows_removed, rows_kept
    FROM survivors QUALIFY step_no > 0
"""

LABEL_CATEGORY_COUNTS = f"""
    WITH {USABLE_FLOWS}
    SELECT raw_label, attack_category, count(*) AS flow_count FROM valid GROUP BY ALL
"""

PREPARE_TRAINING_TABLE = f"""
    WITH {USABLE_FLOWS} SELECT {", ".join(FEATURES)}, attack_category FROM cleaned
"""

SPLIT_TRAIN_TEST = (
    f"WITH {USABLE_FLOWS} SELECT id, attack_category, split_name FROM usable"
)

SPLIT_CLASS_COUNTS = f"""
    WITH {USABLE_FLOWS}
    SELECT split_name, attack_category, count(*) AS flow_count,
           (sum(count(*)) OVER (PARTITION BY split_name))::BIGINT AS split_rows,
           flow_count / split_rows AS share
    FROM usable GROUP BY split_name, attack_category
"""

CLASS_INDEX_TABLE = f"""
    WITH {USABLE_FLOWS}
    SELECT attack_category,
           (row_number() OVER (ORDER BY count(*) DESC, attack_category) - 1)::INTEGER
               AS class_index,
           count(*) AS train_rows
    FROM usable WHERE split_name = 'train' GROUP BY attack_category
"""

ASSEMBLE_FEATURE_VECTORS = f"""
    WITH {USABLE_FLOWS}
    SELECT id, attack_category,
           [{", ".join(f"coalesce({name}::DOUBLE, 'NaN')" for name in FEATURES)}] AS features
    FROM cleaned
"""

_STDDEV_EXPRS = ", ".join(f"stddev_samp({name}) AS {name}_std" for name in FEATURES)
_SCALED_EXPRS = ", ".join(
    f"if({name}_std > 0, {name} / {name}_std, 0)" for name in FEATURES
)

SCALE_FEATURE_VECTORS = f"""
    WITH {USABLE_FLOWS}
    SELECT id, split_name, [{_SCALED_EXPRS}] AS scaled_features
    FROM usable, (SELECT {_STDDEV_EXPRS} FROM usable WHERE split_name = 'train')
"""
